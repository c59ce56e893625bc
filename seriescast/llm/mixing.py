"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tille, 1998), in built-in functions.

All documents of a source are due the same fractional number of copies. Each gets the whole part, and the fractions
are rounded in duels: two documents move their share of words to one or the other at random until one of them has a
whole copy or none. A duel keeps each document's expectation and the exact sum of their words, so unlike independent
coins the errors do not add up. The undecided survivors of each node of a tree meet on the next level.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.frames import deduplicate_by_key
from seriescast.llm.words import WORD_PATTERN
from seriescast.sources.scratch import materialize

# This many sources are broadcast. Any other has under 0.01% of the documents, and joins evenly by shuffle.
_MAX_HEAVY_SOURCES = 10_000


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of ``text``; null has none.

    Other columns are ignored, rows without an id are left out, and of rows that share one a hash picks one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    rows = docs.select(
        "doc_id", "source", size.alias("size"), _version_hash().alias("version")
    )
    return materialize(
        deduplicate_by_key(rows, "doc_id", "version").drop("version"), "sizes"
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Decide how many copies of each document of ``document_sizes`` the mix takes.

    The sources share ``budget`` times all words by the ``weights`` (``source``, ``weight``). A target stops at
    ``max_copies`` times its source's size, and the excess is shared again among the others. Null is a source like any
    other, repeated weights add up, and a source without a positive weight gets nothing.

    Each row gains ``source_size``, ``target`` (its source's), ``copies`` and ``taken`` (words, repeats counted). A
    source's last undecided document is rounded to the nearer side, so the source misses its target by at most half of
    that one. A document without words is not taken. The result depends on ``seed`` and on ``fan_in``, the size of a
    node of the tree, but not on the partitioning.
    """
    # Unlike a plain null, a struct that holds one joins with itself.
    sizes = sizes.select("doc_id", F.struct("source").alias("key"), "size")
    weights = weights.where(F.col("weight") > 0).groupBy(
        F.struct("source").alias("key")
    )
    sources = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = sources.join(
        weights.agg(F.sum(F.col("weight").cast("double")).alias("weight")),
        "key",
        "left",
    )
    sources = materialize(sources.fillna(0.0, "weight"), "sources")

    full = max_copies * F.col("source_size")
    target = F.least(
        _solve_words_per_weight(sources, budget, full) * F.col("weight"),
        full.cast("double"),
    )
    targets = sources.select("key", "source_size", "n_docs", target.alias("target"))
    busiest = F.broadcast(
        targets.orderBy(F.desc("n_docs"), "key").limit(_MAX_HEAVY_SOURCES)
    )
    due = sizes.join(busiest, "key").union(
        sizes.join(busiest, "key", "left_anti").join(targets, "key")
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )

    fractions = due.select(
        "key", "doc_id", "size", ((rate - F.floor(rate)) * F.col("size")).alias("share")
    )
    most_docs = sources.agg(F.max("n_docs")).first()[0] or 1
    rounded_up = _apply_dependent_rounding(
        fractions.where(F.col("share") > 0), most_docs, seed, fan_in
    )
    decided = due.join(rounded_up.withColumn("extra", F.lit(1)), "doc_id", "left")
    decided = decided.withColumn(
        "copies", F.floor(rate) + F.coalesce("extra", F.lit(0))
    )
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return decided.select(
        "doc_id", "size", "source_size", "target", taken, "key.source", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs`` that the ``plan`` was made from, with all its columns, as often as the plan takes it."""
    taken = materialize(
        plan.where(F.col("copies") > 0).select("doc_id", "copies"), "mix"
    )
    rows = docs.select(
        "doc_id", _version_hash().alias("version"), F.struct("*").alias("row")
    ).join(taken, "doc_id")
    return deduplicate_by_key(rows, "doc_id", "version").select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _version_hash() -> Column:
    return F.xxhash64("text", F.col("source").isNull(), "source")


def _solve_words_per_weight(sources: DataFrame, budget: float, full: Column) -> float:
    """The level at which the budget is used up. Each pass shares out again what the ``full`` sources cannot take."""
    level = 0.0
    while True:
        is_full = (F.col("weight") > 0) & (level * F.col("weight") >= full)
        words, used, weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, full).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        if not weight or (raised := (budget * words - used) / weight) <= level:
            return level
        level = raised


def _apply_dependent_rounding(
    fractions: DataFrame, most_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """The ``doc_id`` of the documents whose ``share`` of their ``size`` is rounded up."""
    entry = F.struct("doc_id", "size", "share")
    rounded_up, n_nodes = [], most_docs
    while not rounded_up or n_nodes > 1:
        n_nodes = math.ceil(n_nodes / fan_in)
        node = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_nodes))
        # Large documents duel first, which tends to leave a small one undecided.
        entries = F.sort_array(
            F.collect_list(F.struct("size", entry.alias("entry"))), asc=False
        )["entry"]
        nodes = fractions.groupBy("key", node).agg(entries.alias("entries"))
        outcomes = materialize(
            nodes.select(
                "key", _round_pairwise(F.col("entries"), seed, n_nodes).alias("outcome")
            ),
            "duels",
        )
        rounded_up.append(outcomes.select(F.explode("outcome.whole").alias("doc_id")))
        fractions = outcomes.select("key", "outcome.open.*")
    last = fractions.where(2 * F.col("share") >= F.col("size")).select("doc_id")
    return reduce(DataFrame.union, rounded_up, last)


def _round_pairwise(entries: Column, seed: int, level: int) -> Column:
    """Let each entry duel with the one still ``open``, and list those that end with a ``whole`` copy."""

    def outcome(open_entry: Column, whole: Column) -> Column:
        return F.struct(open_entry.alias("open"), whole.alias("whole"))

    def duel(state: Column, challenger: Column) -> Column:
        holder, whole = state["open"], state["whole"]
        total = holder["share"] + challenger["share"]

        def won_by(winner: Column, loser: Column) -> Column:
            filled = outcome(
                loser.withField("share", total - winner["size"]),
                F.array_append(whole, winner["doc_id"]),
            )
            return F.when(total >= winner["size"], filled).otherwise(
                outcome(winner.withField("share", total), whole)
            )

        gain = F.least(holder["size"] - holder["share"], challenger["share"])
        loss = F.least(holder["share"], challenger["size"] - challenger["share"])
        coin = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(level), challenger["doc_id"]), 11
        ) / float(1 << 53)
        # With these odds the holder's expected gain and loss are equal.
        return F.when(
            coin * (gain + loss) < loss, won_by(holder, challenger)
        ).otherwise(won_by(challenger, holder))

    start = outcome(entries[0], F.slice(entries["doc_id"], 1, 0))
    return F.aggregate(F.slice(entries, 2, F.size(entries)), start, duel)
