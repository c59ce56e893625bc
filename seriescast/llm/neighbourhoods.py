"""Partition a corpus into neighbourhoods such that no Jaccard link crosses between them.

Unrelated documents are all at a distance of nearly 1 from each other and from any pivot, so the triangle inequality
cannot separate them. The two filters in this module can. They use only counts, never set intersections, and produce
no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.llm.components import connected_components
from seriescast.llm.shingles import ShingleSets
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.operators.skew import salted_join
from seriescast.sources.scratch import materialize

# Safety factor on the number of shingle pairs needed to prove that a document has no links.
_SHINGLE_PAIR_MARGIN = 1.15
# Up to this many sets sharing a rare shingle are checked pairwise. Affects the query plan, never the links.
_SMALL_GROUP_SIZE = 64


def count_unique_shingle_pairs(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``n_own`` per ``id``: a lower bound on the edits between its shingle set and any other document's.

    A shingle pair is two shingles that are adjacent in a set's hash order. Unrelated documents rarely share a pair,
    however common the individual shingles are. Each shingle is hashed to a bucket, and pairs with increasing bucket
    numbers are counted across the corpus. Adding or removing a shingle breaks at most one of a document's disjoint
    pairs, so the number of pairs unique to the document is a lower bound on the number of edits.

    Below a threshold of about 0.78, a set has too few pairs to rule out a link and the result is empty.
    """
    min_pairs_per_shingle = _SHINGLE_PAIR_MARGIN * (1 - threshold) / threshold
    # With n buckets a set has (n * n - 1) / (3 * n * n) disjoint pairs per shingle.
    n_buckets = next(
        (n for n in range(2, 9) if (n * n - 1) / (3 * n * n) >= min_pairs_per_shingle),
        None,
    )
    if n_buckets is None:
        return texts.select("id", F.lit(0).alias("n_own")).where(F.lit(False))

    def extract_shingle_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches):
            shingle_sets = ShingleSets.of_texts(batch["text"], n_words)
            shingles = shingle_sets.values.view(np.uint64)
            row_indices = arrays.offsets_to_row_indices(shingle_sets.offsets)
            buckets = shingles % np.uint64(n_buckets)
            pair_starts = np.flatnonzero(
                (buckets[:-1] < buckets[1:]) & (row_indices[:-1] == row_indices[1:])
            )
            is_overlapping = np.diff(pair_starts, prepend=-2) == 1
            doc_ids = pa.array(
                batch["id"].to_numpy()[row_indices[pair_starts]], mask=is_overlapping
            )
            pair_hashes = (
                arrays.mix64(shingles[pair_starts]) ^ shingles[pair_starts + 1]
            )
            yield pa.record_batch({"couple": pair_hashes.view(np.int64), "id": doc_ids})

    grouped_pairs = texts.mapInArrow(
        extract_shingle_pairs, "couple bigint, id bigint"
    ).groupBy("couple")
    unique_pairs = grouped_pairs.agg(
        F.min("id").alias("id"), F.count("*").alias("count")
    ).where("count = 1 and id is not null")
    return unique_pairs.groupBy("id").agg(F.count("*").alias("n_own"))


def find_candidate_components(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``id`` and ``component`` for the ``shingle_sets`` (``id``, ``size``, ``shingles``) that may have a link.

    Uses prefix filtering (Chaudhuri et al., 2006): with shingles ordered rarest first, two linked sets must share a
    shingle that is followed in each by enough others to reach the threshold. In a large corpus, unrelated sets share
    prefix shingles by chance often enough to merge nearly all of them into one component. So when few sets share a
    shingle, a pair is connected only if its counts allow a link. When many do, all are connected without generating
    pairs. Boilerplate sorts last, so it only connects documents that contain little else.
    """
    class_counts = materialize(
        _count_rarest_shingle_classes(shingle_sets, threshold), "prefixes"
    )
    prefixes = class_counts.where(
        F.col("rest") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    groups = prefixes.groupBy("kind").agg(
        F.min("id").alias("other"), F.count("*").alias("count")
    )
    members = salted_join(
        prefixes.select("id", "kind"),
        groups.where(F.col("count") > 1),
        ["kind"],
        ["id"],
    )
    members = materialize(members, "leaders")
    is_large_group = F.col("count") > _SMALL_GROUP_SIZE

    small_groups = members.where(~is_large_group).select("kind", "id")
    pairs = (
        small_groups.join(small_groups.toDF("kind", "other"), "kind")
        .where(F.col("id") > F.col("other"))
        .drop("kind")
        .distinct()
    )
    large_group_edges = members.where(is_large_group).select("id", "other")
    return connected_components(
        large_group_edges.union(_filter_candidate_pairs(pairs, class_counts, threshold))
    )


def _count_rarest_shingle_classes(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count each set's shared shingles per class (``kind``); ``rest`` is the total in this and more common classes.

    Shingles with the same frequency, minimum set id and maximum set id form one class, which leaves only a few rows per
    set. The rows extend well beyond the prefix, so that a few shared shingles do not make two sets look similar.
    """
    postings = shingle_sets.select("id", "size", F.explode("shingles").alias("shingle"))
    agg_exprs = [
        F.count("*").alias("count"),
        F.min("id").alias("first"),
        F.max("id").alias("last"),
    ]
    shared_shingles = materialize(
        postings.groupBy("shingle").agg(*agg_exprs).where(F.col("count") > 1),
        "shared-shingles",
    )

    class_key = ["frequency", "first", "last"]
    with_frequency = salted_join(
        postings,
        shared_shingles.withColumnRenamed("count", "frequency"),
        ["shingle"],
        ["id"],
        demand=shared_shingles,
    )
    by_frequency_desc = Window.partitionBy("id").orderBy(*map(F.desc, class_key))
    class_counts = (
        with_frequency.groupBy("id", "size", *class_key)
        .count()
        .withColumn("rest", F.sum("count").over(by_frequency_desc))
    )
    rarest_classes = class_counts.where(
        F.col("rest") >= F.floor(F.col("size") * float(threshold**2))
    )
    return rarest_classes.select(
        "id", "size", F.concat_ws(" ", *class_key).alias("kind"), "count", "rest"
    )


def _filter_candidate_pairs(
    pairs: DataFrame, class_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the ``pairs`` (``id``, ``other``) whose Jaccard upper bound from ``class_counts`` reaches the threshold.

    Within each class, two sets share at most the smaller of their counts. Past the end of whichever class list is
    truncated first, all shingles are assumed to be shared.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("kind", "count"))).alias(
        "counts"
    )
    profiles = class_counts.groupBy("id", "size").agg(
        counts, F.min(F.col("rest") - F.col("count")).alias("unlisted")
    )
    profiles = profiles.select("id", F.struct("size", "counts", "unlisted"))
    pair_profiles = pairs.join(profiles.toDF("id", "left"), "id").join(
        profiles.toDF("other", "right"), "other"
    )

    left = F.col("left")
    right = F.col("right")
    zero = F.lit(0).cast("bigint")
    min_counts = F.map_zip_with(
        left["counts"],
        right["counts"],
        lambda _, a, b: F.least(F.nvl(a, zero), F.nvl(b, zero)),
    )
    listed_overlap = F.aggregate(
        F.map_values(min_counts), zero, lambda acc, count: acc + count
    )
    max_overlap = F.least(
        listed_overlap + F.greatest(left["unlisted"], right["unlisted"]),
        left["size"],
        right["size"],
    )
    min_union = left["size"] + right["size"] - max_overlap
    return pair_profiles.where(
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    ).select("id", "other")


register_pickle_by_value(__name__)
