"""Line-level deduplication: keep only the first occurrence of repeated runs of lines, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.frames import let
from seriescast.operators.skew import salted_join
from seriescast.sources.scratch import materialize

_TRIM_CHARS = " \t\r\x0b\x0c"
# The two 64-bit halves of a window's 128-bit hash.
_WINDOW_KEY = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove previously seen runs of ``window_size`` lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are trimmed before comparison. The sliding windows skip blank lines, which
    are removed only when they fall inside a removed window. Occurrences are ordered by ``doc_id``, then by position in
    the document. Duplicates are detected on the input and not re-evaluated after removal.

    All rows and other columns are preserved; existing ``n_lines`` and ``n_removed`` columns are overwritten. Null text
    stays null and, like empty text, has zero lines. Rows with a null ``doc_id`` are not deduplicated and keep their
    text. Rows with the same ``doc_id`` and text count as one document and get the same result; different texts with
    the same id are ordered by their hash.
    """
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    windows = materialize(
        _hash_line_windows(docs.where(F.col("doc_id").isNotNull()), window_size),
        "line-windows",
    )

    position = F.struct("doc_id", "version", "first")
    window_counts = windows.groupBy(*_WINDOW_KEY).agg(
        F.min(position).alias("origin"), F.count("*").alias("count")
    )
    repeated_windows = materialize(
        window_counts.where(F.col("count") > 1), "repeated-windows"
    )
    occurrences = salted_join(
        windows,
        repeated_windows,
        _WINDOW_KEY,
        ["doc_id", "first"],
        demand=repeated_windows,
    )
    duplicates = occurrences.where(position != F.col("origin"))
    line_numbers = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first", "last")))
    )
    removals = (
        duplicates.groupBy("doc_id", "version")
        .agg(line_numbers.alias("covered"))
        .hint("shuffle_hash")
    )

    text = F.col("row.text")
    lines_to_remove = F.col("covered")
    updated_row = (
        F.col("row")
        .withField(
            "text",
            F.when(lines_to_remove.isNull(), text).otherwise(
                _remove_lines(text, lines_to_remove)
            ),
        )
        .withField(
            "n_lines",
            F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0).cast("bigint"),
        )
        .withField(
            "n_removed",
            F.coalesce(F.array_size(lines_to_remove), F.lit(0)).cast("bigint"),
        )
    )
    return (
        keyed_docs.join(removals, ["doc_id", "version"], "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the hash of each sliding window with its ``first`` and ``last`` line numbers."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_TRIM_CHARS)).alias("content"),
            line_number.alias("number"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), to_numbered_line),
        lambda line: line["content"] != "",
    )
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), non_blank_lines.alias("lines")
    )
    n_windows = F.greatest(F.size("lines") - window_size + 1, F.lit(0))
    line_cols = [f"line_{k}" for k in range(window_size)]
    shifted_lines = [
        F.slice("lines", k + 1, n_windows).alias(name)
        for k, name in enumerate(line_cols)
    ]
    contents = [F.col(name)["content"] for name in line_cols]
    return lines.select(
        "doc_id", "version", F.inline(F.arrays_zip(*shifted_lines))
    ).select(
        "doc_id",
        "version",
        F.col(line_cols[0])["number"].alias("first"),
        F.col(line_cols[-1])["number"].alias("last"),
        *(
            F.xxhash64(F.lit(key_col), *contents).alias(key_col)
            for key_col in _WINDOW_KEY
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
