"""Removing long passages that an earlier document also holds, found through difference-cover anchors.

A difference cover modulo a period is a set of remainders whose differences give every remainder. So whatever the two
positions at which a passage starts, fewer than ``period`` words further on both are in the cover. Hashing a short
*anchor* at the cover positions alone, about a fifth of all, therefore finds every long match.

Anchors that two documents share are then extended to the full windows around them. Extensions are compared through
their hashes and not in pairs, so a passage that a million documents hold costs a million times one document's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.llm.linking import with_representatives
from seriescast.llm.words import HASH_BASES, TokenizedTexts, compute_rolling_hashes
from seriescast.operators.grouped import register_pickle_by_value
from seriescast.sources.scratch import materialize

#: Perfect difference sets, the smallest covers there are, by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# A task compares hashes within slices of this much text before they are shuffled.
_SLICE_BYTES = 4 << 20
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start:bigint,stop:bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut from each ``text`` every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are the runs between ASCII white space and are compared exactly. Windows are judged on the input, not on
    what is left, and repeats within one document stay. A word goes with the white space after it.

    Each row gives ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans`` as word
    positions from ``start`` up to ``stop``; other columns are ignored. A null text stays null and has no words. A row
    without ``doc_id`` takes no part and is unchanged. Rows that share an id are not earlier than one another.
    """
    passages = _PassageDeduplicator(window)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    copies = materialize(_find_exact_duplicates(texts), "copies")

    def marked(keys: DataFrame) -> DataFrame:
        # Both uses are the same on the side of the texts, so that one shuffle of them serves both.
        joined = texts.join(keys.hint("shuffle_hash"), "doc_id", "left").join(
            copies, "doc_id", "left"
        )
        is_copy = F.array_contains("copied", F.xxhash64("text")).eqNullSafe(True)
        return joined.withColumn("is_copy", is_copy).drop("copied")

    anchors = texts.mapInArrow(passages.anchors, "doc_id bigint, salt int, key bigint")
    anchored = marked(
        materialize(
            _find_duplicate_keys(anchors, with_first=True), "anchors", wide=True
        )
    )
    anchored = anchored.withColumn(
        "text", F.when(F.col("keys").isNotNull() & ~F.col("is_copy"), F.col("text"))
    )
    extensions = anchored.mapInArrow(
        passages.extensions, "doc_id bigint, salt int, key bigint, proof bigint"
    )
    return marked(_find_duplicate_keys(extensions, with_first=False)).mapInArrow(
        passages.cut, _RESULT_SCHEMA
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """The hashes of the texts that each id has ``copied`` whole from a smaller one. Their anchors need no extending."""
    fingerprint = F.array(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias(
        "fingerprint"
    )
    rows = materialize(
        texts.dropna().select(F.col("doc_id").alias("id"), fingerprint), "fingerprints"
    )
    classed = with_representatives(rows.withColumn("hash", F.col("fingerprint")[0]))
    later = classed.where(F.col("id") > F.col("representative"))
    return later.groupBy(F.col("id").alias("doc_id")).agg(
        F.collect_set("hash").alias("copied")
    )


def _find_duplicate_keys(hashes: DataFrame, with_first: bool) -> DataFrame:
    """The ``keys`` of each document that an earlier one has too or, ``with_first``, that any other has."""
    same = Window.partitionBy(*hashes.drop("doc_id").columns)
    holder = F.max("doc_id").over(same) if with_first else F.col("doc_id")
    repeated = (F.col("salt") != 0) | (F.min("doc_id").over(same) < holder)
    found = hashes.withColumn("repeated", repeated).where("repeated")
    return found.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


@dataclass(frozen=True)
class _PassageDeduplicator:
    """The three passes over the texts."""

    window: int

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window has at least one word.")

    @property
    def period(self) -> int:
        """The longest period that leaves a third of a window to the anchor, so that anchors rarely match by chance."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or 3 * period <= 2 * self.window
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(
            (batch.drop_null() for batch in batches), _SLICE_BYTES
        ):
            words = TokenizedTexts(batch["text"])
            rows, _, keys = self._anchors_of(words, words.hashes())
            yield _salt_hashes(batch["doc_id"].to_numpy()[rows], key=keys)

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(
            (batch.drop_null() for batch in batches), _SLICE_BYTES
        ):
            words = TokenizedTexts(batch["text"])
            hashes = words.hashes()
            rows, starts, keys = self._anchors_of(words, hashes)
            shared = starts[_isin_per_row(rows, keys, batch["keys"])]
            reached = _interval_mask(
                np.maximum(shared - self.period + 1, 0), shared + 1, len(hashes)
            )
            rows, starts = _locate_word_windows(words, self.window)
            rows, starts = rows[reached[starts]], starts[reached[starts]]
            key, proof = (
                compute_rolling_hashes(hashes, starts, self.window, base)
                for base in HASH_BASES
            )
            yield _salt_hashes(batch["doc_id"].to_numpy()[rows], key=key, proof=proof)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_text_size(batches):
            words = TokenizedTexts(batch["text"])
            rows, starts = _locate_word_windows(words, self.window)
            repeated = _isin_per_row(
                rows,
                compute_rolling_hashes(words.hashes(), starts, self.window),
                batch["keys"],
            )
            starts = starts[
                repeated | batch["is_copy"].to_numpy(zero_copy_only=False)[rows]
            ]
            yield _remove_words(
                batch,
                words,
                _interval_mask(starts, starts + self.window, len(words.starts)),
            )

    def _anchors_of(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, first word and hash of each anchor."""
        length = self.window - self.period + 1
        rows, starts = _locate_word_windows(words, length)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        chosen = in_cover[(starts - words.offsets[rows]) % self.period]
        return (
            rows[chosen],
            starts[chosen],
            compute_rolling_hashes(hashes, starts[chosen], length),
        )


def _locate_word_windows(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The row and first word of every run of ``length`` words within one text."""
    counts = np.maximum(words.counts - length + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), arrays.concat_ranges(
        words.offsets[:-1], counts
    )


def _salt_hashes(ids: np.ndarray, **hashes: np.ndarray) -> pa.RecordBatch:
    """One row per document and hash. Of the documents here that share a hash, only the first two need to meet those
    of other slices; the rest are known to repeat it, and a salt other than 0 says so and spreads them over tasks.
    """
    order = np.lexsort([ids, *hashes.values()])
    order = order[
        arrays.group_start_mask(
            ids[order], *(column[order] for column in hashes.values())
        )
    ]
    ids, hashes = ids[order], {
        name: column[order].view(np.int64) for name, column in hashes.items()
    }
    first = arrays.group_start_mask(*hashes.values())
    salts = np.where(first | np.roll(first, 1), 0, ids.astype(np.int32) | 1)
    return pa.record_batch({"doc_id": ids, "salt": salts, **hashes})


def _isin_per_row(
    rows: np.ndarray, keys: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Whether each key is in the list of its row."""
    listed, offsets = arrays.from_list_array(lists)
    return pc.is_in(
        keys.view(np.int64) + rows,
        pa.array(listed + arrays.offsets_to_row_indices(offsets)),
    ).to_numpy(False)


def _interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the intervals."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def _remove_words(
    batch: pa.RecordBatch, words: TokenizedTexts, removed: np.ndarray
) -> pa.RecordBatch:
    gone = np.flatnonzero(removed)
    rows = arrays.offsets_to_row_indices(words.offsets)[gone]
    opens = arrays.group_start_mask(gone - np.arange(len(gone)), rows)
    rows = rows[opens]
    starts = gone[opens]
    stops = gone[np.roll(opens, -1)] + 1
    span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], stops - words.offsets[rows]], ["start", "stop"]
    )

    first_bytes = words.starts[starts]
    n_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[stops],
            words.byte_offsets[rows + 1],
        )
        - first_bytes
    )
    data = np.delete(words.data, arrays.concat_ranges(first_bytes, n_bytes))
    left = arrays.to_binary_array(
        data, words.byte_offsets - arrays.lengths_to_offsets(n_bytes)[span_offsets]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "text": pc.if_else(
            batch["text"].is_valid(),
            left.view(pa.large_string()).cast(batch["text"].type),
            None,
        ),
        "n_words": words.counts,
        "n_removed": arrays.sums(removed, words.offsets),
        "spans": arrays.to_list_array(spans, span_offsets),
    }
    return pa.record_batch(columns)


register_pickle_by_value(__name__)
