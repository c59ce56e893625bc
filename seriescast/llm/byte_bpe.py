"""Byte-level byte-pair encoding (BPE), vectorized across words.

Instead of merging word by word, a task concatenates the distinct words in its slice of the corpus and maintains an
inverted index from each mergeable pair to its positions. Merges are applied in rank order, each at all of its
positions at once, and only the neighbours of a merged pair are reindexed. Each word is tokenized independently, so
results are consistent across slices without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.llm import arrays
from seriescast.operators.grouped import register_pickle_by_value

#: Pre-tokenization pattern. Each match is a word and is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Bytes of text encoded per pass over the merges.
_SHARE_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 18
_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by rank (the token id). ``pairs`` holds sorted pair codes and ``merged`` their merged ids."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary where two tokens merge if their concatenation is a token. Every byte must be a token."""
        token_by_rank = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        # Append a sentinel that sorts after all pairs, so a binary search always returns a valid index.
        left, right, merged = np.array(
            [*sorted(merges), (max(token_by_rank) + 1, 0, _SENTINEL)], np.int32
        ).T
        tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.large_binary(),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, _encode_pairs(left, right), merged.copy())

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file with a Base64 token and its rank on each line, by default from ``TOKENIZER_DIR``."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .split()
        )
        return cls.from_ranks(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            encoded_slices = [
                self.encode_batch(texts[rows])
                for rows in arrays.slices_by_size(texts, _SHARE_BYTES)
            ]
            return pa.chunked_array(
                encoded_slices, pa.list_(pa.int32())
            ).combine_chunks()

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference to the ids.
        return token_ids.asNondeterministic()(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, which can be cast to a string if they form complete characters.

        The result is null if the array is null or contains a null or unknown id.
        """

        @F.arrow_udf("binary")
        def decoded(ids: pa.Array) -> pa.Array:
            return self.decode_batch(ids)

        return decoded(token_ids)

    def decode_batch(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode a batch of token id arrays to bytes."""
        values, offsets = arrays.from_list_array(ids)
        decoded_slices = []
        separator = pa.scalar(b"", self.tokens.type)
        for rows in arrays.iter_group_slices(offsets[:-1] // _IDS_PER_BATCH):
            slice_offsets = offsets[rows.start : rows.stop + 1]
            slice_ids = values[slice_offsets[0] : slice_offsets[-1]]
            in_vocab = (slice_ids >= 0) & (slice_ids < len(self.tokens))
            token_bytes = self.tokens.take(
                pa.array(
                    np.where(in_vocab, slice_ids, 0).astype(np.int32), mask=~in_vocab
                )
            )
            joined = pc.binary_join(
                arrays.to_list_array(token_bytes, slice_offsets - slice_offsets[0]),
                separator,
            )
            decoded_slices.append(
                pc.if_else(ids[rows].is_valid(), joined, None).cast(pa.binary())
            )
        return pa.chunked_array(decoded_slices, pa.binary()).combine_chunks()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or -1 if the pair is not mergeable."""
        codes = _encode_pairs(left, right)
        indices = np.searchsorted(self.pairs, codes)
        return np.where(self.pairs[indices] == codes, self.merged[indices], _SENTINEL)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as token ids, running the merges once over their distinct words."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        words, word_offsets = _pretokenize(chunks.dictionary)
        words = words.dictionary_encode()
        ids = _MergeState(self, words.dictionary).run()
        return _gather_token_ids(
            _gather_token_ids(ids, words.indices, word_offsets),
            chunks.indices,
            chunk_offsets,
        )


class _MergeState:
    """Words stored as sentinel-separated linked lists of symbols, with an inverted index of their mergeable pairs."""

    def __init__(self, vocabulary: Vocabulary, words: pa.LargeBinaryArray):
        self.vocabulary, self.words = vocabulary, words
        data, offsets = arrays.from_binary_array(words)
        # Words that are already in the vocabulary need no merges.
        word_ids = pc.index_in(words, vocabulary.tokens).fill_null(_SENTINEL).to_numpy()
        lengths = np.where(word_ids == _SENTINEL, np.diff(offsets), 1)
        symbols = vocabulary.byte_ids[data[arrays.concat_ranges(offsets[:-1], lengths)]]
        starts = arrays.lengths_to_offsets(lengths)
        symbols[starts[:-1][word_ids != _SENTINEL]] = word_ids[word_ids != _SENTINEL]

        self.symbols = np.insert(symbols, starts, _SENTINEL)
        self.gaps = starts + np.arange(len(starts))
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.ranks = np.full(len(positions), _SENTINEL, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for block in np.array_split(
            positions[:-1], 1 + len(positions) // _IDS_PER_BATCH
        ):
            self._post(block)

    def run(self, one_per_word: bool = False) -> pa.ListArray:
        """Return each word's token ids, equivalent to repeatedly merging its leftmost lowest-rank pair."""
        previous_rank = _SENTINEL
        while self.due:
            rank = heapq.heappop(self.due)
            postings = np.concatenate(self.index.pop(rank))
            positions = np.sort(postings[self.ranks[postings] == rank])
            if one_per_word:
                is_leftmost = arrays.group_start_mask(
                    np.searchsorted(self.gaps, positions)
                )
                self._post(positions[~is_leftmost])
                positions = positions[is_leftmost]
            else:
                positions = self._disjoint(
                    positions[arrays.group_start_mask(positions)]
                )
                if rank < previous_rank or self._would_be_overtaken(positions, rank):
                    # In a trained vocabulary, a merge never creates a lower-rank pair. If one does, merge order within
                    # a word matters, so restart with one merge per word at a time.
                    return _MergeState(self.vocabulary, self.words).run(
                        one_per_word=True
                    )
            self._merge(positions, rank)
            previous_rank = rank
        is_token = self.symbols != _SENTINEL
        return arrays.to_list_array(
            self.symbols[is_token], np.cumsum(is_token, dtype=np.int32)[self.gaps]
        )

    def _disjoint(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _would_be_overtaken(self, positions: np.ndarray, rank: int) -> bool:
        """Check whether merging the first of two adjacent pairs creates a lower-rank pair that overlaps the second."""
        next_pairs = positions[1:][
            self.after[self.after[positions[:-1]]] == positions[1:]
        ]
        new_ranks = self.vocabulary.rank_of(
            np.full(len(next_pairs), rank), self.symbols[next_pairs]
        )
        return bool(((new_ranks != _SENTINEL) & (new_ranks < rank)).any())

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions] = rank
        self.symbols[right_positions] = self.ranks[right_positions] = _SENTINEL
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._post(np.concatenate([self.before[positions], positions]))

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions``. Their previous entries become stale and are skipped on read."""
        ranks = self.ranks[positions] = self.vocabulary.rank_of(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        mergeable = np.flatnonzero(ranks != _SENTINEL)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        for group in arrays.iter_group_slices(ranks):
            rank = int(ranks[group.start])
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[group])


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into one int64 code, which is negative if either id is the sentinel."""
    return left.astype(np.int64) << 32 | right


def _split_into_chunks(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character. Return the chunks and per-text offsets.

    ``SPLIT_PATTERN`` always starts a word at these positions, so splitting does not change its matches. Chunks repeat
    far more often than texts, and the regex only has to run on the distinct ones.
    """
    data, offsets = arrays.from_binary_array(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_boundary[2:-1]
    )
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _pretokenize(chunks: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    find_words = regex.compile(SPLIT_PATTERN).findall
    words = []
    offsets = [0]
    for chunk in chunks.to_numpy(zero_copy_only=False):
        words += find_words(chunk.decode(errors="replace"))
        offsets.append(len(words))
    return pa.array(words, pa.large_binary()), np.array(offsets)


def _gather_token_ids(
    ids: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the ``ids`` lists at ``indices`` and concatenate them within each segment delimited by ``offsets``."""
    gathered = ids.take(indices)
    return arrays.to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


register_pickle_by_value(__name__)
