"""Vectorized tokenization on ASCII whitespace and hashing of word sequences for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from seriescast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sums,
)
from seriescast.operators.grouped import register_pickle_by_value

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Byte translation table that lowercases ASCII letters.
LOWER_CASE_TABLE = bytes(range(256)).lower()
#: Two odd multipliers that give independent hashes of the same word sequence.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_CHUNK_BYTES = 8


class TokenizedTexts:
    """A column of texts tokenized into words. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``offsets[t]:offsets[t + 1]`` and bytes
    ``byte_offsets[t]:byte_offsets[t + 1]``. If given, the byte ``translation`` table is applied before tokenizing.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        data, self.byte_offsets = from_binary_array(texts)
        if translation:
            data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        self.data = data
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(_CHUNK_BYTES, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            unused_bits = 8 * np.maximum(_CHUNK_BYTES - remaining_bytes, 0)
            return mix64(
                mix64(chunks[starts] << unused_bits.view(np.uint64))
                + remaining_bytes.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > _CHUNK_BYTES)
        n_extra_chunks = (
            self.ends[long_words] - self.starts[long_words] - 1
        ) // _CHUNK_BYTES
        word_indices = np.repeat(long_words, n_extra_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + _CHUNK_BYTES * concat_ranges(1, n_extra_chunks),
            self.ends[word_indices],
        )
        hashes[long_words] += sums(tail_hashes, lengths_to_offsets(n_extra_chunks))
        return hashes


def compute_rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute polynomial hashes modulo 2**64 of the word sequences beginning at ``starts``, each in constant time."""

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * powers(base))]
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * powers(pow(base, -1, 1 << 64))[starts]
    )


register_pickle_by_value(__name__)
