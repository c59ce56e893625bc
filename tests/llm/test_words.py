"""Tests for vectorized tokenization, shingle overlaps and rebatching against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seriescast.llm import arrays
from seriescast.llm.shingles import ShingleSets
from seriescast.llm.words import TokenizedTexts
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none()
    | st.text("aAb é\x00\x1f\t\n\r", max_size=40)
    | st.text("ab", min_size=7, max_size=30)
)


@given(TEXTS, st.integers(0, 2))
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts, offset):
    tokenized = TokenizedTexts(pa.array(texts, pa.string())[offset:])
    expected = [word for text in texts[offset:] for word in split_words(text)]
    assert [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected
    assert tokenized.counts.tolist() == [
        len(split_words(text)) for text in texts[offset:]
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_overlaps_count_frequent_and_rare_shingles():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(
            np.concatenate([rng.integers(0, 30, 20), rng.integers(30, 9_000, 60)])
        )
        for _ in range(150)
    ]
    intersection_sizes, union_sizes = ShingleSets.of_arrays(sets[:90]).overlaps(
        ShingleSets.of_arrays(sets[60:])
    )
    assert intersection_sizes.tolist() == [
        [len(set(left) & set(right)) for right in sets[60:]] for left in sets[:90]
    ]
    assert union_sizes.tolist() == [
        [len(set(left) | set(right)) for right in sets[60:]] for left in sets[:90]
    ]


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_rebatch_by_group_keeps_groups_intact_for_any_batch_size(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    groups = [
        batch["key"][group_slice].to_pylist()
        for batch, group_slices in arrays.rebatch_by_group(batches, "key")
        for group_slice in group_slices
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
