from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roomledger.llm.batches import WordBatch, iter_group_batches, text_slices
from tests.llm.support import split

TEXTS = st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = WordBatch(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected_words
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected_words, words.hashes())))
        == len(set(expected_words))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_slices_cover_every_row_once(texts, size):
    assert [
        text
        for row_slice in text_slices(pa.array(texts, pa.string()), size)
        for text in texts[row_slice]
    ] == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 3)).map(sorted), st.integers(1, 4))
def test_groups_are_reassembled_across_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    assert [
        group["key"].to_pylist() for group in iter_group_batches(batches, ["key"])
    ] == [list(group) for _, group in groupby(keys)]
