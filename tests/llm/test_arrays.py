import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from mastgrid.llm.arrays import SLICE_BYTES, row_sums, slice_batches
from mastgrid.llm.documents import bounded_sample
from mastgrid.llm.words import split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=40), min_size=2, max_size=8
)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()).slice(1))
    expected = [words_of(text) for text in texts[1:]]
    flat_words = [word for row_words in expected for word in row_words]
    assert words.counts.tolist() == [len(row_words) for row_words in expected]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_slice_batches_respects_size_limits_and_preserves_rows():
    texts = ["x" * 300_000] * 7 + [None, "y" * 3 * SLICE_BYTES] + [""] * 50
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], max_rows=16)
    ]
    assert sum(batches, []) == texts
    assert all(
        len(batch) <= 16 and len("".join(filter(None, batch[:-1]))) <= SLICE_BYTES
        for batch in batches
    )


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert row_sums(np.zeros(0), np.array([0, 0])).tolist() == [0]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(0, 5000, 1, num_partitions), 5000, 40, ["id"], "id"
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
