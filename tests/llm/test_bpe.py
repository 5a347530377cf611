import hashlib
import random

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mastgrid.llm import bpe, queries
from mastgrid.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.corpus import generate_text, table, collect_sorted

FRAGMENTS = [
    "'",
    "'ll",
    "'re",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "a",
    "é",
    "語",
    "🙂",
    "1",
    "!",
    "\x1c",
    "\x85",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(max_examples=500, deadline=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    size=st.integers(1, 9),
    overlap=st.integers(0, 6),
)
def test_merged_chunk_boundaries_match_split_pattern(vocabulary, text, size, overlap):
    def utf8_slice(start, end):
        return np.frombuffer(text[start:end].encode(), np.uint8)

    chunk_boundaries = [
        len(utf8_slice(0, start))
        + bpe.find_stable_boundaries(
            utf8_slice(start, start + size + overlap), vocabulary
        )
        for start in range(0, len(text), size)
    ]
    regex_boundaries = [
        len(utf8_slice(0, match.end())) for match in regex.finditer(SPLIT_PATTERN, text)
    ]
    assert bpe.merge_chunk_boundaries(
        utf8_slice(0, None), chunk_boundaries, vocabulary
    ).tolist() == [0, *regex_boundaries]


@pytest.mark.parametrize(
    "chunk_bytes, overlap_bytes", [(bpe.CHUNK_BYTES, bpe.OVERLAP_BYTES), (97, 8)]
)
def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, vocabulary, library, chunk_bytes, overlap_bytes
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "it'",
        "s ",
        "a",
        "a" * 40_000,
        " " * 5000 + "x",
        generate_text(1, 150_000, "de"),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 600))) for _ in range(60)]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "another text"),
        (None, texts[3]),
        (None, "b" * 40_000),
    ]
    docs_df = table(
        spark,
        [(*row, "k", 0) for row in rows],
        "doc_id long, text string, key string, ids int",
    )
    encoded_df = bpe.encode(docs_df, vocabulary, chunk_bytes, overlap_bytes)
    actual = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_assigned_and_unassigned_code_points_tokenize_like_tiktoken(
    spark, vocabulary, library
):
    code_points = [point for point in range(0x40000) if not 0xD800 <= point <= 0xDFFF]
    texts = [
        "".join(f"{chr(point)}'s " for point in code_points[start::16])
        for start in range(16)
    ]
    actual = (
        bpe.encode(table(spark, enumerate(texts)), vocabulary)
        .toArrow()
        .sort_by("doc_id")["ids"]
    )
    assert [
        np.array_equal(ids.values, library(text)) for ids, text in zip(actual, texts)
    ] == [True] * len(texts)


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    spark, vocabulary
):
    ids_df = table(
        spark,
        [
            ([vocabulary.ranks[b"\xc3"]],),
            ([],),
            (None,),
            ([1, None],),
            ([-1],),
            ([10**6],),
        ],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == [b"\xc3", b"", *[None] * 4]


def test_round_trip_query_digests_match_tiktoken(spark, small_data, library):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in collect_sorted(
            queries.read(spark, small_data, "documents").select("doc_id", "text")
        )
        for ids in [library(text)]
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, small_data)) == expected
