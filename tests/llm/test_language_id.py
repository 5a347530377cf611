import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mastgrid.llm import queries
from mastgrid.llm.language_id import (
    identify_language,
    fit_language_profiles,
    compute_text_profiles,
    encode_trigrams,
)
from tests.llm.corpus import SYLLABLES, generate_text, table


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_profiles(
        table(
            spark,
            [*rows, (None, "xx"), ("123", "yy"), ("zzz", None)],
            "text string, lang string",
        )
    )


def embed_trigram(trigram):
    return encode_trigrams(
        np.array([ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])]),
        2048,
    )[0]


def test_trigram_encoding_is_order_sensitive():
    assert set(embed_trigram("abc")) == {-1, 1}
    assert all(
        abs(embed_trigram("abc") @ embed_trigram(other)) < 200
        for other in ("acb", "bca", "cba", "abd")
    )
    assert np.array_equal(
        embed_trigram("abc") * embed_trigram("abd") * embed_trigram("xyc"),
        embed_trigram("xyd"),
    )


def test_batched_profiles_match_per_text_weighted_trigram_sum():
    texts = ["Ab, ab; ÄB!", "", "x", None, " 12 ", "..end of it", "next 語語語 𝒜b"]
    vectors, trigram_totals = compute_text_profiles(pa.array(texts), 2048)
    for text, actual, n_trigrams in zip(texts, vectors, trigram_totals):
        normalised = " " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
        )
        counts = Counter(
            normalised[start : start + 3] for start in range(len(normalised) - 2)
        )
        expected = sum(
            (
                round(8 * math.sqrt(count)) * embed_trigram(trigram)
                for trigram, count in counts.items()
            ),
            np.zeros(2048),
        )
        assert n_trigrams == counts.total() and np.array_equal(actual, expected)


def test_identify_language_handles_edge_case_texts(spark, profiles):
    cases = [
        (None, "und", False),
        ("", "und", False),
        ("12 + 34 = ?", "und", False),
        ("Schung.", "de", True),
        (generate_text(9, 50, "fr").upper(), "fr", True),
        (generate_text(9, 50, "fr").upper(), "fr", True),
        (f"{generate_text(1, 2000)} {generate_text(2, 250_000, 'de')}", "de", True),
    ]
    docs = table(
        spark,
        [(*case, "old") for case in cases],
        "text string, wanted string, keep boolean, score string",
    )
    rows = identify_language(docs, profiles).collect()
    assert profiles.languages == ["de", "en", "fr"]
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        case[1:] for case in cases
    ]
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.wanted == "und")
        for row in rows
    )


def test_unseen_script_is_rejected_unless_profiles_are_empty(spark, profiles):
    docs = table(
        spark,
        [("это совсем другой язык и другие буквы " * 9, None)],
        "text string, lang string",
    )
    assert not identify_language(docs, profiles).first().accepted
    assert identify_language(docs, fit_language_profiles(docs)).first()[2:] == (
        "und",
        0,
        True,
    )


def test_predicts_language_of_held_out_documents(spark, medium_data):
    predictions_df = queries.language_predictions(spark, medium_data)
    rows = (
        predictions_df.join(queries.read(spark, medium_data, "documents"), "doc_id")
        .drop("text")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert all(row.accepted for row in rows)
