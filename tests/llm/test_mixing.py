from collections import Counter

import numpy as np
import pytest

from mastgrid.llm import mixing, queries
from mastgrid.llm.mixing import (
    MixtureTargets,
    fit_mixture,
    train_domain_classifier,
    resample,
    with_sampling_rates,
)
from tests.llm.corpus import SYLLABLES, generate_text, table

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(seed, 4000, lang), lang)
        for lang in SYLLABLES
        for seed in range(3)
    ]
    return train_domain_classifier(
        table(
            spark,
            [*rows, (None, "empty"), ("words", None)],
            "text string, domain string",
        )
    )


@pytest.fixture(scope="module")
def docs(spark):
    languages = ["en"] * 4 + ["de"] * 2 + ["fr"]
    sources = ["web"] * 3 + ["books", None]
    rows = [
        (n, generate_text(n, 10 + n % 90, languages[n % 7]), sources[n % 5])
        for n in range(10, 2000)
    ]
    rows += [
        (n, f"{generate_text(n, 4, 'de')} {generate_text(n, 4, 'fr')}", "books")
        for n in range(2000, 2200)
    ]
    return table(spark, rows, DOCS_SCHEMA)


def compute_token_shares(rows, weight_col):
    totals = Counter()
    for row in rows:
        totals.update(
            {
                name: share * row.n_tokens * row[weight_col]
                for name, share in [*row.posteriors.items(), (row.source, 1)]
            }
        )
    return {
        name: total / sum(row.n_tokens for row in rows)
        for name, total in totals.items()
    }


def test_expected_tokens_meet_domain_and_source_targets(docs, classifier):
    domains = {"en": 0.2, "de": 0.3, "fr": 0.5}
    sources = {"web": 0.3, "books": 0.5}
    mixture = fit_mixture(
        docs,
        classifier,
        MixtureTargets(domains, 0),
        MixtureTargets(sources, 0, others=0.2),
        budget=0.5,
    )
    rows = with_sampling_rates(docs, mixture).collect()
    expected = {
        name: 0.5 * share for name, share in {**domains, **sources, None: 0.2}.items()
    }
    assert compute_token_shares(rows, "rate") == pytest.approx(expected, rel=0.01)
    assert compute_token_shares(rows, "copies") == pytest.approx(expected, rel=0.15)
    assert min(row.rate for row in rows) == 0 and all(
        abs(row.copies - row.rate) < 1 for row in rows
    )
    assert sum(0.1 < row.posteriors["de"] < 0.9 for row in rows) > 50


def test_rates_are_capped_when_targets_are_infeasible(docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        MixtureTargets({"fr": 1, "absent": 5}, 0, others=0),
        MixtureTargets(exponent=1),
        max_rate=2,
    )
    rows = with_sampling_rates(docs, mixture).collect()
    assert {row.rate for row in rows if row.posteriors["fr"] > 0.99} == {2}
    assert mixture.expected_tokens[2] < 0.5 * mixture.target_tokens[2]


def test_target_tokens_are_computed_per_source(spark, classifier):
    sizes = {"large": 400, "named": 1, "a": 4, "": 9, None: 16, "blank": 0}
    docs = table(
        spark,
        [
            (n, generate_text(n, n_words), source)
            for n, (source, n_words) in enumerate(sizes.items())
        ],
        DOCS_SCHEMA,
    )
    mixture = fit_mixture(
        docs, classifier, sources=MixtureTargets({"named": 14}), max_steps=0
    )
    # The 430 tokens are split in proportion to the weighted square roots of the source sizes: 20, 14, 2, 3 and 4.
    expected = {"large": 200, "named": 140, "a": 20, "": 30, None: 40, "blank": 0}
    assert {
        row.source: row.target_tokens for row in mixture.sources.collect()
    } == pytest.approx(expected)
    assert {row.rate for row in with_sampling_rates(docs, mixture).collect()} == {1}


def test_long_tail_sources_meet_individual_targets(spark, classifier):
    sizes = {f"host{n}": 20 for n in range(1200)} | {"tiny": 1, "small": 16, None: 4}
    docs = table(
        spark,
        [
            (n, "the " * n_words, source)
            for n, (source, n_words) in enumerate(sizes.items())
        ],
        DOCS_SCHEMA,
    )
    mixture = fit_mixture(docs, classifier, MixtureTargets(exponent=1), budget=0.5)
    rates = {
        row.source: row.rate for row in with_sampling_rates(docs, mixture).collect()
    }
    assert rates["tiny"] / rates["small"] == pytest.approx(4, rel=0.01)
    scale = 0.5 * sum(sizes.values()) / sum(n_words**0.5 for n_words in sizes.values())
    assert rates == pytest.approx(
        {source: scale / n_words**0.5 for source, n_words in sizes.items()}, rel=0.01
    )
    reported_rates = {
        row.source: row.expected_tokens / row.tokens
        for row in mixture.sources.collect()
    }
    assert reported_rates == pytest.approx(rates)
    unseen_source_df = with_sampling_rates(
        table(spark, [(0, "the " * 20, "unseen")], DOCS_SCHEMA), mixture
    )
    assert unseen_source_df.first().rate == pytest.approx(0.5, rel=0.05)


def test_skewed_source_is_salted_when_sources_exceed_broadcast_limit(spark, classifier):
    n_hosts = mixing._MAX_BROADCAST_SOURCES + 1
    n_skewed_rows = 150**2
    docs = spark.range(0, n_hosts + n_skewed_rows, 1, 4).selectExpr(
        "id AS doc_id",
        "'the' AS text",
        f"IF(id < {n_hosts}, string(id), NULL) AS source",
        "7 AS _salt",
    )
    mixture = fit_mixture(
        docs, classifier, MixtureTargets(exponent=1), MixtureTargets(exponent=0.9)
    )
    rates_df = with_sampling_rates(docs, mixture)
    assert (
        "monotonically_increasing_id"
        in rates_df._jdf.queryExecution().optimizedPlan().toString()
    )
    rows = sorted(rates_df.select("doc_id", "rate", "_salt").collect())
    scale = (n_hosts + n_skewed_rows) / (n_hosts + n_skewed_rows**0.9)
    assert [row.rate for row in rows] == pytest.approx(
        [scale] * n_hosts + [scale / n_skewed_rows**0.1] * n_skewed_rows, rel=0.01
    )
    assert {row["_salt"] for row in rows} == {7}


def test_edge_case_rows_are_unchanged_when_targets_are_already_met(spark, classifier):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, generate_text(1, 250_000), "a"),
        (3, "sch ung", None),
        (3, "sch ung", None),
    ]
    edge_case_df = table(
        spark,
        [(*row, "r", 0, "c") for row in rows],
        f"{DOCS_SCHEMA}, rate string, row int, copies string",
    )
    mixture = fit_mixture(
        edge_case_df, classifier, MixtureTargets(exponent=1), MixtureTargets(exponent=1)
    )
    assert resample(edge_case_df, mixture).collect() == edge_case_df.collect()
    rate_rows = with_sampling_rates(edge_case_df, mixture).collect()
    assert [row.n_tokens for row in rate_rows] == [0, 0, 250_000, 2, 2]
    assert rate_rows[0].posteriors == pytest.approx(dict.fromkeys(SYLLABLES, 1 / 3))


def test_source_mixing_query_classifies_unlabelled_documents_and_downsamples_low_quality(
    spark, medium_data
):
    rates_df = queries.source_mixing(spark, medium_data)
    ground_truth_df = queries.read(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        rates_df.join(ground_truth_df, "doc_id")
        .join(queries.read(spark, medium_data, "labels"), "doc_id", "left")
        .collect()
    )
    predictions = [
        (max(row.posteriors, key=row.posteriors.get), row.lang)
        for row in rows
        if row.quality is None
    ]
    assert (
        np.mean(
            [
                domain == lang
                for domain, lang in predictions
                if domain != queries.LOW_QUALITY
            ]
        )
        > 0.95
    )
    assert compute_token_shares(rows, "rate")[queries.LOW_QUALITY] < 0.06
    assert sum(row.rate * row.n_tokens for row in rows) == pytest.approx(
        sum(row.n_tokens for row in rows), rel=0.01
    )
