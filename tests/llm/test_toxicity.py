import random

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from mastgrid.llm import queries, toxicity
from mastgrid.llm.documents import in_fold
from mastgrid.llm.toxicity import TrainingSettings, score_toxicity, train_toxicity
from tests.llm.corpus import generate_text, table, collect_sorted

# Insults made up for these tests.
INSULTS = ["blorgface", "snivelwump", "grubnix"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, rng.randint(5, 200))} {rng.choice(INSULTS) if n % 5 == 0 else ''}",
        )
        for n in range(1500)
    ]
    positives_df = table(
        spark, [(n,) for n in [*range(0, 1500, 20), 0, None, 9999]], "doc_id long"
    )
    docs = table(spark, [*rows, rows[0], (None, None), (20, None)])
    return train_toxicity(docs, positives_df, prior=0.2)


def test_detects_toxic_texts_when_most_positives_are_unlabelled(spark, model):
    long_text = generate_text(1, 250_000)
    cases = [
        (None, 0),
        ("", 0),
        (long_text, 0),
        (f"{long_text} GRUBNIX!", 1),
        ("you blorgface", 1),
        ("you blorgface", 1),
    ]
    cases += [
        (f"{generate_text(seed, 80)} {'snivelwump,' * (seed % 2)}", seed % 2)
        for seed in range(5000, 5040)
    ]
    rows = score_toxicity(
        table(spark, cases, "text string, score int"), model
    ).collect()
    assert [row.predicted for row in rows] == [toxic for _, toxic in cases]
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == row.predicted for row in rows
    )


def test_score_equals_prior_without_labelled_positives(spark):
    docs = table(spark, [(1, "some text"), (2, None)])
    untrained_model = train_toxicity(docs, docs.limit(0), prior=0.1)
    assert [
        row.score for row in score_toxicity(docs, untrained_model).collect()
    ] == pytest.approx([0.1, 0.1])


def test_keeps_all_features_with_sufficient_support(spark):
    # Use 3,000 numeric codes as placeholder insults, each too short to produce a stem feature.
    insults = " ".join(f"{n:04}" for n in range(3000))
    docs = table(spark, [(n, f"x{n} {insults if n < 10 else ''}") for n in range(100)])
    for settings in (TrainingSettings(), TrainingSettings(terms_per_pass=1500)):
        assert (
            len(train_toxicity(docs, docs.where("doc_id < 10"), 0.1, settings).features)
            == 3000
        )


def test_duplicates_of_long_toxic_text_do_not_affect_scores(spark, tmp_path):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {INSULTS[n % 3] if n % 5 == 0 else ''}",
            int(n % 5 == 0),
        )
        for n in range(1, 1000)
    ]
    long_text = f"{generate_text(0, 2500, 'de')} {INSULTS[0]}"
    original_df = table(
        spark, [(0, long_text, 1), *rows], "doc_id long, text string, toxic int"
    )
    duplicated_df = original_df.union(
        spark.range(1000, 4000).select("id", lit(long_text), lit(1))
    )
    scores = []
    for data_dir, docs in (
        (tmp_path / "originals", original_df),
        (tmp_path / "copied", duplicated_df),
    ):
        docs.drop("toxic").write.parquet(f"{data_dir}/documents.parquet")
        docs.drop("text").where("doc_id % 2 = 0").write.parquet(
            f"{data_dir}/labels.parquet"
        )
        scores.append(
            [
                row[2]
                for row in collect_sorted(
                    queries.toxicity_scores(spark, str(data_dir))
                )[:1000]
            ]
        )
    assert scores[1] == pytest.approx(scores[0])
    assert (
        np.mean([(score >= 0.5) == (n % 5 == 0) for n, score in enumerate(scores[1])])
        >= 0.98
    )


def test_local_and_distributed_training_use_full_corpus(spark, monkeypatch):
    text = concat_ws(
        " ", col("id").cast("string"), when(col("id") % 10 == 0, INSULTS[0])
    )
    docs = spark.range(0, 120_000, 1, 4).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    original_fit_weights = toxicity.fit_weights
    unlabelled_sets = []

    def spy_fit_weights(positives, unlabelled, *args):
        unlabelled_sets.append(unlabelled)
        return original_fit_weights(positives, unlabelled, *args)

    monkeypatch.setattr(toxicity, "fit_weights", spy_fit_weights)
    positives_df = docs.where("doc_id % 30 = 0")
    local_model = train_toxicity(docs, positives_df, 0.1, TrainingSettings(epochs=3))
    assert unlabelled_sets[0].size == 120_000
    distributed_model = train_toxicity(
        docs, positives_df, 0.1, TrainingSettings(epochs=3, local_values=0)
    )
    assert unlabelled_sets[1].size == 120_000 and isinstance(
        unlabelled_sets[1], toxicity.StoredExamples
    )
    assert local_model.weights.any() and [
        *distributed_model.weights,
        distributed_model.bias,
    ] == pytest.approx([*local_model.weights, local_model.bias])


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    scores_df = queries.toxicity_scores(spark, medium_data)
    labels_df = queries.read(spark, medium_data, "labels")
    held_out_rows = scores_df.where("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) <= 0.03

    queries.read(spark, medium_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(in_fold(5, 0), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    retrained_scores_df = queries.toxicity_scores(spark, str(tmp_path))
    assert [row[2] for row in collect_sorted(retrained_scores_df)] == pytest.approx(
        [row[2] for row in collect_sorted(scores_df)]
    )
