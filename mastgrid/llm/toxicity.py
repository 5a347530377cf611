"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Moderators label some documents as toxic and leave the rest unlabelled. Given the class prior, the negative-class
risk can still be estimated: it is the risk of treating the whole corpus as negative, minus the contribution of its
positives. That estimate goes negative when the model overfits the labelled positives, so it is clamped at zero.

The classifier is linear. Terms are words and word prefixes, and each term yields two features: presence and
density. Density distinguishes abuse from incidental use of a word that is not always abusive. Both feature
selection and weight fitting use all distinct texts. Duplicates add no evidence, and counting them separately would
make the ordinary words in a duplicated text look toxic.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod, xxhash64

from mastgrid.llm.arrays import (
    list_array,
    slice_batches,
    struct_array,
    text_udf,
    ragged_indices,
)
from mastgrid.llm.words import hash_spans, split_words
from mastgrid.operators.skew import broadcast_if_small
from mastgrid.scratch import Materializer, workspace

# Byte lengths of the word prefixes used as terms, so that inflected forms share evidence.
_STEM_BYTES = (4, 5, 6, 7, 8)

# A term's density feature saturates at 1 when the term occurs once per this many words.
_FULL_DENSITY_WORDS = 80

_SIEVE_BITS = 22
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class TrainingSettings:
    """Resource limits and regularisation settings for training."""

    terms_per_pass: int = (
        1_000_000  # Approximate maximum terms counted per corpus pass. More terms need more passes.
    )
    presence_evidence: float = (
        12.0  # Minimum toxic-to-neutral log-likelihood ratio for a presence feature.
    )
    density_evidence: float = (
        2.0  # The same threshold for a density feature, which rarely passes by chance.
    )
    local_values: int = (
        5_000_000  # Maximum texts plus feature values aggregated on the driver instead of by Spark.
    )
    sparsity: float = (
        0.01  # L1 penalty per unit of weight, measured in misclassified positive examples.
    )
    epochs: int = 100


@dataclass(frozen=True)
class Features:
    """Term hashes and the indices of each term's presence and density features, with -1 for unused features."""

    terms: np.ndarray
    numbers: np.ndarray

    @classmethod
    def choose(cls, terms: np.ndarray, mask: np.ndarray) -> "Features":
        """Build the feature set selected by a two-column (presence, density) mask."""
        indices = np.where(mask, mask.cumsum().reshape(mask.shape) - 1, -1)
        return cls(terms[mask.any(axis=1)], indices[mask.any(axis=1)])

    def __len__(self) -> int:
        return int((self.numbers >= 0).sum())

    def values(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and value of each non-zero feature, ordered by text."""
        text_idx, hashes, word_counts = _extract_terms(texts)
        prefilter = np.zeros(1 << _SIEVE_BITS, bool)
        prefilter[self.terms & len(prefilter) - 1] = True
        candidates = np.flatnonzero(prefilter[hashes & len(prefilter) - 1])
        term_idx = (
            pc.index_in(hashes[candidates], pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
        )
        pairs, counts = np.unique(
            (text_idx[candidates] * len(self.terms) + term_idx)[term_idx >= 0],
            return_counts=True,
        )
        text_idx, term_idx = np.divmod(pairs, max(len(self.terms), 1))
        density = np.minimum(_FULL_DENSITY_WORDS * counts / word_counts[text_idx], 1)
        pair_idx, is_density = np.nonzero(self.numbers[term_idx] >= 0)
        return (
            text_idx[pair_idx],
            self.numbers[term_idx[pair_idx], is_density],
            np.where(is_density, density[pair_idx], 1),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose feature weights and bias are in log odds."""

    features: Features
    weights: np.ndarray
    bias: float


def estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts with ``toxic`` = 1 on any duplicate, or zero without labels."""
    binary_labels = broadcast_if_small(
        labels.select("doc_id", (col("toxic") == 1).cast("int").alias("toxic"))
    )
    labelled_docs = docs.select(
        "doc_id", xxhash64(_text_or_empty()).alias("text_hash")
    ).join(binary_labels, "doc_id")
    return (
        labelled_docs.groupBy("text_hash")
        .agg(F.max("toxic").alias("toxic"))
        .agg(avg("toxic"))
        .first()[0]
        or 0.0
    )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model from a corpus, the ``doc_id`` of some known toxic documents, and the toxic class ``prior``.

    All other documents, including those with a null id, are unlabelled rather than negative. Identical texts count
    once, as they must in the prior (see :func:`estimate_toxic_prior`), and are positive if any duplicate is. Null
    texts are treated as empty, and extra columns are ignored. Every feature that meets its evidence threshold is
    selected. If there are no positives or no discriminative terms, the model scores every text with the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    texts = docs.select("doc_id", _text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as materialize:
        toxic_docs = texts.join(
            broadcast_if_small(toxic_ids.select("doc_id")), "doc_id", "semi"
        )
        positive_texts = materialize(toxic_docs.select("text").distinct())
        corpus = _deduplicate_texts(texts, materialize)
        positive_count = positive_texts.count()
        corpus_count = corpus.count()

        # A toxic-only feature is labelled at the rate of toxic texts, and a neutral one at the corpus-wide rate.
        neutral_rate = min(positive_count / max(corpus_count, 1), 0.999)
        toxic_rate = min(neutral_rate / prior, 0.999)
        selected = []
        for terms in _iter_term_batches(
            materialize(_find_shared_terms(positive_texts)), settings.terms_per_pass
        ):
            positive_sums = _sum_term_features(positive_texts, terms)
            other_sums = _sum_term_features(corpus, terms) - positive_sums
            log_likelihood_ratio = -positive_sums * np.log(prior) + other_sums * np.log(
                (1 - toxic_rate) / (1 - neutral_rate)
            )
            mask = log_likelihood_ratio >= [
                settings.presence_evidence,
                settings.density_evidence,
            ]
            selected.append((terms[mask.any(axis=1)], mask[mask.any(axis=1)]))
        features = Features.choose(*map(np.concatenate, zip(*selected)))
        if not features:
            return ToxicityModel(
                features, np.zeros(0), float(np.log(prior / (1 - prior)))
            )
        positives = _build_examples(
            positive_texts, features, settings.local_values, materialize
        )
        unlabelled = _build_examples(
            corpus, features, settings.local_values, materialize
        )
        return ToxicityModel(
            features,
            *fit_weights(positives, unlabelled, len(features), prior, settings),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full ``text``, and ``predicted``, which is 1 if the score is >= 0.5.

    Null and empty texts score the same as any text with no known terms. Other columns pass through unless their
    names collide with the output columns.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, values = model.features.values(texts)
        return pa.array(
            _sigmoid(
                model.bias
                + np.bincount(text_idx, model.weights[feature_idx] * values, len(texts))
            )
        )

    scored = docs.withColumn("score", text_udf(score_batch, "double")("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class Examples:
    """A sparse COO matrix of ``size`` texts, with ``value[i]`` at row ``text[i]`` and column ``feature[i]``."""

    size: int
    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def from_lists(cls, entries: pa.Array) -> "Examples":
        """Build the matrix from a list column holding each text's (feature, value) entries."""
        text_idx = ragged_indices(entries.value_lengths().to_numpy())[0]
        return cls(
            len(entries),
            text_idx,
            *(column.to_numpy() for column in entries.flatten().flatten()),
        )

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. ``parameters`` holds the weights followed by the bias."""
        scores = _sigmoid(
            parameters[-1]
            + np.bincount(self.text, parameters[self.feature] * self.value, self.size)
        )
        logit_grads = scores * (1 - scores) / self.size
        weight_grads = np.bincount(
            self.feature, logit_grads[self.text] * self.value, len(parameters) - 1
        )
        return scores.mean(), np.append(weight_grads, logit_grads.sum())


@dataclass(frozen=True)
class StoredExamples:
    """A distributed version of :class:`Examples`, backed by a DataFrame with each text's ``entries``."""

    size: int
    rows: DataFrame

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the mean score and its gradient in a single pass over the rows."""
        size = self.size

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1 + len(parameters))
            for batch in batches:
                sums += (
                    len(batch)
                    / size
                    * np.append(
                        *Examples.from_lists(batch["entries"]).mean_score(parameters)
                    )
                )
            yield pa.record_batch(
                {"place": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        indices, totals = (
            self.rows.mapInArrow(sum_partition, "place long, total double")
            .groupBy("place")
            .sum("total")
            .toArrow()
        )
        means = np.bincount(indices.to_numpy(), totals.to_numpy(), 1 + len(parameters))
        return means[0], means[1:]


def fit_weights(
    positives: Examples | StoredExamples,
    unlabelled: Examples | StoredExamples,
    features: int,
    prior: float,
    settings: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising the non-negative risk under the sigmoid loss."""
    parameters = np.append(np.zeros(features), np.log(prior / (1 - prior)))
    l1_penalty = np.append(
        np.full(features, settings.sparsity * prior / max(positives.size, 1)), 0
    )
    first_moment = second_moment = np.zeros(features + 1)
    for epoch in range(1, settings.epochs + 1):
        positive_score, positive_grad = positives.mean_score(parameters)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(parameters)
        gradient = l1_penalty - prior * positive_grad
        if unlabelled_score - prior * positive_score >= 0:
            gradient += unlabelled_grad - prior * positive_grad
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**epoch)
            / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-12)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, and the word count of each text."""
    words = split_words(texts, string.whitespace + string.punctuation)
    text_idx = words.texts
    starts = words.starts
    sizes = words.ends - words.starts
    text_indices = [text_idx]
    hashes = [words.hashes()]
    for prefix_size in _STEM_BYTES:
        longer_words = np.flatnonzero(sizes > prefix_size)
        text_idx = text_idx[longer_words]
        starts = starts[longer_words]
        sizes = sizes[longer_words]
        text_indices.append(text_idx)
        hashes.append(hash_spans(words.data, starts, starts + prefix_size))
    return (
        np.concatenate(text_indices),
        np.concatenate(hashes).view(np.int64),
        words.counts,
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _deduplicate_texts(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return distinct texts. Only those with a repeated hash are compared and materialized; the rest stay lazy."""
    hashed = docs.select("text", xxhash64("text").alias("text_hash"))
    repeated_hashes = broadcast_if_small(
        materialize(
            hashed.groupBy("text_hash").count().where("count > 1").select("text_hash")
        )
    )
    unique_texts, duplicate_texts = (
        hashed.join(repeated_hashes, "text_hash", how).select("text")
        for how in ("anti", "semi")
    )
    return unique_texts.union(materialize(duplicate_texts.distinct()))


def _find_shared_terms(docs: DataFrame) -> DataFrame:
    """Return the terms that occur in more than one document. Single-document terms do not generalise."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pairs = pa.table(list(_extract_terms(batch["text"])[:2]), ["text", "term"])
            batch_counts = pairs.group_by("term", use_threads=False).aggregate(
                [("text", "count_distinct")]
            )
            yield from batch_counts.rename_columns(
                {"text_count_distinct": "documents"}
            ).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "term long, documents long"
    )
    shared_terms = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .where("documents > 1")
    )
    return shared_terms.select("term")


def _iter_term_batches(terms: DataFrame, size: int) -> Iterator[np.ndarray]:
    """Yield the materialized terms in one or more batches of roughly ``size`` terms."""
    num_batches = max(math.ceil(terms.count() / size), 1)
    for batch_idx in range(num_batches):
        yield np.sort(
            terms.where(pmod("term", lit(num_batches)) == batch_idx)
            .toArrow()["term"]
            .to_numpy()
        )


def _sum_term_features(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Sum each term's presence and density features over all documents."""
    features = Features.choose(terms, np.ones((len(terms), 2), bool))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(features))
        for batch in slice_batches(batches):
            _, feature_idx, values = features.values(batch["text"])
            sums += np.bincount(feature_idx, values, len(sums))
        yield pa.record_batch(
            {"feature": np.flatnonzero(sums), "total": sums[sums > 0]}
        )

    partial_sums = docs.select("text").mapInArrow(
        sum_partition, "feature long, total double"
    )
    feature_idx, totals = partial_sums.groupBy("feature").sum("total").toArrow()
    return np.bincount(
        feature_idx.to_numpy(), totals.to_numpy(), len(features)
    ).reshape(-1, 2)


def _build_examples(
    docs: DataFrame, features: Features, local_values: int, materialize: Materializer
) -> Examples | StoredExamples:
    """Compute the feature matrix once. A small matrix is collected to the driver to avoid a Spark job per epoch."""

    def featurize(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx, values = features.values(texts)
        entries = struct_array(
            feature=feature_idx.astype(np.int32), value=values.astype(np.float32)
        )
        return list_array(entries, np.searchsorted(text_idx, np.arange(len(texts) + 1)))

    entries = text_udf(featurize, "array<struct<feature int, value float>>")(
        "text"
    ).alias("entries")
    rows = materialize(docs.select(entries))
    num_rows, num_values = rows.agg(count("*"), F.sum(F.size("entries"))).first()
    if num_rows + num_values > local_values:
        return StoredExamples(num_rows, rows)
    return Examples.from_lists(rows.toArrow()["entries"].combine_chunks())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
