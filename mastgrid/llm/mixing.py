"""Corpus mixing to target weights with soft domain membership.

A classifier trained on a labelled table gives each document a posterior over the domains. A document's source is a
second, hard membership. Every document gets a sampling rate, its expected number of copies, so that the expected token
count of each domain and each source meets its target. The rates solve a bounded least-squares problem by projected
gradient descent, with one pass over the memberships per step. Domains are few, so their state is held in short vectors.
There can be as many sources as documents, so their state stays in a DataFrame that is joined to the memberships.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from mastgrid.llm.arrays import (
    matrix_to_list_array,
    row_sums,
    slice_batches,
    struct_array,
    text_udf,
    list_array_to_matrix,
)
from mastgrid.llm.documents import pack_columns, temp_column_name, with_struct_fields
from mastgrid.llm.words import WordSpans, split_words
from mastgrid.operators.skew import sketch_hot_keys, salted_join
from mastgrid.scratch import stored, workspace
from mastgrid.sources.tables import create_local_df

MAX_DOMAINS = 64
UNKNOWN_DOMAIN = "unknown"

_WORD_BUCKETS = 1 << 16

# This many sources and their steps take about 10 MB and are broadcast. Larger tables use a salted shuffle join.
_MAX_BROADCAST_SOURCES = 25_000

# Errors are normalised by each group's token count. The curvature is then at most 1 for the domains and 1 for
# the sources, so any step size below 2 / (1 + 1) reduces the loss.
_STEP_SIZE = 0.8

# Stop early when a step reduces the loss by less than this fraction.
_MIN_IMPROVEMENT = 0.01

# Weight of the pooled word distribution in each domain's distribution, so that an unseen word favours no domain.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class MixtureTargets:
    """Target token shares, proportional to each group's weight times its current share raised to ``exponent``.

    Exponent 0 uses the weights as the shares, and 1 with equal weights leaves the mixture unchanged. Groups missing
    from ``weights`` default to the weight ``others``. A group without tokens gets a share of zero.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 0.5
    others: float = 1.0

    def claims(self, token_counts: np.ndarray) -> np.ndarray:
        """Return each group's unweighted size: its token count raised to ``exponent``, or zero if it is empty."""
        return np.power(
            token_counts,
            self.exponent,
            out=np.zeros(len(token_counts)),
            where=token_counts > 0,
        )

    def shares(
        self, names: Sequence[str | None], scaled_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the target share of each named group, given its size from :meth:`claims`."""
        weights = np.array(
            [self.weights.get(name, self.others) for name in names], float
        )
        weighted_sizes = weights * scaled_sizes
        _validate_weights(weights.min(), scaled_sizes.any(), weighted_sizes.any())
        return weighted_sizes / (weighted_sizes.sum() or 1)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words: the domains, their log priors, and log likelihoods by bucket."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, words: WordSpans) -> np.ndarray:
        """Return each text's posterior over the domains.

        Words are not independent, so the log likelihood is divided by the square root of the word count.
        """
        text_log_likelihoods = row_sums(
            self.log_likelihoods[_hash_to_buckets(words)], words.offsets
        )
        logits = (
            self.log_priors
            + text_log_likelihoods / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history. Any task can recompute a document's rate from it, so rates are never stored.

    Only the domain steps are held here. Source steps are joined to each document.
    """

    first_rate: float
    max_rate: float
    steps: list[np.ndarray] = field(default_factory=list)

    def rates(self, posteriors: np.ndarray, source_steps: np.ndarray) -> np.ndarray:
        """Compute document sampling rates by replaying the domain steps and the given source steps."""
        rates = np.full(len(posteriors), self.first_rate, float)
        for domain_step, source_step in zip(self.steps, source_steps.T, strict=True):
            rates = np.clip(
                rates - posteriors @ domain_step - source_step, 0, self.max_rate
            )
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token count of each domain.

    ``sources`` has one row per ``source``, with ``tokens``, ``target_tokens``, ``expected_tokens`` and ``steps``.
    """

    classifier: DomainClassifier
    descent: DescentState
    target_tokens: np.ndarray
    expected_tokens: np.ndarray
    sources: DataFrame


def train_domain_classifier(labelled_df: DataFrame) -> DomainClassifier:
    """Train a classifier on the ``text`` and ``domain`` of all rows, ignoring those with no domain or no words.

    Without usable training data, the classifier assigns every document to the domain ``unknown``. Raises
    ``ValueError`` if there are more than ``MAX_DOMAINS`` domains.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            domains = batch["domain"].dictionary_encode()
            buckets = _hash_to_buckets(words)
            word_domains = domains.indices.to_numpy()[words.texts]
            for index, name in enumerate(domains.dictionary.to_pylist()):
                totals[name] = totals.get(name, 0) + np.bincount(
                    buckets[word_domains == index], minlength=_WORD_BUCKETS
                )
                _validate_domain_count(len(totals))
        for name, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "domain": pa.repeat(name, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    training_df = labelled_df.where("domain IS NOT NULL").select(
        "text", col("domain").cast("string")
    )
    counts_by_domain = (
        training_df.mapInArrow(count_words, "domain string, bucket long, count long")
        .groupBy("domain", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("domain")
        .agg(collect_list(struct("bucket", "count")).alias("counts"))
        .orderBy("domain")
        .limit(MAX_DOMAINS + 1)
        .toArrow()
    )
    _validate_domain_count(len(counts_by_domain))
    counts = np.zeros((_WORD_BUCKETS, max(len(counts_by_domain), 1)))
    for index, entries in enumerate(counts_by_domain["counts"]):
        counts[entries.values.field("bucket").to_numpy(), index] = entries.values.field(
            "count"
        ).to_numpy()

    pooled_probs = (counts.sum(axis=1, keepdims=True) + 1) / (
        counts.sum() + _WORD_BUCKETS
    )
    domain_sizes = counts.sum(axis=0) + 1
    likelihoods = (1 - _SMOOTHING) * counts / domain_sizes + _SMOOTHING * pooled_probs
    domains = counts_by_domain["domain"].to_pylist() or [UNKNOWN_DOMAIN]
    return DomainClassifier(
        domains, np.log(domain_sizes / domain_sizes.sum()), np.log(likelihoods)
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domains: MixtureTargets = MixtureTargets(),
    sources: MixtureTargets = MixtureTargets(),
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 0.002,
    max_steps: int = 40,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate``, targeting ``budget`` times the input's token count.

    Uses the ``text`` and ``source`` of all rows. Tokens are whitespace-separated words. Every source, including null,
    is fitted to its own target, with no limit on the number of sources. Gradient descent stops when every group is
    within ``tolerance`` of its target, after ``max_steps``, or when the loss plateaus, as happens when the targets are
    infeasible. To check the fit, compare ``expected_tokens`` with ``target_tokens`` in the result and its ``sources``.
    """
    if budget <= 0 or max_rate <= 0:
        raise ValueError("The budget and the highest rate must be above zero")

    def classify(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return struct_array(
            n_tokens=words.counts,
            posteriors=matrix_to_list_array(classifier.posteriors(words)),
        )

    membership = text_udf(classify, "n_tokens long, posteriors array<double>")(
        "text"
    ).alias("membership")
    with workspace(docs.sparkSession) as materialize:
        memberships_df = materialize(
            docs.select(_encode_source_key(), membership).select(
                "source_key", "membership.*"
            )
        )
        descent = DescentState(min(budget, max_rate), max_rate)
        domain_count = len(classifier.domains)
        domain_sums = _sums(col("by_domain"), domain_count)

        source_sizes_df = materialize(
            _sum_tokens_by_source(
                memberships_df, col("n_tokens"), "tokens", domain_count
            )
        )
        source_count, domain_tokens = source_sizes_df.agg(
            F.count("*"), domain_sums
        ).first()
        domain_tokens = np.array(domain_tokens)
        token_budget = budget * float(domain_tokens.sum())
        target = token_budget * domains.shares(
            classifier.domains, domains.claims(domain_tokens)
        )
        join_steps = _make_steps_joiner(memberships_df, source_count)
        state_df = _with_target_tokens(
            source_sizes_df, sources, token_budget
        ).withColumns(
            {
                "expected_tokens": col("tokens") * float(descent.first_rate),
                "by_domain": transform("by_domain", lambda x: x * descent.first_rate),
                "steps": array().cast("array<double>"),
            }
        )

        residual = col("expected_tokens") - col("target_tokens")
        source_error = residual / greatest("tokens", lit(1))
        loss = np.inf
        while True:
            expected, source_loss, max_source_error = state_df.agg(
                domain_sums, F.sum(source_error * residual), F.max(F.abs(source_error))
            ).first()
            expected = np.array(expected)
            domain_errors = (expected - target) / np.maximum(domain_tokens, 1)
            previous_loss, loss = loss, domain_errors @ (expected - target) + (
                source_loss or 0
            )
            converged = (
                max(np.abs(domain_errors).max(), max_source_error or 0)
                <= tolerance * budget
            )
            if (
                converged
                or loss > (1 - _MIN_IMPROVEMENT) * previous_loss
                or len(descent.steps) >= max_steps
            ):
                break
            descent.steps.append(_STEP_SIZE * domain_errors)
            steps = array_append("steps", _STEP_SIZE * source_error).alias("steps")
            updated_df = state_df.select("source_key", "tokens", "target_tokens", steps)
            totals_df = _sum_tokens_by_source(
                join_steps(updated_df),
                _expected_tokens(descent),
                "expected_tokens",
                domain_count,
            )
            state_df = materialize(totals_df.join(updated_df, "source_key"))
        fitted_df = stored(
            state_df.select(
                _decode_source_key(),
                "tokens",
                "target_tokens",
                "expected_tokens",
                "steps",
            )
        )
    return Mixture(classifier, descent, target, expected, fitted_df)


def with_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` (a map keyed by domain), ``rate`` and ``copies`` to every row.

    ``copies`` is the rate, stochastically rounded using a hash of the id, text and seed, so its expected value equals
    the rate and task retries are deterministic. Duplicate rows get the same result. A null or blank text has no tokens
    and its posterior is the prior. For a source not seen during fitting, the rate depends only on the domains. Other
    columns pass through unless their names collide with the new ones.
    """
    classifier = mixture.classifier
    descent = mixture.descent
    steps_col = temp_column_name()

    def compute_rates(texts: pa.Array, source_steps: pa.Array) -> pa.Array:
        words = split_words(texts)
        posteriors = classifier.posteriors(words)
        rates = descent.rates(posteriors, list_array_to_matrix(source_steps))
        return struct_array(
            n_tokens=words.counts,
            posteriors=matrix_to_list_array(posteriors),
            rate=rates,
        )

    join_steps = _make_steps_joiner(
        docs.select(_encode_source_key(), pack_columns("row")), mixture.sources.count()
    )
    joined_df = join_steps(
        mixture.sources.select(_encode_source_key(), "steps")
    ).select(
        "row.*",
        coalesce("steps", array_repeat(lit(0.0), len(descent.steps))).alias(steps_col),
    )
    rate_udf = text_udf(
        compute_rates, "n_tokens long, posteriors array<double>, rate double"
    )
    rates_df = with_struct_fields(
        joined_df, rate_udf("text", steps_col), ["n_tokens", "posteriors", "rate"]
    ).drop(steps_col)
    uniform_draw = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**32)) / 2**32
    return rates_df.withColumns(
        {
            "posteriors": map_from_arrays(
                lit(mixture.classifier.domains), "posteriors"
            ),
            "copies": floor(col("rate") + uniform_draw).cast("int"),
        }
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, repeated ``copies`` times (see :func:`with_sampling_rates`)."""
    rates_df = with_sampling_rates(
        docs.select("doc_id", "text", "source", pack_columns("row")), mixture, seed
    )
    return rates_df.select(inline(array_repeat("row", "copies")))


def _encode_source_key() -> Column:
    """Encode the source as a non-null join key, so that the null source is joined like any other."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _decode_source_key() -> Column:
    return when(col("source_key") != "", substr("source_key", lit(2))).alias("source")


def _make_steps_joiner(
    df: DataFrame, source_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left-joins per-source ``steps`` to ``df``, broadcast or salted by ``source_count``."""
    join_keys = ["source_key"]
    if source_count <= _MAX_BROADCAST_SOURCES:
        return lambda sources: df.join(
            broadcast(sources.select(*join_keys, "steps")), join_keys, "left"
        )
    hot_keys = df.agg(sketch_hot_keys(join_keys)).first()[0]
    return lambda sources: salted_join(
        df, sources.select(*join_keys, "steps"), join_keys, hot_keys, "left"
    )


def _with_target_tokens(
    source_sizes_df: DataFrame, targets: MixtureTargets, token_budget: float
) -> DataFrame:
    """Add a ``target_tokens`` column that sums to ``token_budget`` across the sources."""
    weights = [(name, float(weight)) for name, weight in targets.weights.items()]
    weights_df = create_local_df(
        source_sizes_df.sparkSession, weights, "source string, weight double"
    ).select(_encode_source_key(), "weight")
    weighted_df = source_sizes_df.join(broadcast(weights_df), "source_key", "left")
    scaled_size = when(
        col("tokens") > 0, F.pow("tokens", float(targets.exponent))
    ).otherwise(0.0)
    weighted_size = coalesce("weight", lit(float(targets.others))) * scaled_size
    scaled_total, weighted_total = weighted_df.agg(
        F.sum(scaled_size), F.sum(weighted_size)
    ).first()
    _validate_weights(
        min([targets.others, *targets.weights.values()]),
        bool(scaled_total),
        bool(weighted_total),
    )
    return weighted_df.withColumn(
        "target_tokens", token_budget * weighted_size / (weighted_total or 1)
    ).drop("weight")


def _expected_tokens(descent: DescentState) -> Column:
    """Compute a row's expected tokens at the current rates from its ``n_tokens``, ``posteriors`` and ``steps``."""

    def compute_rates(posteriors: pa.Array, source_steps: pa.Array) -> pa.Array:
        return pa.array(
            descent.rates(
                list_array_to_matrix(posteriors), list_array_to_matrix(source_steps)
            )
        )

    return col("n_tokens") * arrow_udf(compute_rates, "double")("posteriors", "steps")


def _sum_tokens_by_source(
    memberships_df: DataFrame, tokens: Column, output_col: str, domain_count: int
) -> DataFrame:
    """Sum ``tokens`` per source into ``output_col``, with the per-domain breakdown in ``by_domain``."""
    tokens_df = memberships_df.select(
        "source_key", "posteriors", tokens.alias(output_col)
    )
    domain_sums = _sums(col("posteriors"), domain_count, col(output_col))
    return tokens_df.groupBy("source_key").agg(
        domain_sums.alias("by_domain"), F.sum(output_col).alias(output_col)
    )


def _sums(arrays: Column, length: int, weight: Column | float = 1.0) -> Column:
    """Aggregate fixed-length arrays into their element-wise weighted sum, or zeros if there are no rows."""
    return array(
        *(coalesce(F.sum(arrays[i] * weight), lit(0.0)) for i in range(length))
    )


def _hash_to_buckets(words: WordSpans) -> np.ndarray:
    return (words.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.int64)


def _validate_weights(
    min_weight: float, has_tokens: bool, has_weighted_tokens: bool
) -> None:
    if min_weight < 0 or has_tokens and not has_weighted_tokens:
        raise ValueError(
            "Weights must not be negative, and some group with tokens must have one above zero"
        )


def _validate_domain_count(count: int) -> None:
    if count > MAX_DOMAINS:
        raise ValueError(f"The labelled table has more than {MAX_DOMAINS} domains")
