"""Queries that run each operator with its production settings on a full table of a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, size, when

from mastgrid.llm import bpe, warc
from mastgrid.llm.archive import read_archive, write_archive
from mastgrid.llm.documents import in_fold
from mastgrid.llm.embedding_dedup import find_near_duplicate_vectors
from mastgrid.llm.jaccard_join import find_near_duplicate_groups
from mastgrid.llm.language_id import identify_language, fit_language_profiles
from mastgrid.llm.mixing import (
    Mixture,
    MixtureTargets,
    fit_mixture,
    train_domain_classifier,
    with_sampling_rates,
)
from mastgrid.llm.neighbours import find_nearest_neighbours
from mastgrid.llm.substring_dedup import remove_duplicate_substrings
from mastgrid.llm.toxicity import score_toxicity, estimate_toxic_prior, train_toxicity
from mastgrid.llm.url_filter import ALLOW, BLOCK, filter_urls
from mastgrid.llm.vocabulary import Vocabulary
from mastgrid.operators.skew import broadcast_if_small
from mastgrid.scratch import new_scratch_path
from mastgrid.sources.tables import create_local_df, table_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

LOW_QUALITY = "low_quality"

# Language and source shares are proportional to the square root of their size. Low-quality text is weighted by 0.25.
DOMAIN_TARGETS = MixtureTargets({LOW_QUALITY: 0.25})
SOURCE_TARGETS = MixtureTargets()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table from the dataset."""
    return spark.read.parquet(table_path(data_dir, table))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings that duplicate earlier text from each document, and report what was removed."""
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a WARC record for each page, then read the archive back and return each record's metadata."""
    folder = folder or new_scratch_path(spark, "archive")
    write_archive(warc.build_page_records(read(spark, data_dir, "pages")), folder)
    return read_archive(spark, folder).select(
        warc.field("Page-ID").cast("long").alias("page_id"),
        octet_length("content").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth is held out; the remaining labels supply the positives and the prior."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read(spark, data_dir, "labels").where(
        col("doc_id").isNotNull() & ~held_out
    )
    training_df = docs.where(~held_out)
    model = train_toxicity(
        training_df,
        labels.where("toxic = 1"),
        estimate_toxic_prior(training_df, labels),
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count in the training mixture."""
    docs = read(spark, data_dir, "documents")
    rates_df = with_sampling_rates(
        docs, fit_training_mixture(docs, read(spark, data_dir, "labels"))
    )
    return rates_df.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, either directly by a rule or through its aliases."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read(spark, data_dir, "pages"), rules)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    profiles = fit_language_profiles(docs.where(col("doc_id").isNotNull() & ~held_out))
    return identify_language(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        bpe.token_ids_digest("ids").alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def fit_training_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates to the source and domain targets.

    The domain classifier is trained on the documents that have a ``quality`` label. High-quality documents use their
    language as the domain, and low-quality documents share the ``LOW_QUALITY`` domain.
    """
    labelled_df = docs.select("doc_id", "text", "lang").join(
        broadcast_if_small(labels.select("doc_id", "quality")), "doc_id"
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return fit_mixture(
        docs,
        train_domain_classifier(labelled_df.withColumn("domain", domain)),
        DOMAIN_TARGETS,
        SOURCE_TARGETS,
    )
