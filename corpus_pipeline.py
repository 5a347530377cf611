"""Preprocessing pipeline from raw documents to the token IDs of a training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from mastgrid.llm import bpe
from mastgrid.llm.documents import pack_columns
from mastgrid.llm.jaccard_join import drop_near_duplicates
from mastgrid.llm.language_id import identify_language, fit_language_profiles
from mastgrid.llm.mixing import resample
from mastgrid.llm.queries import VOCABULARY_FILE, read, fit_training_mixture
from mastgrid.llm.substring_dedup import remove_duplicate_substrings
from mastgrid.llm.vocabulary import Vocabulary
from mastgrid.scratch import stored, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in ``lang``.

    Classification uses only the text, so a null ``lang`` or ``doc_id`` does not cause a document to be dropped.
    """
    classified_df = identify_language(
        docs.select("text", pack_columns("row")), fit_language_profiles(docs)
    )
    return classified_df.where("accepted").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document per near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows, including null and empty texts, are unchanged.
    """
    packed_df = docs.select("doc_id", "text", pack_columns("row"))
    deduped_df = remove_duplicate_substrings(
        packed_df.withColumn("row", col("row").withField("text", lit("")))
    )
    is_modified = col("removed_bytes") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.where(~is_modified | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that sources and domains match their target token proportions."""
    return resample(docs, fit_training_mixture(docs, read(spark, sf_dir, "labels")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row. A null text produces no tokens."""
    encoded_df = bpe.encode(docs, Vocabulary.load(VOCABULARY_FILE))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
