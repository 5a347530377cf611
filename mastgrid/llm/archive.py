"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256.
``heads`` stores every record's exact header bytes and the digest of its payload. Reading joins the two to
reconstruct the records byte for byte, and verifies every payload against its digest.
"""

import base64

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
)

from mastgrid.llm.warc import field
from mastgrid.operators.skew import skew_join
from mastgrid.scratch import eager_shuffle_cleanup

_HEADERS_SCHEMA = "head binary, digest string, revisit boolean"
_PAYLOADS_SCHEMA = "digest string, content binary"


def write_archive(records: DataFrame, archive_dir: str) -> None:
    """Write rows of ``head`` and ``payload`` to a new archive. Fails if the directory already contains one.

    The write also fails if a payload does not match the SHA-1 or SHA-256 declared in its header. A revisit record
    without a payload is keyed by its declared SHA-256, so that reads can resolve the content it references.
    A null head or payload is treated as empty, duplicate records are retained, and other columns are ignored.
    """
    filled_df = records.select(
        *(coalesce(name, lit(b"")).alias(name) for name in ("head", "payload"))
    )
    hashed_df = filled_df.withColumns(
        {
            "sha256": sha2("payload", 256),
            "declared": _digest_to_hex(field("WARC-Payload-Digest")),
        }
    )
    is_revisit = field("WARC-Type").eqNullSafe("revisit") & (
        octet_length("payload") == 0
    )
    digest = expr(
        """CASE WHEN revisit THEN IF(length(declared) = 64, declared, sha256)
                WHEN declared IS NULL OR declared = sha256 OR declared = sha1(payload) THEN sha256
                ELSE raise_error('A payload does not match its declared digest ' || declared) END"""
    )
    keyed_df = hashed_df.withColumn("revisit", is_revisit).select(
        "head", digest.alias("digest"), "revisit", "payload"
    )
    payloads_df = (
        keyed_df.where("NOT revisit")
        .selectExpr("digest", "payload AS content")
        .dropDuplicates(["digest"])
    )
    with eager_shuffle_cleanup(records.sparkSession):
        payloads_df.write.parquet(f"{archive_dir}/payloads", compression="zstd")
        keyed_df.drop("payload").write.parquet(
            f"{archive_dir}/heads", compression="zstd"
        )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every record's original ``head`` and ``payload``, along with its resolved ``content``.

    The content is the record's payload or, for a revisit, the referenced payload (null if not in the archive).
    ``digest`` is the content's SHA-256 in hex. The read fails if a payload is missing or corrupted.
    """
    headers_df = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{archive_dir}/heads")
    verified_content = "IF(sha2(content, 256) = digest, content, raise_error('Damaged payload ' || digest)) AS content"
    payloads_df = (
        spark.read.schema(_PAYLOADS_SCHEMA)
        .parquet(f"{archive_dir}/payloads")
        .selectExpr("digest", verified_content)
    )
    return (
        skew_join(headers_df, payloads_df, ["digest"], "left")
        .withColumn(
            "content",
            expr(
                "IF(content IS NULL AND NOT revisit, raise_error('No payload ' || digest), content)"
            ),
        )
        .selectExpr("head", "IF(revisit, X'', content) AS payload", "content", "digest")
    )


def _digest_to_hex(digest_field: Column) -> Column:
    """Normalize a SHA-1 or SHA-256 digest field to hex. Crawlers write it in hex or, more often, in Base32."""

    @arrow_udf("string")
    def base32_to_hex(values: pa.Array) -> pa.Array:
        padded = (
            value and value + "=" * (-len(value) % 8) for value in values.to_pylist()
        )
        return pa.array(
            [
                base64.b32decode(value, casefold=True).hex() if value else None
                for value in padded
            ],
            "string",
        )

    def extract_digest(pattern: str) -> Column:
        return nullif(
            regexp_extract(lower(digest_field), f"^sha-?(?:1|256):({pattern})=*$", 1),
            lit(""),
        )

    return coalesce(
        extract_digest("[0-9a-f]{40}|[0-9a-f]{64}"),
        base32_to_hex(extract_digest("[a-z2-7]{32}|[a-z2-7]{52}")),
    )
