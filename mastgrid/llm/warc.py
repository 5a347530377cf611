"""Build WARC records (ISO 28500) from pages, and read and write WARC files as DataFrames.

Each record has a binary ``head`` and a binary ``payload``. The head is the raw WARC header, followed by the HTTP
header if the block is an HTTP message. A serialized record is the head, the payload and two CRLFs.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    substring_index,
    transform,
    trim,
    url_encode,
    when,
)

from mastgrid.llm.arrays import SLICE_BYTES
from mastgrid.operators.skew import broadcast_if_small, sketch_hot_keys, salted_join
from mastgrid.scratch import materialize_with_metrics, stored

MIN_REVISIT_BYTES = 100

_MAX_BROADCAST_DIGESTS = 250_000
_HEADER_TERMINATOR = "\r\n\r\n"
_WARC_MAGIC = "WARC/1."
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Standard WARC profile URI for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CONTENT_LENGTH_RE = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def field(name: str, head: Column | str = "head") -> Column:
    """Extract a WARC header field by case-insensitive name. Return null if it is missing or empty."""
    header = make_valid_utf8(
        substring_index(concat(head).cast("string"), _HEADER_TERMINATOR, 1)
    )
    return nullif(
        trim(regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1)),
        lit(""),
    )


def serialize_record() -> Column:
    """Serialize a record to the bytes stored in a WARC file."""
    return concat("head", "payload", lit(_HEADER_TERMINATOR.encode()))


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response
    record and its duplicates become revisit records with no payload. Smaller payloads are always responses. Page IDs
    are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields. Null IDs sort last, and rows tied for the lowest
    ID all become responses.

    Null HTML becomes an empty payload, a null URL or ID omits its field, and control characters in URLs are
    percent-encoded. Extra columns are ignored. ``captured_at`` defaults to the current time. ``pages`` is scanned
    twice and must be materialized.
    """
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})

    candidates = captures.where(col("size") >= min_revisit_bytes).select(
        "digest", "page_id"
    )
    candidates, hot_keys = materialize_with_metrics(
        candidates, sketch_hot_keys(["digest"])
    )
    duplicates = (
        candidates.groupBy("digest")
        .agg(F.min("page_id").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    originals = broadcast_if_small(stored(duplicates), _MAX_BROADCAST_DIGESTS)

    is_revisit = col("first").isNotNull() & ~col("first").eqNullSafe(col("page_id"))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": _escape_control_chars(col("url")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    head = concat(
        concat_ws("\r\n", lit(f"{_WARC_MAGIC}1"), *header_lines),
        lit(_HEADER_TERMINATOR),
        http_header,
    )
    return salted_join(captures, originals, ["digest"], hot_keys, "left").select(
        head.cast("binary").alias("head"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to a new directory. Each task writes one complete WARC file with Spark's default file name."""
    lines = records.select(concat("head", "payload").cast("string"))
    lines.write.text(path, compression=compression, lineSep=_HEADER_TERMINATOR)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from uncompressed or gzipped WARC files. Files are streamed, so they can be of any size.

    The read fails on a malformed or truncated record. It also fails if a record containing nested WARC records spans
    two input splits of an uncompressed file; gzipped files are not split.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"head": pa.binary(), "payload": pa.binary()})
        rows = []
        buffered_bytes = 0
        for head, payload in _parse_records(
            chunk.as_py() for batch in batches for chunk in batch["value"]
        ):
            rows.append({"head": head, "payload": payload})
            if (
                buffered_bytes := buffered_bytes + len(head) + len(payload)
            ) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    chunks = spark.read.text(path, lineSep=_HEADER_TERMINATOR + _WARC_MAGIC).select(
        col("value").cast("binary")
    )
    return chunks.mapInArrow(parse_batches, "head binary, payload binary")


def _parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Heads and payloads from files cut wherever a record may start. The declared lengths say where one does."""
    terminator = _HEADER_TERMINATOR.encode()
    magic = _WARC_MAGIC.encode()
    chunks = iter(chunks)
    for chunk in chunks:
        header, _, block = (magic + chunk.removeprefix(magic)).partition(terminator)
        if not (length_match := _CONTENT_LENGTH_RE.search(header)):
            raise ValueError(f"Not a WARC header: {header[:80]!r}")
        length = int(length_match[1])
        block = bytearray(block)
        while len(block) < length and (next_chunk := next(chunks, None)) is not None:
            block += terminator + magic + next_chunk
        if len(block) < length or block[length:].strip(terminator):
            raise ValueError(
                f"A WARC record does not have its declared length: {header[:200]!r}"
            )
        http_end = (
            block.find(terminator, 0, length)
            if _HTTP_CONTENT_TYPE_RE.search(header)
            else -1
        )
        payload_start = http_end + len(terminator) if http_end >= 0 else 0
        yield header + terminator + block[:payload_start], bytes(
            block[payload_start:length]
        )


def _record_id(page_id_col: str) -> Column:
    """Derive a name-based UUID from the page ID and digest, so a revisit can compute it without the original record."""
    hex_digest = sha2(concat_ws(" ", col(page_id_col).cast("string"), "digest"), 256)
    return regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _escape_control_chars(url: Column) -> Column:
    escaped = transform(
        split(url, r"(?=\p{Cntrl})|(?<=\p{Cntrl})"),
        lambda part: when(part.rlike(r"\p{Cntrl}"), url_encode(part)).otherwise(part),
    )
    return when(url.rlike(r"\p{Cntrl}"), array_join(escaped, "")).otherwise(url)
