import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, octet_length

from mastgrid.llm import queries, queries_sql, warc
from mastgrid.llm.archive import read_archive, write_archive
from tests.llm.corpus import run_reference_sql, table, collect_sorted

RECORDS_SCHEMA = "head binary, payload binary"
NESTED_WARC_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" + "x" * 100 + "\r\n\r\n"
)
PAGES = [
    (1, "http://a.example/", "é" * 50),
    (1, "http://a.example/", "é" * 50),
    (2, "http://b.example/\r\nWARC-Type: forged", "é" * 50),
    (None, None, "é" * 50),
    (3, "http://c.example/", "x" * 99),
    (4, "http://d.example/", "x" * 99),
    (5, None, None),
    (6, "", ""),
    (7, "http://e.example/", NESTED_WARC_PAYLOAD),
    (8, "http://f.example/", "long " * 600_000 + "\r\n"),
]


@pytest.fixture(scope="module")
def records(spark):
    pages_df = table(
        spark,
        [(*page, "d", 0) for page in PAGES],
        "page_id long, url string, html string, digest string, size int",
    )
    return warc.build_page_records(pages_df, datetime(2024, 4, 1, tzinfo=timezone.utc))


def make_external_record(
    payload: bytes, declared_payload: bytes | None = None
) -> tuple[bytes, bytes]:
    """Build a synthetic WARC record in the style of a third-party crawler, as (head, payload)."""
    http_head = b"HTTP/1.0 200 \xff\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(declared_payload or payload).digest())
    header = b"WARC/1.0\r\nwarc-type:resource\r\ncontent-type: application/http\r\nWARC-Payload-Digest:  sha1:%s\r\n"
    return (
        header % digest
        + b"content-length: %d\r\n\r\n" % (len(http_head) + len(payload))
        + http_head,
        payload,
    )


def test_archive_deduplicates_payloads_and_restores_all_records(
    spark, records, tmp_path
):
    write_archive(records, str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 5
    assert collect_sorted(
        restored_df.select(warc.serialize_record())
    ) == collect_sorted(records.select(warc.serialize_record()))
    fields = [
        warc.field(name) for name in ("Page-ID", "WARC-Type", "Refers-To-Page-ID")
    ]
    assert collect_sorted(restored_df.select(*fields, octet_length("content"))) == [
        ("1", "response", None, 100),
        ("1", "response", None, 100),
        ("2", "revisit", "1", 100),
        ("3", "response", None, 99),
        ("4", "response", None, 99),
        ("5", "response", None, 0),
        ("6", "response", None, 0),
        ("7", "response", None, len(NESTED_WARC_PAYLOAD.encode())),
        ("8", "response", None, 3_000_002),
        (None, "revisit", "1", 100),
    ]


def test_revisit_references_original_response_and_url_cannot_inject_headers(records):
    field_names = (
        "Page-ID",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Target-URI",
        "WARC-Date",
    )
    fields_by_page = {
        row[0]: row[1:]
        for row in records.select(*map(warc.field, field_names)).collect()
    }
    assert fields_by_page["2"][1:] == (
        fields_by_page["1"][0],
        "http://b.example/%0D%0AWARC-Type: forged",
        "2024-04-01T00:00:00Z",
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip(spark, records, tmp_path, compression):
    warc.write_warc_files(records, f"{tmp_path}/files", compression)
    assert collect_sorted(
        warc.read_warc_files(spark, f"{tmp_path}/files")
    ) == collect_sorted(records)


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    originals = [
        b"".join(make_external_record(payload)) + b"\r\n\r\n"
        for payload in (bytes(range(256)), b"", b"\r\n")
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    write_archive(
        warc.read_warc_files(spark, f"{tmp_path}/in.warc.gz"), f"{tmp_path}/archive"
    )
    restored_df = read_archive(spark, f"{tmp_path}/archive").select(
        warc.serialize_record()
    )
    assert sorted(row[0] for row in restored_df.collect()) == sorted(originals)


def test_detects_corrupted_records_and_missing_payloads(spark, tmp_path):
    # These inputs are intentionally corrupted.
    (tmp_path / "cut.warc").write_bytes(b"".join(make_external_record(b"payload"))[:-2])
    with pytest.raises(PySparkException, match="declared length"):
        warc.read_warc_files(spark, f"{tmp_path}/cut.warc").collect()
    with pytest.raises(Exception, match="declared digest"):
        write_archive(
            table(
                spark, [make_external_record(b"changed", b"payload")], RECORDS_SCHEMA
            ),
            f"{tmp_path}/refused",
        )

    write_archive(
        table(spark, [make_external_record(b"payload"), (None, None)], RECORDS_SCHEMA),
        f"{tmp_path}/good",
    )
    heads_df, payloads_df = (
        spark.read.parquet(f"{tmp_path}/good/{name}") for name in ("heads", "payloads")
    )
    for message, corrupted_df in [
        ("Damaged", payloads_df.withColumn("content", lit(b"x"))),
        ("No", payloads_df.limit(1)),
    ]:
        heads_df.write.parquet(f"{tmp_path}/{message}/heads")
        corrupted_df.write.parquet(f"{tmp_path}/{message}/payloads")
        with pytest.raises(PySparkException, match=f"{message} payload"):
            read_archive(spark, f"{tmp_path}/{message}").collect()


def test_round_trip_query_matches_reference_sql(spark, medium_data):
    assert collect_sorted(
        queries.warc_round_trip(spark, medium_data)
    ) == run_reference_sql(medium_data, "pages", queries_sql.PAGE_RECORDS)
