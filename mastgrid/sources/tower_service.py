"""Clients for the tower service API, which returns cell counts and paginated CSV records for a small bounding box."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, xxhash64

from mastgrid.schemas import AREA_RESPONSES_SCHEMA
from mastgrid.scratch import new_scratch_path
from mastgrid.sources import files

REQUEST_COLS = ["area_id", "bbox", "kind", "page_offset"]
KIND_COUNT = "count"
KIND_PAGE = "page"

# API usage limits: rows per page, attempts per request, and delays in seconds.
PAGE_SIZE = 50
MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 0.5
REQUEST_DELAY_SECONDS = 0.12

# Path, response format and timeout in seconds for each kind of request.
_ENDPOINTS = {
    KIND_COUNT: ("cell/getInAreaSize", "json", 30),
    KIND_PAGE: ("cell/getInArea", "csv", 60),
}

_HTTP_OK = 200
_ATTEMPT_ARROW_TYPE = pa.struct(
    {
        "attempt": pa.int32(),
        "requested_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_ATTEMPTS_SPARK_TYPE = "array<struct<attempt: int, requested_at: timestamp_ntz, http_status: int, body: string>>"


class TowerService(Protocol):
    """Tower service client interface. ``knows_radio`` is true if responses respect each request's radio filter."""

    knows_radio: bool

    def call(self, requests_df: DataFrame, kind: str) -> DataFrame:
        """Send requests of one kind (:data:`REQUEST_COLS` and ``radio``) and return a call log that covers them."""


def is_successful_call() -> Column:
    """Return a predicate for call log rows that succeeded within the attempt limit."""
    return col("http_status").eqNullSafe(_HTTP_OK) & col("attempt").between(
        1, MAX_ATTEMPTS
    )


def get_request_key(kind: str) -> list[str]:
    """Return the key columns that identify a request of the given kind. Count requests have no page offset."""
    return REQUEST_COLS if kind == KIND_PAGE else REQUEST_COLS[:-1]


def filter_calls_by_kind(log_df: DataFrame, kind: str) -> DataFrame:
    """Filter the call log to either count calls or page calls."""
    calls_df = log_df.where(col("kind") == kind)
    return calls_df.where(isnull("page_offset")) if kind == KIND_COUNT else calls_df


def filter_calls_for_requests(
    requests_df: DataFrame, log_df: DataFrame, kind: str
) -> DataFrame:
    """Filter the call log by kind and, if it records ``radio``, to calls matching a request's key and radio filter."""
    calls_df = filter_calls_by_kind(log_df, kind)
    if "radio" not in log_df.columns:
        return calls_df
    keyed_requests_df, keyed_calls_df = (
        df.withColumn("_filter", array("radio")) for df in (requests_df, calls_df)
    )
    return keyed_calls_df.join(
        keyed_requests_df, [*get_request_key(kind), "_filter"], "left_semi"
    ).drop("_filter")


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, ""


@dataclass(frozen=True)
class ReplayService:
    """Offline client that replays responses from a call log, without delays or network access."""

    log: DataFrame

    @property
    def knows_radio(self) -> bool:
        """Whether the log records each call's radio filter. If not, calls are assumed to have used their area's filter."""
        return "radio" in self.log.columns

    def call(self, requests_df: DataFrame, kind: str) -> DataFrame:
        """Return the logged calls of the given kind. Requests missing from the log get no response."""
        return filter_calls_by_kind(self.log, kind)


@dataclass(frozen=True)
class LiveService:
    """HTTP client that calls the live service from a fixed number of tasks.

    Requests are sent in batches (waves), and each batch's attempts are appended to the Parquet log in ``log_dir``.
    Requests with a successful logged response are skipped, so an interrupted run loses at most one batch and resumes
    when rerun. A response is reused only for the radio filter it was requested with. Every URL contains the API key,
    so URLs and error messages are never stored.
    """

    knows_radio = True

    base_url: str
    key: str = field(repr=False)
    log_dir: str
    connections: int = 4
    requests_per_wave: int = 1_000
    get: Callable[[str, float], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("The tower service needs a key")

    def call(self, requests_df: DataFrame, kind: str) -> DataFrame:
        """Send the requests with no successful logged response and return the full call log for their kind."""
        spark = requests_df.sparkSession
        reader = spark.read.schema(f"{AREA_RESPONSES_SCHEMA}, radio string")
        if files.exists(spark, self.log_dir):
            completed_df = filter_calls_for_requests(
                requests_df, reader.parquet(self.log_dir), kind
            ).where(is_successful_call())
            requests_df = requests_df.join(
                completed_df, get_request_key(kind), "left_anti"
            )
        for batch_df in self.waves(requests_df.select(*REQUEST_COLS, "radio")):
            self._call_and_log(batch_df)
        return filter_calls_by_kind(reader.parquet(self.log_dir), kind)

    def waves(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the requests in one or more batches. They are written once, and each batch reads only its own file."""
        spark = requests_df.sparkSession
        scratch_dir = new_scratch_path(requests_df.sparkSession, "requests")
        requests_df.write.option("maxRecordsPerFile", self.requests_per_wave).parquet(
            scratch_dir
        )
        for file_name in files.iterate_names(spark, scratch_dir):
            yield spark.read.schema(requests_df.schema).parquet(
                f"{scratch_dir}/{file_name}"
            )

    def _call_and_log(self, requests_df: DataFrame) -> None:
        responses_df = requests_df.repartition(self.connections).mapInArrow(
            self._call_all,
            f"{requests_df.schema.toDDL()}, attempts {_ATTEMPTS_SPARK_TYPE}",
        )
        attempts_df = responses_df.select(*REQUEST_COLS, "radio", inline("attempts"))
        log_df = attempts_df.withColumn(
            "response_id", xxhash64(*REQUEST_COLS, "attempt", "requested_at")
        )
        log_df.write.mode("append").parquet(self.log_dir)

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts = [self._attempts(request) for request in batch.to_pylist()]
            yield batch.append_column(
                "attempts", pa.array(attempts, pa.list_(_ATTEMPT_ARROW_TYPE))
            )

    def _attempts(self, request: dict) -> list[dict]:
        path, response_format, timeout = _ENDPOINTS[request["kind"]]
        query = {"key": self.key, "BBOX": request["bbox"], "format": response_format}
        if request["kind"] == KIND_PAGE:
            query.update(limit=PAGE_SIZE, offset=request["page_offset"])
        if request["radio"] is not None:
            query["radio"] = request["radio"]
        url = f"{self.base_url.rstrip('/')}/{path}?{urllib.parse.urlencode(query, safe=',')}"

        attempts = []
        for attempt_number in range(1, MAX_ATTEMPTS + 1):
            if attempts:
                self.sleep(RETRY_DELAY_SECONDS)
            requested_at = datetime.now(timezone.utc).replace(tzinfo=None)
            try:
                status, body = self.get(url, timeout)
            except (OSError, HTTPException):
                status, body = None, None
            body = body and body.replace(self.key, "[key]")
            attempts.append(
                {
                    "attempt": attempt_number,
                    "requested_at": requested_at,
                    "http_status": status,
                    "body": body,
                }
            )
            if status == _HTTP_OK:
                break
        # Scale the delay by the connection count so the combined request rate stays within the service's rate limit.
        self.sleep(REQUEST_DELAY_SECONDS * self.connections)
        return attempts
