"""Streaming jobs over individual speed tests.

Tests are deduplicated by ID in the state store, so each counts once however late or often it is delivered. Each
micro-batch is aggregated to counts and sums, which are merged into a versioned table under the batch ID. Means are
computed on read.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from mastgrid.functions.measures import all_not_null, is_slow, weighted_mean_partials
from mastgrid.functions.radio import technology
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.functions.times import hour_start, hours_interval, seconds_between
from mastgrid.functions.webmap import lat_lon_to_tile, quadkey
from mastgrid.operators.containment import PreparedShapes
from mastgrid.operators.feeds import FEED_ORDER_COLUMNS, is_upsert, valid_updates
from mastgrid.plans.districts import get_district_shapes
from mastgrid.schemas import CELL_COLS, NETWORK_COLS, POSITION_COLS, SPEED_TESTS_SCHEMA
from mastgrid.scratch import materialize, materialize_as_parquet
from mastgrid.session import run_concurrently
from mastgrid.sources import files
from mastgrid.sources.tables import create_local_df
from mastgrid.sources.versioned import VersionedTable
from mastgrid.streaming.runner import (
    StreamJob,
    foreach_batch_with_cleanup,
    deduplicate_stream,
)

_CELL_HOUR_KEY = [*CELL_COLS, "hour"]


class DailySpeedTiles(StreamJob):
    """Aggregate test counts, distinct devices and mean metrics per day and zoom-16 tile, partitioned by day.

    Tests without valid coordinates are quarantined.
    """

    _KEY = ["test_date", "quadkey"]
    _MEANS = {
        "avg_d_kbps": "d_kbps",
        "avg_u_kbps": "u_kbps",
        "avg_lat_ms": "latency_ms",
    }

    def __init__(self, tests: DataFrame, folder: str):
        super().__init__(tests.sparkSession, folder)
        self._tests = tests
        partials_ddl = ", ".join(
            f"{name}_sum double, {name}_weight bigint" for name in self._MEANS.values()
        )
        schema = f"test_date date, quadkey string, tests bigint, devices bigint, {partials_ddl}"
        self.tiles = VersionedTable(
            self.spark,
            f"{folder}/tiles",
            schema,
            _make_sum_combiner(self._KEY),
            "test_date",
        )
        self.quarantine = VersionedTable(
            self.spark, f"{folder}/not_located", SPEED_TESTS_SCHEMA
        )

    def writer(self) -> DataStreamWriter:
        tiled_df = self._tests.withColumns(lat_lon_to_tile()).select(
            *self._tests.columns,
            to_date("tested_at").alias("test_date"),
            when(has_valid_coordinates(), quadkey()).alias("quadkey"),
        )
        # Emit one deduplication key for the test and one for its (day, tile, device). After deduplication,
        # the distinct device count is a plain sum, at the cost of one small state row per device key.
        dedup_keys = array(
            concat_ws(" ", lit("test"), "test_id"),
            when(
                all_not_null(["quadkey", "device_id"]),
                concat_ws(" ", lit("device"), *self._KEY, "device_id"),
            ),
        )
        facts_df = tiled_df.withColumn("fact", explode(array_compact(dedup_keys)))
        return foreach_batch_with_cleanup(
            deduplicate_stream(facts_df, "fact"), self._add_facts
        )

    def result(self) -> DataFrame:
        means = (
            _weighted_mean(source).alias(name) for name, source in self._MEANS.items()
        )
        return self.tiles.read().select(*self._KEY, "tests", "devices", *means)

    def _add_facts(self, batch_df: DataFrame, batch_id: int) -> None:
        facts_df = materialize(
            batch_df.withColumn("is_test", col("fact").startswith("test")).drop("fact")
        )
        partials = (
            agg
            for name in self._MEANS.values()
            for agg in weighted_mean_partials(name, name, when(col("is_test"), 1))
        )
        totals_df = (
            facts_df.where(isnotnull("quadkey"))
            .groupBy(*self._KEY)
            .agg(
                expr("count_if(is_test) AS tests"),
                expr("count_if(NOT is_test) AS devices"),
                *partials,
            )
        )
        invalid_df = facts_df.where(isnull("quadkey")).select(*self._tests.columns)
        run_concurrently(
            self.spark,
            [
                lambda: self.tiles.merge(totals_df, batch_id),
                lambda: self.quarantine.merge(invalid_df, batch_id),
            ],
        )


class HourlyDistrictSpeeds(StreamJob):
    """Aggregate test counts, slow test counts and mean download speed per district and hour."""

    _KEY = ["district_id", "hour_start"]
    _SCHEMA = (
        "district_id bigint, hour_start timestamp_ntz, tests bigint, slow_tests bigint, "
        "d_kbps_sum double, d_kbps_weight bigint"
    )

    def __init__(self, tests: DataFrame, districts: DataFrame, folder: str):
        super().__init__(tests.sparkSession, folder)
        self._tests = tests
        self._shapes = PreparedShapes(get_district_shapes(districts))
        self.hourly = VersionedTable(
            self.spark, f"{folder}/hourly", self._SCHEMA, _make_sum_combiner(self._KEY)
        )

    def writer(self) -> DataStreamWriter:
        valid_df = self._tests.where(has_valid_coordinates()).select(
            "test_id", "tested_at", *POSITION_COLS, "d_kbps"
        )
        return foreach_batch_with_cleanup(
            deduplicate_stream(valid_df, "test_id"), self._add_tests
        )

    def result(self) -> DataFrame:
        return self.hourly.read().select(
            *self._KEY,
            "tests",
            "slow_tests",
            _weighted_mean("d_kbps").alias("mean_kbps"),
        )

    def _add_tests(self, tests: DataFrame, batch_id: int) -> None:
        points_df = tests.groupBy(
            *POSITION_COLS, hour_start("tested_at").alias("hour_start")
        ).agg(
            count("*").alias("tests"),
            count_if(is_slow("d_kbps")).alias("slow_tests"),
            *weighted_mean_partials("d_kbps", "d_kbps"),
        )
        sums = [
            F.sum(name).alias(name)
            for name in points_df.columns
            if name not in (*POSITION_COLS, "hour_start")
        ]
        totals_df = self._shapes.aggregate(
            materialize_as_parquet(points_df), sums, ["hour_start"], "inner"
        )
        self.hourly.merge(totals_df.drop("geom"), batch_id)


class NetworkSlumps(StreamJob):
    """Alert when a network's mean download speed in a period is less than half that of the previous period.

    Periods are sliding windows that start every hour, and both need at least ``min_tests`` tests. Hourly aggregates
    per network are partitioned by day. Each micro-batch recomputes alerts for the affected and neighboring days, so
    late tests can raise or retract an alert without reading or rewriting unrelated partitions.
    """

    _HOURLY = "mcc int, mnc int, hour_start timestamp_ntz, d_kbps_sum double, d_kbps_weight bigint, day date"
    _ALERTS = (
        "mcc int, mnc int, period_start timestamp_ntz, tests bigint, mean_kbps double, "
        "previous_tests bigint, previous_kbps double, day date"
    )

    def __init__(
        self, tests: DataFrame, folder: str, period_hours: int = 6, min_tests: int = 3
    ):
        super().__init__(tests.sparkSession, folder)
        self._tests = tests
        self._period_hours = period_hours
        self._min_tests = min_tests
        combiner = _make_sum_combiner([*NETWORK_COLS, "hour_start", "day"])
        self.hourly = VersionedTable(
            self.spark, f"{folder}/hourly", self._HOURLY, combiner, partition_by="day"
        )
        self.alerts = VersionedTable(
            self.spark, f"{folder}/alerts", self._ALERTS, partition_by="day"
        )

    def writer(self) -> DataStreamWriter:
        valid_df = self._tests.select(
            "test_id", "tested_at", *NETWORK_COLS, "d_kbps"
        ).dropna()
        return foreach_batch_with_cleanup(
            deduplicate_stream(valid_df, "test_id"), self._add_tests
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")

    def _add_tests(self, tests: DataFrame, batch_id: int) -> None:
        by_hour = tests.groupBy(
            *NETWORK_COLS, hour_start("tested_at").alias("hour_start")
        )
        changes_df = materialize(
            by_hour.agg(*weighted_mean_partials("d_kbps", "d_kbps")).withColumn(
                "day", to_date("hour_start")
            )
        )
        self.hourly.merge(changes_df, batch_id)
        days = self._days_around(self.hourly.partitions_in(changes_df))
        alerts_df = self._slumps(self.hourly.read(self._days_around(days))).withColumn(
            "day", to_date("period_start")
        )
        self.alerts.replace(alerts_df.where(col("day").isin(days)), days)

    def _days_around(self, days: Sequence[date]) -> list[date]:
        margin_days = math.ceil(self._period_hours / 24)
        return sorted(
            {
                day + timedelta(offset)
                for day in days
                for offset in range(-margin_days, margin_days + 1)
            }
        )

    def _slumps(self, hourly_df: DataFrame) -> DataFrame:
        # Each hour feeds the current period of windows starting at or before it, and the previous period of later ones.
        lead = explode(sequence(lit(1 - self._period_hours), lit(self._period_hours)))
        current_filter = "FILTER (WHERE lead <= 0)"
        previous_filter = "FILTER (WHERE lead > 0)"
        periods_df = (
            hourly_df.withColumn("lead", lead)
            .groupBy(
                *NETWORK_COLS,
                (col("hour_start") + hours_interval(col("lead"))).alias("period_start"),
            )
            .agg(
                expr(f"sum(d_kbps_weight) {current_filter} AS tests"),
                expr(
                    f"sum(d_kbps_sum) {current_filter} / sum(d_kbps_weight) {current_filter} AS mean_kbps"
                ),
                expr(f"sum(d_kbps_weight) {previous_filter} AS previous_tests"),
                expr(
                    f"sum(d_kbps_sum) {previous_filter} / sum(d_kbps_weight) {previous_filter} AS previous_kbps"
                ),
            )
        )
        has_min_tests = (col("tests") >= self._min_tests) & (
            col("previous_tests") >= self._min_tests
        )
        return periods_df.where(
            has_min_tests & (col("mean_kbps") < col("previous_kbps") / 2)
        )


class ChangedCellTests(StreamJob):
    """Join each upsert to the tests on its cell within the following hour, and append each pair exactly once.

    The stream-stream join key is the cell and clock hour, so a hot cell's state is spread across many keys and
    each test is only compared with two hours of upserts.
    """

    def __init__(self, feed: DataFrame, tests: DataFrame, folder: str):
        super().__init__(feed.sparkSession, folder)
        upserts_df = (
            valid_updates(feed)
            .where(is_upsert())
            .select(*CELL_COLS, *FEED_ORDER_COLUMNS, technology().alias("technology"))
        )
        cell_tests_df = tests.where(all_not_null(CELL_COLS)).select(
            *CELL_COLS, "test_id", "tested_at", "d_kbps"
        )
        upsert_hours = explode(
            array(
                hour_start("observed_at"), hour_start("observed_at") + hours_interval(1)
            )
        )
        candidates_df = (
            deduplicate_stream(upserts_df, "update_id")
            .withColumn("hour", upsert_hours)
            .join(
                deduplicate_stream(cell_tests_df, "test_id").withColumn(
                    "hour", hour_start("tested_at")
                ),
                _CELL_HOUR_KEY,
            )
        )
        seconds_after = seconds_between("observed_at", "tested_at")
        self._pairs = candidates_df.where(
            (col("tested_at") >= col("observed_at")) & (seconds_after < 3600)
        ).select(
            "update_id",
            "test_id",
            seconds_after.alias("seconds_after"),
            "technology",
            "d_kbps",
        )

    def writer(self) -> DataStreamWriter:
        return self._pairs.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )

    def result(self) -> DataFrame:
        if not files.exists(self.spark, f"{self.folder}/pairs"):
            return create_local_df(self.spark, [], self._pairs.schema.toDDL())
        return self.spark.read.schema(self._pairs.schema).parquet(
            f"{self.folder}/pairs"
        )


def _weighted_mean(metric: str) -> Column:
    return try_divide(f"{metric}_sum", f"{metric}_weight")


def _make_sum_combiner(key_cols: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in key_cols)
        )

    return sum_by_key
