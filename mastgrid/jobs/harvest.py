"""Fetch towers from the paginated API, resume an interrupted harvest, and load the results."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from mastgrid.operators.ordered import get_latest_records
from mastgrid.operators.skew import repartition_small_scan
from mastgrid.plans.harvest import (
    parse_count_outcomes,
    build_count_requests,
    first_header,
    open_requests,
    page_lines,
    build_page_requests,
    summarize_calls,
    find_incomplete_requests,
    with_outcomes,
)
from mastgrid.schemas import (
    CELL_COLS,
    POSITION_COLS,
    TOWER_HEADER,
    TOWER_COLUMN_TYPES,
    TOWERS_SCHEMA,
)
from mastgrid.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from mastgrid.session import run_concurrently
from mastgrid.sources.csv_files import write_csv_lines
from mastgrid.sources.tables import read_tables
from mastgrid.sources.tower_lines import parse_page_lines
from mastgrid.sources.tower_service import (
    KIND_COUNT,
    KIND_PAGE,
    REQUEST_COLS,
    ReplayService,
    TowerService,
    filter_calls_by_kind,
)
from mastgrid.sources.versioned import VersionedTable
from mastgrid.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class HarvestResult(NamedTuple):
    """The fetched CSV lines with their source page, and the requests without a successful response."""

    lines: DataFrame
    failures: DataFrame


def harvest_areas(
    areas: DataFrame,
    service: TowerService,
    warehouse: Warehouse,
    csv_dir: str,
    radio: str | None = None,
) -> HarvestResult:
    """Request each bounding box's count and then its pages, and overwrite ``csv_dir`` with the raw CSV lines.

    Each file starts with the header of the first page, so the directory can be loaded directly. ``radio`` overrides
    the areas' radio filters with a single raw label. Failed requests are recorded in the ``harvest.failures`` table
    and do not abort the harvest.
    """
    if radio is not None and not service.knows_radio:
        raise ValueError(
            f"The call log does not record radio filters, so it cannot answer for {radio}"
        )
    requests = build_count_requests(
        areas if radio is None else areas.withColumn("radio", lit(radio))
    )
    counts = materialize(
        parse_count_outcomes(requests, service.call(requests, KIND_COUNT))
    )
    requests = build_page_requests(repartition_small_scan(counts))
    pages, header = materialize_with_metrics(
        with_outcomes(requests, service.call(requests, KIND_PAGE), KIND_PAGE),
        first_header(),
    )
    lines = page_lines(pages).select(
        "area_id", "bbox", "page_offset", "line_no", "csv_line"
    )
    writers = (
        lambda: write_csv_lines(
            lines.select("csv_line"), csv_dir, header or TOWER_HEADER
        ),
        lambda: warehouse.replace(
            "harvest.failures", find_incomplete_requests(counts, pages)
        ),
    )
    return HarvestResult(lines, run_concurrently(warehouse.spark, writers)[1])


def get_tower_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for harvest upserts, partitioned by mobile country code."""
    return VersionedTable(spark, path, TOWERS_SCHEMA, partition_by="mcc")


def upsert_pages(
    call_log: DataFrame, table: VersionedTable, warehouse: Warehouse
) -> DataFrame:
    """Upsert the cells from all successful pages into the tower table, and return them with their ``listings`` count.

    A cell's most recently fetched valid line replaces all its existing rows, and only the affected country
    partitions are rewritten. Invalid lines are written to the ``harvest.quarantine`` table with a reason.
    """
    lines = materialize(
        parse_page_lines(
            page_lines(summarize_calls(filter_calls_by_kind(call_log, KIND_PAGE)))
        )
    )
    rejected_df = lines.where(isnotnull("fault")).selectExpr(
        *REQUEST_COLS, "line_no", "csv_line", "fault AS reason"
    )
    warehouse.replace("harvest.quarantine", rejected_df)

    order_cols = ["requested_at", "response_id", "line_no"]
    valid_df = lines.where(isnull("fault")).select(*TOWER_COLUMN_TYPES, *order_cols)
    cells, count = materialize_with_count(
        get_latest_records(
            valid_df, CELL_COLS, order_cols, F.count("*").alias("listings")
        ).drop(*order_cols)
    )
    partitions = table.partitions_in(cells)
    unchanged_df = (
        table.read()
        .where(col("mcc").isin(partitions))
        .join(cells, CELL_COLS, "left_anti")
    )
    table.replace(unchanged_df.unionByName(cells.drop("listings")), partitions)
    log.info(
        "Merged %d cells of %d countries into %s", count, len(partitions), table.path
    )
    return cells


def area_harvest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Harvest a dataset's areas by replaying its call log instead of calling the live service."""
    areas, call_log = read_tables(spark, data_dir, "harvest_areas", "area_responses")
    warehouse = Warehouse.at(spark, output_dir)
    return harvest_areas(
        areas, ReplayService(call_log), warehouse, f"{warehouse.root}/harvest/csv"
    ).lines


def area_harvest_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pending requests for the next harvest: those required but still without a successful response."""
    pending_requests = open_requests(
        *read_tables(spark, data_dir, "harvest_areas", "area_responses")
    )
    return Warehouse.at(spark, output_dir).replace(
        "harvest.open_requests", pending_requests
    )


def harvest_clean_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched pages into a copy of a dataset's towers, and label each cell as inserted or updated."""
    call_log, towers = read_tables(spark, data_dir, "area_responses", "towers")
    warehouse = Warehouse.at(spark, output_dir)
    table = get_tower_table(spark, f"{warehouse.root}/towers/harvested")
    if table.version == 0:
        table.replace(towers)
    existing_cells = towers.select(
        *CELL_COLS, lit("updated").alias("outcome")
    ).distinct()
    cells = upsert_pages(call_log, table, warehouse).select(
        *CELL_COLS, *POSITION_COLS, "radio", "listings"
    )
    return cells.join(existing_cells, CELL_COLS, "left").fillna("inserted", "outcome")
