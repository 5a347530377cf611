"""Extract a single country's data from the worldwide files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from mastgrid.operators.tiles import filter_country
from mastgrid.operators.towers import filter_mcc
from mastgrid.regions import DEFAULT_COUNTRY, Country
from mastgrid.scratch import new_scratch_path, write_and_count
from mastgrid.sources import files
from mastgrid.sources.csv_files import read_text_csv, write_csv
from mastgrid.sources.tables import table_path

log = logging.getLogger(__name__)


def extract_tiles(
    spark: SparkSession,
    parquet_path: str,
    output_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Overwrite a Parquet directory with one country's unmodified rows from a speed tile release, and return them."""
    output_dir = output_dir or new_scratch_path(spark, f"tiles-{country.iso_code}")
    files.validate_no_path_overlap(spark, parquet_path, output_dir)
    tiles = filter_country(spark.read.parquet(parquet_path), country)
    count = write_and_count(tiles, lambda df: files.replace(df, output_dir))
    log.info("Kept %d tiles of %s in %s", count, country.name, output_dir)
    return spark.read.schema(tiles.schema).parquet(output_dir)


def extract_towers(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    mcc: int = DEFAULT_COUNTRY.mcc,
) -> DataFrame:
    """Overwrite a CSV directory with the rows for one mobile country code (MCC), and return them.

    The input may be uncompressed or gzipped. Its header and column order are preserved, and values remain strings.
    """
    output_dir = output_dir or new_scratch_path(spark, f"towers-{mcc}")
    files.validate_no_path_overlap(spark, csv_path, output_dir)
    count = write_and_count(
        filter_mcc(read_text_csv(spark, csv_path), mcc),
        lambda df: write_csv(df, output_dir),
    )
    log.info("Kept %d lines with mcc %d in %s", count, mcc, output_dir)
    return read_text_csv(spark, output_dir)


def country_tile_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a dataset's tiles for the default country."""
    return extract_tiles(
        spark,
        table_path(data_dir, "speed_tiles"),
        output_dir and f"{output_dir}/country_tiles",
    )
