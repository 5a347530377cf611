"""CSV sources and sinks. All use UTF-8 and standard quoting, where embedded quotes are escaped by doubling."""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from mastgrid.operators.towers import GEOMETRY_COLUMNS, ensure_geometry
from mastgrid.schemas import TOWERS_SCHEMA
from mastgrid.sources import files

# High enough that a malformed line full of commas is read as a bad row instead of failing the parser.
_MAX_FIELDS = 250_000


class CsvLayout(NamedTuple):
    """CSV read options: whether each file has a header, and whether quoted fields may contain line breaks.

    Multiline files are not splittable, so each is read by a single task.
    """

    header: bool = True
    multiline: bool = False


def read_towers_csv(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read the 17 typed tower columns, matching them by position and ignoring header names.

    Fails on a missing file, or on a malformed value in any column that is actually read.
    """
    return (
        _build_csv_reader(spark, layout)
        .schema(TOWERS_SCHEMA)
        .csv(path, mode="FAILFAST")
    )


def read_points_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout = CsvLayout(),
    x_col: str = "lon",
    y_col: str = "lat",
) -> DataFrame:
    """Read any CSV with an inferred schema, deriving ``geom`` from its geometry column or coordinate columns."""
    inferred_schema = (
        _build_csv_reader(spark, layout).csv(path, inferSchema=True).schema
    )
    # Force geometry columns to string, since hex-encoded WKB can be inferred as numeric.
    fields = (
        StructField(f.name, StringType()) if f.name.lower() in GEOMETRY_COLUMNS else f
        for f in inferred_schema
    )
    return ensure_geometry(
        _build_csv_reader(spark, layout).schema(StructType(list(fields))).csv(path),
        x_col,
        y_col,
    )


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or gzipped CSV with a header as string columns. Short rows are padded, long rows truncated."""
    return _build_csv_reader(spark, CsvLayout()).csv(path, maxColumns=_MAX_FIELDS)


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a directory with CSV files, each with a header. Values are not trimmed."""
    files.replace(
        df,
        folder,
        "csv",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_lines(lines_df: DataFrame, folder: str, header: str) -> None:
    """Overwrite a directory with CSV files, each containing the header followed by preformatted lines, verbatim."""
    # Each line is written as one field. It has no line breaks, so using those as the special characters avoids quoting.
    verbatim_options = {
        "sep": "\r",
        "quote": "\n",
        "comment": "\n",
        "escapeQuotes": False,
    }
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    files.replace(
        lines_df.toDF(header),
        folder,
        "csv",
        header=True,
        **verbatim_options,
        **no_trim_options,
    )


def _build_csv_reader(spark: SparkSession, layout: CsvLayout) -> DataFrameReader:
    return spark.read.options(
        header=layout.header, multiLine=layout.multiline, escape='"'
    )
