"""Parsers for raw tower CSV lines from the bulk dump and from tower service pages.

Both parsers keep every line and add a ``fault`` column with the rejection reason, or null for valid lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, isnull, lit, nullif, size, struct, when

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.measures import all_not_null
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.functions.text import (
    parse_numeric_code,
    parse_double,
    parse_integer,
    split_csv_line,
)
from mastgrid.functions.times import from_unix_seconds
from mastgrid.schemas import CELL_COLS, DUMP_HEADER, POSITION_COLS, TOWER_COLUMN_TYPES

# Maximum number of digits in each cell identifier code.
_MAX_CODE_DIGITS = {"mcc": 9, "mnc": 9, "lac": 9, "cellid": 18}
_MAX_TIMESTAMP_DIGITS = 10

# Maps the four cell identifier columns to their names in the bulk dump.
_DUMP_COLUMN_MAPPING = {"mcc": "mcc", "mnc": "net", "lac": "area", "cellid": "cell"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped text files into a ``csv_line`` column. Empty lines are kept."""
    return spark.read.text(path).select(F.col("value").alias("csv_line"))


def parse_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Parse bulk dump lines, adding typed cell, position, radio, range, samples and created/updated time columns."""
    field_names = DUMP_HEADER.split(",")
    raw_fields = {name: get("_fields", i) for i, name in enumerate(field_names)}
    typed_cols = {
        **{
            code: parse_numeric_code(raw_fields[source], _MAX_CODE_DIGITS[code])
            for code, source in _DUMP_COLUMN_MAPPING.items()
        },
        **{axis: parse_double(raw_fields[axis]) for axis in POSITION_COLS},
        "radio": nullif(raw_fields["radio"], lit("")),
        "range_m": parse_integer(raw_fields["range"]),
        "samples": parse_integer(raw_fields["samples"]),
        "created_at": from_unix_seconds(
            parse_numeric_code(raw_fields["created"], _MAX_TIMESTAMP_DIGITS)
        ),
        "updated_at": from_unix_seconds(
            parse_numeric_code(raw_fields["updated"], _MAX_TIMESTAMP_DIGITS)
        ),
    }
    rejection_reason = _rejection_reason(len(field_names)).when(
        ~all_not_null(["created_at", "updated_at"]), "bad time"
    )
    return _with_typed_columns(lines_df, typed_cols, rejection_reason)


def clean_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Parse bulk dump lines and keep only the valid rows."""
    return parse_dump_lines(lines_df.select("csv_line")).where(isnull("fault"))


def parse_page_lines(lines_df: DataFrame) -> DataFrame:
    """Parse service lines into the 17 tower columns. Only bad cell or position values reject a row; others become null."""
    raw_fields = {name: get("_fields", i) for i, name in enumerate(TOWER_COLUMN_TYPES)}
    typed_cols = {
        **{name: parse_integer(raw_value) for name, raw_value in raw_fields.items()},
        **{axis: parse_double(raw_fields[axis]) for axis in POSITION_COLS},
        **{
            code: parse_numeric_code(raw_fields[code], max_digits)
            for code, max_digits in _MAX_CODE_DIGITS.items()
        },
        "radio": nullif(raw_fields["radio"], lit("")),
    }
    return _with_typed_columns(
        lines_df, typed_cols, _rejection_reason(len(TOWER_COLUMN_TYPES))
    )


def _rejection_reason(expected_field_count: int) -> Column:
    return (
        when(F.col("_field_count") != expected_field_count, "wrong number of fields")
        .when(~all_not_null(CELL_COLS), "bad cell code")
        .when(~has_valid_coordinates(), "bad position")
    )


def _with_typed_columns(
    lines_df: DataFrame, typed_cols: dict[str, Column], rejection_reason: Column
) -> DataFrame:
    row_struct = struct(
        size("_fields").alias("_field_count"),
        *(col.alias(name) for name, col in typed_cols.items())
    )
    split_df = lines_df.withColumn("_fields", split_csv_line(F.col("csv_line"))).select(
        *lines_df.columns, row_struct.alias("_row")
    )
    typed_df = split_df.withColumn("_row", with_pushdown_barrier("_row")).select(
        *lines_df.columns, "_row.*"
    )
    return typed_df.withColumn("fault", rejection_reason).drop("_field_count")
