"""Table readers for a dataset: a directory with one ``<table>.parquet`` file or subdirectory per table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastgrid.operators.skew import repartition_small_scan
from mastgrid.schemas import TABLE_SCHEMAS

# Tables with long text columns, where even a small file is worth repartitioning to parse in parallel.
_TEXT_TABLES = {"speed_tiles", "districts", "layer_files", "tower_dump"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_small_scan(df) if name in _TEXT_TABLES else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tiles_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a speed tile release with any schema, adding a unique ``import_id`` that is also the default ``tile_id``.

    The IDs depend on the scan's input splits, so they must be persisted to stay stable across reads.
    """
    tiles_df = spark.read.parquet(path).withColumn(
        "import_id", monotonically_increasing_id() + 1
    )
    return repartition_small_scan(
        tiles_df
        if "tile_id" in tiles_df.columns
        else tiles_df.withColumn("tile_id", col("import_id"))
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
