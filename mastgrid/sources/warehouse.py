"""Catalog tables that jobs rebuild from scratch."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mastgrid.scratch import new_scratch_path
from mastgrid.sources import files

# Lets readers skip schema inference, which fails on an empty partitioned table because it has no data files.
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables named ``namespace.table``, kept in ``<root>/<namespace>/<table>``.

    The folders decide what exists. Each table is also entered in the session's catalog, with ``prefix``
    before its namespace, so a lasting metastore is welcome but not needed.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root`` or, if it is None, an empty scratch warehouse with unique namespaces."""
        if root is not None:
            return cls(spark, root)
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return "/".join([self.root, *_split_table_name(name)])

    def exists(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return files.is_write_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, even if another session wrote it."""
        reader = self.spark.read
        schema_file = f"{self.path(name)}/{_SCHEMA_FILE}"
        if files.exists(self.spark, schema_file):
            reader = reader.schema(
                StructType.fromJson(
                    json.loads(files.read_text(self.spark, schema_file))
                )
            )
        return reader.parquet(self.path(name))

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return it as stored. If the write fails, the old table stays readable."""
        if partition_by:
            # Rebalancing avoids small files while still letting Spark split skewed partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        with files.replacing(self.spark, self.path(name)) as staging_path:
            files.write_text(
                self.spark, f"{staging_path}/{_SCHEMA_FILE}", rows.schema.json()
            )
            files.save(rows, staging_path, "parquet", partitionBy=list(partition_by))
        stored_df = self.spark.read.schema(rows.schema).parquet(self.path(name))
        self._enter_in_catalog(name, stored_df.schema, partition_by)
        return stored_df.select(*(f"`{column}`" for column in rows.columns))

    def _enter_in_catalog(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        namespace, table = _split_table_name(name)
        location = (
            files.qualify_path(self.spark, f"{self.root}/{namespace}")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        qualified_name = f"`{self.prefix}{namespace}`.`{table}`"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.prefix}{namespace}` LOCATION '{location}'"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION '{location}/{table}'"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)


def _split_table_name(name: str) -> list[str]:
    if not re.fullmatch(r"\w+\.\w+", name):
        raise ValueError(
            f"A table name must have the form namespace.table, not {name!r}"
        )
    return name.split(".")
