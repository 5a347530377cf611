"""Parquet tables that are updated incrementally with atomic commits, and stay readable if a job fails mid-write."""

import bisect
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from mastgrid.scratch import materialize
from mastgrid.sources import files
from mastgrid.sources.tables import create_local_df

# This many folders at one level are compacted into one at the next. Overwrites go to a level that compaction
# never reaches, so small batches do not rewrite the bulk of a table.
_COMPACTION_FAN_IN = 8
_BASE_LEVEL = 99

_NUM_BUCKETS = 16_384

# Commit files list every partition, so a partition column with higher cardinality is rejected.
_MAX_PARTITIONS = 50_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each change to a new folder and then publishes it atomically with a small commit file.

    ``combine`` reduces rows with the same key to one, for example the latest record or their sum. It must be
    associative and commutative. With ``cluster_by``, files are clustered by a hash bucket of those columns,
    so a lookup of a few keys skips nearly all of the table.

    A change may carry a ``batch`` ID. If the latest commit has the same ID, the change supersedes it, so
    replaying a batch after a failure is idempotent. Only one writer at a time is supported, and the owner is
    responsible for deleting unreferenced data folders: see :meth:`unused_folders`. Commit files must never
    be deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()

    @property
    def version(self) -> int:
        """The number of commits so far."""

        def is_missing(commit_id: int) -> bool:
            return not files.exists(
                self.spark, f"{self.path}/commits/{_commit_filename(commit_id)}"
            )

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect.bisect_left(
            range(bound), True, lo=bound // 2, hi=bound - 1, key=is_missing
        )

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the given partitions."""
        folders = self._folders(self.version, None)
        selected = (
            folders if partitions is None else self._folders_of(partitions, folders)
        )
        return self._settled(self._load(selected), folders)

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose ``cluster_by`` key is in ``lookup_df``, reading and combining only their buckets."""
        folders = self._folders(self.version, None)
        keys_df = lookup_df.select(*self.cluster_by).distinct()
        buckets = (
            [row[0] for row in lookup_df.select(self._bucket()).distinct().collect()]
            if folders
            else []
        )
        return self._settled(
            self._load(folders, buckets).join(keys_df, keys_df.columns, "left_semi"),
            folders,
        )

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Merge the changes into the table.

        A partitioned table rewrites the affected partitions. An unpartitioned table appends a folder and
        compacts every eight folders of a level into one, so small batches stay cheap at any table size.
        """
        version = self.version
        folders = self._folders(version, batch)
        level, to_rewrite = 0, []
        if self.partition_by is None:
            while (
                len(
                    same_level := [
                        name for name in folders if name.startswith(f"write={level}-")
                    ]
                )
                >= _COMPACTION_FAN_IN - 1
            ):
                level, to_rewrite = level + 1, to_rewrite + same_level
        elif folders:
            changes = materialize(changes)
            to_rewrite = self._folders_of(self.partitions_in(changes), folders)
        rows = self._load(to_rewrite).unionByName(changes) if to_rewrite else changes
        self._commit(
            version,
            batch,
            folders,
            to_rewrite,
            self._write(self._combined(rows), level),
        )

    def replace(
        self, rows: DataFrame, partitions: Sequence[object] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        version = self.version
        folders = self._folders(version, None)
        replaced = (
            folders if partitions is None else self._folders_of(partitions, folders)
        )
        self._commit(version, None, folders, replaced, self._write(rows, _BASE_LEVEL))

    def partitions_in(self, rows: DataFrame) -> list[object]:
        """Return the distinct partition values (dates or integers) in ``rows``."""
        partitions = rows.select(self.partition_by).distinct().take(_MAX_PARTITIONS + 1)
        if len(partitions) > _MAX_PARTITIONS:
            raise ValueError(
                f"{self.path} cannot take more than {_MAX_PARTITIONS} values of {self.partition_by}"
            )
        return [row[0] for row in partitions]

    def unused_folders(self) -> list[str]:
        """Return the data folders that neither the current nor the previous version references."""
        commit = self._last_commit(self.version)
        referenced = {
            folder.split("/")[0] for folder in commit["before"] + commit["folders"]
        }
        names = files.list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.cluster_by), lit(_NUM_BUCKETS))

    def _settled(self, rows: DataFrame, folders: list[str]) -> DataFrame:
        return (
            self._combined(rows)
            if self.partition_by is None and len(folders) > 1
            else rows
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows).select(*rows.columns) if self.combine else rows

    def _conformed(self, rows: DataFrame) -> DataFrame:
        target_schema = StructType.fromDDL(self.schema)
        return rows.select(*target_schema.names).to(target_schema)

    def _last_commit(self, version: int) -> dict:
        if version == 0:
            return {"batch": None, "before": [], "folders": []}
        return json.loads(
            files.read_text(
                self.spark, f"{self.path}/commits/{_commit_filename(version - 1)}"
            )
        )

    def _folders(self, version: int, before_batch: int | None) -> list[str]:
        commit = self._last_commit(version)
        if (
            before_batch is None
            or commit["batch"] is None
            or commit["batch"] < before_batch
        ):
            return commit["folders"]
        if commit["batch"] > before_batch:
            raise ValueError(
                f"{self.path} is at batch {commit['batch']} and cannot go back to {before_batch}"
            )
        return commit["before"]

    def _folders_of(
        self, partitions: Sequence[object], folders: list[str]
    ) -> list[str]:
        partition_dirs = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [folder for folder in folders if folder.split("/")[-1] in partition_dirs]

    def _load(
        self, folders: list[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, bucket bigint, write string")
        rows = reader.option("basePath", f"{self.path}/data").parquet(
            *(f"{self.path}/data/{name}" for name in folders)
        )
        if buckets is not None:
            rows = rows.where(
                f"bucket IN ({', '.join(f'{bucket}L' for bucket in buckets or [-1])})"
            )
        return self._conformed(rows)

    def _write(self, rows: DataFrame, level: int) -> list[str]:
        name = f"write={level}-{uuid.uuid4().hex}"
        folder = f"{self.path}/data/{name}"
        rows = self._conformed(rows)
        if self.cluster_by:
            rows = (
                rows.withColumn("bucket", self._bucket())
                .hint("rebalance", "bucket")
                .sortWithinPartitions("bucket")
            )
        if self.partition_by is None:
            rows.write.parquet(folder)
            return [name]
        rows.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        ).parquet(folder)
        return [
            f"{name}/{partition}" for partition in files.list_names(self.spark, folder)
        ]

    def _commit(
        self,
        version: int,
        batch: int | None,
        before: list[str],
        removed: list[str],
        added: list[str],
    ) -> None:
        commit = {
            "batch": batch,
            "before": before,
            "folders": sorted(set(before) - set(removed)) + added,
        }
        files.write_text_atomic(
            self.spark,
            f"{self.path}/commits",
            _commit_filename(version),
            json.dumps(commit),
        )


def _commit_filename(commit_id: int) -> str:
    return f"{commit_id:010d}.json"
