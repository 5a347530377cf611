from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mastgrid.scratch import materialize, get_checkpoint_dir, workspace
from mastgrid.sources import files
from mastgrid.sources.tables import create_local_df
from mastgrid.sources.versioned import VersionedTable
from mastgrid.sources.warehouse import Warehouse
from tests.support import assert_same_rows, sum_scan_metric

SCHEMA = "key int, amount bigint"


@pytest.fixture(params=[None, "key"], ids=["plain", "partitioned"])
def sums(spark, tmp_path, request):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return VersionedTable(spark, str(tmp_path), SCHEMA, sum_by_key, request.param)


def make_failing_df(spark):
    return spark.range(100).selectExpr(
        "int(id) AS key", "IF(id < 99, id, raise_error('stop')) AS amount"
    )


def test_merge_is_idempotent_for_replayed_batches(spark, sums):
    assert sums.read().collect() == []
    for batch_id in (0, 0, 1, 1, 1, 2):
        sums.merge(
            create_local_df(spark, [(1, 1), (None, 10), (batch_id + 2, 5)], SCHEMA),
            batch_id,
        )
    assert_same_rows(sums.read(), [(1, 3), (None, 30), (2, 5), (3, 5), (4, 5)])
    with pytest.raises(ValueError, match="cannot go back"):
        sums.merge(create_local_df(spark, [], SCHEMA), 1)


def test_failed_merge_preserves_previous_version(spark, sums):
    sums.merge(create_local_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(PySparkException, match="stop"):
        sums.merge(make_failing_df(spark))
    assert (sums.version, sums.read().collect()) == (1, [(1, 1)])


def test_small_batches_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(18):
        table.merge(create_local_df(spark, [(batch_id, 1)], SCHEMA), batch_id)
    assert_same_rows(table.read(), [(batch_id, 1) for batch_id in range(18)])
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 4
    assert len(table.unused_folders()) == 14


def test_commit_file_is_never_overwritten(spark, tmp_path):
    files.write_text_atomic(spark, str(tmp_path), "commit", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, str(tmp_path), "commit", "second")
    assert files.read_text(spark, f"{tmp_path}/commit") == "first"


def test_replace_creates_namespace_and_drops_stale_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a ware'house"), prefix="replacing_")
    warehouse.replace(
        "stock.amounts",
        create_local_df(spark, [(1, 1), (2, 2)], SCHEMA),
        partition_by=["key"],
    )
    stored_df = warehouse.replace(
        "stock.amounts", create_local_df(spark, [(2, 5)], SCHEMA), partition_by=["key"]
    )
    assert (
        stored_df.collect()
        == spark.sql("SELECT key, amount FROM replacing_stock.amounts").collect()
        == [(2, 5)]
    )
    assert files.list_names(spark, warehouse.path("stock.amounts")) == ["key=2"]


def test_failed_write_does_not_create_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        warehouse.replace("stock.broken", make_failing_df(spark))
    assert not warehouse.exists("stock.broken")


def test_refuses_to_overwrite_unrelated_files_or_inputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            files.replace(spark.range(1), str(path))
    with pytest.raises(ValueError, match="would replace the input"):
        files.validate_no_path_overlap(
            spark, f"{tmp_path}/tiles/part-0.parquet", f"file:{tmp_path}/tiles/"
        )
    files.validate_no_path_overlap(spark, f"{tmp_path}/tiles_all", f"{tmp_path}/tiles")


def test_rejects_path_traversal_in_table_names(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace.table"):
        Warehouse(spark, str(tmp_path)).path("../elsewhere")


def test_materialize_writes_to_checkpoint_dir(spark):
    entries_before = files.list_names(spark, get_checkpoint_dir(spark))
    materialized_df = materialize(spark.range(3))
    assert (
        len(files.list_names(spark, get_checkpoint_dir(spark)))
        == len(entries_before) + 1
        and materialized_df.count() == 3
    )


def test_cluster_requires_explicit_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix="reloading_")
    warehouse.replace("stock.amounts", create_local_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(Exception, match="stop"):
        warehouse.replace("stock.amounts", make_failing_df(spark))
    assert (
        warehouse.read("stock.amounts").collect()
        == spark.table("reloading_stock.amounts").collect()
        == [(1, 1)]
    )


def test_point_lookup_skips_most_rows_of_clustered_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, cluster_by=["key"])
    table.merge(spark.range(1_000_000).selectExpr("int(id) AS key", "id AS amount"))
    matched_df = table.read_matching(create_local_df(spark, [(77,)], "key int"))
    assert sum_scan_metric(
        matched_df, "numOutputRows"
    ) <= 40_000 and matched_df.collect() == [(77, 77)]


def test_workspace_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    entries_before = files.list_names(spark, get_checkpoint_dir(spark))
    with workspace(spark) as materialize_temp:
        assert materialize_temp(existing_df).count() == 3
    assert files.list_names(spark, get_checkpoint_dir(spark)) == entries_before
