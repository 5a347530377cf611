import random
import statistics
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, spark_partition_id

from mastgrid.operators.components import connected_components
from mastgrid.operators.least_squares import fit_linear
from mastgrid.operators.ordered import (
    split_into_batches,
    get_latest_records,
    median_from_ranks,
    get_top_n_per_key,
    value_ranks,
    with_adjacent_value,
)
from mastgrid.operators.skew import with_group_aggregates
from mastgrid.session import session_defaults
from mastgrid.sources.tables import create_local_df
from tests.support import assert_same_rows, components, physical_plan


@pytest.mark.parametrize("links_per_task", [10_000, 300])
def test_connected_components_handle_long_chains_in_any_id_order(spark, links_per_task):
    rng = random.Random(1)
    shuffled_ids = rng.sample(range(10_000, 20_000), 700)
    edges = [
        *pairwise(range(-500, 500)),
        *pairwise(shuffled_ids),
        *((30_000, 29_000 + leaf) for leaf in range(400)),
    ]
    edges += [
        (rng.randrange(40_000, 40_900), rng.randrange(40_000, 40_900))
        for _ in range(400)
    ] + [(7_000, 7_000)]
    result_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), links_per_task
    )
    assert_same_rows(
        result_df, components({node for edge in edges for node in edge}, edges).items()
    )


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("share_with_value", [0.5, 0.015])
def test_adjacent_values_match_single_window_per_key(spark, later, share_with_value):
    rng = random.Random(2)
    timestamps = [
        datetime(2024, 4, 1) + timedelta(minutes=rng.choice([0, rng.randrange(200)]))
        for _ in range(400)
    ]
    rows = [
        (
            rng.choice("aaaaabc"),
            ts,
            row_id,
            row_id if rng.random() < share_with_value else None,
        )
        for row_id, ts in enumerate(timestamps)
    ]
    df = create_local_df(spark, rows, "key string, at timestamp_ntz, id int, value int")
    order_cols = [desc("at"), desc("id")] if later else ["at", "id"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn("found", last("value", ignorenulls=True).over(window))
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_adjacent_value(
            df, ["key"], ["at", "id"], col("value"), "found", later
        )
    assert_same_rows(result_df, expected_df.collect())


def test_ranks_and_medians_are_exact_across_slices(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)] for size in (1, 2, 5, 300)
    }
    df = create_local_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key int, value int",
    )
    ranks_df = value_ranks(df, ["key"], "value", slice_width=7)
    expected = [
        (
            key,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for key, values in groups.items()
        for value in set(values)
    ]
    assert_same_rows(ranks_df, expected)
    assert_same_rows(
        ranks_df.groupBy("key").agg(
            median_from_ranks("value"), median_from_ranks("value", upper=True)
        ),
        [
            (key, statistics.median_low(values), statistics.median_high(values))
            for key, values in groups.items()
        ],
    )


def test_latest_record_preserves_null_values(spark):
    df = create_local_df(
        spark,
        [(1, None, "x"), (1, 2, None), (1, 1, "y")],
        "key int, version int, value string",
    )
    assert get_latest_records(
        df, ["key"], ["version"], F.count("*").alias("rows")
    ).collect() == [(1, 2, None, 3)]


def test_top_n_applies_limit_before_shuffle(spark):
    top_df = get_top_n_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in physical_plan(top_df)


@pytest.mark.parametrize("rows", [0, 1, 1_000])
def test_batches_contain_each_row_exactly_once(spark, rows):
    batches = split_into_batches(spark.range(rows), col("id"), 3)
    assert [row.id for batch in batches for row in batch.collect()] == list(range(rows))


def test_skewed_key_is_spread_across_partitions_without_losing_rows(spark):
    df = spark.range(450_000).selectExpr("IF(id < 300000, 0, id) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_defaults(spark, shuffle_join_conf):
        result_df = with_group_aggregates(df, ["key"], F.count("*").alias("size"))
        assert_same_rows(
            result_df.groupBy("size").count(), [(1, 150_000), (300_000, 300_000)]
        )
        assert (
            max(
                count
                for _, count in result_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 150_000
        )


def test_least_squares_handles_collinear_and_constant_features(spark):
    x = np.random.default_rng(4).normal(size=50)
    df = create_local_df(
        spark,
        [(v, 2 * v, 7.3, 1 + 5 * v) for v in x],
        "a double, b double, fixed double, y double",
    )
    fit = fit_linear(df, "y", ["a", "b", "fixed"])
    assert (
        fit.intercept,
        *fit.slopes.values(),
        fit.r_squared,
        fit.rows,
    ) == pytest.approx((1, 1, 2, 0, 1, 50))
    assert fit_linear(df.limit(0), "y", ["a"]) is None
