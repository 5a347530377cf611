import pytest
from pyspark.sql.functions import col

from mastgrid.functions.geometry import point
from mastgrid.operators.tiles import filter_country
from mastgrid.operators.towers import ensure_geometry, filter_mcc, normalize_radio
from mastgrid.regions import DEFAULT_COUNTRY
from mastgrid.sources.tables import create_local_df


@pytest.mark.parametrize("column", ["geom", "wkb_geometry", None])
def test_ensure_geometry_keeps_renames_or_builds_column_and_sets_srid(spark, column):
    df = create_local_df(spark, [(1, 2), (None, 2)], "lon double, lat double")
    if column:
        df = df.select(point(col("lon"), col("lat"), srid=0).alias(column))
    result_df = ensure_geometry(df)
    assert [row.geom for row in result_df.collect()] == [(1, 2, 4326), None]
    assert ensure_geometry(result_df).collect() == result_df.collect()


def test_normalize_radio_overwrites_existing_value_only_in_loose_mode(spark):
    towers_df = create_local_df(
        spark, [("NR", None), ("GSM", "LTE")], "radio string, radio_norm string"
    )
    assert [row.radio_norm for row in normalize_radio(towers_df).collect()] == [
        "5G",
        "LTE",
    ]
    assert [
        row.radio_norm for row in normalize_radio(towers_df, loose=True).collect()
    ] == ["OTHER", "2G"]


def test_filter_country_uses_first_available_country_column(spark):
    df = create_local_df(
        spark,
        [(1, "Barbados", "XX"), (2, "Fiji", "BB")],
        "id int, country string, iso_country string",
    )
    assert filter_country(df, DEFAULT_COUNTRY).first().id == 1
    assert (
        filter_country(df.withColumnRenamed("country", "country_name"), DEFAULT_COUNTRY)
        .first()
        .id
        == 1
    )
    assert filter_country(df.drop("country"), DEFAULT_COUNTRY).first().id == 2
    with pytest.raises(KeyError, match="No country column"):
        filter_country(df.select("id"), DEFAULT_COUNTRY)


def test_filter_mcc_compares_string_column_as_string(spark):
    df = create_local_df(spark, [("342",), ("0342",), (" 342",)], "mcc string")
    assert filter_mcc(df, 342).count() == 1
    assert filter_mcc(df.selectExpr("int(mcc) AS mcc"), 342).count() == 3
