import csv
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, struct

from mastgrid.functions.json_values import get_display_text, parse_json_document
from mastgrid.functions.radio import technology_by_substring, technology
from mastgrid.functions.sphere import has_valid_coordinates, haversine_meters
from mastgrid.functions.styles import LAYER_STYLES, classify_by_breaks
from mastgrid.functions.text import (
    parse_numeric_code,
    parse_double,
    split_csv_line,
    split_nonblank_lines,
)
from mastgrid.functions.webmap import lat_lon_to_tile, quadkey, quadkey_to_tile
from mastgrid.sources.tables import create_local_df

VALUE_COL = "value"


def evaluate(spark, column, values, data_type="string"):
    df = create_local_df(
        spark, [(value,) for value in values], f"{VALUE_COL} {data_type}"
    )
    return dict(df.select(VALUE_COL, column).collect())


def test_classifies_radio_labels_with_default_and_substring_rules(spark):
    labels_by_technologies = {
        ("5G", "5G"): ["5g", "5G_NR", "NR5G", "NSA5G"],
        ("5G", "OTHER"): ["NR", "nr ", "1NR2"],
        ("5G", "LTE"): ["LTE/NR"],
        ("OTHER", "5G"): ["5G-SA", "5GNR", "5G\n"],
        ("LTE", "LTE"): ["LTE", "lte-a", "VoLTE"],
        ("3G", "3G"): ["umts"],
        ("3G", "OTHER"): ["WCDMA", "HSPA", "HSPA+", "3G"],
        ("2G", "2G"): ["GSM"],
        ("2G", "OTHER"): ["Edge", "2G"],
        ("OTHER", "2G"): ["GSM-R", "GSM "],
        ("OTHER", "OTHER"): ["NBIOT", "UNRATED", "ＬＴＥ", "", None],
    }
    expected = {
        label: technologies
        for technologies, labels in labels_by_technologies.items()
        for label in labels
    }
    assert (
        evaluate(
            spark,
            struct(technology(VALUE_COL), technology_by_substring(VALUE_COL)),
            expected,
        )
        == expected
    )


def test_class_breaks_are_inclusive_upper_bounds(spark):
    expected = {None: 1, 5: 1, 6: 2, 10: 2, 11: 3, 21: 4, 40: 5, 41: 6}
    assert (
        evaluate(
            spark,
            classify_by_breaks(col(VALUE_COL), LAYER_STYLES["all"].breaks),
            expected,
            "int",
        )
        == expected
    )


def test_haversine_handles_antimeridian_and_propagates_nulls(spark):
    rows = [(0, 0, 0, 1), (0, 179.5, 0, -179.5), (10, 20, -10, -160), (None, 0, 0, 0)]
    pairs_df = create_local_df(spark, rows, "a double, b double, c double, d double")
    actual = [row[0] for row in pairs_df.select(haversine_meters(*"abcd")).collect()]
    assert actual == pytest.approx([111_195.08, 111_195.08, 20_015_114.35, None])


def test_has_valid_coordinates_never_returns_null(spark):
    df = create_local_df(
        spark,
        [(90, -180), (None, 0), (math.nan, 0), (0, 180.1)],
        "lat double, lon double",
    )
    assert [row[0] for row in df.select(has_valid_coordinates()).collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_tile_coordinates_are_clamped_and_round_trip_through_quadkey(spark):
    df = create_local_df(
        spark,
        [(90, -180), (-90, 180), (0, 0), (13.19, -59.54)],
        "lat double, lon double",
    )
    tiles_df = df.withColumns(lat_lon_to_tile()).select(
        "x", "y", quadkey().alias("quadkey")
    )
    assert tiles_df.take(3) == [
        (0, 0, "0" * 16),
        (65535, 65535, "3" * 16),
        (32768, 32768, "3" + "0" * 15),
    ]
    assert tiles_df.withColumns(quadkey_to_tile()).collect() == tiles_df.collect()
    assert df.withColumns(lat_lon_to_tile(12)).collect()[3][2:] == (1370, 1896)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"aé\\', max_size=4), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, records):
    class Echo:
        write = staticmethod(str)

    writer = csv.writer(Echo, lineterminator="")
    expected = {writer.writerow(record): record for record in records}
    assert evaluate(spark, split_csv_line(col(VALUE_COL)), expected) == expected


def test_double_and_numeric_code_parsing_is_strict(spark):
    expected_doubles = {
        "-1.5": -1.5,
        ".5": 0.5,
        "1e2": 100,
        "1f": None,
        "NaN": None,
        " 1": None,
        "0x10": None,
        "": None,
    }
    expected_codes = {
        "0342": 342,
        "999999999": 999_999_999,
        "1000000000": None,
        "+1": None,
        "1.0": None,
        "1\n": None,
    }
    assert (
        evaluate(spark, parse_double(col(VALUE_COL)), expected_doubles)
        == expected_doubles
    )
    assert (
        evaluate(spark, parse_numeric_code(col(VALUE_COL), 9), expected_codes)
        == expected_codes
    )


def test_splits_on_crlf_cr_and_lf_and_drops_blank_lines(spark):
    expected = {"a\r\n b \rc\n \t\n": ["a", " b ", "c"], "": [], None: None}
    assert evaluate(spark, split_nonblank_lines(col(VALUE_COL)), expected) == expected


def test_display_text_formats_numbers_without_exponent_or_trailing_zeros(spark):
    expected = {
        "12.50": "12.5",
        "7.00": "7",
        "100": "100",
        "1.5E3": "1500",
        "-2.5e-7": "-0.00000025",
        "0e0": "0",
    }
    expected |= {
        "1.25e21": "1250000000000000000000",
        "1234.5e-1": "123.45",
        "5e-2": "0.05",
        "-0e0": "0",
    }
    expected |= {"1.23456789e7": "12345678.9", '"7.00"': "7.00", "null": None}
    df = create_local_df(spark, [(text,) for text in expected], "value string")
    documents_df = df.withColumn(
        "document", parse_json_document(format_string('{"a": %s}', VALUE_COL))
    )
    assert (
        dict(
            documents_df.select(VALUE_COL, get_display_text("document", "a")).collect()
        )
        == expected
    )
