from dataclasses import replace
from decimal import Decimal
from urllib.parse import parse_qsl, urlparse

import pytest

from mastgrid.jobs.harvest import (
    harvest_areas,
    harvest_clean_load,
    upsert_pages,
    get_tower_table,
)
from mastgrid.jobs.harvest_sql import HARVEST_CLEAN_LOAD
from mastgrid.jobs.loads import load_towers
from mastgrid.plans.harvest import split_areas_into_boxes
from mastgrid.schemas import TOWER_HEADER
from mastgrid.sources.csv_files import write_csv_lines
from mastgrid.sources.tables import create_local_df
from mastgrid.sources.tower_service import LiveService, ReplayService
from mastgrid.sql_terms import CELL_COLS
from tests.support import assert_matches_sql, assert_same_rows, sum_scan_metric, table

# Dummy value for tests; not a real credential.
FAKE_API_KEY = "made-up-key"

WEST, MIDDLE, EAST = (
    f"0.00000,0.0{step}000,0.01000,0.0{step + 1}000" for step in range(3)
)


def make_areas_df(spark, *bounds):
    bbox = dict(zip(("lat_min", "lon_min", "lat_max", "lon_max"), map(Decimal, bounds)))
    return table(spark, "harvest_areas", [{"area_id": 1, **bbox}])


def make_fake_service(base_dir, east_is_down):
    """Return a fake service that logs each request and sleep. WEST has 51 cells and MIDDLE times out twice."""
    event_log = base_dir / "events"

    def log_event(event):
        with open(event_log, "a") as file:
            file.write(f"{event}\n")

    def fake_get(url, timeout):
        query = dict(parse_qsl(urlparse(url).query))
        assert (query["key"], query["radio"]) == (FAKE_API_KEY, "LTE")
        log_event(f"{query['BBOX']} {query.get('offset')}")
        if query["BBOX"] == MIDDLE and event_log.read_text().count(MIDDLE) < 3:
            raise TimeoutError(url)
        if query["BBOX"] == EAST and east_is_down:
            return 503, f"cannot serve {url}"
        if "offset" in query:
            return 200, f"header\r\n\r\ncell {query['offset']} of {query['limit']}\r\n"
        return 200, '{"count": 51}' if query["BBOX"] == WEST else "{}"

    return LiveService(
        "https://towers.invalid",
        FAKE_API_KEY,
        f"{base_dir}/calls",
        connections=1,
        get=fake_get,
        sleep=log_event,
    )


def test_default_area_splits_without_sliver_boxes(spark):
    boxes = sorted(
        split_areas_into_boxes(
            make_areas_df(spark, "13.03", "-59.95", "13.40", "-59.35")
        ).collect()
    )
    assert len(boxes) == 37 * 60
    assert boxes[-1][1:4] == (36, 59, "13.39000,-59.36000,13.40000,-59.35000")


def test_live_harvest_retries_throttles_and_resumes_without_repeating_successful_requests(
    spark, warehouse, tmp_path
):
    areas_df = make_areas_df(spark, "0", "0", "0.01", "0.03")
    event_log = tmp_path / "events"
    expected_lines = [
        (1, WEST, offset, 1, f"cell {offset} of 50") for offset in (0, 50)
    ]

    first_run = harvest_areas(
        areas_df,
        make_fake_service(tmp_path, True),
        warehouse,
        f"{tmp_path}/csv",
        radio="LTE",
    )
    assert_same_rows(first_run.lines, expected_lines)
    assert first_run.failures.collect() == [(1, EAST, "count", None, "failed", 3, 503)]
    expected_calls = [f"{WEST} None", f"{WEST} 0", f"{WEST} 50"] + [
        f"{MIDDLE} None",
        f"{EAST} None",
    ] * 3
    first_run_events = event_log.read_text().splitlines()
    assert sorted(first_run_events) == sorted(
        expected_calls + ["0.5"] * 4 + ["0.12"] * 5
    )
    assert FAKE_API_KEY not in str(spark.read.parquet(f"{tmp_path}/calls").collect())

    second_run = harvest_areas(
        areas_df,
        make_fake_service(tmp_path, False),
        warehouse,
        f"{tmp_path}/csv",
        radio="LTE",
    )
    assert event_log.read_text().splitlines()[len(first_run_events) :] == [
        f"{EAST} None",
        "0.12",
    ]
    assert second_run.failures.collect() == []
    lines_per_file = [
        file.read_text().splitlines() for file in (tmp_path / "csv").glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"header"}
    assert sorted(line for lines in lines_per_file for line in lines[1:]) == [
        row[-1] for row in expected_lines
    ]


def test_interrupted_harvest_keeps_responses_from_completed_batches(
    spark, warehouse, tmp_path
):
    areas_df = make_areas_df(spark, "0", "0", "0.04", "0.05")
    counter_file = tmp_path / "asked"

    def fake_get(url, timeout):
        with open(counter_file, "a") as file:
            file.write("x")
        if counter_file.stat().st_size == 18:
            raise SystemError("stopped")
        return 200, "{}"

    service = replace(
        make_fake_service(tmp_path, False), get=fake_get, requests_per_wave=5
    )
    with pytest.raises(Exception, match="stopped"):
        harvest_areas(areas_df, service, warehouse, f"{tmp_path}/csv")
    logged_count = spark.read.parquet(service.log_dir).count()
    harvest_areas(areas_df, service, warehouse, f"{tmp_path}/csv")
    assert logged_count > 5 and counter_file.stat().st_size == 18 + 20 - logged_count


def test_live_service_requires_api_key_and_omits_it_from_repr(tmp_path):
    assert FAKE_API_KEY not in repr(make_fake_service(tmp_path, False))
    with pytest.raises(ValueError, match="needs a key"):
        LiveService("https://towers.invalid", "", str(tmp_path))


def test_upsert_replaces_all_rows_of_fetched_cell_and_is_idempotent(
    spark, data, tmp_path
):
    sql = f"""WITH fetched AS ({HARVEST_CLEAN_LOAD})
              SELECT {CELL_COLS}, lat, lon, radio FROM towers ANTI JOIN fetched USING ({CELL_COLS})
              UNION ALL SELECT {CELL_COLS}, lat, lon, radio FROM fetched"""
    for _ in range(2):
        harvest_clean_load(spark, data, str(tmp_path))
        stored_df = get_tower_table(spark, f"{tmp_path}/towers/harvested").read()
        assert_matches_sql(
            stored_df.select(*CELL_COLS.split(", "), "lat", "lon", "radio"), data, sql
        )


def test_invalid_lines_are_quarantined_with_request_and_reason(
    spark, warehouse, tmp_path
):
    # All lines except the last are intentionally malformed.
    reasons = {
        "1,2,3": "wrong number of fields",
        "1,2,x,1,1,1" + "," * 11: "bad cell code",
    }
    reasons |= {
        "91,2,1,1,1,1" + "," * 11: "bad position",
        "1,2,1,1,1,1" + "," * 11: None,
    }
    request = {"area_id": 1, "bbox": WEST, "kind": "page", "page_offset": 50}
    response = {
        **request,
        "attempt": 1,
        "http_status": 200,
        "body": "\n".join(["header", *reasons]),
    }
    tower_table = get_tower_table(spark, f"{tmp_path}/towers")
    upsert_pages(table(spark, "area_responses", [response]), tower_table, warehouse)
    expected = [
        (*request.values(), line_no, *case)
        for line_no, case in enumerate(reasons.items(), start=1)
        if case[1]
    ]
    assert_same_rows(warehouse.read("harvest.quarantine"), expected)
    assert tower_table.read().count() == 1


def test_shared_call_log_is_filtered_by_radio_and_output_loads_fully(
    spark, warehouse, tmp_path
):
    def fake_get(url, timeout):
        query = dict(parse_qsl(urlparse(url).query))
        return 200, (
            f"{TOWER_HEADER}\n1,2,3,4,5,6,,,,,{query['radio']},,,,,,"
            if "offset" in query
            else '{"count":1}'
        )

    areas_df = make_areas_df(spark, "0", "0", "0.01", "0.02")
    live = replace(make_fake_service(tmp_path, False), get=fake_get)

    def harvest_and_load(service, radio):
        harvest_areas(areas_df, service, warehouse, f"{tmp_path}/csv", radio)
        load_towers(warehouse, f"{tmp_path}/csv", "towers.fetched")
        return [row.radio for row in warehouse.read("towers.fetched").collect()]

    assert [harvest_and_load(live, "LTE"), harvest_and_load(live, "GSM")] == [
        ["LTE"] * 2,
        ["GSM"] * 2,
    ]
    call_log_df = spark.read.parquet(live.log_dir)
    assert harvest_and_load(ReplayService(call_log_df), "LTE") == ["LTE"] * 2
    with pytest.raises(ValueError, match="does not record radio"):
        harvest_and_load(ReplayService(call_log_df.drop("radio")), "LTE")


def test_each_batch_scans_only_its_own_requests(spark, tmp_path):
    batches = list(
        replace(make_fake_service(tmp_path, False), requests_per_wave=10).waves(
            spark.range(0, 25, 1, 1)
        )
    )
    assert sorted(sum_scan_metric(batch, "numOutputRows") for batch in batches) == [
        5,
        10,
        10,
    ]


def test_parses_duplicate_json_keys_and_reports_count_over_pagination_limit(
    spark, warehouse, tmp_path
):
    bodies = {
        WEST: '{"count":1,"x":1,"x":2,"count":60}',
        MIDDLE: '{"count":3000000000}',
        EAST: '{"count":1.5}',
    }
    response = {"area_id": 1, "kind": "count", "attempt": 1, "http_status": 200}
    service = ReplayService(
        table(
            spark,
            "area_responses",
            ({**response, "bbox": bbox, "body": body} for bbox, body in bodies.items()),
        )
    )
    failures_df = harvest_areas(
        make_areas_df(spark, "0", "0", "0.01", "0.03"),
        service,
        warehouse,
        f"{tmp_path}/csv",
    ).failures
    unrequested_pages = [
        (1, WEST, "page", offset, "unasked", 0, None) for offset in (0, 50)
    ]
    assert_same_rows(
        failures_df,
        [*unrequested_pages, (1, MIDDLE, "count", None, "unpageable", 1, 200)],
    )


def test_csv_lines_are_written_verbatim(spark, tmp_path):
    # Intentionally malformed CSV.
    lines = ['"a""b",c', "#1,2", " x, ", '"open', "back\\slash", "\0é", '""']
    write_csv_lines(
        create_local_df(spark, [(line,) for line in lines], "line string").coalesce(1),
        str(tmp_path),
        '"a.b",`c`',
    )
    assert [file.read_text().split("\n") for file in tmp_path.glob("*.csv")] == [
        ['"a.b",`c`', *lines, ""]
    ]
