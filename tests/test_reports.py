"""Test each report against its reference SQL on typical, edge-case and empty datasets."""

import importlib
import importlib.util
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from mastgrid.reports import discover_reports
from tests.support import assert_matches_sql, physical_plan, recorded_stages

REPORTS = discover_reports()
EMPTY_INPUT_ROW_COUNTS = {"approx_distinct_cells": 1, "speed_regression": 5}


def get_reference_sql(name):
    module_name = f"{REPORTS[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def check(spark, name, data_dir, stages):
    result_df = REPORTS[name](spark, data_dir)
    if get_reference_sql(name):
        assert_matches_sql(result_df, data_dir, get_reference_sql(name))
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    for plan in map(physical_plan, [*stages.pop(threading.get_ident(), []), result_df]):
        assert not any(
            operator in plan
            for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
        )


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected test cases on four threads and yield their futures.

    Query planning dominates the runtime on data this small, so the cases benefit from running concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with recorded_stages() as stages:
        yield {
            (case["name"], case["data_set"]): pool.submit(
                check,
                spark,
                case["name"],
                request.getfixturevalue(case["data_set"]),
                stages,
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in REPORTS if get_reference_sql(name)])
def test_report_matches_reference_sql(checks, name, data_set):
    checks[name, data_set].result()


@pytest.mark.parametrize("data_set", ["empty_data"])
@pytest.mark.parametrize(
    "name", [name for name in REPORTS if not get_reference_sql(name)]
)
def test_report_without_reference_sql_handles_empty_tables(checks, name, data_set):
    checks[name, data_set].result()
