"""Physical plans: no Python where none is needed, no cartesian products, pruned scans."""

from __future__ import annotations

import inspect

import pytest
from conftest import data_root

from cadenza.plans import catalogue, charts, coverage

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def queries(module, skip=()):
    return sorted(
        (name, fn) for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith(("_", "run_")) and name not in skip
        and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
    )


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = queries(coverage) + queries(charts) + [
    (n, f) for n, f in queries(catalogue) if n in ("duplicate_file_plan", "clean_video_titles")
]


@pytest.mark.parametrize("name,query", NATIVE, ids=[n for n, _ in NATIVE])
def test_native_queries_stay_in_the_jvm(spark, name, query):
    plan = plan_text(query(spark, data_root("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in CROSS_NODES), name


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(coverage.missing_per_year(spark, data_root("sf0.01")))
    assert "PushedFilters: [IsNotNull(folder), IsNotNull(filename), EqualTo(folder,downloaded_audios)]" in plan
    assert "ReadSchema: struct<folder:string,filename:string>" in plan
    assert "length" not in plan and "modified_at" not in plan


def test_chart_counts_read_the_key_and_what_they_count(spark):
    plan = plan_text(charts.country_year_counts(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<chart:string,year:int,position:int,country:string>" in plan


def test_folder_audit_joins_in_the_jvm(spark, scratch):
    plan = plan_text(coverage.missing_in_folder(spark, data_root("sf0.01"), scratch))
    assert not any(node in plan for node in (*PYTHON_NODES, *CROSS_NODES)) and "LeftAnti" in plan


def test_matched_counts_form_no_pairs(spark):
    for query in (coverage.matched_per_year, coverage.least_covered_years, coverage.years_without_match):
        plan = plan_text(query(spark, data_root("sf0.01")))
        assert "filename" in plan and not any("Join" in line and "filename" in line for line in plan.splitlines())
    plan = plan_text(coverage.coverage_rate_by_year(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<chart:string,year:int,position:int,song:string,artist:string>" in plan
