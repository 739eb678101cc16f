"""Plan shape of every batch job: no cartesian products or nested-loop joins,
no Python evaluation, scans pruned to the columns used."""

import inspect
import os

import pytest

from shelfspark.plans import access, changes, reports, search

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")


def _jobs():
    for module in (reports, search, access, changes):
        for name, f in inspect.getmembers(module, inspect.isfunction):
            if f.__module__ == module.__name__ and not name.startswith("_"):
                yield name, f


@pytest.mark.parametrize("name,job", sorted(_jobs()))
def test_plan_shape(spark, data_root, name, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [p for p in FORBIDDEN if p in plan]


def test_reports_read_only_needed_columns(spark, data_root):
    df = reports.monthly_intake(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<located:boolean,inserted_at:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(inserted_at" in plan


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    jobs = [reports.monthly_intake, reports.daily_attempts, reports.division_daily_intake, search.audit_page_totals,
            changes.update_by_id]

    def run():
        return [sorted(map(tuple, j(spark, d).collect()), key=str) for j in jobs]

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
