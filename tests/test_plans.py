"""Physical plans: no Python evaluation, pruned scans, one shuffle per plain KPI."""

from __future__ import annotations

import pytest

from shopfloor.operators import kpis
from shopfloor.plans import gold
from shopfloor.plans.layers import clean_events


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["plant_performance", "production_line_performance", "shift_performance", "product_quality", "oee",
     "failure_summary", "executive_dashboard", "machine_health", "maintenance_alerts"],
)
def test_kpi_plans(spark, sf01, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(getattr(gold, name)(spark, sf01))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert text.count("Exchange") <= 1
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "work_center" not in scan and "operator_id" not in scan


def static_plan(spark, build):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return plan_text(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_event_cells_have_one_shuffle_and_copy_no_row(spark, sf01):
    text = static_plan(spark, lambda: kpis.event_cells(clean_events(spark, sf01)))
    assert text.count("Exchange") == 1
    assert "partial_count" in text and "EvalPython" not in text and "Generate" not in text


def test_totals_check_reads_raw_table_twice(spark, sf01):
    text = static_plan(spark, lambda: gold.gold_totals_check(spark, sf01))
    assert text.count("FileScan parquet") == 2


def test_totals_check_notices_a_missing_group(spark, odd):
    clean = clean_events(spark, odd)
    tables = {name: kpis.CELL_VIEWS[name](kpis.event_cells(clean)) for name, _ in gold.COUNTED_TABLES}
    assert all(r.matches for r in gold.totals_check(tables, clean).collect())
    tables["shift_performance"] = tables["shift_performance"].where("shift IS NOT NULL")
    assert {r.table_name for r in gold.totals_check(tables, clean).collect() if not r.matches} == {"shift_performance"}
