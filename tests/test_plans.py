"""Physical-plan checks: no Python row UDFs, no cartesian joins, pushdown and pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from support import data_dir
from shiftlens.plans import activity, dashboard, quality, report

FOLDER = "sf0.001"

PURE_QUERIES = {
    "production_kpis": dashboard.production_kpis,
    "kpi_cards": dashboard.kpi_cards,
    "data_coverage": dashboard.data_coverage,
    "descriptive_stats": dashboard.descriptive_stats,
    "weekly_trend": dashboard.weekly_trend,
    "production_insights": dashboard.production_insights,
    "rolling_7day_output": dashboard.rolling_7day_output,
    "filter_options": dashboard.filter_options,
    "filtered_rows": dashboard.filtered_rows,
    "plant_rollups": report.plant_rollups,
    "top_products": report.top_products,
    "peak_days": report.peak_days,
    "downtime_pareto": report.downtime_pareto,
    "recommendations": report.recommendations,
    "audit_user_activity": activity.audit_user_activity,
    "audit_cell_history": activity.audit_cell_history,
    "conversation_stats": activity.conversation_stats,
    "late_arrivals": quality.late_arrivals,
    "approx_output_quantiles": quality.approx_output_quantiles,
    "output_anomalies": quality.output_anomalies,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PURE_QUERIES))
def test_no_python_udfs_or_cartesian_joins(spark, name):
    plan = plan_text(PURE_QUERIES[name](spark, data_dir(FOLDER)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_python_helper_runs_after_aggregation(spark):
    plan = plan_text(quality.catalog_mismatches(spark, data_dir(FOLDER)))
    assert "BatchEvalPython" not in plan
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_filters_reach_the_scan(spark):
    plan = plan_text(dashboard.filtered_rows(spark, data_dir(FOLDER)))
    assert "GreaterThanOrEqual(Date," in plan and "LessThan(Date," in plan
    assert "In(Shift, [Morning,Night])" in plan
    assert "Or(IsNull(Downtime_Reason),In(Downtime_Reason, [Cleaning,Jam]))" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(dashboard.production_kpis(spark, data_dir(FOLDER)))
    schema = plan[plan.index("ReadSchema:"):].splitlines()[0]
    for unused in ("Remarks", "Product_Name", "Supervisor_ID", "loaded_at"):
        assert unused not in schema
