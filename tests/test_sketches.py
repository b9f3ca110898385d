"""Approximate operators against exact brute-force answers and their error bounds."""

from __future__ import annotations

import pytest

from support import data_dir, duck_for
from shiftlens.plans import quality as quality_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_operators_within_five_percent(spark, folder):
    got = {(r.plant_id, r.month): (r.rows, r.operators_est)
           for r in quality_jobs.approx_distinct_operators(spark, data_dir(folder)).collect()}
    exact = duck_for(data_dir(folder)).sql("""
        SELECT plant_id, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS rows,
               count(DISTINCT Machine_Operator_ID) AS ops
        FROM shift_output WHERE Date IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for plant, month, rows, ops in exact:
        got_rows, est = got[(plant, month)]
        assert got_rows == rows
        assert abs(est - ops) <= 0.05 * ops


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_output_quartiles_rank_error_within_one_percent(spark, folder):
    got = {r.plant_id: r for r in quality_jobs.approx_output_quantiles(spark, data_dir(folder)).collect()}
    con = duck_for(data_dir(folder))
    plants = con.sql("SELECT DISTINCT plant_id FROM shift_output "
                     "WHERE Actual_Production_Units IS NOT NULL").fetchall()
    assert len(got) == len(plants)
    for (plant,) in plants:
        values = sorted(v for (v,) in con.sql(
            "SELECT Actual_Production_Units FROM shift_output WHERE plant_id = ? "
            "AND Actual_Production_Units IS NOT NULL", params=[plant]).fetchall())
        n = len(values)
        row = got[plant]
        assert row.n == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n
