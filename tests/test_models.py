"""Anomaly flags and forecasts against brute-force computations, plus held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir, duck_for
from shiftlens.operators import anomalies, forecast
from shiftlens.plans import planning
from shiftlens.plans import quality as quality_jobs
from shiftlens.sources.tables import read_table


def _lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def _norm(values):
    med = _lower_median(values)
    devs = [abs(v - med) for v in values]
    mad = _lower_median(devs)
    return med, mad / 0.6745 if mad > 0 else (sum(devs) / len(devs)) * 1.2533


def _brute_force_anomalies(folder, threshold=3.5, wider_rows=8):
    rows = duck_for(data_dir(folder)).sql("""
        SELECT entry_id, plant_id, Line_ID, Product_ID,
               Actual_Production_Units, Waste_Weight_kg, Raw_Material_Used_kg, Downtime_Minutes
        FROM shift_output
        QUALIFY row_number() OVER (PARTITION BY plant_id, Line_ID, Date, Shift,
            CASE WHEN Date IS NULL OR Shift IS NULL THEN entry_id END ORDER BY loaded_at DESC, entry_id DESC) = 1
    """).fetchall()
    groups, products = defaultdict(list), defaultdict(list)
    for eid, plant, line, product, actual, waste, raw, down in rows:
        if None in (plant, line, product):
            continue
        metrics = {"output": actual, "downtime": down,
                   "waste_rate": (waste / raw) if (raw is not None and raw > 0 and waste is not None) else None}
        for name, value in metrics.items():
            if value is not None:
                groups[(plant, line, product, name)].append((eid, float(value)))
                products[(product, name)].append(float(value))
    wide = {k: _norm(v) for k, v in products.items()}
    flagged = {}
    for key, items in groups.items():
        own, whole = _norm([v for _, v in items]), wide[key[2:]]
        share = len(items) / (len(items) + wider_rows)
        med, scale = (share * a + (1 - share) * b for a, b in zip(own, whole))
        for eid, v in items:
            if scale > 0 and abs(score := (v - med) / scale) > threshold:
                flagged[(eid, key[3])] = score
    return flagged


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anomalies_match_brute_force(spark, folder):
    got = {(r.entry_id, r.metric): r.score
           for r in quality_jobs.output_anomalies(spark, data_dir(folder)).collect()}
    want = _brute_force_anomalies(folder)
    assert set(got) == set(want)
    for k, score in want.items():
        assert got[k] == pytest.approx(score, rel=1e-9, abs=1e-9)


def test_forecast_matches_least_squares(spark):
    folder = data_dir("sf0.001")
    got = {(r.plant_id, r.Line_ID, r.weeks_ahead): r.forecast
           for r in planning.output_forecast(spark, folder).collect()}
    weekly = forecast.weekly_series(read_table(spark, folder, "shift_output")).collect()
    series = defaultdict(list)
    for r in weekly:
        series[(r.plant_id, r.Line_ID)].append((r.t, r.actual))
    assert len(got) == 4 * len(series)
    for key, points in series.items():
        points = sorted(points)
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points], dtype=float)
        # polyfit squares its weights.
        weight = 0.5 ** ((t.max() - t) / forecast.HALF_LIFE_WEEKS / 2)
        slope, intercept = np.polyfit(t, y, 1, w=weight) if len(set(t)) > 1 else (0.0, y.mean())
        for h in range(1, 5):
            want = max(intercept + slope * (t.max() + h), 0.0)
            assert got[(*key, h)] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_forecast_beats_zero_and_stays_near_held_out_weeks(spark):
    """Fit on all but the last four weeks and compare with the held-out weeks."""
    from pyspark.sql import functions as F

    rows = read_table(spark, data_dir("sf0.01"), "shift_output")
    last = rows.agg(F.max(F.to_date("Date"))).first()[0]
    cutoff = last.toordinal() - 27
    import datetime as dt
    cut = dt.date.fromordinal(cutoff)
    train = rows.where(F.to_date("Date") < F.lit(cut.isoformat()).cast("date"))
    held = forecast.weekly_series(rows).where(F.col("week_end") >= F.lit(cut.isoformat()).cast("date"))
    predicted = forecast.output_forecast(train)
    joined = predicted.join(held, ["plant_id", "Line_ID", "week_end"]).collect()
    assert joined
    abs_err = [abs(r.forecast - r.actual) for r in joined]
    zero_err = [abs(r.actual) for r in joined]
    # The trend forecast must be far better than predicting nothing, and its
    # 80% band should cover a fair share of the held-out weeks.
    assert sum(abs_err) < 0.5 * sum(zero_err)
    covered = sum(1 for r in joined if r.low <= r.actual <= r.high)
    assert covered >= 0.4 * len(joined)


SHIFT_COLUMNS = ("entry_id long, plant_id string, Line_ID string, Date timestamp_ntz, Shift string, "
                 "Product_ID string, Actual_Production_Units long, loaded_at timestamp_ntz")


def _shift(entry, line, day, actual, loaded=1):
    return (entry, "PL", line, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), "Night", "P01", actual,
            dt.datetime(2024, 6, loaded))


def test_old_weeks_count_and_corrections_count_once(spark):
    rows = [_shift(w, "L01", 7 * w, 100 if w < 20 else 200) for w in range(40)]
    steady = spark.createDataFrame([_shift(w, "L01", 7 * w, 200) for w in range(40)], SHIFT_COLUMNS)
    changed = spark.createDataFrame(rows, SHIFT_COLUMNS)
    assert forecast.output_forecast(changed).first().forecast != forecast.output_forecast(steady).first().forecast
    corrected = spark.createDataFrame([_shift(1, "L01", 0, 100), _shift(2, "L01", 0, 70, loaded=2)], SHIFT_COLUMNS)
    assert [r.actual for r in forecast.weekly_series(corrected).collect()] == [70]


def test_a_record_of_a_small_group_can_be_flagged(spark):
    rows = [_shift(i, "L01", i, 100 + i % 5) for i in range(60)]
    rows += [_shift(100, "L02", 0, 101), _shift(101, "L02", 1, 102), _shift(102, "L02", 2, 900)]
    full = spark.createDataFrame(rows, SHIFT_COLUMNS)
    for name in ("Raw_Material_Used_kg", "Waste_Weight_kg", "Downtime_Minutes"):
        full = full.withColumn(name, F.lit(None).cast("double"))
    assert [r.entry_id for r in anomalies.output_anomalies(full).collect()] == [102]
