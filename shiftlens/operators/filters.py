"""Dashboard selections: date ranges, dimension lists and each plant's default window.

A selection compiles to one ``Column`` predicate, so Catalyst pushes the date
bounds (compared against the bare ``Date`` column) and IN-lists into the
Parquet scan.  The default window (the last seven days of each plant's data)
is found on the distinct (plant, day) pairs; the earliest window start of any
plant becomes a literal ``Date`` bound pushed into the scan, and the windows
are applied with a join on ``(plant, day)``, which spreads evenly across tasks
even when one plant holds most of the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import day_of, day_start_literal
from shiftlens.schema import FILTER_DIMENSIONS


@dataclass(frozen=True)
class Selection:
    """A dashboard filter: an inclusive day range and four value lists.

    ``None`` means no filter; an empty tuple selects nothing; a ``None``
    element selects rows whose value is null.  The range applies only when
    both ends are set.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    shifts: tuple[str | None, ...] | None = None
    products: tuple[str | None, ...] | None = None
    operators: tuple[str | None, ...] | None = None
    reasons: tuple[str | None, ...] | None = None


def date_range_predicate(start: dt.date | None, end: dt.date | None,
                         column: str = "Date") -> Column:
    """``start <= Date < end + 1 day``, so the last day is whole; no filter unless both set."""
    if start is None or end is None:
        return F.lit(True)
    c = F.col(column)
    return c.isNotNull() & (c >= day_start_literal(start)) & (c < day_start_literal(end + dt.timedelta(days=1)))


def value_list_predicate(column: str, values: Sequence[str | None] | None) -> Column:
    """Exact-text membership; a ``None`` element also admits nulls.

    Meant for ``where``: a null value outside the list yields null, which drops
    the row just as false does, and keeps the predicate an IN/IS NULL that the
    Parquet scan can push down.
    """
    if values is None:
        return F.lit(True)
    c = F.col(column)
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = c.isNull() | cond
    return cond


def selection_predicate(sel: Selection) -> Column:
    return (date_range_predicate(sel.start, sel.end)
            & value_list_predicate("Shift", sel.shifts)
            & value_list_predicate("Product_Name", sel.products)
            & value_list_predicate("Machine_Operator_ID", sel.operators)
            & value_list_predicate("Downtime_Reason", sel.reasons))


def apply_selection(df: DataFrame, sel: Selection) -> DataFrame:
    return df.where(selection_predicate(sel))


def filtered_rows(df: DataFrame, sel: Selection, drop: Sequence[str] = ("entry_id",)) -> DataFrame:
    """The detail rows matching ``sel`` without the internal id."""
    return apply_selection(df, sel).drop(*drop)


def filtered_count(df: DataFrame, sel: Selection) -> DataFrame:
    """One row: how many rows match ``sel`` (a dashboard shows nothing when it is 0)."""
    return apply_selection(df, sel).agg(F.count(F.lit(1)).alias("rows"))


def default_window_days(df: DataFrame, by: Sequence[str] = ("plant_id",), days: int = 7) -> DataFrame:
    """Per group, the days with data in ``[max(first day, last day - (days-1)), last day]``.

    Computed on the distinct (group, day) pairs, so the window functions see at
    most one row per day per group.
    """
    pairs = df.where(F.col("Date").isNotNull()).select(*by, day_of("Date").alias("day")).distinct()
    w = Window.partitionBy(*by)
    bounded = pairs.select(
        *by, "day",
        F.max("day").over(w).alias("window_end"),
        F.min("day").over(w).alias("_first"),
    ).withColumn("window_start", F.greatest("_first", F.date_sub("window_end", days - 1)))
    return bounded.where(F.col("day") >= F.col("window_start")) \
        .select(*by, "day", "window_start", "window_end")


def earliest_window_start(window_days: DataFrame) -> dt.date | None:
    """The earliest window start over all groups (one scalar)."""
    return window_days.agg(F.min("window_start")).first()[0]


def in_default_window(df: DataFrame, by: Sequence[str] = ("plant_id",), days: int = 7) -> DataFrame:
    """Detail rows inside their group's default window, tagged with the window bounds.

    The windows are found from (group, day) pairs alone; then a literal lower
    bound on ``Date`` (the earliest window start of any group) is pushed into
    the scan, so only the recent row groups are read before the join.
    """
    window_days = default_window_days(df, by, days)
    lower = earliest_window_start(window_days)
    recent = df if lower is None else df.where(F.col("Date") >= day_start_literal(lower))
    return recent.withColumn("day", day_of("Date")).join(window_days, [*by, "day"], "inner")


def filter_options(df: DataFrame, by: Sequence[str] = ("plant_id",),
                   dimensions: Sequence[str] = FILTER_DIMENSIONS, days: int = 7) -> DataFrame:
    """Selectable values per group and dimension within the default window, null included.

    The four lists do not narrow each other.  Values are de-duplicated per
    (group, day) before the window is applied, then once more per group.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    window_days = default_window_days(df, by, days).select(*by, "day", "window_start")
    lower = earliest_window_start(window_days)
    if lower is not None:
        df = df.where(F.col("Date") >= day_start_literal(lower))
    per_day = (df.where(F.col("Date").isNotNull())
               .select(*by, day_of("Date").alias("day"), F.inline(pairs))
               .distinct())
    return per_day.join(window_days.select(*by, "day"), [*by, "day"], "left_semi") \
        .select(*by, "dimension", "value").distinct()


FILTER_OPTIONS_SQL = """
WITH d AS (SELECT *, CAST(Date AS DATE) AS day FROM shift_output WHERE Date IS NOT NULL),
b AS (SELECT plant_id, max(day) AS we, greatest(min(day), max(day) - 6) AS ws FROM d GROUP BY 1),
w AS (SELECT d.* FROM d JOIN b ON d.plant_id = b.plant_id AND d.day BETWEEN b.ws AND b.we)
SELECT DISTINCT plant_id, 'Shift' AS dimension, Shift AS value FROM w
UNION SELECT DISTINCT plant_id, 'Product_Name', Product_Name FROM w
UNION SELECT DISTINCT plant_id, 'Machine_Operator_ID', Machine_Operator_ID FROM w
UNION SELECT DISTINCT plant_id, 'Downtime_Reason', Downtime_Reason FROM w
"""

DASHBOARD_KPIS_SQL = """
WITH d AS (SELECT *, CAST(Date AS DATE) AS day FROM shift_output WHERE Date IS NOT NULL),
b AS (SELECT plant_id, max(day) AS window_end, greatest(min(day), max(day) - 6) AS window_start FROM d GROUP BY 1),
t AS (
  SELECT b.plant_id, b.window_start, b.window_end, count(*) AS rows,
         CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(Planned_Production_Units), 0) AS BIGINT) AS planned,
         coalesce(sum(Raw_Material_Used_kg), 0.0) AS raw,
         coalesce(sum(Waste_Weight_kg), 0.0) AS waste,
         CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime,
         CAST(coalesce(sum(Total_Time_Run_Minutes), 0) AS BIGINT) AS run
  FROM d JOIN b ON d.plant_id = b.plant_id AND d.day BETWEEN b.window_start AND b.window_end
  GROUP BY 1, 2, 3)
SELECT *,
  CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency,
  CASE WHEN raw = 0 THEN 0.0 ELSE (raw - waste) / raw END AS yield_rate,
  CASE WHEN run + downtime = 0 THEN 0.0 ELSE run / (run + downtime) END AS utilization
FROM t
"""

FILTERED_ROWS_SQL = """
SELECT * EXCLUDE (entry_id) FROM shift_output
WHERE Date IS NOT NULL AND Date >= TIMESTAMP '2024-03-04' AND Date < TIMESTAMP '2024-03-11'
  AND Shift IN ('Morning', 'Night')
  AND (Downtime_Reason IS NULL OR Downtime_Reason IN ('Jam', 'Cleaning'))
"""
