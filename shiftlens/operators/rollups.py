"""Grouped production rollups: by day, product, shift, operator, downtime reason.

Rows with a null grouping key are left out of that rollup only (totals keep
them).  Ratios are ratios of sums; shares divide by the group total and are
null when that total is 0.  Window functions here run over rollups (a few
hundred rows per plant), never over detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import (
    day_of, measure_sums, ratio_or_null, safe_div, week_end,
)
from shiftlens.schema import FILTER_DIMENSIONS

FIVE_MEASURES = ("actual", "planned", "downtime", "waste", "raw")


def rollup(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
           by: Sequence[str] = ("plant_id",), count_rows: bool = False) -> DataFrame:
    """Null-safe measure sums per ``by`` + ``keys``; rows with a null key are dropped."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    aggs = measure_sums(measures)
    if count_rows:
        aggs = [F.count(F.lit(1)).alias("rows"), *aggs]
    return kept.groupBy(*by, *keys).agg(*aggs)


def with_day(df: DataFrame) -> DataFrame:
    """Dated rows with their calendar ``day``."""
    return df.where(F.col("Date").isNotNull()).withColumn("day", day_of("Date"))


def daily_series(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Output and downtime per day with data; missing days get no row."""
    return rollup(with_day(df), ["day"], ("actual", "downtime"), by)


DAILY_SERIES_SQL = """
SELECT plant_id, CAST(Date AS DATE) AS day,
       CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
       CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime
FROM shift_output WHERE Date IS NOT NULL GROUP BY 1, 2
"""


def daily_performance(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per day: five sums, efficiency and material yield ((raw - waste) / raw)."""
    r = rollup(with_day(df), ["day"], FIVE_MEASURES, by)
    return r.select(*by, "day", *FIVE_MEASURES,
                    safe_div("actual", "planned").alias("efficiency"),
                    safe_div(F.col("raw") - F.col("waste"), "raw").alias("yield"))


DAILY_PERFORMANCE_SQL = """
WITH t AS (
  SELECT plant_id, CAST(Date AS DATE) AS day,
         CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(Planned_Production_Units), 0) AS BIGINT) AS planned,
         CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime,
         coalesce(sum(Waste_Weight_kg), 0.0) AS waste,
         coalesce(sum(Raw_Material_Used_kg), 0.0) AS raw
  FROM shift_output WHERE Date IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency,
       CASE WHEN raw = 0 THEN 0.0 ELSE (raw - waste) / raw END AS yield
FROM t
"""


def product_performance(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per product name: five sums, efficiency, waste rate and share of the group's output."""
    r = rollup(df, ["Product_Name"], FIVE_MEASURES, by)
    total = F.sum("actual").over(Window.partitionBy(*by)) if by else F.sum("actual").over(Window.partitionBy())
    return r.select(*by, "Product_Name", *FIVE_MEASURES,
                    safe_div("actual", "planned").alias("efficiency"),
                    safe_div("waste", "raw").alias("waste_rate"),
                    ratio_or_null(F.col("actual"), total).alias("share"))


PRODUCT_PERFORMANCE_SQL = """
WITH t AS (
  SELECT plant_id, Product_Name,
         CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(Planned_Production_Units), 0) AS BIGINT) AS planned,
         CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime,
         coalesce(sum(Waste_Weight_kg), 0.0) AS waste,
         coalesce(sum(Raw_Material_Used_kg), 0.0) AS raw
  FROM shift_output WHERE Product_Name IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency,
       CASE WHEN raw = 0 THEN 0.0 ELSE waste / raw END AS waste_rate,
       CASE WHEN sum(actual) OVER (PARTITION BY plant_id) = 0 THEN NULL
            ELSE actual / sum(actual) OVER (PARTITION BY plant_id) END AS share
FROM t
"""


def shift_metrics_from(shifts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Efficiency, waste rate and downtime per unit from a shift rollup of the five sums."""
    return shifts.select(*by, "Shift", *FIVE_MEASURES,
                         safe_div("actual", "planned").alias("efficiency"),
                         safe_div("waste", "raw").alias("waste_rate"),
                         safe_div("downtime", "actual").alias("downtime_per_unit"))


def shift_performance(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per shift (exact text): five sums, efficiency, waste rate, downtime per unit."""
    return shift_metrics_from(rollup(df, ["Shift"], FIVE_MEASURES, by), by)


SHIFT_PERFORMANCE_SQL = """
WITH t AS (
  SELECT plant_id, Shift,
         CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(Planned_Production_Units), 0) AS BIGINT) AS planned,
         CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime,
         coalesce(sum(Waste_Weight_kg), 0.0) AS waste,
         coalesce(sum(Raw_Material_Used_kg), 0.0) AS raw
  FROM shift_output WHERE Shift IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency,
       CASE WHEN raw = 0 THEN 0.0 ELSE waste / raw END AS waste_rate,
       CASE WHEN actual = 0 THEN 0.0 ELSE downtime / actual END AS downtime_per_unit
FROM t
"""


def operator_performance(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per machine operator: output, plan and downtime with efficiency."""
    r = rollup(df, ["Machine_Operator_ID"], ("actual", "planned", "downtime"), by)
    return r.select(*by, "Machine_Operator_ID", "actual", "planned", "downtime",
                    safe_div("actual", "planned").alias("efficiency"))


OPERATOR_PERFORMANCE_SQL = """
WITH t AS (
  SELECT plant_id, Machine_Operator_ID,
         CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(Planned_Production_Units), 0) AS BIGINT) AS planned,
         CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime
  FROM shift_output WHERE Machine_Operator_ID IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency FROM t
"""


def product_shift_output(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Output per product name and shift, observed pairs only."""
    return rollup(df, ["Product_Name", "Shift"], ("actual",), by)


PRODUCT_SHIFT_OUTPUT_SQL = """
SELECT plant_id, Product_Name, Shift,
       CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual
FROM shift_output WHERE Product_Name IS NOT NULL AND Shift IS NOT NULL GROUP BY 1, 2, 3
"""


def downtime_by_reason(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Downtime minutes per non-null reason with its share of the group's reasoned downtime."""
    r = rollup(df, ["Downtime_Reason"], ("downtime",), by)
    total = F.sum("downtime").over(Window.partitionBy(*by))
    return r.select(*by, "Downtime_Reason", "downtime",
                    ratio_or_null(F.col("downtime"), total).alias("share"))


DOWNTIME_BY_REASON_SQL = """
WITH t AS (
  SELECT plant_id, Downtime_Reason, CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime
  FROM shift_output WHERE Downtime_Reason IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(downtime) OVER (PARTITION BY plant_id) = 0 THEN NULL
               ELSE downtime / sum(downtime) OVER (PARTITION BY plant_id) END AS share
FROM t
"""


def plant_rollups(df: DataFrame, by: Sequence[str] = ("plant_id",),
                  dimensions: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """One long table of totals overall ('all') and per value of each dimension.

    A single scan: every row fans out to one ``(dimension, value)`` pair per
    dimension plus ``('all', null)``, and one aggregation computes them all,
    combining partial sums before the shuffle.
    """
    pairs = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
          for d in dimensions],
    )
    fanned = (df.select(*by, "Actual_Production_Units", "Planned_Production_Units",
                        "Downtime_Minutes", "Waste_Weight_kg", "Raw_Material_Used_kg",
                        F.inline(pairs))
              .where((F.col("dimension") == "all") | F.col("value").isNotNull()))
    r = fanned.groupBy(*by, "dimension", "value").agg(
        F.count(F.lit(1)).alias("rows"), *measure_sums(FIVE_MEASURES))
    return r.select(*by, "dimension", "value", "rows", *FIVE_MEASURES,
                    safe_div("actual", "planned").alias("efficiency"))


PLANT_ROLLUPS_SQL = """
WITH f AS (
  SELECT plant_id, 'all' AS dimension, NULL::VARCHAR AS value, * EXCLUDE (plant_id) FROM shift_output
  UNION ALL SELECT plant_id, 'Shift', Shift, * EXCLUDE (plant_id) FROM shift_output WHERE Shift IS NOT NULL
  UNION ALL SELECT plant_id, 'Product_Name', Product_Name, * EXCLUDE (plant_id) FROM shift_output WHERE Product_Name IS NOT NULL
  UNION ALL SELECT plant_id, 'Machine_Operator_ID', Machine_Operator_ID, * EXCLUDE (plant_id) FROM shift_output WHERE Machine_Operator_ID IS NOT NULL
  UNION ALL SELECT plant_id, 'Downtime_Reason', Downtime_Reason, * EXCLUDE (plant_id) FROM shift_output WHERE Downtime_Reason IS NOT NULL),
t AS (
  SELECT plant_id, dimension, value, count(*) AS rows,
         CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(Planned_Production_Units), 0) AS BIGINT) AS planned,
         CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime,
         coalesce(sum(Waste_Weight_kg), 0.0) AS waste,
         coalesce(sum(Raw_Material_Used_kg), 0.0) AS raw
  FROM f GROUP BY 1, 2, 3)
SELECT *, CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency FROM t
"""


def operator_weekly_efficiency(df: DataFrame, by: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per operator and Sunday-ending week: shifts worked, output, plan and efficiency."""
    dated = with_day(df).where(F.col("Machine_Operator_ID").isNotNull()) \
        .withColumn("week_end", week_end("day"))
    r = dated.groupBy(*by, "Machine_Operator_ID", "week_end").agg(
        F.count(F.lit(1)).alias("shifts"), *measure_sums(("actual", "planned")))
    return r.select(*by, "Machine_Operator_ID", "week_end", "shifts", "actual", "planned",
                    safe_div("actual", "planned").alias("efficiency"))


OPERATOR_WEEKLY_EFFICIENCY_SQL = """
WITH t AS (
  SELECT plant_id, Machine_Operator_ID,
         CAST(date_trunc('week', CAST(Date AS DATE)) AS DATE) + 6 AS week_end,
         count(*) AS shifts,
         CAST(coalesce(sum(Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(Planned_Production_Units), 0) AS BIGINT) AS planned
  FROM shift_output WHERE Date IS NOT NULL AND Machine_Operator_ID IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency FROM t
"""


def line_utilization_weekly(df: DataFrame, by: Sequence[str] = ("plant_id", "Line_ID")) -> DataFrame:
    """Per line and Sunday-ending week: shift records, run and downtime minutes, utilization.

    utilization = run / (run + downtime), 0 when both are 0; rows with a null
    Date are left out.
    """
    dated = with_day(df).withColumn("week_end", week_end("day"))
    r = dated.groupBy(*by, "week_end").agg(F.count(F.lit(1)).alias("shifts"),
                                           *measure_sums(("run", "downtime")))
    return r.select(*by, "week_end", "shifts", "run", "downtime",
                    safe_div("run", F.col("run") + F.col("downtime")).alias("utilization"))


LINE_UTILIZATION_WEEKLY_SQL = """
WITH t AS (
  SELECT plant_id, Line_ID, CAST(date_trunc('week', CAST(Date AS DATE)) AS DATE) + 6 AS week_end,
         count(*) AS shifts,
         CAST(coalesce(sum(Total_Time_Run_Minutes), 0) AS BIGINT) AS run,
         CAST(coalesce(sum(Downtime_Minutes), 0) AS BIGINT) AS downtime
  FROM shift_output WHERE Date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN run + downtime = 0 THEN 0.0 ELSE run / (run + downtime) END AS utilization FROM t
"""
