"""Totals and written insights for every saved report request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.columns import kpi_ratios, week_end
from shiftlens.operators.day_blocks import DaySums, selection_sums
from shiftlens.operators.narrative import NO_DATA_TEXT, insights_from
from shiftlens.operators.requests import MATCH_SQL
from shiftlens.sources.tables import stored

REPORT_MEASURES = ("actual", "planned", "raw", "waste", "downtime", "run")


def scheduled_reports(sums: DaySums, requests: DataFrame) -> DataFrame:
    """Per request: row count, the six totals and KPIs of the rows it selects (zeros if none)."""
    totals = selection_sums(sums, requests, ["request_id"])
    every = requests.select("request_id").join(totals, "request_id", "left")
    filled = every.select(
        "request_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(m, F.lit(0.0 if m in ("raw", "waste") else 0))
          .cast("double" if m in ("raw", "waste") else "bigint").alias(m) for m in REPORT_MEASURES])
    return filled.select("request_id", "rows", *REPORT_MEASURES, *kpi_ratios())


def _largest(found: DataFrame, dimension: str, measure: str) -> DataFrame:
    """Per request, the value with the largest sum (ties: the first in ascending order), and the sum."""
    best = found.where(F.col(dimension).isNotNull()).groupBy("request_id", dimension).agg(F.sum(measure).alias(measure))
    return best.groupBy("request_id").agg(F.min(F.struct(-F.col(measure), F.col(dimension))).alias("best")).select(
        "request_id", (-F.col("best.col1")).alias(measure), F.col(f"best.{dimension}").alias(dimension))


def request_insights(sums: DaySums, requests: DataFrame) -> DataFrame:
    """Per request: how many rows it selects, and the dashboard's insights for them or its notice.

    The trend compares the last two Sunday-ending weeks of the selected rows.
    They are known once the rows are found, and are summed as two more selections.
    """
    found = stored(selection_sums(sums, requests, ["request_id"], ["Product_Name", "Downtime_Reason"]), "request_sums")
    totals = found.groupBy("request_id").agg(F.sum("rows").alias("_rows"), week_end(F.min("first_day")).alias("first_week"),
                                             week_end(F.max("last_day")).alias("last_week"))
    weeks = requests.join(totals.where("first_week < last_week").select("request_id", "last_week"), "request_id")
    # A request's own range, if it has one, may begin or end within the week.
    ranged = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    weeks = weeks.withColumn("ago", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "sunday", F.date_sub("last_week", F.col("ago") * 7)).withColumns({
            "start_date": F.greatest(F.date_sub("sunday", 6), F.when(ranged, F.col("start_date"))),
            "end_date": F.least("sunday", F.when(ranged, F.col("end_date")))})
    output = selection_sums(sums, weeks, ["request_id", "ago"]).groupBy("request_id").agg(
        F.sum(F.when(F.col("ago") == 0, F.col("actual"))).alias("last"),
        F.coalesce(F.sum(F.when(F.col("ago") == 1, F.col("actual"))), F.lit(0)).alias("previous"))
    change = F.try_divide((F.col("last") - F.col("previous")).cast("double"), F.col("previous").cast("double")) * 100
    trend = output.select("request_id", change.alias("change_pct"), F.when(F.col("previous") == 0, "previous_zero")
                          .when(change >= 0, "increased").otherwise("decreased").alias("outcome"))
    groups = requests.select("request_id").join(totals, "request_id", "left").withColumn("_rows", F.coalesce("_rows", F.lit(0)))
    texts = insights_from(groups, trend, _largest(found, "Product_Name", "actual").withColumnRenamed("Product_Name", "best_product"),
                          _largest(found, "Downtime_Reason", "downtime"), ["request_id"])
    return groups.join(texts, "request_id").select("request_id", F.col("_rows").alias("rows"), "insights")


SCHEDULED_REPORTS_SQL = f"""
WITH t AS (
  SELECT r.request_id, count(s.plant_id) AS rows,
         CAST(coalesce(sum(s.Actual_Production_Units), 0) AS BIGINT) AS actual,
         CAST(coalesce(sum(s.Planned_Production_Units), 0) AS BIGINT) AS planned,
         coalesce(sum(s.Raw_Material_Used_kg), 0.0) AS raw,
         coalesce(sum(s.Waste_Weight_kg), 0.0) AS waste,
         CAST(coalesce(sum(s.Downtime_Minutes), 0) AS BIGINT) AS downtime,
         CAST(coalesce(sum(s.Total_Time_Run_Minutes), 0) AS BIGINT) AS run
  FROM report_requests r LEFT JOIN shift_output s ON {MATCH_SQL}
  GROUP BY r.request_id)
SELECT *,
  CASE WHEN planned = 0 THEN 0.0 ELSE actual / planned END AS efficiency,
  CASE WHEN raw = 0 THEN 0.0 ELSE (raw - waste) / raw END AS yield_rate,
  CASE WHEN run + downtime = 0 THEN 0.0 ELSE run / (run + downtime) END AS utilization
FROM t
"""

REQUEST_INSIGHTS_SQL = f"""
WITH m AS (
  SELECT r.request_id, CAST(date_trunc('week', CAST(s.Date AS DATE)) AS DATE) + 6 AS week,
         s.Product_Name AS product, s.Downtime_Reason AS reason,
         coalesce(s.Actual_Production_Units, 0) AS actual, coalesce(s.Downtime_Minutes, 0) AS downtime
  FROM report_requests r JOIN shift_output s ON {MATCH_SQL}),
t AS (SELECT request_id, count(*) AS rows, min(week) AS first_week, max(week) AS last_week FROM m GROUP BY 1),
w AS (SELECT t.request_id, any_value(t.rows) AS rows, any_value(first_week) AS first_week, any_value(last_week) AS last_week,
             coalesce(sum(actual) FILTER (WHERE week = last_week), 0) AS last,
             coalesce(sum(actual) FILTER (WHERE week = last_week - 7), 0) AS previous
      FROM t JOIN m ON m.request_id = t.request_id GROUP BY 1),
p AS (SELECT DISTINCT ON (request_id) request_id, product
      FROM (SELECT request_id, product, sum(actual) AS n FROM m WHERE product IS NOT NULL GROUP BY 1, 2)
      ORDER BY request_id, n DESC, product),
c AS (SELECT DISTINCT ON (request_id) request_id, reason, n
      FROM (SELECT request_id, reason, sum(downtime) AS n FROM m WHERE reason IS NOT NULL GROUP BY 1, 2)
      ORDER BY request_id, n DESC, reason)
SELECT r.request_id, coalesce(w.rows, 0) AS rows, CASE WHEN w.rows IS NULL THEN '{NO_DATA_TEXT}' ELSE concat_ws(' | ',
  CASE WHEN w.first_week IS NULL OR w.first_week = w.last_week
         THEN 'Production Trend: Only one or less weeks of data available in the current filter selection for trend analysis.'
       WHEN w.previous = 0 THEN 'Production Trend: Comparison to previous period is not possible (zero production).'
       ELSE 'Production Trend: Total output has **' || CASE WHEN w.last < w.previous THEN 'decreased' ELSE 'increased' END
            || ' by ' || format('{{:.1f}}', abs((w.last - w.previous)::DOUBLE / w.previous::DOUBLE * 100))
            || '%** compared to the previous reporting period.' END,
  'Highest Volume: **' || p.product || '** is the highest produced product.',
  'Actionable Insight: The primary cause of stoppages is **' || c.reason || '**, accounting for **'
    || format('{{:,.0f}}', c.n::DOUBLE) || ' minutes** of downtime.') END AS insights
FROM report_requests r LEFT JOIN w ON r.request_id = w.request_id
LEFT JOIN p ON r.request_id = p.request_id LEFT JOIN c ON r.request_id = c.request_id
"""
