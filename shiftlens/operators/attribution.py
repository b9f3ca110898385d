"""Fair comparisons and causes: output against what is usual, and changes split by what drove them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import day_start_literal, ratio_or_null, safe_div, week_end
from shiftlens.schema import ACTUAL, PLANNED
from shiftlens.sources.tables import stored

DRIVERS = ("Line_ID", "Shift", "Product_Name", "Machine_Operator_ID")


def operator_adjusted_performance(rows: DataFrame) -> DataFrame:
    """Each operator's output against what their plant usually makes of the same plans.

    The usual rate is actual over planned output of all rows with the same line,
    product and shift.  Rows are summed per operator first, so the largest of
    these groups is as long as its list of operators.
    """
    group = ("plant_id", "Line_ID", "Product_ID", "Shift")
    own = rows.dropna(subset=[PLANNED, ACTUAL]).groupBy(*group, "Machine_Operator_ID").agg(
        F.count("*").alias("shifts"), F.sum(ACTUAL).alias("actual"), F.sum(PLANNED).alias("planned"))
    whole = Window.partitionBy(*group)
    rate = safe_div(F.sum("actual").over(whole), F.sum("planned").over(whole))
    per_operator = own.withColumn("expected", F.col("planned") * rate).where("Machine_Operator_ID is not null").groupBy(
        "plant_id", "Machine_Operator_ID").agg(*(F.sum(c).alias(c) for c in ("shifts", "actual", "expected")))
    return per_operator.withColumn("index", ratio_or_null("actual", "expected"))


def output_change_drivers(rows: DataFrame) -> DataFrame:
    """The change in output between each plant's last two weeks, by line, shift, product and operator.

    Per dimension the changes add up to the plant's.  ``planned_change`` tells
    how much of it was planned; ``rank`` orders a dimension's values by the size
    of their change.  Plants with records in one week only are left out.
    """
    day = F.to_date("Date")
    spans = stored(rows.groupBy("plant_id").agg(week_end(F.min(day)).alias("first_week"), week_end(F.max(day)).alias("last_week"))
                   .where("first_week < last_week").drop("first_week"), "last_weeks")
    # The earliest of the weeks bounds the rows that are read.
    begin = spans.agg(F.date_sub(F.min("last_week"), 13)).first()[0]
    recent = rows.where(F.col("Date") >= day_start_literal(begin)) if begin else rows.where("false")
    ago = F.date_diff("last_week", week_end(F.to_date("Date")))
    sums = recent.join(spans, "plant_id").withColumn("ago", ago).where("ago in (0, 7)").groupBy("plant_id", *DRIVERS).agg(
        *(F.coalesce(F.sum(F.when(F.col("ago") == n, F.col(c))), F.lit(0)).alias(name)
          for name, n, c in (("last_actual", 0, ACTUAL), ("prev_actual", 7, ACTUAL), ("last_planned", 0, PLANNED),
                             ("prev_planned", 7, PLANNED))))
    values = F.inline(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRIVERS)))
    by_value = sums.select("plant_id", values, "last_actual", "prev_actual", "last_planned", "prev_planned").groupBy(
        "plant_id", "dimension", "value").agg(*(F.sum(c).alias(c) for c in ("last_actual", "prev_actual", "last_planned", "prev_planned")))
    change = F.col("last_actual") - F.col("prev_actual")
    order = Window.partitionBy("plant_id", "dimension").orderBy(F.abs(change).desc(), F.col("value").asc_nulls_last())
    return by_value.select("plant_id", "dimension", "value", "prev_actual", "last_actual", change.alias("change"),
                           (F.col("last_planned") - F.col("prev_planned")).alias("planned_change"),
                           F.row_number().over(order).cast("bigint").alias("rank"))


OPERATOR_ADJUSTED_PERFORMANCE_SQL = """
WITH r AS (SELECT *, sum(Actual_Production_Units) OVER g AS a, sum(Planned_Production_Units) OVER g AS p
           FROM shift_output WHERE Planned_Production_Units IS NOT NULL AND Actual_Production_Units IS NOT NULL
           WINDOW g AS (PARTITION BY plant_id, Line_ID, Product_ID, Shift)),
o AS (SELECT plant_id, Machine_Operator_ID, count(*) AS shifts, sum(Actual_Production_Units)::BIGINT AS actual,
             sum(Planned_Production_Units * CASE WHEN p = 0 THEN 0 ELSE a::DOUBLE / p::DOUBLE END) AS expected
      FROM r WHERE Machine_Operator_ID IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN expected <> 0 THEN actual / expected END AS "index" FROM o
"""

OUTPUT_CHANGE_DRIVERS_SQL = """
WITH d AS (SELECT *, CAST(date_trunc('week', CAST(Date AS DATE)) AS DATE) + 6 AS week FROM shift_output WHERE Date IS NOT NULL),
s AS (SELECT plant_id, max(week) AS last FROM d GROUP BY 1 HAVING min(week) < max(week)),
t AS (SELECT d.*, last FROM d JOIN s ON d.plant_id = s.plant_id WHERE week IN (last, last - 7)),
v AS (""" + "\nUNION ALL ".join(f"""SELECT plant_id, '{d}' AS dimension, {d} AS value, week = last AS is_last,
        Actual_Production_Units AS a, Planned_Production_Units AS p FROM t""" for d in DRIVERS) + """),
g AS (SELECT plant_id, dimension, value, coalesce(sum(a) FILTER (WHERE NOT is_last), 0)::BIGINT AS prev_actual,
             coalesce(sum(a) FILTER (WHERE is_last), 0)::BIGINT AS last_actual,
             (coalesce(sum(p) FILTER (WHERE is_last), 0) - coalesce(sum(p) FILTER (WHERE NOT is_last), 0))::BIGINT AS planned_change
      FROM v GROUP BY 1, 2, 3)
SELECT plant_id, dimension, value, prev_actual, last_actual, last_actual - prev_actual AS change, planned_change,
       row_number() OVER (PARTITION BY plant_id, dimension ORDER BY abs(last_actual - prev_actual) DESC, value ASC NULLS LAST) AS rank
FROM g
"""
