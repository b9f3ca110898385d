"""What happens on a line from shift to shift: product changeovers and missing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.schema import DOWNTIME

SHIFTS = ("Morning", "Evening", "Night")     # in the order of the day


def _shift_number():
    """0 to 2 for the shifts of a day whatever their case and outer spaces, null for other text."""
    number = F.array_position(F.array(*(F.lit(s.lower()) for s in SHIFTS)), F.lower(F.trim("Shift"))) - 1
    return F.when(number >= 0, number)


def changeover_downtime(rows: DataFrame) -> DataFrame:
    """Per plant and pair of products, the downtime of shifts in which a line switches between them.

    Only the newest version of a record counts.  Each record of a line is a step
    from the product of the record before it; shifts without records are passed
    over.  ``stay_downtime`` is the mean when the plant keeps making the new
    product, null if it never does.
    """
    placed = rows.withColumn("day", F.to_date("Date")).withColumn("place", _shift_number()).where(
        "day is not null and place is not null")
    newest = placed.groupBy("plant_id", "Line_ID", "day", "place").agg(
        F.max_by(F.struct("Product_ID", DOWNTIME), F.struct("loaded_at", "entry_id")).alias("own"))
    line = Window.partitionBy("plant_id", "Line_ID").orderBy("day", "place")
    steps = newest.select("plant_id", F.lag("own.Product_ID").over(line).alias("from_product"),
                          F.col("own.Product_ID").alias("to_product"), F.col(f"own.{DOWNTIME}").alias("downtime"))
    pairs = steps.dropna().groupBy("plant_id", "from_product", "to_product").agg(
        F.count("*").alias("changeovers"), F.avg("downtime").alias("avg_downtime"))
    stays = F.max(F.when(F.col("from_product") == F.col("to_product"), F.col("avg_downtime"))).over(
        Window.partitionBy("plant_id", "to_product"))
    return pairs.withColumn("stay_downtime", stays).where("from_product <> to_product")


def missing_shifts(rows: DataFrame) -> DataFrame:
    """The shifts for which a line delivered no record, from its first day to its last.

    ``unplaced`` counts the day's records whose shift is null or unknown; one of
    them may be the missing record.  Days without any record follow from the gap
    to the next day that has one, so no calendar is joined.
    """
    number = _shift_number()
    days = rows.where("Date is not null").groupBy("plant_id", "Line_ID", F.to_date("Date").alias("first")).agg(
        F.collect_set(number).alias("covered"), F.count_distinct(F.when(number.isNull(), F.col("entry_id"))).alias("unplaced"))
    following = F.lead("first").over(Window.partitionBy("plant_id", "Line_ID").orderBy("first"))
    every = days.withColumn("next", following).select(
        "*", F.explode(F.sequence("first", F.coalesce(F.date_sub("next", 1), "first"))).alias("day"))
    own = F.col("day") == F.col("first")
    missing = F.filter(F.array(*(F.struct(F.lit(i).alias("place"), F.lit(s).alias("Shift")) for i, s in enumerate(SHIFTS))),
                       lambda s: ~own | ~F.array_contains("covered", s["place"].cast("bigint")))
    return every.select("plant_id", "Line_ID", "day", F.when(own, F.col("unplaced")).otherwise(0).alias("unplaced"),
                        F.explode(missing).alias("missing")).select("plant_id", "Line_ID", "day", "missing.Shift", "unplaced")


CHANGEOVER_DOWNTIME_SQL = """
WITH p AS (SELECT *, CAST(Date AS DATE) AS day, list_position(['morning', 'evening', 'night'], lower(trim(Shift))) AS place
           FROM shift_output WHERE Date IS NOT NULL AND lower(trim(Shift)) IN ('morning', 'evening', 'night')),
n AS (SELECT DISTINCT ON (plant_id, Line_ID, day, place) * FROM p
      ORDER BY plant_id, Line_ID, day, place, loaded_at DESC, entry_id DESC),
s AS (SELECT plant_id, lag(Product_ID) OVER (PARTITION BY plant_id, Line_ID ORDER BY day, place) AS from_product,
             Product_ID AS to_product, Downtime_Minutes AS downtime FROM n),
g AS (SELECT plant_id, from_product, to_product, count(*) AS changeovers, avg(downtime) AS avg_downtime FROM s
      WHERE from_product IS NOT NULL AND to_product IS NOT NULL AND downtime IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.*, k.avg_downtime AS stay_downtime
FROM g LEFT JOIN g k ON k.plant_id = g.plant_id AND k.from_product = g.to_product AND k.to_product = g.to_product
WHERE g.from_product <> g.to_product
"""

MISSING_SHIFTS_SQL = """
WITH d AS (SELECT plant_id, Line_ID, CAST(Date AS DATE) AS day, lower(trim(Shift)) AS shift, entry_id
           FROM shift_output WHERE Date IS NOT NULL),
c AS (SELECT plant_id, Line_ID, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM d GROUP BY 1, 2),
u AS (SELECT plant_id, Line_ID, day, count(DISTINCT entry_id) AS n FROM d
      WHERE shift IS NULL OR shift NOT IN ('morning', 'evening', 'night') GROUP BY 1, 2, 3)
SELECT c.plant_id, c.Line_ID, c.day, s.Shift, coalesce(u.n, 0) AS unplaced
FROM c CROSS JOIN (VALUES ('Morning'), ('Evening'), ('Night')) s(Shift)
LEFT JOIN u ON u.plant_id = c.plant_id AND u.Line_ID = c.Line_ID AND u.day = c.day
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.plant_id = c.plant_id AND d.Line_ID = c.Line_ID AND d.day = c.day
                  AND d.shift = lower(s.Shift))
"""
