"""Weekly output from a stream of records, with corrections taken into account.

A correction replaces figures that were counted before, so sums alone are not
enough to go on from.  The newest version of each record is stored; when one
arrives or is replaced, the figures of its line for that week are written anew.
A week of a line has a few dozen records, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import week_end
from shiftlens.schema import ACTUAL, PLANNED
from shiftlens.streaming.common import read_latest, run_available, staged, with_earlier, write_epoch

LINE_WEEK = ("plant_id", "Line_ID", "week_end")


def weekly_output(records: DataFrame, out_dir: str) -> None:
    """Process the records that are available and write the figures of the weeks they touch.

    A record is a plant, line, day and shift, or a single delivery if the shift
    is null; rows without a Date are left out.
    """
    day = F.to_date("Date")
    versions = records.where("Date is not null").select(
        "plant_id", "Line_ID", week_end(day).alias("week_end"),
        F.concat_ws(" ", day, F.coalesce(F.concat(F.lit("="), F.col("Shift")), F.col("entry_id").cast("string"))).alias("record"),
        F.struct("loaded_at", "entry_id", *(F.coalesce(F.col(c), F.lit(0)).alias(name)
                                            for c, name in ((ACTUAL, "actual"), (PLANNED, "planned")))).alias("version"))

    def update(batch: DataFrame, epoch: int) -> None:
        known = with_earlier(batch, f"{out_dir}/versions", epoch, LINE_WEEK)
        newest = staged(known.groupBy(*LINE_WEEK, "record").agg(F.max("version").alias("version")), f"{out_dir}/versions", epoch)
        figures = newest.groupBy(*LINE_WEEK).agg(F.count(F.lit(1)).alias("records"), F.sum("version.actual").alias("actual"),
                                                 F.sum("version.planned").alias("planned"))
        write_epoch(figures, f"{out_dir}/line_weeks", epoch)

    run_available(versions.writeStream.foreachBatch(update), f"{out_dir}/_checkpoints/versions")


def current_weekly_output(spark, out_dir: str) -> DataFrame:
    """Per plant and week: records, output, plan, and the output of the week before.

    That is 0 if the week before has no records, and null in the plant's first week.
    """
    weeks = read_latest(spark, f"{out_dir}/line_weeks", LINE_WEEK).groupBy("plant_id", "week_end").agg(
        *(F.sum(c).alias(c) for c in ("records", "actual", "planned")))
    before = F.lag(F.struct("week_end", "actual")).over(Window.partitionBy("plant_id").orderBy("week_end"))
    return weeks.withColumn("before", before).select(
        "plant_id", "week_end", "records", "actual", "planned",
        F.when(F.col("before.week_end") == F.date_sub("week_end", 7), F.col("before.actual"))
        .when(F.col("before").isNotNull(), 0).alias("prev_actual"))


WEEKLY_OUTPUT_SQL = """
WITH d AS (SELECT *, CAST(Date AS DATE) AS day, CAST(date_trunc('week', CAST(Date AS DATE)) AS DATE) + 6 AS week_end,
                  CASE WHEN Shift IS NULL THEN entry_id END AS alone FROM shift_output WHERE Date IS NOT NULL),
n AS (SELECT DISTINCT ON (plant_id, Line_ID, day, Shift, alone) * FROM d
      ORDER BY plant_id, Line_ID, day, Shift, alone, loaded_at DESC, entry_id DESC),
w AS (SELECT plant_id, week_end, count(*) AS records, coalesce(sum(Actual_Production_Units), 0)::BIGINT AS actual,
             coalesce(sum(Planned_Production_Units), 0)::BIGINT AS planned FROM n GROUP BY 1, 2)
SELECT w.*, CASE WHEN w.week_end > min(w.week_end) OVER (PARTITION BY w.plant_id) THEN coalesce(p.actual, 0) END AS prev_actual
FROM w LEFT JOIN w p ON p.plant_id = w.plant_id AND p.week_end = w.week_end - 7
"""
