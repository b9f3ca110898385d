"""Weekly output forecasts per plant and line.

Each series is the line's output per Sunday-ending week, with empty weeks
inside its span as zero; a corrected shift counts once, in its newest delivery.
A least-squares linear trend is fitted to the whole history, in which a week
counts half as much as one ``half_life`` weeks later, and extended ``horizon``
weeks ahead; the residual standard deviation gives an approximate 80% band.
The fit needs only weighted sums per series, so it is one grouped aggregation
over the weekly rollup, whatever the size of the plant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.columns import week_end
from shiftlens.operators.quality import newest_deliveries
from shiftlens.operators.rollups import with_day

SERIES = ("plant_id", "Line_ID")
HALF_LIFE_WEEKS = 8
HORIZON_WEEKS = 4
BAND_Z = 1.2816  # two-sided 80% normal interval


def weekly_series(rows: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Output per series and week, gap weeks filled with zero, with week number ``t`` and ``age`` in weeks."""
    dated = with_day(newest_deliveries(rows)).withColumn("week_end", week_end("day"))
    weekly = dated.groupBy(*series, "week_end").agg(
        F.coalesce(F.sum("Actual_Production_Units"), F.lit(0)).cast("bigint").alias("actual"))
    spine = (weekly.groupBy(*series)
             .agg(F.min("week_end").alias("_first"), F.max("week_end").alias("_last"))
             .select(*series, "_first", "_last",
                     F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_end")))
    filled = spine.join(weekly, [*series, "week_end"], "left")
    return filled.select(
        *series, "week_end",
        (F.datediff("week_end", "_first") / 7).cast("int").alias("t"),
        (F.datediff("_last", "week_end") / 7).cast("int").alias("age"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))


def output_forecast(rows: DataFrame, series: Sequence[str] = SERIES, half_life: float = HALF_LIFE_WEEKS,
                    horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast output for the ``horizon`` weeks after each series' last week."""
    w = F.pow(F.lit(0.5), F.col("age") / F.lit(half_life))
    # Weeks are counted back from the last one, so old weeks cannot swamp the sums.
    t, y = -F.col("age").cast("double"), F.col("actual").cast("double")
    fit = weekly_series(rows, series).groupBy(*series).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), F.sum(w * w).alias("sww"),
        F.sum(w * t).alias("st"), F.sum(w * y).alias("sy"), F.sum(w * t * t).alias("stt"),
        F.sum(w * t * y).alias("sty"), F.sum(w * y * y).alias("syy"), F.max("week_end").alias("last_week_end"))
    denom = F.col("sw") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(
        (F.col("sw") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("sw"))
    # Residual sum of squares from the sums, over the weeks' effective number less two.
    sse = F.col("syy") - F.col("intercept") * F.col("sy") - F.col("slope") * F.col("sty")
    weeks = F.col("sw") * F.col("sw") / F.col("sww")
    resid_sd = F.when(weeks > 2, F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("sw") * weeks / (weeks - 2))) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("resid_sd", resid_sd)
    ahead = fit.select(*series, "n", "slope", "intercept", "resid_sd", "last_week_end",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    point = F.col("intercept") + F.col("slope") * F.col("weeks_ahead")
    forecast = F.greatest(point, F.lit(0.0))
    return ahead.select(
        *series, F.date_add("last_week_end", F.col("weeks_ahead") * 7).alias("week_end"),
        F.col("weeks_ahead").cast("bigint").alias("weeks_ahead"),
        forecast.alias("forecast"),
        F.greatest(point - F.lit(BAND_Z) * F.col("resid_sd"), F.lit(0.0)).alias("low"),
        (point + F.lit(BAND_Z) * F.col("resid_sd")).alias("high"),
        F.col("n").cast("bigint").alias("history_weeks"), "slope")
