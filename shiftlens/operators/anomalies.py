"""Anomalous shift records: output, waste rate or downtime far from their line and product norm.

For each (plant, line, product) group and metric, the norm is the median and
the spread comes from the median absolute deviation (MAD), or from the mean
absolute deviation where more than half the values equal the median.  Both are
blended with the product's norm and spread over all lines, which counts as much
as ``WIDER_ROWS`` records of the group: small groups lean on the product, large
ones on themselves, and every record is judged.  A record is flagged when its
distance from the norm exceeds the threshold in units of the spread.  A
corrected shift counts once, in its newest delivery.

Medians come from ``percentile_approx`` (a mergeable quantile summary, exact
for groups smaller than its accuracy), so one very large group costs no more
memory than a small one; group statistics are a few rows per group and are
joined back to the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.columns import safe_div
from shiftlens.operators.quality import newest_deliveries

GROUP = ("plant_id", "Line_ID", "Product_ID")
THRESHOLD = 3.5
WIDER = ("Product_ID",)
WIDER_ROWS = 8
ACCURACY = 10_000


def metric_values(rows: DataFrame) -> DataFrame:
    """One row per record and metric: output units, waste rate (waste / raw) and downtime."""
    records = newest_deliveries(rows).where(
        F.col("plant_id").isNotNull() & F.col("Line_ID").isNotNull() & F.col("Product_ID").isNotNull())
    metrics = F.array(
        F.struct(F.lit("output").alias("metric"),
                 F.col("Actual_Production_Units").cast("double").alias("value")),
        F.struct(F.lit("waste_rate").alias("metric"),
                 F.when(F.col("Raw_Material_Used_kg") > 0,
                        safe_div("Waste_Weight_kg", "Raw_Material_Used_kg")).alias("value")),
        F.struct(F.lit("downtime").alias("metric"),
                 F.col("Downtime_Minutes").cast("double").alias("value")),
    )
    return (records.select("entry_id", *GROUP, "Date", F.inline(metrics))
            .where(F.col("value").isNotNull()))


def _norms(values: DataFrame, keys: Sequence[str], accuracy: int) -> DataFrame:
    """Rows, median, MAD and robust standard deviation of every group."""
    medians = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"))
    deviation = F.abs(F.col("value") - F.col("median"))
    spread = values.join(medians, [*keys]).groupBy(*keys).agg(
        F.percentile_approx(deviation, 0.5, accuracy).alias("mad"), F.avg(deviation).alias("_mean_dev"))
    scale = (F.when(F.col("mad") > 0, F.col("mad") / F.lit(0.6745))
             .otherwise(F.col("_mean_dev") * F.lit(1.2533)))
    return medians.join(spread, [*keys]).select(*keys, "group_rows", "median", "mad", scale.alias("scale"))


def output_anomalies(rows: DataFrame, group: Sequence[str] = GROUP, wider: Sequence[str] = WIDER,
                     threshold: float = THRESHOLD, wider_rows: int = WIDER_ROWS,
                     accuracy: int = ACCURACY) -> DataFrame:
    """Flagged (record, metric) pairs with the value, the blended norm and spread, and the score."""
    values = metric_values(rows)
    own = _norms(values, [*group, "metric"], accuracy)
    whole = _norms(values, [*wider, "metric"], accuracy).select(
        *wider, "metric", F.col("median").alias("_wide_median"), F.col("scale").alias("_wide_scale"))
    share = F.col("group_rows") / (F.col("group_rows") + F.lit(wider_rows))
    norms = own.join(whole, [*wider, "metric"]).select(
        *group, "metric", (share * F.col("median") + (1 - share) * F.col("_wide_median")).alias("norm"),
        (share * F.col("scale") + (1 - share) * F.col("_wide_scale")).alias("spread"))
    scored = (values.join(norms, [*group, "metric"]).where(F.col("spread") > 0)
              .withColumn("score", (F.col("value") - F.col("norm")) / F.col("spread")))
    return scored.where(F.abs("score") > threshold).select(
        "entry_id", *group, "Date", "metric", "value", "norm", "spread", "score",
        F.when(F.col("score") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"))
