"""Approximate distinct counts and quantiles for fast coverage and distribution views.

Both are mergeable sketches (HyperLogLog++ registers, quantile summaries)
that Spark builds per partition and merges after the shuffle, so their cost
stays linear in the rows and their memory fixed per group, however large a
plant is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.columns import day_of, month_start
from shiftlens.schema import ACTUAL

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate within 5% of the truth at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_operators(rows: DataFrame, by: Sequence[str] = ("plant_id",),
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group and month of dated rows: exact row count and estimated distinct operators."""
    dated = rows.where(F.col("Date").isNotNull()).withColumn("month", month_start(day_of("Date")))
    return dated.groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("Machine_Operator_ID", rsd).cast("bigint").alias("operators_est"),
    )


def approx_output_quantiles(rows: DataFrame, by: Sequence[str] = ("plant_id",),
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: count and approximate quartiles of output per shift record."""
    present = rows.where(F.col(ACTUAL).isNotNull())
    q = F.percentile_approx(ACTUAL, [0.25, 0.5, 0.75], accuracy)
    agg = present.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n",
                      F.col("_q")[0].cast("bigint").alias("p25"),
                      F.col("_q")[1].cast("bigint").alias("p50"),
                      F.col("_q")[2].cast("bigint").alias("p75"))
