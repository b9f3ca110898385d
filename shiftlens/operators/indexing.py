"""Dense, ordered row numbers without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task, and a window partitioned by a hot key does the same for that key.
Instead, the rows are range-partitioned and sorted by the order (balanced
ranges, even when one key holds a third of the rows), each row takes its
position inside its range from ``monotonically_increasing_id``, and a tiny
table of per-range row counts gives each range its starting offset.  The
sorted frame is checkpointed to the shared checkpoint folder first, so the
counts and the positions come from the same materialised rows, and a lost
executor re-reads that table instead of re-sorting.  Counting reads only the
id column of the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.session import job_folder

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | position


def with_row_index(df: DataFrame, order: Sequence[str | Column], name: str = "row_index",
                   start: int = 0, total_name: str | None = None) -> DataFrame:
    """Add ``name`` numbering rows densely from ``start`` in ``order``.

    Rows that tie on ``order`` take consecutive numbers in an unspecified
    order.  With ``total_name``, the total row count is added as well.
    """
    spark = df.sparkSession
    # The input position breaks ties, so even a run of identical keys (many
    # copies of one row) is split across sort ranges.
    tie = F.monotonically_increasing_id()
    ordered = (df.withColumn("_ix_tie", tie).orderBy(*order, "_ix_tie").drop("_ix_tie")
               .withColumn("_ix_mid", F.monotonically_increasing_id()))
    # Materialise the numbered sort once, so the per-range counts and the
    # positions come from the same rows (and a lost task re-reads this table).
    pinned_path = job_folder(spark, "row_index")
    ordered.write.parquet(pinned_path)
    pinned = spark.read.parquet(pinned_path)
    with_part = pinned.withColumn("_ix_part", F.shiftright("_ix_mid", _LOCAL_BITS))
    counts = with_part.groupBy("_ix_part").agg(F.count(F.lit(1)).alias("_ix_n"))
    before = Window.orderBy("_ix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ix_part",
        F.coalesce(F.sum("_ix_n").over(before), F.lit(0)).alias("_ix_offset"),
        F.sum("_ix_n").over(Window.partitionBy()).alias("_ix_total"),
    )
    # One row per sort range: bounded by the shuffle partition count.
    joined = with_part.join(F.broadcast(offsets), "_ix_part")
    local = F.col("_ix_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = joined.withColumn(name, (F.col("_ix_offset") + local + F.lit(start)).cast("bigint"))
    if total_name:
        out = out.withColumn(total_name, F.col("_ix_total").cast("bigint"))
    return out.drop("_ix_mid", "_ix_part", "_ix_offset", "_ix_total")
