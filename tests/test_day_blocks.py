"""Ranges of days as blocks of doubling length."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.day_blocks import covering_blocks, day_sums, selection_sums
from shiftlens.schema import MEASURE_ALIASES
from shiftlens.sources import tables


def test_blocks_cover_every_range_once_and_are_few(spark):
    first = dt.date(1969, 12, 20)
    ranges = [(first + dt.timedelta(days=a), first + dt.timedelta(days=a + n)) for a in range(0, 40, 3) for n in range(0, 70, 4)]
    ranges.append((first, first + dt.timedelta(days=1000)))
    rows = spark.createDataFrame(ranges, "a date, b date").withColumn("blocks", covering_blocks(F.col("a"), F.col("b"), 11)).collect()
    for row in rows:
        days = [d for level, block in row.blocks for d in range(block << level, (block + 1) << level)]
        begin = (row.a - dt.date(1970, 1, 1)).days
        assert sorted(days) == list(range(begin, begin + (row.b - row.a).days + 1))
        assert len(row.blocks) <= 2 * 11


def test_sums_take_little_more_room_than_the_records(spark):
    rows = spark.range(4000).select(
        F.format_string("P%s", F.col("id") % 20).alias("plant_id"), F.format_string("O%s", F.col("id") % 7).alias("Machine_Operator_ID"),
        F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, cast(id div 40 as int))").alias("Date"),
        F.lit("Day").alias("Shift"), F.format_string("Crisps %s", F.col("id") % 40).alias("Product_Name"),
        F.lit(None).cast("string").alias("Downtime_Reason"), *(F.lit(1).alias(c) for c in MEASURE_ALIASES.values()))
    stored = [table.count() for table in vars(day_sums(rows)).values() if isinstance(table, DataFrame)]
    assert max(stored) <= 4000 and sum(stored) <= 3 * 4000


def test_results_of_many_requests_are_written_by_many_tasks(spark, tmp_path):
    tables.write_per_request(spark.range(60).select(F.col("id").alias("request_id"), F.lit(1).alias("rows")), str(tmp_path / "results"))
    written = [file.name.split("-")[1] for file in tmp_path.glob("results/request_id=*/part-*.parquet")]
    assert len(written) == 60 and len(set(written)) > 1


def test_selections_meet_the_sums_by_period_and_not_by_day(spark):
    rows = spark.createDataFrame(
        [(plant, operator, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), 1)
         for plant, operator in (("P1", "O1"), (None, "O1"), ("P2", None)) for day in range(100)] + [("P1", "O1", None, 1)],
        "plant_id string, Machine_Operator_ID string, Date timestamp_ntz, n int").select(
        "plant_id", "Machine_Operator_ID", "Date", F.lit("Day").alias("Shift"), F.lit("Crisps").alias("Product_Name"),
        F.lit("Jam").alias("Downtime_Reason"), *(F.col("n").alias(c) for c in MEASURE_ALIASES.values()))
    start, end = dt.date(2024, 1, 10), dt.date(2024, 3, 30)
    requests = spark.createDataFrame(
        [(1, "P1", start, end, None), (2, None, start, end, ["O1", "O1"]), (3, None, None, end, ["O1", None]), (4, "P1", end, start, None),
         (5, "P1", start, None, ["O1"]), (6, None, start, end, None), (7, "P2", start, end, [])],
        "request_id long, plant_id string, start_date date, end_date date, operators array<string>").select(
        "*", *(F.lit(None).cast("array<string>").alias(c) for c in ("shifts", "products", "reasons")))
    sums = day_sums(rows)
    for by in ([], ["Product_Name"]):
        found = selection_sums(sums, requests, ["request_id"], by)
        assert {r.request_id: r.rows for r in found.collect()} == {1: 81, 2: 162, 3: 301, 5: 101, 6: 243}
        joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
        assert joins and not any("= day#" in line for line in joins)
