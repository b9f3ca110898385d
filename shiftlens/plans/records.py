"""Jobs over record versions, line flow and what drives output.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftlens.operators import attribution, line_flow, record_versions
from shiftlens.sources.tables import read_table, shift_output, stored

# The older of the two states that ``snapshot_diff`` compares.
COMPARED_SINCE = dt.datetime(2024, 7, 1)


def curated_shift_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table that analysis should read: every record once, newest version, consistent labels."""
    return stored(record_versions.curated_records(shift_output(spark, tables_dir),
                                                  read_table(spark, tables_dir, "product_catalog")), "curated_records")


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records added and cells changed since the table's state at mid-2024."""
    rows = shift_output(spark, tables_dir)
    return record_versions.snapshot_diff(stored(record_versions.snapshot(rows, COMPARED_SINCE), "old_snapshot"),
                                         stored(record_versions.snapshot(rows), "new_snapshot"))


def weekly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and week, how output changed after the weekly report was due."""
    return record_versions.weekly_restatements(shift_output(spark, tables_dir))


def changeover_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and pair of products, the downtime when a line switches between them."""
    return line_flow.changeover_downtime(shift_output(spark, tables_dir))


def missing_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shifts for which a line delivered no record."""
    return line_flow.missing_shifts(shift_output(spark, tables_dir))


def operator_adjusted_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators' output against what their plant usually makes of the same plans."""
    return attribution.operator_adjusted_performance(shift_output(spark, tables_dir))


def output_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines, shifts, products and operators drove the change between a plant's last two weeks."""
    return attribution.output_change_drivers(shift_output(spark, tables_dir))
