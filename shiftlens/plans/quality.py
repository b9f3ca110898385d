"""Data-quality and coverage jobs over the production records.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import anomalies, quality, sketches
from shiftlens.session import job_folder
from shiftlens.sources.tables import read_table, shift_output


def run_record_checks(spark: SparkSession, rows: DataFrame, catalog: DataFrame,
                      out_dir: str) -> dict[str, str]:
    """Write passing records to a clean table and failing ones, with their checks, to quarantine."""
    checked_path = f"{out_dir}/checked"
    quality.record_checks(rows, catalog).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    checked.where(F.size("checks") == 0).drop("checks").write.parquet(clean_path)
    checked.where(F.size("checks") > 0).write.parquet(quarantine_path)
    return {"checked": checked_path, "clean": clean_path, "quarantine": quarantine_path}


def validate_shift_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and failed physical or reference check; writes clean and quarantine tables."""
    paths = run_record_checks(spark, shift_output(spark, tables_dir),
                              read_table(spark, tables_dir, "product_catalog"),
                              job_folder(spark, "record_checks"))
    return quality.failed_checks(spark.read.parquet(paths["quarantine"]))


def catalog_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed product names that differ from the catalog, and whether only in form."""
    return quality.catalog_mismatches(shift_output(spark, tables_dir),
                                      read_table(spark, tables_dir, "product_catalog"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: records arriving within a day, a week, or later after their production day."""
    return quality.late_arrivals(shift_output(spark, tables_dir))


def approx_distinct_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and month: rows and an estimated count of distinct machine operators."""
    return sketches.approx_distinct_operators(shift_output(spark, tables_dir))


def approx_output_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant: approximate quartiles of output per shift record."""
    return sketches.approx_output_quantiles(shift_output(spark, tables_dir))


def output_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift records whose output, waste rate or downtime is far from their line and product norm."""
    return anomalies.output_anomalies(shift_output(spark, tables_dir))
