"""Ingestion jobs: typed production records from CSV files and from uploaded CSV lines.

``run_ingest`` writes the typed table and the quarantine of bad lines with
their cause.  Row_IDs number the good lines densely in (file_name, line_no)
order, so a rerun over the same uploads gives every line the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.operators.indexing import with_row_index
from shiftlens.session import job_folder
from shiftlens.sources import uploads
from shiftlens.sources.production_csv import load_production
from shiftlens.sources.tables import read_table, stored

TYPED_COLUMNS = ("Row_ID", "file_name", "line_no", *uploads.KNOWN_COLUMNS)


def run_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    parsed_path = f"{out_dir}/parsed_lines"
    uploads.parse_data_lines(lines).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    quarantine_path = f"{out_dir}/quarantine"
    uploads.quarantined_lines(parsed).write.parquet(quarantine_path)
    typed = with_row_index(uploads.good_records(parsed), ["file_name", "line_no"], "Row_ID")
    typed_path = f"{out_dir}/production"
    typed.select(*TYPED_COLUMNS).write.parquet(typed_path)
    return {"parsed": parsed_path, "quarantine": quarantine_path, "production": typed_path}


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed shift records with dense file-order Row_IDs; bad lines go to quarantine."""
    paths = run_ingest(spark, read_table(spark, tables_dir, "upload_lines"),
                       job_folder(spark, "ingest"))
    return spark.read.parquet(paths["production"]).select(*TYPED_COLUMNS)


def upload_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: line counts by kind, unknown header columns and repeat delivery."""
    return uploads.file_summary(read_table(spark, tables_dir, "upload_lines"))


def load_production_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the production CSV files at ``path`` into one typed table with dense row ids, and write it."""
    return stored(load_production(spark, path), "production")
