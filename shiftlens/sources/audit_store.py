"""The append-only audit log of cell changes, stored as Parquet or CSV files.

``append_audit`` skips the records the log already holds, so retrying a job
appends nothing twice and completes a batch that was written in part.
``load_audit`` returns the six audit columns, typed; a missing or empty log
is an empty table with the same schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.schema import AUDIT_SCHEMA
from shiftlens.sources.csv_export import READ_NULL_MARKER

AUDIT_COLUMNS = tuple(f.name for f in AUDIT_SCHEMA.fields)
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in (schema or AUDIT_SCHEMA)])
        return (spark.read.options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARKER)
                .schema(text_schema).csv(path))
    return spark.read.parquet(path)


def _read_if_written(spark: SparkSession, path: str, fmt: str,
                     schema: T.StructType | None = None) -> DataFrame | None:
    try:
        return _read(spark, path, fmt, schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def load_audit(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The log's records with typed columns (timestamps parsed); empty if there is no log."""
    raw = _read_if_written(spark, path, fmt)
    if raw is None:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    if fmt == "csv":
        raw = raw.select(
            "user", F.to_timestamp_ntz("timestamp", F.lit(TIMESTAMP_TEXT)).alias("timestamp"),
            F.col("row_id").cast("bigint").alias("row_id"), "column_name", "old_value", "new_value")
    return raw.select(*AUDIT_COLUMNS)


def append_audit(spark: SparkSession, records: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append change records, creating the log if missing; records already logged are skipped.

    ``records`` carries ``batch_id`` plus the six audit columns, and
    optionally ``edit_id``, which is kept after ``batch_id``.
    """
    key = ["edit_id"] if "edit_id" in records.columns else ["batch_id", "row_id", "column_name"]
    stored = T.StructType([*AUDIT_SCHEMA.fields, *(T.StructField(c, T.StringType())
                                                   for c in ("batch_id", "edit_id") if c in records.columns)])
    logged = _read_if_written(spark, path, fmt, stored if fmt == "csv" else None)
    if logged is not None:
        known = logged.select(*(F.col(c).cast(records.schema[c].dataType).alias(c) for c in key)).distinct()
        records = records.join(known, key, "left_anti")
    extra = [c for c in ("batch_id", "edit_id") if c in records.columns]
    out = records.select(*AUDIT_COLUMNS, *extra)
    if fmt == "csv":
        out = out.withColumn("timestamp", F.date_format("timestamp", TIMESTAMP_TEXT))
        out.write.mode("append").options(**CSV_OPTIONS).csv(path)
    else:
        out.write.mode("append").parquet(path)
