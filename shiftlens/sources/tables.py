"""Readers for the Parquet tables of a production data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.session import job_folder

TABLES = (
    "shift_output", "upload_lines", "cell_edits", "audit_log", "chat_turns",
    "report_requests", "product_catalog",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table lazily; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def shift_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shift_output")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and return the written table.

    Steps that several later ones read run once, lost tasks reread them, and the
    optimiser knows their size.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_per_request(df: DataFrame, path: str, *order: str) -> None:
    """Write ``df`` partitioned by ``request_id``, each request's rows in one or a few files.

    Every request is a folder of its own, and making folders takes longer than
    writing small results.  A fixed number of ranges keeps many tasks at it.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(tasks, "request_id", *order)
     .write.mode("errorifexists").partitionBy("request_id").parquet(path))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def commit(spark: SparkSession, log: str, name: str, entry: str) -> None:
    """Record in ``log`` that ``entry`` is a finished output called ``name``."""
    spark.createDataFrame([(name, entry)], "name string, entry string").coalesce(1).write.mode("append").parquet(log)


def committed(spark: SparkSession, log: str) -> DataFrame | None:
    """The first finished entry of every name in ``log``; None while there is none."""
    entries = read_if_written(spark, log)
    return None if entries is None else entries.groupBy("name").agg(F.min("entry").alias("entry"))
