"""Edit jobs: validate and apply admin cell edits, and diff record corrections.

``run_edit_batches`` is the job a data team schedules: it writes the rejected
edits with their causes, appends the audit records of batches not yet logged
(so a rerun adds nothing) and writes the edited table as a new version next
to the previous one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators import edits
from shiftlens.session import job_folder
from shiftlens.sources import audit_store
from shiftlens.sources.tables import commit, committed, read_table, shift_output


def _fingerprint(df: DataFrame) -> str:
    """A value that changes with the rows of ``df``, whatever their order."""
    row = df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns)),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return "-".join(str(x) for x in row)


def _snapshot_version(spark: SparkSession, table: DataFrame, cell_edits: DataFrame,
                      snapshot: DataFrame, store_dir: str) -> str:
    """Write a snapshot unless one of the same table and edits was finished before; return its path."""
    name, log = f"{_fingerprint(table)}_{_fingerprint(cell_edits)}", f"{store_dir}/snapshots_commits"
    finished = committed(spark, log)
    known = finished.where(F.col("name") == name).first() if finished is not None else None
    if known:
        return known["entry"]
    path = f"{store_dir}/snapshots/{uuid.uuid4().hex}"
    snapshot.write.parquet(path)
    commit(spark, log, name, path)
    return path


def run_edit_batches(spark: SparkSession, table: DataFrame, cell_edits: DataFrame,
                     store_dir: str) -> dict[str, str]:
    """Validate and apply ``cell_edits`` to ``table``; write rejects, audit and snapshot.

    Nothing in ``store_dir`` is overwritten: each run keeps its classified and
    rejected edits in its own folder, the audit log only gains records it does
    not hold yet, and the snapshot of one table and set of edits is written once.
    """
    run_dir = f"{store_dir}/runs/{uuid.uuid4().hex[:12]}"
    classified_path = f"{run_dir}/classified_edits"
    edits.classify_edits(cell_edits, table).write.parquet(classified_path)
    classified = spark.read.parquet(classified_path)

    rejected_path = f"{run_dir}/rejected_edits"
    edits.rejected_edits(classified).write.parquet(rejected_path)

    accepted = edits.typed_edits(classified)
    audit_path = f"{store_dir}/audit_log"
    audit_store.append_audit(spark, edits.audit_changes(table, accepted), audit_path)

    snapshot_path = _snapshot_version(spark, table, cell_edits, edits.apply_edits(table, accepted), store_dir)
    return {"classified": classified_path, "rejected": rejected_path, "audit": audit_path,
            "snapshot": snapshot_path}


def _run(spark: SparkSession, tables_dir: str, store_dir: str | None) -> dict[str, str]:
    return run_edit_batches(spark, shift_output(spark, tables_dir), read_table(spark, tables_dir, "cell_edits"),
                            store_dir or job_folder(spark, "edits"))


def validate_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted edits that must be rejected, each with its first failed rule."""
    return edits.rejected_edits(edits.classify_edits(
        read_table(spark, tables_dir, "cell_edits"), shift_output(spark, tables_dir)))


def apply_edit_batches(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The audit records of the real changes made by applying all edit batches in order.

    A run on the ``store_dir`` of an earlier one adds only what is missing there.
    """
    paths = _run(spark, tables_dir, store_dir)
    audit = spark.read.parquet(paths["audit"])
    return audit.select("batch_id", "edit_id", "user", "timestamp", "row_id", "column_name",
                        "old_value", "new_value")


def write_snapshot(spark: SparkSession, table: DataFrame, cell_edits: DataFrame,
                   store_dir: str) -> str:
    """Validate ``cell_edits`` and write the edited table as a new version next to the
    previous one; returns its path.  (``run_edit_batches`` also writes the audit
    records and rejected edits.)"""
    classified = edits.classify_edits(cell_edits, table)
    return _snapshot_version(spark, table, cell_edits,
                             edits.apply_edits(table, edits.typed_edits(classified)), store_dir)


def edited_snapshot(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The production table after all edit batches, written as a new version and read back."""
    path = write_snapshot(spark, shift_output(spark, tables_dir),
                          read_table(spark, tables_dir, "cell_edits"), store_dir or job_folder(spark, "edits"))
    return spark.read.parquet(path)


def correction_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell differences between successive deliveries of the same shift record."""
    return edits.correction_diffs(shift_output(spark, tables_dir))
