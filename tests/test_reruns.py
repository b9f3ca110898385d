"""Jobs that write tables can be rerun without duplicating or renumbering anything."""

from __future__ import annotations

import os
import tempfile

from support import data_dir
from shiftlens.plans import dashboard, edits, ingest, quality
from shiftlens.sources.tables import read_table, shift_output

FOLDER = "sf0.001"


def test_edit_batches_rerun_adds_no_audit_records(spark):
    store = tempfile.mkdtemp(prefix="edit-store-")
    table = shift_output(spark, data_dir(FOLDER))
    cell_edits = read_table(spark, data_dir(FOLDER), "cell_edits")
    first = edits.run_edit_batches(spark, table, cell_edits, store)
    logged = spark.read.parquet(first["audit"]).count()
    second = edits.run_edit_batches(spark, table, cell_edits, store)
    assert spark.read.parquet(second["audit"]).count() == logged
    assert first["snapshot"] == second["snapshot"]
    assert spark.read.parquet(second["snapshot"]).count() == table.select("entry_id").distinct().count()
    rejected = spark.read.parquet(second["rejected"])
    assert set(rejected.columns) >= {"edit_id", "cause"}


def test_ingest_row_ids_are_stable_across_reruns(spark):
    lines = read_table(spark, data_dir("odd"), "upload_lines")
    runs = []
    for _ in range(2):
        out = tempfile.mkdtemp(prefix="ingest-")
        paths = ingest.run_ingest(spark, lines, out)
        runs.append(sorted((r.file_name, r.line_no, r.Row_ID)
                           for r in spark.read.parquet(paths["production"]).collect()))
        quarantine = spark.read.parquet(paths["quarantine"])
        assert quarantine.columns == ["file_name", "line_no", "cause"]
    assert runs[0] == runs[1]
    assert [r[2] for r in runs[0]] == list(range(len(runs[0])))


def test_dashboard_writes_every_window_table(spark):
    out = tempfile.mkdtemp(prefix="dashboard-")
    paths = dashboard.run_dashboard(spark, shift_output(spark, data_dir(FOLDER)), out)
    for name in ("kpis", "daily_series", "product_shift_output", "downtime_by_reason", "insights"):
        assert os.path.isdir(paths[name])
        assert spark.read.parquet(paths[name]).count() > 0
    window = spark.read.parquet(paths["window_rows"])
    kpis = spark.read.parquet(paths["kpis"])
    assert window.count() == sum(r.rows for r in kpis.collect())


def test_record_checks_split_clean_and_quarantined(spark):
    out = tempfile.mkdtemp(prefix="checks-")
    rows = shift_output(spark, data_dir("odd"))
    paths = quality.run_record_checks(spark, rows, read_table(spark, data_dir("odd"), "product_catalog"), out)
    clean = spark.read.parquet(paths["clean"]).count()
    held = spark.read.parquet(paths["quarantine"]).count()
    assert clean + held == rows.select("entry_id").distinct().count()


def test_export_keeps_entry_id_order_across_partitions(spark):
    from support import _norm
    from shiftlens.sources import csv_export

    rows = shift_output(spark, data_dir(FOLDER)).repartition(8)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    csv_export.export_csv(rows, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    schema = rows.drop("entry_id").schema
    got = [tuple(_norm(v) for v in r) for r in csv_export.read_export(spark, path, schema).collect()]
    want = [tuple(_norm(v) for v in r) for r in rows.orderBy("entry_id").drop("entry_id").collect()]
    assert got == want


def test_many_tasks_write_and_read_one_export(spark, tmp_path):
    from pyspark.sql import functions as F
    from shiftlens.sources import csv_export

    # Made-up remarks, some of several lines.
    rows = spark.range(3000).select(F.col("id").alias("entry_id"), F.col("id").cast("string").alias("number"), F.when(
        F.col("id") % 3 > 0, F.format_string('é "%s",\nnext', F.col("id"))).alias("Remarks")).repartition(5)
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for key, value in zip(keys, ("9000", "1", "false")):
            spark.conf.set(key, value)
        csv_export.export_csv(rows, str(tmp_path / "out"))
        back = csv_export.read_export(spark, str(tmp_path / "out"), rows.drop("entry_id").schema)
        assert back.select(F.spark_partition_id()).distinct().count() > 1
        got = sorted((int(r.number), r.Remarks) for r in back.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = [(i, f'é "{i}",\nnext' if i % 3 else None) for i in range(3000)]
    assert got == want
    lines = "".join(f'{i},"é ""{i}"",\nnext"\n' if i % 3 else f"{i},\n" for i in range(3000))
    assert next((tmp_path / "out").glob("*.csv")).read_text("utf-8") == "number,Remarks\n" + lines
