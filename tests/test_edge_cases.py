"""Edge cases on a six-row CSV: missing-value tokens, null keys, a gap week, ties,
zero divisors and a threshold met exactly.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import data_dir
from shiftlens.functions.columns import classify_intent, fmt_plain
from shiftlens.operators import edits, filters, record_versions, rollups
from shiftlens.sources.production_csv import load_production
from shiftlens.sources.tables import read_table

# Made-up production rows: tokens None, N/A and empty for missing reasons, a
# missing operator and waste, an idle shift, a quoted name with a comma.
EDGE_CSV = """Date,Shift,Product_ID,Product_Name,Bag_Size_g,Supervisor_ID,Machine_Operator_ID,Planned_Production_Units,Actual_Production_Units,Raw_Material_Used_kg,Waste_Weight_kg,Total_Time_Run_Minutes,Downtime_Minutes,Downtime_Reason
2025-11-02,Morning,P1,Salted,150,S1,OP1,1000,900,200.0,10.0,450,30,Jam
2025-11-03,Morning,P1,Salted,300,S1,OP1,1000,1000,200.0,4.0,480,0,None
2025-11-09,Night,P2,"Chili, Lime",150,S2,OP2,1000,800,100.0,6.0,420,60,Cleaning
2025-11-17,Night,P2,"Chili, Lime",150,S2,OP2,500,500,100.0,0.0,450,30,Jam
2025-11-18,Evening,P3,Plain,50,S2,OP3,0,0,0.0,0.0,0,120,
2025-11-18,Morning,P2,"Chili, Lime",150,S1,,500,600,100.0,,480,0,N/A
"""

ALL = ()


@pytest.fixture(scope="module")
def rows(spark):
    folder = tempfile.mkdtemp(prefix="edge-csv-")
    with open(os.path.join(folder, "production.csv"), "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    return load_production(spark, folder).cache()


def test_load_tokens_and_row_ids(rows):
    got = rows.orderBy("Row_ID").collect()
    assert [r.Row_ID for r in got] == list(range(6))
    assert [r.Downtime_Reason for r in got] == ["Jam", None, "Cleaning", "Jam", None, None]
    assert sum(r.Machine_Operator_ID is None for r in got) == 1
    assert sum(r.Waste_Weight_kg is None for r in got) == 1
    assert got[2].Product_Name == "Chili, Lime"
    assert got[0].Date == dt.datetime(2025, 11, 2)


def test_default_window(rows):
    days = filters.default_window_days(rows, ALL).collect()
    assert {r.window_start for r in days} == {dt.date(2025, 11, 12)}
    assert {r.window_end for r in days} == {dt.date(2025, 11, 18)}
    assert filters.in_default_window(rows, ALL).count() == 3


def test_downtime_per_unit_by_shift(rows):
    got = {r.Shift: r.text for r in rollups.shift_performance(rows, ALL)
           .select("Shift", fmt_plain("downtime_per_unit", 3).alias("text")).collect()}
    assert got == {"Evening": "0.000", "Morning": "0.012", "Night": "0.069"}


def test_edits_log_changes_and_reject_locked(spark, rows):
    table = rows.withColumnRenamed("Row_ID", "entry_id")
    # Made-up admin edits against the rows above.
    submitted = spark.createDataFrame(
        [(1, 1, 0, "Bag_Size_g", "170", "admin", dt.datetime(2025, 11, 20, 9, 0, 0)),
         (2, 1, 1, "Bag_Size_g", "150", "admin", dt.datetime(2025, 11, 20, 9, 0, 0)),
         (3, 1, 2, "Bag_Size_g", "200", "admin", dt.datetime(2025, 11, 20, 9, 0, 0)),
         (4, 1, 3, "Downtime_Reason", None, "admin", dt.datetime(2025, 11, 20, 9, 0, 0)),
         (5, 1, 4, "Downtime_Reason", None, "admin", dt.datetime(2025, 11, 20, 9, 0, 0)),
         (6, 1, 5, "Shift", "Night", "admin", dt.datetime(2025, 11, 20, 9, 0, 0))],
        "edit_id long, batch_id long, entry_id long, column_name string, new_value string, "
        "edited_by string, edited_at timestamp_ntz")
    classified = edits.classify_edits(submitted, table)
    rejected = {r.edit_id: r.cause for r in edits.rejected_edits(classified).collect()}
    assert rejected == {6: "locked"}
    accepted = edits.typed_edits(classified)
    logged = {(r.row_id, r.column_name, r.old_value, r.new_value)
              for r in edits.audit_changes(table, accepted).collect()}
    assert logged == {(0, "Bag_Size_g", "150", "170"), (1, "Bag_Size_g", "300", "150"),
                      (2, "Bag_Size_g", "150", "200"), (3, "Downtime_Reason", "Jam", None)}
    after = edits.apply_edits(table, accepted)
    assert after.where("entry_id = 3").first().Downtime_Reason is None
    assert after.where("entry_id = 5").first().Shift == "Morning"
    diff = {(r.row_id, r.column_name) for r in
            edits.diff_cells(table, after, key="entry_id").collect()}
    assert diff == {(0, "Bag_Size_g"), (1, "Bag_Size_g"), (2, "Bag_Size_g"), (3, "Downtime_Reason")}
    assert edits.diff_cells(table, table, key="entry_id").count() == 0


def test_prompt_intents(spark):
    prompts = spark.createDataFrame(
        [("What can you do with this data?",), ("Show the KPI summary",), ("How was production?",),
         ("Good morning",), (None,)], "content string")
    got = [r.intent for r in prompts.select(classify_intent("content").alias("intent")).collect()]
    assert got == ["capabilities", "data", "data", "casual", "casual"]


def test_added_and_removed_rows(spark, rows):
    table = rows.withColumnRenamed("Row_ID", "entry_id")
    # A made-up new shift record and the removal of record 4.
    added = table.where("entry_id = 0").drop("entry_id").withColumn("Shift", F.lit("Night"))
    removed = spark.createDataFrame([(4,)], "entry_id long")
    after = edits.apply_row_changes(table, added, removed)
    ids = sorted(r.entry_id for r in after.collect())
    assert ids == [0, 1, 2, 3, 5, 6]
    assert after.where("entry_id = 6").first().Shift == "Night"
    changes = edits.diff_cells(table, after, key="entry_id", include_row_changes=True)
    touched = {r.row_id for r in changes.collect()}
    assert touched == {4, 6}


def test_audit_store_appends_each_batch_once(spark):
    from shiftlens.sources import audit_store

    folder = tempfile.mkdtemp(prefix="audit-")
    # Made-up audit records for two batches.
    records = spark.createDataFrame(
        [(1, "admin", dt.datetime(2025, 11, 20, 9, 0, 0), 0, "Bag_Size_g", "150", "170"),
         (2, "planner", dt.datetime(2025, 11, 21, 10, 30, 0), 3, "Downtime_Reason", "Jam", None)],
        "batch_id long, user string, timestamp timestamp_ntz, row_id long, column_name string, "
        "old_value string, new_value string")
    for fmt in ("csv", "parquet"):
        path = os.path.join(folder, fmt)
        assert audit_store.load_audit(spark, path, fmt).count() == 0
        audit_store.append_audit(spark, records, path, fmt)
        audit_store.append_audit(spark, records, path, fmt)
        back = sorted(tuple(r) for r in audit_store.load_audit(spark, path, fmt).collect())
        assert back == sorted(tuple(r)[1:] for r in records.collect())


def test_strict_load_fails_on_a_bad_date_and_lenient_load_nulls_it(spark):
    folder = tempfile.mkdtemp(prefix="bad-date-")
    # Made-up rows: the second has a date that does not exist.
    with open(os.path.join(folder, "production.csv"), "w", encoding="utf-8") as f:
        f.write("Date,Shift,Actual_Production_Units\n2025-11-02,Morning,150.0\n2025-02-30,Night,7\n")
    with pytest.raises(Exception):
        load_production(spark, folder).collect()
    rows = load_production(spark, folder, lenient=True).orderBy("Row_ID").collect()
    assert [r.Date for r in rows] == [dt.datetime(2025, 11, 2), None]
    assert [r.Actual_Production_Units for r in rows] == [150, 7]


def test_curating_again_changes_nothing_and_equal_snapshots_do_not_differ(spark):
    rows, catalog = (read_table(spark, data_dir("odd"), name) for name in ("shift_output", "product_catalog"))
    once = record_versions.curated_records(rows, catalog)
    twice = record_versions.curated_records(once, catalog)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    state = record_versions.snapshot(rows)
    assert record_versions.snapshot_diff(state, state).isEmpty()
