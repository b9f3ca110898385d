"""Upload parsing against a brute-force reading of every file with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import random
import re
from collections import defaultdict

import duckdb
import pytest

from support import data_dir, normalized
from shiftlens.plans import ingest
from shiftlens.sources.production_csv import load_production
from shiftlens.sources.tables import table_path

TOKENS = {"", "None", "N/A", "NA", "NULL", "null", "NaN", "nan", "n/a", "#N/A"}
COLUMNS = [("Date", "ts"), ("Shift", "s"), ("Product_ID", "s"), ("Product_Name", "s"),
           ("Bag_Size_g", "i"), ("Supervisor_ID", "s"), ("Machine_Operator_ID", "s"),
           ("Planned_Production_Units", "i"), ("Actual_Production_Units", "i"),
           ("Raw_Material_Used_kg", "d"), ("Waste_Weight_kg", "d"),
           ("Total_Time_Run_Minutes", "i"), ("Downtime_Minutes", "i"), ("Downtime_Reason", "s")]


def _files(folder):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{table_path(folder, 'upload_lines')}')").fetchall()
    files, raw_counts = defaultdict(dict), defaultdict(int)
    for name, no, line in rows:
        files[name][no] = line
        raw_counts[name] += 1
    return files, raw_counts


def _parse(value, kind):
    """Returns (ok, typed)."""
    if kind == "s":
        return True, (None if value in TOKENS else value)
    value = value.strip(" ")
    if value in TOKENS:
        return True, None
    if kind == "ts":
        for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", value):
                try:
                    return True, dt.datetime.strptime(value, fmt)
                except ValueError:
                    continue
        return False, None
    if kind == "i":
        return (True, int(value[:-2] if value.endswith(".0") else value)) \
            if re.fullmatch(r"-?[0-9]+(\.0)?", value) else (False, None)
    return (True, float(value)) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else (False, None)


def brute_force(folder):
    files, raw_counts = _files(folder)
    good, summary = [], []
    for name in sorted(files):
        lines = files[name]
        header = lines.get(1)
        names = header.lstrip("﻿").split(",") if header is not None else None
        counts = dict(data=0, blank=0, bad=0, good=0)
        for no in sorted(k for k in lines if k > 1):
            counts["data"] += 1
            text = lines[no][:-1] if lines[no].endswith("\r") else lines[no]
            if text == "":
                counts["blank"] += 1
                continue
            fields = next(csv.reader([text]))
            if names is None or len(fields) != len(names):
                counts["bad"] += 1
                continue
            record, ok = {}, True
            for col, kind in COLUMNS:
                if col in names:
                    good_value, value = _parse(fields[names.index(col)], kind)
                    ok = ok and good_value
                    record[col] = value
                else:
                    record[col] = None
            if not ok:
                counts["bad"] += 1
                continue
            counts["good"] += 1
            good.append((name, no, *[record[c] for c, _ in COLUMNS]))
        known = {c for c, _ in COLUMNS}
        unknown = sum(1 for n in names if n not in known) if names is not None else 0
        summary.append((name, len(lines), counts["data"], counts["blank"], counts["bad"],
                        counts["good"], unknown, raw_counts[name] > len(lines)))
    good.sort(key=lambda r: (r[0], r[1]))
    return [(i, *r) for i, r in enumerate(good)], summary


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_brute_force(spark, folder):
    expected, _ = brute_force(data_dir(folder))
    got = ingest.ingest_uploads(spark, data_dir(folder)).collect()
    assert normalized([tuple(r) for r in got]) == normalized(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_summary_matches_brute_force(spark, folder):
    _, expected = brute_force(data_dir(folder))
    got = ingest.upload_file_summary(spark, data_dir(folder)).collect()
    assert normalized([tuple(r) for r in got]) == normalized(expected)


def test_csv_files_load_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "two files"
    folder.mkdir()
    (folder / "a.csv").write_text("Shift,Product_Name,Line_ID\nDay,Plain,L1\n")
    (folder / "b.csv").write_text("Product_Name,Shift\nSalted,Night\n")
    rows = load_production(spark, str(folder)).orderBy("Row_ID").collect()
    assert [(r["Row_ID"], r["Shift"], r["Product_Name"], r["Line_ID"]) for r in rows] == [
        (0, "Day", "Plain", "L1"), (1, "Night", "Salted", None)]


def test_quoted_line_breaks_across_blocks_of_a_file(spark, tmp_path):
    """Records are put together wherever a file is cut, also within a quoted field."""
    rng = random.Random(7)
    folder = tmp_path / "csv"
    folder.mkdir()
    want = []
    for name, columns in (("a.csv", ["Remarks", "entry_id", "own"]), ("b.csv", ["entry_id", "Remarks"])):
        with open(folder / name, "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, lineterminator="\r\n" if name == "b.csv" else "\n")
            out.writerow(columns)
            for i in range(400):
                text = "".join(rng.choices(['"', "\n", ",", "é", "\r\n", "line ", " "], k=rng.randint(1, 60))) + "."
                row = {"entry_id": i, "Remarks": text, "own": "None" if i % 2 else "x"}
                out.writerow([row[c] for c in columns])
                want.append((len(want), i, text, row["own"] if name == "a.csv" and not i % 2 else None))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "300")
        got = load_production(spark, str(folder)).orderBy("Row_ID").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [(r["Row_ID"], r["entry_id"], r["Remarks"], r["own"]) for r in got] == want


def test_loading_sorts_and_moves_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("entry_id,Date\n1,2024-01-01\n2,2024-01-02\n")
    plan = load_production(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("text,message", [
    ("entry_id,Date\n1,2024-01-01\n2,soon\n", "unreadable date in column Date of .*bad.csv"),
    ('entry_id,Remarks\n1,"open\n2,x\n', "inside a quoted field: .*bad.csv"),
    ("entry_id,Remarks\n1,a,b\n", "more fields than in the header of .*bad.csv")])
def test_unreadable_files_are_named(spark, tmp_path, text, message):
    (tmp_path / "good.csv").write_text("entry_id,Date\n1,2024-01-01\n")
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        load_production(spark, str(tmp_path)).collect()
