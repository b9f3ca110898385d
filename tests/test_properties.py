"""Properties that must hold for any input: round trips, sums and partition independence.

Rows are generated by hypothesis (made-up values, including nulls, empty and
padded text, commas, quotes and line breaks).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import normalized
from shiftlens.operators import edits
from shiftlens.schema import SHIFT_OUTPUT_SCHEMA
from shiftlens.sources import csv_export

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\té€😀-')), max_size=8))
amount = st.one_of(st.none(), st.integers(min_value=-5, max_value=5000))
kilos = st.one_of(st.none(), st.floats(min_value=-10, max_value=1e7, allow_nan=False).map(
    lambda x: round(x, 2)))
moment = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 1, 1),
                                           max_value=dt.datetime(2024, 12, 31)))


@st.composite
def production_rows(draw, max_rows=12):
    n = draw(st.integers(min_value=1, max_value=max_rows))
    rows = []
    for i in range(n):
        rows.append((
            i, draw(st.sampled_from(["PL-1", "PL-2"])), "L01", draw(moment),
            draw(st.sampled_from(["Morning", "Night", "morning", None])), "P01", draw(text),
            draw(amount), draw(text), draw(text), draw(amount), draw(amount), draw(kilos),
            draw(kilos), draw(amount), draw(amount), draw(text), draw(text),
            dt.datetime(2025, 1, 1, 12, 0, 0, 123456) + dt.timedelta(seconds=i),
        ))
    return rows


@SETTINGS
@given(rows=production_rows())
def test_export_then_read_round_trips(spark, rows):
    df = spark.createDataFrame(rows, SHIFT_OUTPUT_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    csv_export.export_csv(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    schema = SHIFT_OUTPUT_SCHEMA.__class__([f for f in SHIFT_OUTPUT_SCHEMA.fields if f.name != "entry_id"])
    back = csv_export.read_export(spark, path, schema)
    want = [tuple(r[1:]) for r in sorted(rows, key=lambda r: r[0])]
    assert normalized([tuple(r) for r in back.collect()]) == normalized(want)
    # Lines follow entry_id order: the single file is read back in file order.
    assert [r.loaded_at for r in back.collect()] == [w[-1] for w in want]


@SETTINGS
@given(old_rows=production_rows(), new_rows=production_rows())
def test_diff_then_apply_gives_the_new_snapshot(spark, old_rows, new_rows):
    editable = list(edits.EDITABLE_COLUMNS)
    n = min(len(old_rows), len(new_rows))
    old = spark.createDataFrame(old_rows[:n], SHIFT_OUTPUT_SCHEMA)
    # The new snapshot keeps the old identifiers and takes editable values from new_rows.
    new_src = spark.createDataFrame(new_rows[:n], SHIFT_OUTPUT_SCHEMA)
    new = old.select("entry_id", *[c for c in old.columns if c not in editable and c != "entry_id"]) \
        .join(new_src.select("entry_id", *editable), "entry_id").select(*old.columns)
    diff = edits.diff_cells(old, new, key="entry_id", columns=editable)
    assert edits.diff_cells(old, old, key="entry_id", columns=editable).count() == 0
    submitted = diff.select(
        F.monotonically_increasing_id().alias("edit_id"), F.lit(1).cast("bigint").alias("batch_id"),
        F.col("row_id").alias("entry_id"), "column_name", "new_value",
        F.lit("tester").alias("edited_by"), F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("edited_at"))
    classified = edits.classify_edits(submitted, old)
    assert classified.where("cause IS NOT NULL").count() == 0
    applied = edits.apply_edits(old, edits.typed_edits(classified))
    assert normalized([tuple(r) for r in applied.collect()]) == normalized([tuple(r) for r in new.collect()])
