"""Generated inputs for the upload parser and the row-numbering helper.

The upload lines are made up for the test: text fields with commas, quotes,
padding and missing-value tokens, written by Python's csv module.
"""

from __future__ import annotations

import csv
import io
import random

import pyarrow as pa
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftlens.operators.indexing import with_row_index
from shiftlens.sources import csv_records

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
HEADER = ["Date", "Shift", "Product_Name", "Actual_Production_Units", "Waste_Weight_kg", "Extra"]

field_text = st.text(alphabet=st.sampled_from(list('ab ,"é')), max_size=6)
token = st.sampled_from(["", "None", "N/A", "nan", "#N/A"])


@st.composite
def upload_file(draw):
    rows = []
    for _ in range(draw(st.integers(min_value=1, max_value=8))):
        rows.append([
            draw(st.one_of(st.sampled_from(["2024-02-29", "2023-02-29", " 2024-03-01 ",
                                            "2024-03-01 07:30:00", "03/01/2024"]), token)),
            draw(st.one_of(field_text, token)),
            draw(st.one_of(field_text, token)),
            draw(st.one_of(st.sampled_from(["150", "150.0", "-3", "1,5", " 7 ", "1e3", "12.5"]), token)),
            draw(st.one_of(st.sampled_from(["0.25", "-1.5", "3", "x", ".5"]), token)),
            draw(field_text),
        ])
    return rows


def _expected(rows):
    good = []
    for line_no, row in enumerate(rows, start=2):
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow(row)
        fields = next(csv.reader([text.getvalue()]))
        if len(fields) != len(HEADER):
            continue
        record = dict(zip(HEADER, fields))
        missing = {"", "None", "N/A", "NA", "NULL", "null", "NaN", "nan", "n/a", "#N/A"}
        date = record["Date"].strip(" ")
        date_ok = date in missing or date in ("2024-02-29", "2024-03-01", "2024-03-01 07:30:00")
        units = record["Actual_Production_Units"].strip(" ")
        units_ok = units in missing or units in ("150", "150.0", "-3", "7")
        waste = record["Waste_Weight_kg"].strip(" ")
        waste_ok = waste in missing or waste in ("0.25", "-1.5", "3")
        if date_ok and units_ok and waste_ok:
            good.append((line_no,
                         None if record["Shift"] in missing else record["Shift"],
                         None if record["Product_Name"] in missing else record["Product_Name"]))
    return good


def test_row_index_is_dense_and_ordered_with_a_hot_key(spark):
    # A third of the rows share one key, and many of them are exact copies.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("k"),
        (F.col("id") % 11).alias("v"))
    indexed = with_row_index(rows, ["k", "v"], "i").select("k", "v", "i").collect()
    assert sorted(r.i for r in indexed) == list(range(30000))
    ordered = sorted(indexed, key=lambda r: r.i)
    keys = [(r.k, r.v) for r in ordered]
    assert keys == sorted(keys)


def test_csv_records_do_not_depend_on_batches():
    rng = random.Random(5)
    # Made-up lines of blocks, some of which begin within a quoted field.
    lines = [(block, block % 2 == 1, rng.choice(["a,b", "", " \r", 'a,"b', 'c",d', '"x ""y"""'])) for block in range(6) for _ in range(40)]
    lines += [(6, False, rng.choice(["a,b", "c", ""])) for _ in range(40)]

    def records(size: int) -> list[tuple]:
        batches = (pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines[i:i + size])], names=["number", "inside", "text"])
                   for i in range(0, len(lines), size))
        return [tuple(r.values()) for batch in csv_records._block_records(batches) for r in batch.to_pylist()]

    whole = records(len(lines))
    assert {r[0] for r in whole} == set(range(7)) and any(place == -1 for _, place, _ in whole)
    assert all(records(size) == whole for size in (1, 2, 3, 7, 40))
