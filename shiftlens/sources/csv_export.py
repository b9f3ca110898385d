"""CSV export of the production table, and reading such an export back.

Text is written unchanged (no trimming), quotes are doubled, nulls are empty
fields and timestamps are ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it
is non-zero.  Rows are range-partitioned and sorted by the order key.  Each task
then writes its lines into the one file, at the place that the sizes of the
lines before them give.  ``single_file=False`` keeps one ordered part file per
range instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.sources.csv_records import csv_records
from shiftlens.sources.tables import stored

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _as_text(df: DataFrame) -> DataFrame:
    """Timestamps as text via Spark's cast, which omits a zero fraction."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _line_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``start`` and ``end``, the bytes of a task's lines (part, line) up to and with each one."""
    total = 0
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)
        ends = total + np.cumsum(sizes)
        yield batch.append_column("start", pa.array(ends - sizes)).append_column("end", pa.array(ends))
        total = ends[-1] if len(ends) else total


def _write_lines(df: DataFrame, file: str) -> None:
    """Write the ordered rows of ``df`` into one new CSV file on a disk that all tasks share."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding", "lineSep")}
    names = df.sparkSession.range(1).select(F.to_csv(F.struct(*(F.lit(c).alias(c) for c in df.columns)), options)).first()[0]
    header = f"{names}\n".encode()
    lines = df.select(F.spark_partition_id().alias("part"), F.concat(F.to_csv(F.struct(*df.columns), options), F.lit("\n")).alias("line"))
    lines = stored(lines.mapInArrow(_line_starts, "part int, line string, start long, end long"), "export_lines")
    # One row per task of the sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("part").agg(F.max("end").alias("size")).select(
        "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) + len(header)).alias("begin"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(file, "r+b") as out:
            for batch in batches:
                starts, ends = (batch.column(i).to_numpy() for i in (0, 1))
                texts = batch.column(2).cast(pa.binary()).to_pylist()
                # Lines that follow each other in the file are written at once.
                first = np.flatnonzero(np.append(True, starts[1:] != ends[:-1])[:len(starts)]).tolist()
                for i, j in zip(first, [*first[1:], len(starts)]):
                    out.seek(starts[i])
                    out.write(b"".join(texts[i:j]))
                yield pa.RecordBatch.from_arrays([pa.array([len(starts)])], names=["lines"])

    os.makedirs(os.path.dirname(file))
    with open(file, "xb") as out:
        out.write(header)
    lines.join(F.broadcast(parts), "part").select(F.col("begin") + F.col("start"), F.col("begin") + F.col("end"), "line").mapInArrow(
        write, "lines long").agg(F.sum("lines")).collect()


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ("entry_id",),
               drop: Sequence[str] = ("entry_id",), single_file: bool = True) -> None:
    """Write ``df`` ordered by ``order_by`` as UTF-8 CSV with a header, without ``drop`` columns.

    Object stores and HDFS cannot write into the middle of a file; there, one
    task writes the single file.
    """
    address = urlsplit(path)
    if single_file and address.scheme in ("", "file"):
        folder = unquote(address.path) if address.scheme else path
        return _write_lines(_as_text(df.orderBy(*order_by).drop(*drop)), os.path.join(folder, "part-00000.csv"))
    # One file needs one partition; sorting inside it fixes the order of its lines.
    ordered = df.repartition(1).sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    out = _as_text(ordered.drop(*drop))
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Spark writes null as an empty field and the empty string as "".  Reading with
# a null marker that never occurs as a whole field keeps the two apart: an
# empty unquoted field is still null, and "" stays the empty string.
READ_NULL_MARKER = "\u0000null\u0000"


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the original column types, nulls and empty strings."""
    def is_time(field: T.StructField) -> bool:
        return isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType))

    columns = ", ".join(f"`{f.name}` {'string' if is_time(f) else f.dataType.simpleString()}" for f in schema.fields)
    options = {**CSV_OPTIONS, "multiLine": "true", "nullValue": READ_NULL_MARKER, "mode": "FAILFAST"}
    records, _ = csv_records(spark, path)
    # The first record of a file is its header.
    raw = records.where("record > 0").select(F.from_csv("text", columns, options).alias("own")).select("own.*")
    return raw.select(*(F.col(f.name).cast(f.dataType).alias(f.name) if is_time(f) else F.col(f.name) for f in schema.fields))
