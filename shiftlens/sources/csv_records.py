"""Records of CSV files as text, read by many tasks.

A line break may lie inside a quoted field, so a task that begins in the middle
of a file cannot tell by itself where records begin.  The number of quotes
before a line can: a record begins only after an even number.  Quotes are
counted per block of a file first.  Then every task puts together the records
that begin in its blocks and numbers them, and only what a record has in later
blocks is added from outside.  No line is sorted or moved to another task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.sources.tables import stored


def _block_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records (number, place, text) from lines (number, inside, text) of numbered blocks.

    The records that begin in a block have places from 0; what it holds of an
    earlier block's last record has place -1.  ``inside`` tells whether the
    block begins within a quoted field.
    """
    at, within, place, parts = None, False, -1, []
    for batch in batches:
        found = []
        numbers, texts = batch.column(0), batch.column(2)
        odd = pc.any(pc.equal(pc.bit_wise_and(pc.count_substring(texts, '"'), 1), 1)).as_py()
        if len(batch) and not within and not odd and numbers[0].as_py() == at == numbers[-1].as_py():
            # No field goes on in the next line: all lines but blank ones are records.
            if parts:
                yield _batch([(at, place, "\n".join(parts))])
                parts = []
            texts = texts.filter(pc.not_equal(pc.utf8_trim(texts, " \r"), ""))
            places = pa.array(np.arange(place + 1, place + 1 + len(texts)))
            place += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(texts), at)), places, texts], names=["number", "place", "text"])
            continue
        for number, inside, text in zip(*(column.to_pylist() for column in batch.columns)):
            if number != at or not within:
                if parts:
                    found.append((at, place, "\n".join(parts)))
                    parts = []
                if number != at:
                    at, within, place = number, inside, -1
                if not within:
                    if not text.strip(" \r"):
                        continue
                    place += 1
            parts.append(text)
            within ^= text.count('"') % 2 == 1
        yield _batch(found)
    if parts:
        yield _batch([(at, place, "\n".join(parts))])


def _batch(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    numbers, places, texts = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(places, pa.int64()), pa.array(texts, pa.string())],
                                      names=["number", "place", "text"])


def csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of all files at ``path`` (a file, folder or pattern), and the files.

    Records are (file, record, text), numbered from 0 in each file.  Files are
    (file, records, first): how many records each has, and its first one.
    Blank lines between records are left out.  A file that ends inside a quoted
    field fails the job.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))

    quotes = F.length("text") - F.length(F.replace("text", F.lit('"')))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    unclosed = F.raise_error(F.concat(F.lit("the file ends inside a quoted field: "), F.col("file"))).cast("boolean")
    # One row per block of a file, so these tables stay small.
    blocks = stored(lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", F.row_number().over(Window.orderBy("file", "block")).cast("long").alias("number"),
        F.when(F.sum("quotes").over(Window.partitionBy("file")) % 2 == 1, unclosed)
        .otherwise(F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside")), "csv_blocks")

    found = lines.join(F.broadcast(blocks), ["file", "block"]).select("number", "inside", "text").mapInArrow(
        _block_records, "number long, place long, text string")
    # Lists, unlike the largest text, are gathered without sorting all records.
    def only(place: int) -> Column:
        return F.get(F.collect_list(F.when(F.col("place") == place, F.col("text"))), F.lit(0))

    counts = stored(found.groupBy("number").agg((F.max("place") + 1).alias("records"), only(-1).alias("rest"),
                                                only(0).alias("first")), "csv_counts")
    counts = stored(blocks.join(counts, "number").withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0))),
                    "csv_places")

    rests = counts.where("rest is not null").groupBy("file", (F.col("before") - 1).alias("record")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("number", "rest")))["rest"], "\n").alias("rest"))

    def whole(records: DataFrame) -> DataFrame:
        return records.join(F.broadcast(rests), ["file", "record"], "left").select(
            "file", "record", F.concat_ws("\n", "text", "rest").alias("text"))

    records = whole(found.where("place >= 0").join(F.broadcast(counts.select("number", "file", "before")), "number").select(
        "file", (F.col("before") + F.col("place")).alias("record"), "text"))
    first = whole(counts.where("before = 0 and records > 0").select("file", F.lit(0).cast("long").alias("record"),
                                                                    F.col("first").alias("text")))
    files = counts.groupBy("file").agg(F.sum("records").alias("records")).join(
        first.select("file", F.col("text").alias("first")), "file")
    return records, files
