"""Remove every long byte string that occurs more than once in a corpus.

The texts are parsed as in prefix-free parsing: wherever the rolling hash of a
few bytes hits a trigger value a phrase begins, so equal strings are cut at the
same places wherever they lie.  Windows of the match length are then brought
into classes of equal content from the phrase starts:

* A window that starts at a phrase start and occurs elsewhere is repeated.  If
  two neighbouring phrase starts both are, so is all text between them.
* Between a repeated and an unrepeated start a match begins or ends.  Such
  phrases, and the phrases that continue like them, are parsed again with more
  frequent triggers, in the last pass at every byte.  Of phrases that are
  repeated with all that follows within the match length, one stands for all
  its copies, so this work grows with the distinct text, not with the copies.

Full suffix order is not needed for matches of one fixed length: windows equal
to that depth are neighbours in suffix order, and equal fingerprints name the
same neighbours without sorting the corpus.  Texts that share nothing are left
out after a first pass over sparse fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage
from shiftlens.llm.wordcodes import RunningHash, byte_codes, text_chunks

MATCH_BYTES = 400
# Bytes whose hash decides whether a phrase begins.
TRIGGER_BYTES = 16
# Passes over the texts: a phrase begins at one in ``rate`` bytes, and is at most
# ``reach`` bytes long.  Where one begins depends on the next 2 * reach +
# TRIGGER_BYTES bytes, which with the phrase must fit into the match length.
PASSES = ((32, 120), (8, 48), (1, 0))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _running(values: np.ndarray, size: int, extreme: np.ufunc) -> np.ndarray:
    """The extreme of every ``size`` neighbours, by doubling."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = extreme(values[:-step], values[step:])
        span += step
    return values


def _far(begins: np.ndarray, reach: int) -> np.ndarray:
    """Places from which the next beginning is more than ``reach`` away."""
    every = np.arange(len(begins))
    following = np.minimum.accumulate(np.where(begins, every, len(begins) + reach + 1)[::-1])[::-1]
    return following - every > reach


def _sparse_fingerprints(length: int) -> Callable:
    """Rows (doc_id, at, code): hashes of half the match length, chosen so that equal strings share one."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_chunks(batch.column(1)):
                hashes = RunningHash(byte_codes(data))
                for r in np.flatnonzero(np.diff(offsets) >= length):
                    at = np.arange(offsets[r], offsets[r + 1] - half + 1)
                    codes = hashes.of(at, at + half)
                    # The smallest hash of every half + 1 neighbours: all windows of the length hold one.
                    least = _running(codes, half + 1, np.minimum)
                    pad = np.zeros(half, np.uint64)
                    chosen = np.flatnonzero(codes == _running(np.concatenate([pad, least, pad]), half + 1, np.maximum))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(chosen), batch.column(0)[first_row + r].as_py())),
                         pa.array(chosen.astype(np.int32)), _long(codes[chosen])], names=["doc_id", "at", "code"])

    return run


def _shared_parts(length: int) -> Callable:
    """Texts as bytes in which all that no match in the listed ranges can touch is zero, so that it packs well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, ranges.values.field(0).to_numpy(), 1)
                np.add.at(edges, np.minimum(ranges.values.field(1).to_numpy() + length, len(data)), -1)
                parts.append(np.where(np.cumsum(edges)[:-1] > 0, data, np.uint8(0)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.binary()), batch.column(2)],
                                             names=["doc_id", "data", "ranges"])

    return run


def _phrase_starts(length: int, rate: int, reach: int, again: bool) -> Callable:
    """Rows (doc_id, at, gap, known, right, window) for the phrase starts in the listed ranges.

    ``known`` marks phrases in ranges of which all bytes are known to be repeated.  ``gap`` is the distance to the start before it in the range, ``window`` the
    hash of the match length from here, and ``right`` that of the part which
    every match beginning since the last start shares.  When phrases are parsed
    ``again``, the ranges end at phrase starts, which stay so.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_chunks(batch.column(1)):
                codes, n = RunningHash(byte_codes(data)), len(data)
                edges, sure = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
                for r in range(len(offsets) - 1):
                    ranges = batch.column(2)[first_row + r].values
                    first, last = (offsets[r] + ranges.field(k).to_numpy() for k in (0, 1))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, np.minimum(last + 1, offsets[r + 1]), -1)
                    if again:
                        copied = ranges.field(2).to_numpy(zero_copy_only=False)
                        np.add.at(sure, first[copied] + 1, 1)
                        np.add.at(sure, last[copied] + 1, -1)
                inside, known = np.cumsum(edges)[:n] > 0, np.cumsum(sure)[:n] > 0
                every = np.arange(n)
                triggers = codes.of(every, np.minimum(every + TRIGGER_BYTES, n))
                begins = triggers % np.uint64(rate) == 0
                if reach:
                    # Repetitive text may hold no trigger: there the least hash of the next bytes begins a phrase.
                    least = _running(np.concatenate([triggers, np.full(reach, ~np.uint64(0))]), reach + 1, np.minimum)
                    begins |= _far(begins, reach) & (triggers == least)
                    begins |= _far(begins, reach)
                if again:
                    for r in range(len(offsets) - 1):
                        begins[offsets[r] + batch.column(2)[first_row + r].values.field(1).to_numpy()] = True
                at = np.flatnonzero(begins & inside)
                row = np.searchsorted(offsets, at, side="right") - 1
                end = offsets[row + 1]
                # Nothing before the range counts, and its first byte may be inside a phrase.
                opens = np.maximum.accumulate(np.where(inside & ~np.concatenate([[False], inside[:-1]]), every, 0))
                gap = np.minimum(np.diff(at, prepend=-1), at - np.maximum(opens[at], offsets[row]) + 1)
                right, window = (pa.array(codes.of(at, np.minimum(at + k, n)).view(np.int64), mask=at + k > end)
                                 for k in (length - reach, length))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first_row + row)), pa.array((at - offsets[row]).astype(np.int32)),
                     pa.array(gap.astype(np.int32)), pa.array(known[at]), right, window],
                    names=["doc_id", "at", "gap", "known", "right", "window"])

    return run


def _cut(length: int) -> Callable:
    """Remove the listed windows from every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, sums, kept = [], [], [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                edges = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                left = np.frombuffer(data, np.uint8)[~gone].tobytes() if starts.is_valid else data
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                sums.append(hashlib.sha256(left).hexdigest())
                kept.append(left)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(sums, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur at two places or more."""
    place = F.xxhash64("doc_id", "at")
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(place).alias("low"), F.max(place).alias("high"))
            .where("low <> high").select(key))


def _marked(rows: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    return rows.join(keys.withColumn(mark, F.lit(True)), key, "left").withColumn(mark, F.coalesce(mark, F.lit(False)))


def _one_of_copies(phrases: DataFrame) -> DataFrame:
    """One phrase (doc_id, begin, at, inside) of all with equal ``copies``."""
    first = phrases.groupBy("copies").agg(F.min(F.xxhash64("doc_id", "at")).alias("first"))
    return phrases.join(first, "copies").where(F.xxhash64("doc_id", "at") == F.col("first")).select(
        "doc_id", "begin", "at", "inside")


def remove_repeated_strings(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) all bytes in strings of ``length`` bytes that start twice or more.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and kept, the remaining bytes (which may cut a
    character).  All occurrences go, also the first, also within one text.
    Null texts are empty.  Rows without a doc_id are unchanged, and rows that
    repeat a doc_id count as one occurrence.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id is not null")
    # A match of the length holds a fingerprint of half the length that occurs again, so it begins close before one.
    sparse = stage(named.mapInArrow(_sparse_fingerprints(length), "doc_id long, at int, code long"), "sparse_fingerprints")
    begin, end = F.greatest(F.col("at") - length // 2, F.lit(0)), F.col("at") + PASSES[0][1] + 1
    ranges = stage(sparse.join(_repeated(sparse, "code"), "code").groupBy("doc_id").agg(
        F.collect_list(F.struct(begin.alias("begin"), end.alias("end"))).alias("ranges")), "shared_ranges")
    source = shared = stage(named.join(ranges, "doc_id").select("doc_id", "text", "ranges").mapInArrow(
        _shared_parts(length), "doc_id long, data binary, ranges array<struct<begin: int, end: int>>"), "shared_parts")

    found = None
    for rate, reach in PASSES:
        starts = source.mapInArrow(_phrase_starts(length, rate, reach, found is not None),
                                   "doc_id long, at int, gap int, known boolean, right long, window long")
        starts = stage(starts if reach else starts.select("doc_id", "at", "known", "window"), "phrase_starts")
        again = _repeated(starts, "window")
        if not reach:
            found = found.unionByName(starts.where("not known").join(again, "window", "left_semi").select("doc_id", "at"))
            break
        # Both ends of a phrase are repeated; a range's first start has no phrase before it.
        order = Window.partitionBy("doc_id").orderBy("at")
        joined = F.lag("at").over(order) == F.col("at") - F.col("gap")
        inside = F.col("known") | (F.col("repeated") & F.lag("repeated").over(order) & joined)
        # Equal for phrases that are equal together with the match length after them.
        copies = F.when(joined, F.xxhash64("gap", F.lag("window").over(order), "window")).otherwise(F.xxhash64("doc_id", "at"))
        rows = stage(_marked(starts, again, "window", "repeated").select(
            "doc_id", "at", "gap", "right", "repeated", F.coalesce(inside, F.lit(False)).alias("inside"),
            copies.alias("copies")), "phrases")
        repeated = rows.where("repeated").select("doc_id", "at")
        found = repeated if found is None else found.unionByName(repeated)
        rows = rows.where("gap > 1 and right is not null")
        # A match can begin or end in a phrase only if its continuation occurs again.
        # The keys are stored, so that Spark can split a key that many phrases share.
        edges = rows.join(stage(_repeated(rows, "right"), "repeated_phrases"), "right", "left_semi").where(~F.col("inside"))
        edges = stage(edges.select("right").distinct(), "edge_phrases")
        near = rows.join(edges, "right", "left_semi").withColumn("begin", F.greatest(F.col("at") - F.col("gap"), F.lit(0)))
        # Where all is repeated nothing is left to find, and one phrase shows its copies' text to the others.
        one = _one_of_copies(near.where("inside"))
        near = near.where(~F.col("inside")).select("doc_id", "begin", "at", "inside").unionByName(one)
        ranges = stage(near.groupBy("doc_id").agg(F.collect_list(
            F.struct("begin", F.col("at").alias("end"), F.col("inside").alias("known"))).alias("ranges")), "phrase_ranges")
        source = shared.select("doc_id", "data").join(ranges, "doc_id").select("doc_id", "data", "ranges")

    windows = stage(found.groupBy("doc_id").agg(F.collect_set("at").alias("starts")), "repeated_windows")
    return texts.join(windows, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure what is left of each document without strings of 400 bytes that occur again."""
    return remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
