"""Near-duplicate documents by a Jaccard join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of distinct
word shingles reaches a threshold.  The join never compares all texts:

* The shingles of a set are ordered rare first.  Two sets that are similar
  enough share a shingle within the first ``n - ceil(t * n) + 1`` of each, so
  only those prefixes are joined.
* A shared shingle at places i and j of sets with n and m members leaves at
  most ``min(n - i, m - j)`` shingles in common if it is the first shared one.
  That bound drops most pairs by length and position alone.
* Texts with equal sets are joined once.  A shared shingle first links every
  set that has it to one pivot; only sets that are still in different groups
  afterwards are compared with each other.  Groups of thousands of near copies
  therefore cost one comparison per copy, and no link between groups is lost.
* Every set has a signature in which each shingle flips one bit.  Two
  signatures differ in no more bits than the sets have unshared shingles, so
  most remaining pairs are refuted without reading their texts again.

Any order of the shingles gives the same links.  The order comes from counts
over all documents, kept in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiftlens.llm.staging import connected_groups, stage
from shiftlens.llm.wordcodes import mix, shingle_sets

# Slots of the shingle count table: 4 MB, whatever the size of the corpus.  It
# holds the shingles counted at least COMMON times; all others are rare.
COUNT_SLOTS = 1 << 20
COMMON = 8
# Shingles counted together in a task before repeated ones are passed on.
COUNT_BLOCK = 1 << 20
# Bits of a set's parity signature, see _may_be_similar.
SIGNATURE_BITS = 2048


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values, dtype=np.uint64).view(np.int64))


def _describe(shingle_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, code, size, signature) per text; (null, shingle, count, null) for repeated shingles."""
    names = ["doc_id", "code", "size", "signature"]

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        found, counts = found[counts > 1], counts[counts > 1]
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(found), pa.int64()), _long(found), pa.array(counts.astype(np.int64)),
             pa.nulls(len(found), pa.list_(pa.int64()))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            codes = np.zeros(batch.num_rows, np.uint64)
            sizes = np.zeros(batch.num_rows, np.int64)
            bits = np.zeros((batch.num_rows, SIGNATURE_BITS // 8), np.uint8)
            for row, found in shingle_sets(batch.column(1), shingle_size):
                codes[row], sizes[row] = np.bitwise_xor.reduce(mix(found)), len(found)
                flips = np.bincount((found % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS)
                bits[row] = np.packbits(flips & 1)
                held.append(found)
                n_held += len(found)
                if n_held >= COUNT_BLOCK:
                    yield repeated(held)
                    held, n_held = [], 0
            starts = np.arange(batch.num_rows + 1, dtype=np.int32) * (SIGNATURE_BITS // 64)
            signatures = pa.ListArray.from_arrays(pa.array(starts), pa.array(bits.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), _long(codes), pa.array(sizes), signatures], names=names)
        if held:
            yield repeated(held)

    return run


def _prefixes(shingle_size: int, percent: int, counts) -> Callable:
    """Rows (token, code, size, place): each set's rarest shingles, rare first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        for batch in batches:
            out, seen = [], set()
            for _, found in shingle_sets(batch.column(1), shingle_size):
                n, code = len(found), np.bitwise_xor.reduce(mix(found)) if len(found) else 0
                if n == 0 or (int(code), n) in seen:
                    continue
                seen.add((int(code), n))
                keep = n - -(-percent * n // 100) + 1
                order = np.lexsort((found, table[found % np.uint64(COUNT_SLOTS)]))[:keep]
                out.append((found[order], np.full(keep, code, np.uint64),
                            np.full(keep, n, np.int32), np.arange(keep, dtype=np.int32)))
            if out:
                token, code, size, place = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [_long(token), _long(code), pa.array(size), pa.array(place)],
                    names=["token", "code", "size", "place"])

    return run


def _sets(shingle_size: int) -> Callable:
    """Rows (doc_id, shingles): the sorted distinct shingles of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for row, found in shingle_sets(batch.column(1), shingle_size):
                ids.append(row)
                sets.append(found)
                held += len(found)
                if held >= COUNT_BLOCK or row == batch.num_rows - 1:
                    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(ids)),
                         pa.ListArray.from_arrays(pa.array(ends), _long(np.concatenate(sets)))],
                        names=["doc_id", "shingles"])
                    ids, sets, held = [], [], 0

    return run


def _count_table(spark: SparkSession, repeated: DataFrame):
    """Broadcast the counts of common shingles; at most COUNT_SLOTS rows reach the driver."""
    common = repeated.groupBy("code").agg(F.sum("size").alias("n")).where(F.col("n") >= COMMON)
    rows = common.groupBy(F.expr(f"code & {COUNT_SLOTS - 1}").alias("slot")).agg(F.max("n").alias("n")).toArrow()
    table = np.zeros(COUNT_SLOTS, np.uint32)
    table[rows.column("slot").to_numpy()] = np.minimum(rows.column("n").to_numpy(), 2**32 - 1)
    return spark.sparkContext.broadcast(table)


def _reachable(percent: int, left: str, right: str) -> F.Column:
    """Whether sizes and places still allow the similarity, if this shingle is the first shared."""
    rest = F.least(F.col(f"{left}.size") - F.col(f"{left}.place"),
                   F.col(f"{right}.size") - F.col(f"{right}.place")).cast("long")
    return rest * (100 + percent) >= (F.col(f"{left}.size") + F.col(f"{right}.size")) * F.lit(percent)


def _may_be_similar(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose signatures show too many unshared shingles for the threshold."""
    def side(name: str) -> DataFrame:
        return classes.select(F.col("first_doc").alias(name), F.col("size").alias(f"{name}_size"),
                              F.col("signature").alias(f"{name}_bits"))

    differing = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    # Unshared shingles of a similar pair: at most (1 - t) / (1 + t) of both sizes together.
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(differing * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent))
            .select("a", "b"))


def _similar(pairs: DataFrame, texts: DataFrame, classes: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact set similarity reaches the threshold.

    Only the texts named in a pair are cut into shingles again.
    """
    pairs = stage(_may_be_similar(pairs, classes, percent), "candidate_pairs")
    named = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    sets = stage(texts.join(named, "doc_id", "left_semi").mapInArrow(
        _sets(shingle_size), "doc_id long, shingles array<long>"), "candidate_sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("shared", F.size(F.array_intersect("left", "right")))
            .where((100 + percent) * F.col("shared") >= percent * (F.size("left") + F.size("right")))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are linked.

    Words are runs of non-blank characters, A-Z lower-cased.  Returns one row
    per input row: doc_id, n_shingles and component_id, the smallest doc_id
    that can be reached over links.  Texts that are null, empty or blank have
    no shingles and are their own group; a text shorter than ``shingle_size``
    words has one shingle, its whole word sequence.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stage(texts.mapInArrow(_describe(shingle_size), "doc_id long, code long, size long, signature array<long>"),
                      "shingle_sets")
    members = described.where("doc_id is not null")
    counts = _count_table(spark, described.where("doc_id is null"))

    # Every shared shingle with its sets; the pivot is the set in which it comes first.
    prefixes = texts.mapInArrow(_prefixes(shingle_size, percent, counts),
                                "token long, code long, size int, place int")
    by_token = Window.partitionBy("token").orderBy("place", "size", "code")
    entry = F.struct("code", "size", "place")
    shared = stage(
        prefixes.select("token", entry.alias("own"),
                        F.first(entry).over(by_token).alias("pivot"),
                        F.lag(entry).over(by_token).alias("previous"))
        .where("own <> pivot and own <> previous").select("token", "own", "pivot"), "shared_shingles")

    # Equal sets are represented by their smallest document.
    classes = stage(members.where("size > 0").groupBy("code", "size").agg(
        F.min("doc_id").alias("first_doc"), F.first("signature").alias("signature")),
                    "set_classes")

    def as_documents(pairs: DataFrame) -> DataFrame:
        a = classes.select(F.col("code").alias("a_code"), F.col("size").alias("a_size"), F.col("first_doc").alias("a"))
        b = classes.select(F.col("code").alias("b_code"), F.col("size").alias("b_size"), F.col("first_doc").alias("b"))
        return pairs.distinct().join(a, ["a_code", "a_size"]).join(b, ["b_code", "b_size"]).select("a", "b")

    def pair(left: str, right: str) -> list:
        return [F.col(f"{left}.code").alias("a_code"), F.col(f"{left}.size").alias("a_size"),
                F.col(f"{right}.code").alias("b_code"), F.col(f"{right}.size").alias("b_size")]

    entries = shared.select("token", F.col("own").alias("e")).unionByName(
        shared.select("token", F.col("pivot").alias("e")).distinct())
    to_pivot = as_documents(shared.where(_reachable(percent, "own", "pivot")).select(*pair("own", "pivot")))
    links = stage(_similar(to_pivot, texts, classes, shingle_size, percent), "pivot_links")
    groups = connected_groups(links)

    # Sets that share a shingle but are not yet in one group are compared with each other.
    labelled = (entries.select("token", "e", "e.code", "e.size").join(classes.drop("signature"), ["code", "size"])
                .join(groups, F.col("first_doc") == F.col("node"), "left")
                .select("token", "e", "first_doc", F.coalesce("label", "first_doc").alias("label")))
    per_label = labelled.groupBy("token", "label").count()
    main = (per_label.groupBy("token").agg(F.max_by("label", F.struct("count", "label")).alias("main"),
                                           F.count("*").alias("labels")).where("labels > 1"))
    open_lists = stage(labelled.join(main.select("token", "main"), "token"), "open_lists")
    left = open_lists.where("label <> main").select(
        "token", F.col("e").alias("x"), F.col("first_doc").alias("a"), F.col("label").alias("a_label"))
    right = open_lists.select(
        "token", F.col("e").alias("y"), F.col("first_doc").alias("b"), F.col("label").alias("b_label"),
        (F.col("label") == F.col("main")).alias("in_main"))
    across = (left.join(right, "token")
              .where((F.col("a_label") != F.col("b_label")) & (F.col("in_main") | (F.col("a") < F.col("b")))
                     & _reachable(percent, "x", "y"))
              .select("a", "b").distinct())
    links = links.unionByName(stage(_similar(across, texts, classes, shingle_size, percent), "group_links"))
    groups = connected_groups(links)

    return (members.join(classes.drop("signature"), ["code", "size"], "left")
            .join(groups, F.col("first_doc") == F.col("node"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("label", "first_doc", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents of ``documents`` into near-duplicate groups."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
