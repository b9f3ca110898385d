"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document that
contains a window contains all its words, so it is enough to look for one of
them: the words of each window are ordered by how rare they are in the
documents, and only the rarest joins.  Where it occurs, its place in the window
says where the window would lie; windows that would stick out of the document
are dropped, and the rest are compared word by word.

Tables made from the benchmark are broadcast in blocks of a fixed number of
rows, so a benchmark of any size works: each further block costs one more pass
over the documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage

WINDOW_WORDS = 13
# A document is contaminated if at least one in so many of its words is hit.
HIT_PART = 20
# Rows of a benchmark table that are broadcast at once, a few dozen MB at most.
BROADCAST_ROWS = 200_000

# Everything between words: ASCII characters other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), GAPS), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _in_blocks(table: DataFrame, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``join`` to broadcastable blocks of ``table`` and combine the results."""
    blocks = max(1, -(-table.count() // BROADCAST_ROWS))
    if blocks == 1:
        return join(F.broadcast(table))
    number = F.pmod(F.xxhash64(*table.columns), F.lit(blocks))
    return reduce(DataFrame.unionByName, (join(F.broadcast(table.where(number == b))) for b in range(blocks)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Rows (item_id, passage, length): every window of ``benchmark`` (item_id, text).

    Items with fewer words than a window are one shorter window; items without
    words have none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             words_of(_ascii_lower(F.col("text").cast("string"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), WINDOW_WORDS).alias("w"))
            .select("item_id", F.array_join("w", " ").alias("passage"), F.size("w").alias("length")).distinct())


def rarest_words(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The rarest word of every window, by its count in all texts, and its place there."""
    places = (windows.select("passage", "length").distinct()
              .select("passage", "length", F.posexplode(F.split("passage", " ")).alias("place", "word"))
              .withColumn("token", F.lower("word")))
    vocabulary = stage(places.select("token").distinct(), "benchmark_words")
    found = texts.select(F.explode("words").alias("word")).select(F.lower("word").alias("token"))
    counts = stage(_in_blocks(vocabulary, lambda part: found.join(part, "token")).groupBy("token").count(),
                   "benchmark_word_counts")
    # Words that no document has come first: their windows cannot occur.
    return (places.join(counts, "token", "left")
            .groupBy("passage", "length")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "place")).alias("rarest"))
            .where("rarest.count > 0").select("rarest.token", "rarest.place", "passage", "length"))


def find_passages(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows (doc_id, text_code, start, end, passage): every exact occurrence of a window."""
    tokens = texts.where(F.size("words") > 0).select(
        "doc_id", "text_code", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    inside = (start >= 0) & (start + F.col("length") <= F.size("words"))
    own = F.array_join(F.slice("words", F.when(inside, start + 1).otherwise(1), F.col("length")), " ")
    return _in_blocks(keys, lambda part: (
        tokens.join(part, F.lower("word") == F.col("token")).where(inside & (_ascii_lower(own) == F.col("passage")))
        .select("doc_id", "text_code", start.alias("start"), (start + F.col("length")).alias("end"), "passage")))


def _covered(spans: Column) -> Column:
    """Words covered by an array of (start, end) in order of start."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(spans, zero, lambda acc, span: F.struct(
        (acc["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], acc["upto"]))).alias("words"),
        F.greatest(acc["upto"], span["end"]).alias("upto")), lambda acc: acc["words"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of every document (doc_id, text) is taken from ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Returns one row per input row: doc_id, n_words, n_hit (words
    inside an occurrence of a window), n_items, items_sha256 (of the sorted,
    comma-joined ids of those items) and contaminated.  A null text has no
    words; an empty benchmark hits nothing.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_code"), words_of(F.col("text")).alias("words"))
    windows = stage(benchmark_windows(benchmark), "benchmark_windows")
    keys = stage(rarest_words(texts, windows), "rarest_words")
    hits = stage(find_passages(texts, keys), "passages")

    # Equal rows have equal hits, so hits are gathered by id and text.
    row = ["doc_id", "text_code"]
    spans = hits.groupBy(*row).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    items = (hits.select(*row, "passage").distinct().join(windows.select("item_id", "passage"), "passage")
             .groupBy(*row).agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    found = spans.join(items, (spans["doc_id"].eqNullSafe(items["doc_id"])) & (spans["text_code"] == items["text_code"])
                       ).select(spans["doc_id"].alias("hit_doc"), spans["text_code"].alias("hit_code"),
                                _covered(F.col("spans")).cast("long").alias("hit"), "items")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    counted = texts.select(*row, F.size("words").cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_code") == F.col("hit_code")),
                        "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (HIT_PART * n_hit >= F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the benchmark passages in all documents."""
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
