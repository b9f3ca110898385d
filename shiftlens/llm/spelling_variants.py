"""Group the spelling variants of words, such as typing and scanning errors.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Then their multisets of letters, read as binary vectors (first
e, second e, ...), differ in at most two places: in one if a letter is added,
in two if it is replaced.  The letters are divided into parts; near words agree
outside one or two parts.  A word's signatures are its letters outside every
such choice of parts, together with its length and the half of it that the
changed character is not in.  So every near pair has a signature in common, and
an equal join finds it; the edit distance then decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))

MIN_LENGTH = 5
MIN_COUNT = 3
# A word is a variant of a near one that is at least so many times as frequent.
MIN_RATIO = 2

# Parts into which the letters are divided, for replaced and for added letters.
REPLACED_PARTS = 4
ADDED_PARTS = 2

# Rows sent back to Spark together.
ROWS_AT_ONCE = 50_000

_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, word, n) for the words of every text."""
    for batch in batches:
        owners, words, counts = [], [], []
        for row, text in enumerate(batch.column(1)):
            found = Counter(WORD.findall(text.as_py() or ""))
            for word in [w for w in found if not w.islower()]:
                n = found.pop(word)
                found[word.lower() if word.isascii() else word.translate(_ASCII_LOWER)] += n
            owners += [row] * len(found)
            words += found.keys()
            counts += found.values()
            if len(words) >= ROWS_AT_ONCE or row == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owners, pa.int32())), pa.array(words, pa.string()),
                     pa.array(counts, pa.int64())], names=["doc_id", "word", "n"])
                owners, words, counts = [], [], []


def document_words(docs: DataFrame) -> DataFrame:
    """The words of every text in ``docs`` (doc_id, text), with A-Z lower-cased, and how often each occurs.

    Returns doc_id, word and n.  Null and empty texts have no words; rows with
    a repeated or null doc_id are counted one by one.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_counted, texts.select("doc_id", F.lit("").alias("word"), F.lit(0).cast("long").alias("n")).schema)


def _signatures(sorted_letters: Column, parts: int, left_out: int) -> list[Column]:
    """A word's letters outside every choice of ``left_out`` of the parts."""
    members = ["".join(c for c in LETTERS if ord(c) % parts == part) for part in range(parts)]
    return [F.concat(F.lit(f"{i} "), F.translate(sorted_letters, "".join(members[p] for p in chosen), ""))
            for i, chosen in enumerate(combinations(range(parts), left_out))]


def _entries(words: DataFrame, length: Column, parts: int, left_out: int, after: int) -> DataFrame:
    """Words (word, n) under the hashes of their signatures, as words of ``length`` characters.

    The half of a word is its text up to the middle of that length, or from
    there on; in a word that lacks a character before it, the second half
    begins ``after`` characters earlier.
    """
    middle = F.floor(length / 2).cast("int")
    halves = F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), middle)),
                     F.concat(F.lit(">"), F.substring("word", middle + 1 - after, F.length("word"))))
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    keys = F.flatten(F.transform(halves, lambda half: F.array(
        *(F.xxhash64(length, half, s) for s in _signatures(F.col("letters"), parts, left_out)))))
    return words.withColumn("letters", letters).select(F.explode(keys).alias("key"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one character, as rows (word, n, near, near_n) in both directions."""
    def joined(left: DataFrame, right: DataFrame, differ: str) -> DataFrame:
        return left.alias("a").join(right.alias("b"), F.expr(
            f"a.key = b.key AND {differ} AND levenshtein(a.word, b.word, 1) = 1")).select(
            F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))

    own = F.length("word")
    same_length = _entries(words, own, REPLACED_PARTS, 2, 0)
    longer, shorter = _entries(words, own, ADDED_PARTS, 1, 0), _entries(words, own + 1, ADDED_PARTS, 1, 1)
    pairs = joined(same_length, same_length, "a.word < b.word").unionByName(joined(longer, shorter, "true")).distinct()
    pairs = stage(pairs, "near_words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _followed(forms: DataFrame) -> DataFrame:
    """The last form (word, root) that every word of ``forms`` (word, form) leads to."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stage(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_forms(counts: DataFrame) -> DataFrame:
    """Find for every word the more frequent word that it is a variant of.

    ``counts`` (word, n) may hold a word in several rows; words under 5
    characters or 3 occurrences in all, and null words, are left out.  Returns
    word, n, n_near (near words), form (the most frequent near word, of equals
    the first in code-point order, if at least twice as frequent as the word;
    else null), form_n and root, to which the forms lead in the end: the word
    itself if it has none.
    """
    words = stage(counts.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= MIN_COUNT), "spellings")
    best = near_words(words).groupBy("word").agg(
        F.count("near").alias("n_near"), F.first("n").alias("own_n"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    frequent = -F.col("best.col1") >= MIN_RATIO * F.col("own_n")
    best = stage(best.select(F.col("word").alias("variant"), "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                             F.when(frequent, -F.col("best.col1")).alias("form_n")), "word_forms")
    roots = _followed(best.where("form is not null").select(F.col("variant").alias("word"), "form"))
    return (words.join(best, F.col("word") == F.col("variant"), "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
