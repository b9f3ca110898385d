"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs reject ordinary text of unusual languages and sources and let
junk of others pass.  Here the share of symbols, of repeated lines and of
repeated phrases and the mean word length are summarised per language and
source in quantile sketches.  Sketches merge, so they are built in one pass
wherever the rows lie, and each language's sketch is merged from its sources'.
A text is dropped when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Texts below MIN_WORDS words, or with more than half their words in repeated
# phrases, fail whatever their group.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PHRASE_WORDS = 3

# measure: least width of the middle half, so that uniform groups tolerate small differences
MEASURES = {"symbol_share": 0.01, "dup_line_share": 0.1, "repeat_share": 0.1, "mean_word_length": 0.4}
# Widths of the middle half by which a text may lie outside it.
TOLERANCE = 4.0
# A group with this many texts counts as much as its whole language.
GROUP_ROWS = 200


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def repeated_phrase_words(words: Column) -> Column:
    """Words inside three-word phrases that occur at least twice in the array ``words``.

    Phrases get 64-bit fingerprints.  Sorted with their places, equal ones are
    neighbours, so no strings are compared.
    """
    def marked(codes: Column) -> Column:
        placed = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("place"))))

        def again(order: Column, x: Column, k: Column) -> Column:
            near = [F.coalesce(F.get(order, j)["code"] == x["code"], F.lit(False)) for j in (k - 1, k + 1)]
            return near[0] | near[1]

        return _let(placed, lambda order: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(order, lambda x, k: again(order, x, k)),
            lambda x: F.array(*(x["place"] + j for j in range(PHRASE_WORDS))))))))

    phrases = F.transform(F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS), lambda i: F.xxhash64(
        *(F.get(words, i + j) for j in range(PHRASE_WORDS))))
    repeats = _let(phrases, lambda codes: F.when(
        F.size(F.array_distinct(codes)) < F.size(codes), marked(codes)).otherwise(0))
    return F.when(F.size(words) > PHRASE_WORDS, repeats).otherwise(0).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed.

    Words are runs of non-blank characters.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, BLANKS), "")
    counted = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_phrase_words(w).alias("n_repeat_words")))
    rows = docs.select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
        counted.alias("c"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(lines).alias("n_lines"))
    return rows.select("doc_id", "lang", "source", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines",
                       "c.n_repeat_words", "n_lines").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _measure(name: str) -> Column:
    top, bottom = {"symbol_share": ("n_symbols", "word_chars"), "dup_line_share": ("n_dup_lines", "n_lines"),
                   "repeat_share": ("n_repeat_words", "n_words"),
                   "mean_word_length": ("word_chars", "n_words")}[name]
    return F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(bottom)), F.lit(0.0))


def group_limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limit of every measure per language and source.

    Each limit blends the group's own quartiles with its language's, by the
    number of texts in the group.
    """
    passed = measured.where(~F.col("base_failed"))
    groups = stage(passed.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(_measure(m)).alias(m) for m in MEASURES)), "quality_sketches")
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES))
    weight = F.col("n") / (F.col("n") + GROUP_ROWS)

    def quartile(name: str, rank: float) -> Column:
        own, whole = (F.kll_sketch_get_quantile_double(c, F.lit(rank)) for c in (name, f"{name}_all"))
        return weight * own + (1 - weight) * whole

    limits = []
    for name, least in MEASURES.items():
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        reach = TOLERANCE * F.greatest(high - low, F.lit(least))
        limits += [(low - reach).alias(f"{name}_from"), (high + reach).alias(f"{name}_to")]
    joined = groups.join(languages.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
    return joined.select("lang", "source", *limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text, lang, source).

    Returns one row per input row with the counts of ``text_measures``, the
    language and source, and ``kept``: false if the text fails the fixed base
    rules or lies outside its group's limits.  A null language or source is a
    group of its own.
    """
    measured = stage(text_measures(docs), "text_measures")
    limits = stage(group_limits(measured), "quality_limits").withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    within = F.lit(True)
    for name in MEASURES:
        within = within & _measure(name).between(F.col(f"{name}_from"), F.col(f"{name}_to"))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("g_lang"))
                           & F.col("source").eqNullSafe(F.col("g_source")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"), "lang", "source")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
