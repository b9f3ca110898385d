"""Remove passages that repeat across and within documents.

Texts are cut into sentences, and long sentences into parts at commas and at
words chosen by their code, so that equal passages are cut alike wherever they
begin.  Every run of SPAN_SENTENCES sentences, and every shortest run of parts
with LONG_SPAN_WORDS words, gets a fingerprint of its words.  The runs of all
documents are joined by fingerprint; of a repeated run the first occurrence
(smallest doc_id, then place) stays, and the parts covered by any other
occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage
from shiftlens.llm.wordcodes import RunningHash, byte_codes, text_chunks, word_bounds

SPAN_SENTENCES = 3
# Shorter runs ("Yes. No. Why?") repeat by chance.
MIN_SPAN_WORDS = 12
# Runs of so many words count whatever the number of their sentences.
LONG_SPAN_WORDS = 25
# Sentences of more words are cut into parts, after one word in PART_WORDS besides commas.
LONG_SENTENCE = 16
PART_WORDS = 8

_ENDS = np.isin(np.arange(256), list(b".!?"))
_COMMAS = np.isin(np.arange(256), list(b",;:"))
_WIDE_ENDS = [c.encode() for c in "。！？｡．…؟۔।॥"]
_WIDE_COMMAS = [c.encode() for c in "，、；：،؛"]


def _after(data: np.ndarray, marks: list[bytes]) -> np.ndarray:
    """Whether one of the marks ends before each place."""
    after = np.zeros(len(data) + 1, bool)
    leads = np.flatnonzero(np.isin(np.arange(256), [m[0] for m in marks])[data])
    for mark in marks:
        at = leads[leads + len(mark) <= len(data)]
        for k, byte in enumerate(mark):
            at = at[data[at + k] == byte]
        after[at + len(mark)] = True
    return after


def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte, number of words, code and sentence of every part of a chunk of texts.

    A sentence ends with a word whose last character is a full stop, an
    exclamation or a question mark, at a line break, or with its text.  Scripts
    without blanks are also cut behind their marks, and two of their characters
    count as a word.
    """
    start, end, row = word_bounds(data, offsets)
    if not len(start):
        return row, start, start, start.astype(np.uint64), start
    ends, commas = _after(data, _WIDE_ENDS), _after(data, _WIDE_COMMAS)
    inner = np.flatnonzero(ends | commas)
    word = np.searchsorted(start, inner) - 1
    inner = inner[inner < end[word]]
    if len(inner):
        start, end = np.sort(np.concatenate([start, inner])), np.sort(np.concatenate([end, inner]))
        row = np.searchsorted(offsets, start, side="right") - 1
    breaks = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    last = _ENDS[data[end - 1]] | ends[end]
    last[:-1] |= (breaks[start[1:]] > breaks[end[:-1]]) | (row[1:] != row[:-1])
    last[-1] = True
    sentence = np.cumsum(last) - last
    wide = np.concatenate([[0], np.cumsum((data >= 0xE3) & (data <= 0xED))])
    size = np.maximum((wide[end] - wide[start]) // 2, 1)
    words = RunningHash(byte_codes(data, lower=True)).of(start, end)
    cut = _COMMAS[data[end - 1]] | commas[end] | (words % np.uint64(PART_WORDS) == 0)
    to = np.flatnonzero(last | cut & (np.bincount(sentence, size)[sentence] > LONG_SENTENCE)) + 1
    first = np.concatenate([[0], to[:-1]])
    return row[first], start[first], np.add.reduceat(size, first), RunningHash(words).of(first, to), sentence[first]


def _runs(row: np.ndarray, words: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First part and end of every run that gets a fingerprint."""
    n, total = len(row), np.concatenate([[0], np.cumsum(words)])
    edges = np.append(np.flatnonzero(np.diff(sentence, prepend=-1)), n)
    begin, end = edges[:-SPAN_SENTENCES], edges[SPAN_SENTENCES:]
    enough = total[end] - total[begin] >= MIN_SPAN_WORDS
    # The shortest long runs from every part on, and up to every part.
    on = np.searchsorted(total, total[:-1] + LONG_SPAN_WORDS)
    up = np.searchsorted(total, total[1:] - LONG_SPAN_WORDS, side="right") - 1
    begin = np.concatenate([begin[enough], np.flatnonzero(on <= n), up[up >= 0]])
    end = np.concatenate([end[enough], on[on <= n], np.flatnonzero(up >= 0) + 1])
    begin, end = np.divmod(np.unique(begin * (n + 1) + end), n + 1)
    whole = row[begin] == row[end - 1]
    return begin[whole], end[whole]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, place, parts, code) for every run."""
    for batch in batches:
        for first_row, data, offsets in text_chunks(batch.column(1)):
            row, _, words, codes, sentence = parts(data, offsets)
            if not len(row):
                continue
            place = np.arange(len(row)) - np.searchsorted(row, row)
            at, end = _runs(row, words, sentence)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first_row + row[at])), pa.array(place[at].astype(np.int32)),
                 pa.array((end - at).astype(np.int32)), pa.array(RunningHash(codes).of(at, end).view(np.int64))],
                names=["doc_id", "place", "parts", "code"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the parts covered by the listed runs (place << 32 | parts) out of every text."""
    for batch in batches:
        texts, runs = batch.column(1), batch.column(2)
        total, removed, kept = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), []
        for first_row, data, offsets in text_chunks(texts):
            row, begin, _, _, sentence = parts(data, offsets)
            low = np.searchsorted(row, np.arange(len(offsets)))
            for r in range(len(offsets) - 1):
                own, of = begin[low[r]:low[r + 1]], sentence[low[r]:low[r + 1]]
                total[first_row + r] = of[-1] - of[0] + 1 if len(of) else 0
                listed = runs[first_row + r].as_py()
                if not listed:
                    kept.append(texts[first_row + r].as_py())
                    continue
                at, size = np.divmod(np.array(listed), 1 << 32)
                change = np.bincount(at, minlength=len(own) + 1) - np.bincount(at + size, minlength=len(own) + 1)
                gone = np.cumsum(change)[:-1] > 0
                removed[first_row + r] = len(np.unique(of[gone]))
                edges = np.append(own, offsets[r + 1])
                kept.append((bytes(data[offsets[r]:own[0]]) + b"".join(
                    bytes(data[edges[i]:edges[i + 1]]) for i in np.flatnonzero(~gone))).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total), pa.array(removed), pa.array(kept, pa.string())],
            names=["doc_id", "n_sentences", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n_sentences, n_removed (sentences that
    lost words) and the text that is left (null stays null).  Rows without a
    doc_id and texts shorter than a run are returned unchanged; repeated rows of
    one doc_id count as one occurrence.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = texts.where("doc_id is not null").mapInArrow(_spans, "doc_id long, place int, parts int, code long")
    spans = stage(spans, "sentence_spans")
    # First and last occurrence tell whether a run repeats; both merge before the shuffle.
    occurrence = F.struct("doc_id", "place")
    repeated = (spans.groupBy("code").agg(F.min(occurrence).alias("first"), F.max(occurrence).alias("last"))
                .where(F.col("first") != F.col("last")).select("code", "first"))
    covered = (spans.join(stage(repeated, "repeated_spans"), "code").where(occurrence != F.col("first"))
               .groupBy("doc_id").agg(F.collect_set(F.shiftleft(F.col("place").cast("long"), 32) + F.col("parts")).alias("runs")))
    return texts.join(stage(covered, "covered_spans"), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _without, "doc_id long, n_sentences long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from all documents."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
