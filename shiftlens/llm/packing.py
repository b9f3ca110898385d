"""Pack tokenised documents into fixed-length training sequences.

Documents longer than the window give full windows first.  What remains is a
histogram of shorter pieces.  Combinations of two or three lengths that fill a
window exactly are enumerated, and non-negative least squares finds how often
to use each so that together they use up the histogram.  The counts are
rounded down; the pieces left over are laid end to end, longest first, and cut
at the window, so only the last sequence of a block needs padding.

Each task packs its own documents in blocks of bounded size: no token is
shuffled, and a retried task gives the same sequences.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
# Tokens packed together; bounds a task's memory to a few dozen MB.
BLOCK_TOKENS = 4_000_000

# How the tokenizer splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A run of so many blanks is cut off before the split: its lookahead needs stack for every blank.
LONG_RUN = 100_000
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, split: str = SPLIT_PATTERN, added: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("bytes", pat_str=split, special_tokens=dict(added),
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def added_tokens(vocabulary_file: str | Path) -> tuple[tuple[str, int], ...]:
    """Texts and ids of the tokens that a vocabulary in JSON form adds to its ranks."""
    return tuple((t["content"], t["id"]) for t in json.loads(Path(vocabulary_file).read_text("utf-8"))["added_tokens"])


def encode(ranks: bytes, text: str, added: tuple[tuple[str, int], ...] = ()) -> list[int]:
    """Token ids of a text of any length, made of any characters; ``added`` tokens are found first."""
    if len(text) < LONG_RUN:
        return _encoding(ranks, added=added).encode(text, allowed_special="all")
    if not added:
        return _encode_long(ranks, text)
    known, ids = dict(added), []
    # What stands between added tokens is split as if it were a text of its own.
    for part in re.split("(%s)" % "|".join(map(re.escape, sorted(known, key=len, reverse=True))), text):
        ids += [known[part]] if part in known else _encode_long(ranks, part)
    return ids


def _encode_long(ranks: bytes, text: str) -> list[int]:
    ids, done = [], 0
    for run in LONG_BLANKS.finditer(text):
        # The last blank before a word is split off with the word.
        to = run.end() - (run.end() < len(text))
        ids += _encoding(ranks).encode_ordinary(text[done:run.start()])
        ids += _encoding(ranks, r"[\s\S]+").encode_ordinary(text[run.start():to])
        done = to
    return ids + _encoding(ranks).encode_ordinary(text[done:])


def fillings(histogram: np.ndarray, window: int) -> np.ndarray:
    """Length combinations (a, b, c) that fill the window; c is 0 for pairs.

    Pairs use every present length.  Triples join two of the 64 most frequent
    lengths with the length that completes them.
    """
    present = histogram > 0
    lengths = np.flatnonzero(present)
    half = lengths[(lengths <= window - lengths) & present[(window - lengths) % window]]
    pairs = np.stack([half, window - half, np.zeros_like(half)], axis=1)
    common = lengths[np.argsort(-histogram[lengths], kind="stable")[:64]]
    a, b = (x.ravel() for x in np.meshgrid(common, common))
    c = window - a - b
    whole = (a <= b) & (c > 0)
    a, b, c = a[whole], b[whole], c[whole]
    triples = np.stack([a, b, c], axis=1)[present[c]]
    return np.unique(np.sort(np.concatenate([pairs, triples]), axis=1)[:, ::-1], axis=0)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to use each combination.

    Minimises the squared difference between the lengths used and the
    histogram by accelerated projected gradient steps.
    """
    def used(x):
        total = np.bincount(combinations.ravel(), np.repeat(x, 3), len(histogram))
        total[0] = 0
        return total

    # The largest row sum times the largest column sum bounds the curvature.
    curvature = 3.0 * max(used(np.ones(len(combinations))).max(), 1.0)
    x = y = np.zeros(len(combinations))
    for step in range(steps):
        slack = used(y) - histogram
        slack[0] = 0
        new = np.maximum(y - slack[combinations].sum(axis=1) / curvature, 0)
        y = new + (step / (step + 3)) * (new - x)
        x = new
    return x


def pack_lengths(totals: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pack documents of the given token counts.

    Returns rows (document, start, length, sequence, offset); every token lies
    in exactly one row.
    """
    rows, sequence = [], 0
    full = totals // window
    doc = np.repeat(np.arange(len(totals)), full)
    if len(doc):
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
        rows.append(np.stack([doc, nth * window, np.full(len(doc), window),
                              np.arange(len(doc)), np.zeros_like(doc)], axis=1))
        sequence = len(doc)

    rest = totals % window
    waiting = defaultdict(list)
    for d in np.flatnonzero(rest)[::-1]:
        waiting[int(rest[d])].append(int(d))
    histogram = np.bincount(rest, minlength=window).astype(float)
    histogram[0] = 0
    combinations = fillings(histogram.astype(np.int64), window)
    placed = []
    if len(combinations):
        counts = np.floor(repeat_counts(combinations, histogram) + 1e-6).astype(int)
        for k in np.argsort(-counts, kind="stable"):
            lengths = [int(x) for x in combinations[k] if x]
            for _ in range(counts[k]):
                if any(len(waiting[x]) < lengths.count(x) for x in lengths):
                    break
                offset = 0
                for x in lengths:
                    d = waiting[x].pop()
                    placed.append((d, totals[d] - x, x, sequence, offset))
                    offset += x
                sequence += 1

    offset = 0
    for x in sorted(waiting, reverse=True):
        for d in reversed(waiting[x]):
            start, left = totals[d] - x, x
            while left:
                take = min(left, window - offset)
                placed.append((d, start, take, sequence, offset))
                start, left, offset = start + take, left - take, offset + take
                if offset == window:
                    sequence, offset = sequence + 1, 0
    if placed:
        rows.append(np.array(placed, dtype=np.int64))
    return np.concatenate(rows) if rows else np.zeros((0, 5), np.int64)


def _packer(ranks: bytes, added: tuple[tuple[str, int], ...], window: int, end_id: int) -> Callable:
    def packed(ids: list, tokens: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        totals = np.array([len(t) for t in tokens], dtype=np.int64)
        doc, start, length, sequence, offset = pack_lengths(totals, window).T
        sums = [zlib.crc32(tokens[d][s:s + n]) for d, s, n in zip(doc, start, length)]
        arrays = [pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
                  pa.array(sums, pa.int64()), pa.array(totals[doc]),
                  pa.array(sequence + first_sequence), pa.array(offset)]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(arrays, names=names), int(sequence.max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encode(ranks, text.as_py() or "", added)
                own.append(end_id)
                ids.append(doc_id)
                tokens.append(np.array(own, dtype="<u4"))
                held += len(own)
                if held >= BLOCK_TOKENS:
                    out, used = packed(ids, tokens, sequence)
                    yield out
                    ids, tokens, held, sequence = [], [], 0, sequence + used
        if ids:
            yield packed(ids, tokens, sequence)[0]

    return run


def pack_documents(docs: DataFrame, ranks_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``window`` tokens.

    ``ranks_file`` is a byte-level vocabulary with one base64 token and its id
    per line, read on the driver; the JSON file of the same name beside it lists
    the added tokens, which are also found inside texts.  Every document ends with ``end_id``; a null
    or empty text is that id alone.  Returns one row per piece: its document,
    the ids before it (start), its length and the CRC-32 of its ids as
    little-endian 32-bit integers, the document's total, and the sequence and
    offset where it lies.  Sequence ids are unique but not consecutive.  Other
    columns are ignored, and repeated rows are packed as often as they occur.
    """
    ranks, added = Path(ranks_file).read_bytes(), added_tokens(Path(ranks_file).with_suffix(".json"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_packer(ranks, added, window, end_id), PIECES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents with the tokenizer found in the folder TOKENIZER_DIR."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_file)
