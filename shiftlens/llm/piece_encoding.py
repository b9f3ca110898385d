"""Encode texts into the ids of a SentencePiece BPE model, and decode them.

Merging the best pair again and again needs a queue of pairs for every text.
Here each prefix of a text has one last token instead, found from left to
right: an automaton lists the pieces that end at a place, and the last token is
the one that can follow the last token before it.  Two tokens can follow each
other if merging their joint text gives just these two.  From the end of the
text, the stored tokens lead back to its beginning.

Texts are cut wherever no piece can run over the cut, such as before words.
Every distinct part is encoded once per worker and its packed ids are reused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"    # stands for a blank inside pieces

# Ways to cut a text into parts, and what a piece over such a cut looks like: between letters
# and other characters and before blanks, before blanks only, or not at all.
_LETTER, _OTHER = "[^\\W\\d_¹²³]", f"(?:[^\\w{BLANK}]|[\\d_¹²³])"
PARTS = (
    (f"[^{BLANK}]{BLANK}|{_LETTER}{_OTHER}|{_OTHER}{_LETTER}", f"{BLANK}*{_LETTER}+|{BLANK}*{_OTHER}+|{BLANK}+"),
    (f"[^{BLANK}]{BLANK}", f"{BLANK}*[^{BLANK}]+|{BLANK}+"),
    ("(?!)", "(?s).+"),
)

NEVER = float("-inf")     # score of pairs that are no piece

# Characters of a text encoded at once, and words and pairs of tokens a worker remembers.
PART_CHARS = 1 << 20
REMEMBERED = 200_000
LONGEST_REMEMBERED = 64


class PieceCoder:
    """Encodes with the pieces and scores of a serialized BPE model that has a piece for every byte."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        every = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in every]
        self.bytes = {int(names[i][3:5], 16): i for i in every if self.model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model must have a piece for every byte")
        plain = [i for i in every if not (self.model.is_byte(i) or self.model.is_control(i)
                                          or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.scores = {names[i]: self.model.get_score(i) for i in plain}
        self.ids = {names[i]: np.uint32(i).tobytes() for i in plain}
        self.merges, self.words = {}, {}
        # For every piece, the tokens before it that were tested, and how many in all.
        self.follows, self.tested = {}, 0
        self.pieces = ahocorasick.Automaton()
        for piece in self.scores:
            merges = self._merges(piece)
            if merges[1][-1] == piece:      # others are never the result of merges
                self.merges[piece] = merges
                self.follows[piece] = {}
                self.pieces.add_word(piece, (len(piece), piece, self.follows[piece]))
        self.pieces.make_automaton()
        # A text may be cut wherever no piece runs over the cut: the finest parts are met again most often.
        self.word = re.compile(next(parts for cut, parts in PARTS if not any(re.search(cut, p) for p in self.scores)))
        crossing = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.scores)
        self.start = None if crossing else re.compile(f"(?<=[^{BLANK}]){BLANK}")

    def _merges(self, text: str) -> tuple[list[float], list[str], list[str]]:
        """How ``text`` is merged: best pair first, the leftmost of equals.

        Returns the score of every merge, and the first and last token before
        the first merge and after each.
        """
        parts, scores = list(text), []
        firsts, lasts = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            pairs = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == NEVER:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            scores.append(best)
            firsts.append(parts[0])
            lasts.append(parts[-1])
        return [*scores, NEVER], firsts, lasts

    def _can_follow(self, token: str, after: str) -> bool:
        """Whether no pair over the border is the best one at any time while both tokens are merged."""
        own, firsts, _ = self.merges.get(token) or ([NEVER], token, token)
        before, _, lasts = self.merges.get(after) or ([NEVER], after, after)
        i = j = 0
        while True:
            over = self.scores.get(lasts[i] + firsts[j], NEVER)
            if over > before[i] and over >= own[j]:
                return False
            if before[i] == own[j] == NEVER:
                return True
            if before[i] >= own[j]:
                i += 1
            else:
                j += 1

    def tokens(self, text: str) -> list[str]:
        """The tokens of ``text``; characters without a piece are tokens of their own."""
        last = list(text)       # last[i]: the last token of the text up to and with character i
        done = -1
        if self.tested > REMEMBERED:
            self.tested = 0
            for known in self.follows.values():
                known.clear()
        for end, (length, piece, known) in self.pieces.iter(text):
            if end == done:
                continue
            begin = end - length
            if begin >= 0:
                after = last[begin]
                if after in known:
                    if not known[after]:
                        continue
                else:
                    self.tested += 1
                    fits = known[after] = self._can_follow(piece, after)
                    if not fits:
                        continue
            last[end], done = piece, end
        found, end = [], len(text) - 1
        while end >= 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _packed(self, word: str) -> bytes:
        """Ids of a word as little-endian 32-bit integers."""
        ids = self.ids
        out = b"".join([ids[t] if t in ids else np.array([self.bytes[b] for b in t.encode()], "<u4").tobytes()
                        for t in self.tokens(word)])
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """All ids of a text with begin and end ids, as little-endian 32-bit integers."""
        text, parts, done = self.model.normalize(text), [np.uint32(self.model.bos_id()).tobytes()], 0
        words, packed = self.words, self._packed
        while done < len(text):
            cut = self.start.search(text, done + PART_CHARS) if self.start else None
            end = cut.start() if cut else len(text)
            parts.append(b"".join([words.get(w) or packed(w) for w in self.word.findall(text, done, end)]))
            done = end
        return b"".join([*parts, np.uint32(self.model.eos_id()).tobytes()])


class IdReader:
    """Turns packed ids of a serialized model back into text."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        self.texts = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else b"" if pieces.is_control(i) else pieces.id_to_piece(i).replace(BLANK, " ").encode()
            for i in range(pieces.get_piece_size())]
        # How many blanks the model puts before a text.
        self.first = pieces.normalize("a").index("a")

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the blank that encoding puts before it."""
        texts = self.texts
        data = b"".join([texts[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return data[self.first:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Callable[[str], bytes]:
    return PieceCoder(model).encode


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> Callable[[bytes], str]:
    return IdReader(model).decode


def _each(model: bytes, prepare: Callable, kind: pa.DataType, names: list[str]) -> Callable:
    """Apply the function that ``prepare`` makes from the model to the second column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = prepare(model)
        for batch in batches:
            # Row by row, so that a batch of very long texts is never held twice.
            values = pa.array((apply(v.as_py()) if v.is_valid else None for v in batch.column(1)), kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=names)

    return run


def encode_texts(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """The ids of every text in ``docs`` (doc_id, text) by the SentencePiece BPE model in ``model_file``.

    Returns doc_id and ids, packed as little-endian 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``), with begin and end ids.  A null text is
    encoded like an empty one.  Repeated rows and rows without a doc_id are
    encoded like others; further columns are ignored.  The file is read on the
    driver and must hold a piece for every byte.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_each(Path(model_file).read_bytes(), _encoder, pa.binary(), ["doc_id", "ids"]),
                            texts.select("doc_id", F.lit(b"").alias("ids")).schema)


def decode_ids(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """The text of every row of ``encoded`` (doc_id, ids as from ``encode_texts``); null ids give null."""
    rows = encoded.select("doc_id", F.col("ids").cast("binary").alias("ids"))
    return rows.mapInArrow(_each(Path(model_file).read_bytes(), _decoder, pa.string(), ["doc_id", "text"]),
                           rows.select("doc_id", F.lit("").alias("text")).schema)


def round_trip_digests(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Per document, the number and digest of its ids and the digest of the text they decode to.

    Two runs, or another implementation, can be compared by these short rows.
    """
    encoded = encode_texts(docs, model_file)
    kept = encoded.select(F.struct("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                   F.sha2("ids", 256).alias("ids_sha256")).alias("doc_id"), "ids")
    return decode_ids(kept, model_file).select("doc_id.*", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents with the SentencePiece model in the folder TOKENIZER_DIR."""
    return round_trip_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
