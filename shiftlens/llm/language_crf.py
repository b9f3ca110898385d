"""Language of documents from a linear-chain conditional random field over words.

Every word of a text gets a language.  A word's score for a language sums
learned weights of the whole word (a lexicon), its first and last one to three
bytes, and the byte triples inside it; learned transitions say how likely the
language changes from one word to the next, so the words of code-switched texts
are labelled by their surroundings too.  Forward-backward gives each word's
posterior, and a document's language is the one with the largest share of its
words.

The model is trained on the driver from a bounded sample of labelled documents
(``SAMPLE_PER_LANGUAGE``).  Runs of words from different documents are joined
into training sequences, so that the transitions see language changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.wordcodes import RunningHash, byte_codes, byte_table, text_chunks, word_bounds

# Labelled documents used for training, per language, on average.
SAMPLE_PER_LANGUAGE = 300
# Words drawn from the sample, and the length of a training sequence.
TRAINING_WORDS = 400_000
SEQUENCE = 64
BATCH = 256
# Words after which a training sequence changes document, on average.
RUN_WORDS = 25
STEP = 0.2

# Slots of the weight table; features share slots by fingerprint.
SLOTS = 1 << 17
# Words of one text handled side by side.
SEGMENT = 64
# Bytes of text labelled at once; a byte takes about a hundred bytes of working memory.
CHUNK_BYTES = 1 << 19

UNKNOWN = "und"

# Words are runs of ASCII letters and of all non-ASCII characters.
LETTERS = byte_table(bytes(b for b in range(256) if b >= 0x80 or chr(b).isalpha()))
_ASCII_LETTERS = byte_table(bytes(b for b in range(128) if chr(b).isalpha()))


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray        # (slot, language)
    transitions: np.ndarray    # (language, next language), log scores


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each word's seven whole-word and affix features, and of every byte's triple."""
    hashed = RunningHash(byte_codes(data, lower=True))
    ranges = [(start, end)]
    for k in (1, 2, 3):
        ranges += [(start, np.minimum(start + k, end)), (np.maximum(end - k, start), end)]
    fixed = np.stack([(hashed.of(a, b) + np.uint64(i * 0x1F3D5B79)) % np.uint64(SLOTS)
                      for i, (a, b) in enumerate(ranges)], axis=1)
    triple = np.zeros(len(data), np.uint32)
    lower = data | (0x20 * ((data >= 65) & (data <= 90))).astype(np.uint8)
    triple[:-2] = ((lower[:-2].astype(np.uint32) << 16) | (lower[1:-1].astype(np.uint32) << 8) | lower[2:])
    triple = (triple * np.uint32(2654435761)) >> np.uint32(32 - 17)
    return fixed.astype(np.int64), triple.astype(np.int64)


def _triple_owner(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the triples inside each word, and their words."""
    n = np.maximum(end - start - 2, 0)
    word = np.repeat(np.arange(len(start)), n)
    return np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n), word


def word_scores(weights: np.ndarray, fixed: np.ndarray, triple: np.ndarray,
                start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    scores = weights[fixed[:, 0]]
    for k in range(1, fixed.shape[1]):
        scores = scores + weights[fixed[:, k]]
    sums = np.zeros((len(triple) + 1, weights.shape[1]))
    np.cumsum(weights[triple], axis=0, dtype=float, out=sums[1:])
    return scores + sums[np.maximum(end - 2, start)] - sums[start]


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def forward_backward(scores: np.ndarray, transitions: np.ndarray,
                     first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward values (word, language) and each word's own likelihood.

    ``first`` holds the word positions at which the chains begin.

    Chains are cut into segments that are worked on side by side: each segment
    is first summed up as a matrix from the state before it to its last word,
    the matrices are chained per text, and then the words inside get their
    forward and backward values.
    """
    n, k = scores.shape
    length = np.diff(np.append(first, n))
    per_chain = -(-length // SEGMENT)
    chain = np.repeat(np.arange(len(first)), per_chain)
    nth = np.arange(len(chain)) - np.repeat(np.cumsum(per_chain) - per_chain, per_chain)
    begin = first[chain] + nth * SEGMENT
    size = np.minimum(length[chain] - nth * SEGMENT, SEGMENT)
    move = np.exp(transitions - transitions.max())
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    position = np.minimum(begin[:, None] + np.arange(SEGMENT), n - 1)
    inside = np.arange(SEGMENT) < size[:, None]

    through = np.tile(np.eye(k), (len(chain), 1, 1))
    for s in range(int(size.max(initial=0))):
        live = np.flatnonzero(inside[:, s])
        through[live] = _normal((through[live] @ move) * local[position[live, s]][:, None, :])

    start_of = np.cumsum(per_chain) - per_chain
    before = np.full((len(chain), k), 1 / k)
    after = np.full((len(chain), k), 1 / k)
    for s in range(1, int(per_chain.max(initial=0))):
        here = start_of[per_chain > s] + s
        before[here] = _normal(np.einsum("ni,nij->nj", before[here - 1], through[here - 1]))
        here = (start_of + per_chain - 1)[per_chain > s] - s
        after[here] = _normal(np.einsum("nij,nj->ni", through[here + 1], after[here + 1]))

    forward = np.zeros((n, k))
    value = before
    for s in range(int(size.max(initial=0))):
        live = np.flatnonzero(inside[:, s])
        value[live] = _normal((value[live] @ move) * local[position[live, s]])
        forward[position[live, s]] = value[live]
    backward = np.zeros((n, k))
    value = after
    for s in range(int(size.max(initial=0)) - 1, -1, -1):
        live = np.flatnonzero(inside[:, s])
        backward[position[live, s]] = value[live]
        value[live] = _normal((value[live] * local[position[live, s]]) @ move.T)
    return forward, backward, local


def train(texts: list[str], languages: list[str], seed: int = 7) -> Model:
    """Fit the weights and transitions by stochastic gradient steps on the chain's likelihood."""
    names = sorted(set(languages))
    k, rng = len(names), np.random.default_rng(seed)
    truth = np.array([names.index(x) for x in languages])
    # Runs of words from documents drawn evenly over the languages.
    runs, labels, total = [], [], 0
    while total < TRAINING_WORDS and texts:
        language = int(rng.integers(k))
        words = texts[rng.choice(np.flatnonzero(truth == language))].split()
        at, n = int(rng.integers(max(len(words), 1))), int(rng.geometric(1 / RUN_WORDS))
        runs.append(" ".join(words[at:at + n]))
        labels.append(language)
        total += n
    data = np.frombuffer("\n".join(runs).encode(), dtype=np.uint8)
    ends = np.cumsum([len(r.encode()) + 1 for r in runs]) if runs else np.zeros(0, int)
    start, end, _ = word_bounds(data, np.array([0, len(data)]), LETTERS)
    label = np.array(labels, dtype=int)[np.searchsorted(ends, start, side="right")] if runs else start
    fixed, triple = word_features(data, start, end) if len(start) else (np.zeros((0, 7), int), start)

    weights, moves = np.zeros((SLOTS, k)), np.zeros((k, k))
    seen_weights, seen_moves = np.full((SLOTS, k), 1e-2), np.full((k, k), 1.0)
    block = SEQUENCE * BATCH
    for at in range(0, len(start) - SEQUENCE, block):
        last = min(at + block, len(start))
        a, b, low, high = start[at:last], end[at:last], start[at], end[last - 1]
        scores = word_scores(weights, fixed[at:last], triple[low:high], a - low, b - low)
        forward, backward, local = forward_backward(scores, moves, np.arange(0, last - at, SEQUENCE))
        share = _normal(forward * backward)
        gain = -share
        gain[np.arange(last - at), label[at:last]] += 1
        where, word = _triple_owner(a, b)
        slots = np.concatenate([fixed[at:last].ravel(), triple[where]])
        owner = np.concatenate([np.repeat(np.arange(last - at), fixed.shape[1]), word])
        step = np.stack([np.bincount(slots, gain[owner, j], SLOTS) for j in range(k)], axis=1) / BATCH
        seen_weights += step ** 2
        weights += STEP * step / np.sqrt(seen_weights)
        # Observed changes from word to word against those the model expects.
        inner = np.arange(last - at - 1)
        inner = inner[(inner + 1) % SEQUENCE != 0]
        observed = np.bincount(label[at:last][inner] * k + label[at:last][inner + 1], minlength=k * k)
        expected = _normal(forward[inner][:, :, None] * np.exp(moves - moves.max())
                           * (local[inner + 1] * backward[inner + 1])[:, None, :]).sum(axis=0)
        step = (observed.reshape(k, k) - expected) / BATCH
        seen_moves += step ** 2
        moves += STEP * step / np.sqrt(seen_moves)
    return Model(names, weights.astype(np.float32), moves)


def _predict(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(model.value.languages + [UNKNOWN], dtype=object)
        weights, moves, k = model.value.weights, model.value.transitions, len(model.value.languages)
        for batch in batches:
            best, score = np.full(batch.num_rows, k), np.zeros(batch.num_rows)
            for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES) if k else ():
                start, end, row = word_bounds(data, offsets, LETTERS)
                if not len(start):
                    continue
                fixed, triple = word_features(data, start, end)
                rows, begin, words = np.unique(row, return_index=True, return_counts=True)
                forward, backward, _ = forward_backward(
                    word_scores(weights, fixed, triple, start, end), moves, begin)
                share = np.add.reduceat(_normal(forward * backward), begin, axis=0) / words[:, None]
                # Non-ASCII characters need not be letters; only texts without ASCII letters can lack one.
                letters = np.add.reduceat(_ASCII_LETTERS[data].astype(int), offsets[rows])
                known = np.array([n > 0 or any(map(str.isalpha, bytes(data[offsets[r]:offsets[r + 1]]).decode()))
                                  for n, r in zip(letters, rows)])
                best[first + rows[known]] = share[known].argmax(axis=1)
                score[first + rows[known]] = np.clip(share[known].max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages[best], pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"])

    return run


def train_on(labelled: DataFrame) -> Model:
    """Train on a bounded random sample of ``labelled`` (doc_id, text, lang).

    About SAMPLE_PER_LANGUAGE documents of each language are drawn by the hash
    of their id, whatever the size of the table.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    rows = labelled.where(draw < share[F.col("lang")]).orderBy("doc_id").select("text", "lang").collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, lang_pred and score, the language's
    share of the text's words.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by the checksum of their id, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents, having learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_on(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
