"""Manifest proofs, piece encoding and spelling variants against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shiftlens.llm import merkle_manifest, piece_encoding, spelling_variants, url_reputation

MODEL = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(record):
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in record))


def _climb(nodes):
    """The root over ``nodes`` and the siblings (before, after) of each on the way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, group in enumerate(members):
            own = i % 2
            for leaf in group:
                paths[leaf].append(("".join(pairs[i // 2][:own]), "".join(pairs[i // 2][own + 1:])))
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
        nodes = [_sha(*pair) for pair in pairs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"de": 1}, {None: 3, "de": 700, "fr": 257, "é": 1, "z": 256}])
def test_manifest_matches_plain_trees(spark, sizes):
    records = {}
    doc_id = 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            records.setdefault(lang, []).append(
                (doc_id, None if doc_id % 5 == 0 else "s:1", lang, None if doc_id % 4 == 0 else doc_id, "é" * (doc_id % 9) or None))
    rows = [r for group in records.values() for r in group]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], COLUMNS).repartition(3)
    # Some records arrive with another size; made up for the test.
    received = F.struct("doc_id", "source", "lang", F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(
        F.col("n_chars")).alias("n_chars"), "text")
    got = {r["doc_id"]: r for r in merkle_manifest.check_received(docs.withColumn("received", received)).collect()}
    assert len(got) == len(rows)

    langs = sorted(records, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_climb([_leaf(r) for r in records[lang]]) for lang in langs]
    root, over = _climb([tree[0] for tree in trees])
    for lang, (subroot, paths), above in zip(langs, trees, over):
        for record, path in zip(records[lang], paths):
            row, path = got[record[0]], path + above
            assert (row.leaf, row.subroot, row.root) == (_leaf(record), subroot, root)
            assert row.proof_sha256 == _sha(*(x for step in path for x in step))
            digest = _leaf((*record[:3], record[3] + (record[0] % 2 == 0) if record[3] else None, record[4]))
            for before, after in path:
                digest = _sha(before, digest, after)
            assert (row.folded_root, row.verified) == (digest, digest == root)
    assert {r.verified for r in got.values()} == ({True, False} if len(rows) > 1 else {True})


def test_manifest_of_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", "de", 2, "ab", None, None)] * 3 + [(None,) * 7], COLUMNS)
    docs = docs.withColumn("received", F.struct(*merkle_manifest.RECORD))
    assert merkle_manifest.check_received(docs).where("verified").count() == 4
    assert merkle_manifest.check_received(docs.where("false")).count() == 0


def _odd_texts():
    rng = random.Random(3)
    parts = ["a", "th", "ing", " ", "  ", " the", "▁", "é", "ß", "中", "文", "😀", "𐍈", "\n", "\t", "\x00", "12", "--", "//", "<s>", "re"]
    return [None, "", " ", "  a b ", "a" * 5000, " " * 300, "<0x41></s>", "word " * 3000,
            *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(3000))]


def test_piece_ids_and_text_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(piece_encoding, "PART_CHARS", 50)
    model = SentencePieceProcessor(model_file=str(MODEL))
    coder, reader = piece_encoding.PieceCoder(MODEL.read_bytes()), piece_encoding.IdReader(MODEL.read_bytes())
    texts = _odd_texts()
    for text in texts:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        packed = coder.encode(text or "")
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert reader.decode(packed) == model.decode(ids), text

    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in piece_encoding.round_trip_digests(docs, MODEL).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert tuple(got[i]) == (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), _sha(model.decode(ids)))
    assert piece_encoding.round_trip_digests(docs.where("false"), MODEL).count() == 0


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_forms_match_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abeé", k=rng.randint(4, 8))) for _ in range(500)] + ["ÉTUDE", "étude", "Étude", "stra", "strasse", "straße"]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 40 for i in range(len(words))], k=800)) for _ in range(12)]
    texts += [None, "", "12 -- ×", "Étudier-ÉTUDIER étudier,étudier", "x" * 4000]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, word int")

    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    want, form = {}, {}
    for word, n in known.items():
        near = sorted((-known[o], o) for o in known if _near(word, o))
        form[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        want[word] = (form[word], n, len(near), known.get(form[word]))
    got = {r["word"]: r for r in spelling_variants.spelling_forms(spelling_variants.document_words(docs)).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    for word in known:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root
    assert sum(f is not None for f in form.values()) > 20
    assert spelling_variants.spelling_forms(spelling_variants.document_words(docs.where("false"))).count() == 0


@pytest.mark.parametrize("labelled", [[], [(1, 1), (2, 0)]])
def test_every_page_is_judged_with_few_or_no_labels(spark, labelled):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, "http://b.net/y"), (3, None)], "page_id long, url string")
    outcomes = spark.createDataFrame(labelled, "page_id long, bad int")
    assert [r.verdict for r in url_reputation.judge_pages(pages, outcomes).collect()] == ["allow"] * 3
    assert url_reputation.judge_pages(pages.where("false"), outcomes).count() == 0
