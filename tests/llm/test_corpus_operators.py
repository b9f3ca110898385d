"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests from a small invented vocabulary.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from shiftlens.llm import (
    decontamination, jaccard_join, language_crf, packing, quality_rules, resharding,
    sentence_spans, substring_dedup, url_reputation,
)
from shiftlens.session import job_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_words string, label string"
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "vé", "zo"]


def _prose(rng, words, line=12):
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]).capitalize() + "." for i in range(0, words, line))


def _texts():
    """Prose with exact and near copies, shared passages and odd rows."""
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(20, 260)) for _ in range(30)]
    base = texts[0] + "\n" + _prose(rng, 150)
    texts += [base, base, base.replace("ba", "BA", 1)]
    for _ in range(6):
        words = base.split(" ")
        for _ in range(rng.randint(1, 12)):
            words[rng.randrange(len(words))] = rng.choice(SYLLABLES) * 3
        texts.append(" ".join(words))
    passage = _prose(rng, 90)
    texts += [f"{_prose(rng, 60)}\n{passage}\n{_prose(rng, 60)}" for _ in range(3)]
    return texts + [None, "", " \n\t ", "one two", "One  two", "a b c d e", "x" * 3000, "é" * 900, "12 34 --- 56", "#$%"]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if i % 3 else None, f"s{i % 2}", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_jaccard_groups_match_all_pairs(docs, empty):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingles(t) for t in TEXTS]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    got = _by_id(jaccard_join.near_duplicate_groups(docs))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(sets))] == [
        (len(s), x) for s, x in zip(sets, label)]
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_repeated_strings_match_all_windows(docs, empty):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[k:k + 400] for d in data for k in range(len(d) - 399))
    got = _by_id(substring_dedup.remove_repeated_strings(docs))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = True
        left = np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(d), gone.sum(), left)
        assert got[i].kept_sha256 == hashlib.sha256(left).hexdigest()
    assert substring_dedup.remove_repeated_strings(empty).count() == 0


def test_contamination_matches_all_windows(spark, docs, empty):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    items = [(7, " ".join(TEXTS[2].split()[3:30]).upper().replace("É", "é")), (12, "One, two!"), (30, None), (31, "--"),
             (8, " ".join(TEXTS[2].split()[3:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(item))
    got = _by_id(decontamination.contamination(docs, benchmark))
    for i, text in enumerate(TEXTS):
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        want = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                bool(hit) and 20 * len(hit) >= len(w))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == want
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert {r.n_hit for r in decontamination.contamination(docs, benchmark.where("false")).collect()} == {0}


def test_quality_counts_match_brute_force(docs, empty):
    got = _by_id(quality_rules.judge_quality(docs))
    for i, text in enumerate(TEXTS):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        phrases = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        times = Counter(phrases)
        repeated = len({k + j for k, p in enumerate(phrases) if times[p] > 1 for j in range(3)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(w) < 50 or 100 * repeated > 50 * len(w)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words,
                got[i].base_failed) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), repeated, failed)
        assert got[i].kept == (not failed)
    assert quality_rules.judge_quality(empty).count() == 0


def test_junk_is_told_apart_within_its_group(spark):
    rng = random.Random(3)
    rows = [(i, _prose(rng, 120), "aa", "web", "", "") for i in range(60)]
    rows.append((99, _prose(rng, 120).replace(" ", " ### "), "aa", "web", "", ""))
    got = quality_rules.judge_quality(spark.createDataFrame(rows, COLUMNS)).where("not kept").collect()
    assert [r.doc_id for r in got] == [99]


def test_very_long_blank_runs_tokenise_like_any_text():
    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = Path(folder, "byte_bpe_50k.tiktoken").read_bytes()
    for text in ("\n" * 1_200_000 + "y", "ab \x1c" + " " * 1_200_000 + " y", "x" + " \n" * 600_000):
        assert packing.encode(ranks, text) == other.encode(text, add_special_tokens=False).ids


def test_added_tokens_inside_texts_are_found():
    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = Path(folder, "byte_bpe_50k.tiktoken").read_bytes()
    added = packing.added_tokens(Path(folder, "byte_bpe_50k.json"))
    for text in ("end of page <|endoftext|> next", "<|endoftext|><|endoftext|>", "a <|endof text|>",
                 "ab" + " " * 120_000 + "<|endoftext|>" + "\n" * 120_000 + "y <|endoftext|>"):
        assert packing.encode(ranks, text, added) == other.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, empty):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = packing._encoding(Path(ranks).read_bytes()).encode_ordinary
    pieces = packing.pack_documents(docs, ranks, window=64).collect()
    sequences, documents = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, []).append((p.start, p.length))
    for i, text in enumerate(TEXTS):
        assert sum(n for _, n in documents[i]) == len(encode(text or "")) + 1
    for parts in [*sequences.values(), *documents.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    full = [sum(n for _, n in parts) for parts in sequences.values()]
    assert max(full) <= 64 and sum(n < 64 for n in full) <= 3     # one open sequence per partition
    assert packing.pack_documents(empty, ranks).count() == 0


def test_least_squares_uses_up_a_fillable_histogram():
    histogram = np.zeros(10)
    histogram[[3, 7, 2, 4]] = [5, 5, 6, 3]
    combinations = packing.fillings(histogram.astype(int), 10)
    counts = packing.repeat_counts(combinations, histogram, steps=2000)
    assert (counts >= 0).all() and (combinations.sum(axis=1) == 10).all()
    used = np.bincount(combinations.ravel(), np.repeat(counts, 3), 10)[1:]
    assert np.square(used - histogram[1:]).sum() < 0.5 * np.square(histogram).sum()


def test_resharding_keeps_all_rows_and_moves_little(spark, docs):
    assert resharding.cheapest_transfers({0: 90, 1: 10}, {0: 50, 1: 50}) == {(0, 0): 50, (1, 1): 10, (0, 1): 40}
    source = job_folder(spark, "reshard_test")
    docs.write.parquet(source)
    placed = resharding.reshard(spark.read.parquet(source), 4, job_folder(spark, "reshard_test")).collect()
    assert sorted((r.doc_id, r.text or "") for r in placed) == [(i, t or "") for i, t in enumerate(TEXTS)]
    sizes = Counter()
    for shard in range(4):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes[shard] = sum(len((r.text or "").encode()) + 8 for r in own)
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values())


def test_repeated_passages_go_except_the_first(spark, empty):
    rng = random.Random(9)
    passage = " ".join(_prose(rng, 8) for _ in range(8))
    own = [_prose(rng, 40) for _ in range(3)]
    rows = [(i, f"{own[i]} {passage} Rest {i}.") for i in range(3)] + [(3, None), (4, "Yes. No. Why?"), (5, "Yes. No. Why?")]
    got = _by_id(sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0].text == rows[0][1] and got[0].n_removed == 0
    assert all(passage not in got[i].text and own[i] in got[i].text and got[i].n_removed == 8 for i in (1, 2))
    assert got[3].text is None and got[4].text == got[5].text == "Yes. No. Why?"
    assert sentence_spans.remove_repeated_passages(empty).count() == 0


def test_long_passages_of_few_sentences_go(spark):
    rng = random.Random(21)

    def words(n):
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n))

    inside, two = words(90), f"{words(30)}. {words(30)}."
    wide = "".join(chr(0x4E00 + rng.randrange(5000)) + "。" * (i % 20 == 19) for i in range(200))
    rows = [(10 * k + i, f"{words(30)} {p} {words(30)}") for k, p in enumerate([inside, two, wide]) for i in (0, 1)]
    got = _by_id(sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    for k, passage in enumerate([inside, two, wide]):
        first, second = got[10 * k].text, got[10 * k + 1].text
        assert first == rows[2 * k][1] and len(second) < len(rows[2 * k + 1][1]) - 0.6 * len(passage)
        assert second[:60] == rows[2 * k + 1][1][:60] and second[-60:] == rows[2 * k + 1][1][-60:]


def test_reputation_blocks_only_hosts_that_are_surely_bad(spark):
    pages = [(i, f"http://{'bad' if i < 60 else 'good'}.shop.net/a/{i}") for i in range(120)]
    pages += [(200, "https://x.Example.ORG/es/1?q#f"), (201, None), (202, "no address"), (203, "http://new.shop.net/")]
    outcomes = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "page_id long, bad int")
    got = {r.page_id: r for r in url_reputation.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string"), outcomes).collect()}
    assert {got[i].verdict for i in range(60)} == {"block"} and {got[i].verdict for i in range(60, 120)} == {"allow"}
    assert (got[200].host, got[200].path, got[200].rule, got[200].verdict) == ("x.example.org", "/es/1", "example.org/es/", "block")
    assert (got[201].host, got[201].path, got[202].host, got[203].verdict) == ("", "", "", "allow")


def test_languages_of_unseen_and_mixed_texts(spark):
    rng = random.Random(8)
    kinds = {"aa": ["tho", "ing", "wha", "ble", "and"], "bb": ["eux", "oui", "ain", "lle", "que"]}

    def text(kind, n):
        return " ".join("".join(rng.choices(kinds[kind], k=rng.randint(1, 3))) for _ in range(n))

    train = [(i, text(k, 80), k) for i, k in enumerate(["aa", "bb"] * 40)]
    model = language_crf.train_on(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    rows = [(0, text("aa", 300)), (1, text("bb", 5)), (2, text("bb", 90) + " " + text("aa", 30)), (3, None), (4, "12 — 3"), (5, "")]
    got = _by_id(language_crf.label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [got[i].lang_pred for i in range(6)] == ["aa", "bb", "bb", "und", "und", "und"]
    assert 0.6 < got[2].score < 0.9


def test_chains_match_plain_forward_backward():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(150, 3)), rng.normal(size=(3, 3))
    first = np.array([0, 5, 140])
    forward, backward, _ = language_crf.forward_backward(scores, moves, first)
    got = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    for a, b in zip(first, [5, 140, 150]):
        step, local = np.exp(moves), np.exp(scores[a:b])
        alpha, beta = [np.ones(3) / 3 @ step * local[0]], [np.ones(3)]
        for k in range(1, b - a):
            alpha.append(alpha[-1] / alpha[-1].sum() @ step * local[k])
            beta.append(step @ (local[b - a - k] * beta[-1]) / beta[-1].sum())
        want = np.array(alpha) * np.array(beta[::-1])
        assert np.allclose(got[a:b], want / want.sum(axis=1, keepdims=True))
