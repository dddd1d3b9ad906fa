"""Phrase fingerprints and lexical search against plain versions over small texts."""

import hashlib
import math
import random
import re

import pytest

from tempbands.llm import phrases
from tempbands.llm.phrases import Parsed, compare_fingerprints, fingerprint, likeness, parse
from tempbands.llm.term_search import search_texts


def prose(draw, words, vocabulary=400):
    known = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(vocabulary)]
    return " ".join(draw.choices(known, k=words))


def test_phrases_are_the_longest_known_ones_and_a_letter():
    found = set()
    assert parse("aababcabcdabcd", found) == "abcd" and found == {"a", "ab", "abc", "abcd"}
    halves = set()
    assert parse("abcdabcd", halves, parse("aababc", halves)) == "abcd" and halves == found


def test_likeness_estimates_common_phrases():
    draw = random.Random(2)
    for share in (0.0, 0.3, 0.8, 1.0):
        common = {str(draw.random()) for _ in range(int(2000 * share))}
        own = [common | {str(draw.random()) for _ in range(2000 - len(common))} for _ in range(2)]
        true = len(own[0] & own[1]) / len(own[0] | own[1])
        assert abs(likeness(*map(fingerprint, own)) - true) < 0.12
    assert likeness(fingerprint(set()), fingerprint(set())) == 1 and likeness(fingerprint(set()), fingerprint({"a"})) == 0


@pytest.mark.parametrize("cell_rows", [3, 10**6])
def test_every_document_meets_the_next_one(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(phrases, "CELL_ROWS", cell_rows)
    draw = random.Random(1)
    texts = {i: prose(draw, draw.randint(1, 80)) for i in draw.sample(range(-50, 1000), 40)} | {5: "", 6: None, 7: "é😀" * 9, 8: "x"}
    rows = [*texts.items(), (8, "x"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, cell int").repartition(4)
    found = compare_fingerprints(docs).collect()
    order = sorted(((i, t or "") for i, t in rows if i is not None), reverse=True) + [(None, "no id")]
    assert len(found) == len(order)
    by_id = {r.doc_id: r for r in found if r.doc_id != 8}
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        if doc_id == 8:
            continue
        n, row = len(text), by_id[doc_id]
        edited = text[: n - n // 2] + following[: n // 2]
        assert (row.n_chars, row.edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        other = Parsed(0, following)
        assert row.near_next == likeness(Parsed(0, text).fingerprint, other.fingerprint)
        assert row.near_edited == likeness(Parsed(0, text).fingerprint, Parsed(0, edited).fingerprint)
    same = [r.fingerprint for r in found if r.doc_id == 8]
    assert len(same) == 2 and same[0] == same[1]
    assert compare_fingerprints(docs.where("false")).count() == 0


def plain_search(docs, items, k):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    words = [(i, cut(t)) for i, t in docs]
    n_docs, size = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    rows = []
    for item_id, text in items:
        terms, scores = set(cut(text)), []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in words) + 1))) for t in terms}
        for doc_id, own in words:
            m = 100 - 50 + (50 * len(own) * n_docs) // size if size else 0
            score = sum(weight[t] * ((10**9 * own.count(t)) // (1000 * own.count(t) + 20 * m)) for t in terms if t in own)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank + 1, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("block_characters", [40, 10**6])
def test_search_equals_scoring_every_document(spark, block_characters):
    draw = random.Random(7)
    docs = [(i, prose(random.Random(i % 3), draw.randint(0, 60), 30)) for i in range(120)]
    docs += [(200, "É-x É a a a"), (201, "a a\x00a\x7fa É"), (202, None), (203, ""), (204, "A" * 50_000), (205, docs[4][1])]
    items = [(n, prose(random.Random(n), 9, 30)) for n in range(4)] + [(8, "a É, A"), (9, None), (10, "?!"), (11, "nowhere")]
    frame = lambda rows, key: spark.createDataFrame([(i, t, 1) for i, t in rows], f"{key} long, text string, score int").repartition(3)
    found = search_texts(frame(docs, "doc_id"), frame(items, "item_id"), 10, block_characters)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(docs, items, 10)
    assert search_texts(frame(docs, "doc_id"), frame(items, "item_id").where("false")).count() == 0
    assert search_texts(frame(docs, "doc_id").where("false"), frame(items, "item_id")).count() == 0
