"""Packing, sharding and token matrices: every token and row is placed exactly once."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tempbands.llm.packing import pack_documents, pack_lengths
from tempbands.llm.sharding import ring_arcs, shard_rows
from tempbands.llm.token_matrices import best_fit_rows, token_matrices
from tempbands.llm.tokens import TokenEncoder, vocabulary

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")  # the same ids from another library
LONG = "The quick brown fox, it's said, jumps over 13 lazy dogs.\n " * 400
# Made up for the test: odd spacing, other scripts and a special token's name.
TEXTS = ["", None, "a", " ", "  two  spaces ", "x\n  y", "naïve é  ü 東京 😀", "<|endoftext|>", "tab\t end ", LONG, LONG, "word " * 1023]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "a", "x", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, length int")


WHOLE = Tokenizer.from_file(VOCABULARY)
CACHED = TokenEncoder(vocabulary(), cached_words=5)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from([*" \n\tab1.,'sé !\u3000²", "<|endoftext|>", "<|end"]), max_size=40).map("".join))
def test_cached_encoding_equals_the_tokenizer(text):
    assert np.frombuffer(CACHED.encode(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_patterns_hold_every_length_and_fit(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    held = {}
    patterns = pack_lengths(counts, 64)
    for pattern, times in patterns:
        assert sum(pattern) <= 64 and sum(3 * n > 64 for n in pattern) <= 2
        for n in pattern:
            held[n] = held.get(n, 0) + times
    assert held == counts
    used = sum(t for _, t in patterns)
    assert used <= 1.25 * (sum(lengths) / 64) + 1 + sum(2 * n > 64 for n in lengths)


def test_every_piece_has_its_own_place(docs, tokenizer):
    rows = pack_documents(docs, vocabulary()).collect()
    cells = {}
    for r in rows:
        cells.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in cells.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    for doc_id, text in ((9, LONG), (0, ""), (1, None), (7, "<|endoftext|>")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert sum(p.length for p in pieces) == len(ids)
        for n, p in enumerate(pieces):
            assert (p.piece, p.length == 1024 or n == 0) == (n, True)
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert sum(r.doc_id is None for r in rows) == 1 and sum(r.doc_id == 3 for r in rows) == 2


def test_no_documents_give_no_pieces(docs):
    none = docs.where("false")
    assert pack_documents(none, vocabulary()).count() == 0
    assert token_matrices(none, vocabulary()).count() == 0
    assert shard_rows(none.select("doc_id"), "doc_id", 8).count() == 0


def test_matrices_give_the_documents_back(docs, tokenizer):
    rows = token_matrices(docs.where("doc_id <> 3"), vocabulary(), row_tokens=512, block_tokens=3000).collect()
    found = {}
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == 512 and r.cu_seqlens[-1] == r.n_tokens
        for a, b, doc_id, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.starts, strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc_id, []).append((start, ids[a:b].tolist()))
    for doc_id, text in enumerate(TEXTS):
        if doc_id != 3:
            ids = [x for _, part in sorted(found[doc_id]) for x in part]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_rows_are_packed_by_best_fit(lengths):
    rows = best_fit_rows(lengths, 50)
    assert sorted(i for row in rows for i in row) == list(range(len(lengths)))
    rooms, count = [], 0  # the same by looking at every row
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(50 - n)
    assert len(rows) == len(rooms) and sorted(50 - sum(lengths[i] for i in row) for row in rows) == sorted(rooms)


@pytest.mark.parametrize("keys", ["id", "cast(null as bigint)", "if(id % 3 = 0, 7, id)"])
def test_shards_are_even_whatever_the_keys(spark, keys):
    rows = spark.range(3001).select(F.expr(keys).alias("key"), (F.col("id") % 2).alias("shard_size"))
    placed = shard_rows(rows, "key", 7).groupBy("shard").agg(
        F.count("*").alias("n"), F.min("slot").alias("first"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")
    ).collect()
    assert sorted(r.n for r in placed) == [428] * 2 + [429] * 5 or sorted(r.n for r in placed)[-1] - sorted(r.n for r in placed)[0] <= 1
    assert sum(r.n for r in placed) == 3001
    assert all((r.first, r.last, r.slots) == (0, r.n - 1, r.n) for r in placed)


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20000).withColumnRenamed("id", "key")
    before, after = (shard_rows(rows, "key", n).select("key", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    moved = before.join(after, "key").where("s8 <> s9").count()
    assert moved < 20000 * 0.25  # a ninth must move; hashing by remainder would move eight ninths


def test_ring_arcs_cover_the_ring_once():
    arcs = sorted((a["first"], a["last"]) for a in ring_arcs(5, 16, 1000))
    assert arcs[0][0] == 0 and arcs[-1][1] == 999
    assert all(b[0] == a[1] + 1 for a, b in zip(arcs, arcs[1:], strict=False))
    assert all(sorted(a["clockwise"]) == list(range(5)) for a in ring_arcs(5, 16, 1000))
