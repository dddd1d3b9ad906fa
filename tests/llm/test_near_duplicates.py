"""SimHash groups and top-k search against plain versions that compare everything."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tempbands.llm.components import connected_components
from tempbands.llm.simhash import covering_masks, drop_near_duplicates, linked_fingerprints, near_duplicate_groups, simhash
from tempbands.llm.topk import exact_top_k, integer_vector


def components(nodes, linked):
    """Smallest reachable node of every node, by search."""
    root = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += [n for n in nodes if n not in root and linked(node, n)]
    return root


def test_covering_masks_drop_any_two_bits():
    masks = covering_masks(2)
    assert len(masks) == 7
    assert all(any(not (1 << a | 1 << b) & m for m in masks) for a in range(64) for b in range(64))


def test_simhash_equals_its_definition():
    text = "One TWO\tthree  four one two three É x"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text) == bits
    assert simhash("Only two") == xxhash.xxh64_intdigest(b"only two", 42)
    assert simhash("") == simhash(None) == simhash(" \n") == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, n) for n in range(101, 140)] + [(5, 5), (200, 200), (None, 3), (61, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(62)}, **{n: 100 for n in range(100, 140)}, 200: 200}


def test_linked_fingerprints_join_what_pairs_would(spark):
    draw = random.Random(3)
    prints = set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(25):  # walks away bit by bit, so that groups chain
            prints.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(draw.choice((1, 2, 3))):
                value ^= 1 << draw.randrange(64)
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in links)
    joined = {(r.a, r.b) for r in links} | {(r.b, r.a) for r in links}
    assert components(prints, near) == components(prints, lambda a, b: (a, b) in joined)


def test_groups_take_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(9, text), (4, text), (4, text), (7, text.upper()), (1, "something else entirely here"), (3, None), (2, ""), (None, text), (None, "alone")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, print int")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicate_groups(docs).collect())
    assert found == [(-1, -1), (-1, 4), (1, 1), (2, 2), (3, 2), (4, 4), (4, 4), (7, 4), (9, 4)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, -1, 1, 2, 4]
    assert near_duplicate_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("scale", [1, 10**6])
def test_top_k_equals_comparing_all(spark, scale):
    draw = random.Random(5)
    rows = {i: [draw.randint(-9, 9) * scale for _ in range(12)] for i in range(400)}
    rows |= {i: rows[7] for i in range(400, 440)}  # ties
    table = [(i, v, "x") for i, v in rows.items()] + [(7, rows[7], "x"), (900, None, "x"), (None, rows[1], "x"), (1000, [1, 2], "x")]
    found = {}
    for r in exact_top_k(spark.createDataFrame(table, "vec_id long, vector array<long>, score string"), 20, 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in range(0, 440, 20):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v, strict=True)), i) for i, v in rows.items() if i != q)
        assert found.pop(q) == {n + 1: (i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert not found


def test_vectors_with_holes_take_no_part(spark):
    rows = [(0, [0.5, -0.0001]), (1, [float("nan"), 1.0]), (2, None), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", integer_vector(F.col("e")).alias("vector"))
    assert [r.vector for r in table.orderBy("vec_id").collect()] == [[512, -1], None, None, None, None, [1024, 2048]]
    assert [tuple(r) for r in exact_top_k(table, 10).collect()] == [(0, 1, 5, 512 * 1024 - 2048)]
    assert exact_top_k(table.where("false"), 10).count() == 0
