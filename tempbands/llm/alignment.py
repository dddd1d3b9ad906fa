"""Alignment of two tokenizations of the same texts.

Tokens of the two vocabularies are intervals of the text's bytes.  Overlapping ones
belong together, and so do all that a chain of overlaps joins; such groups are what
one vocabulary can be translated into the other by.  They are found by pointer
jumping: every token points to the token that overlaps it and reaches farthest to
the right.  Replacing each pointer by its target's, again and again, doubles the
distance covered, so after a few vectorised steps all tokens of a group point to its
last one.

How often a pair of ids is linked in the whole corpus then tells which links are
typical.  Documents are kept in blocks.  Each block lists its distinct pairs once, and
only these lists are shuffled, to be summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempbands.llm.frames import gathered
from tempbands.llm.tokens import TOKEN_BYTES, Vocabulary, encoder, ids, piece_encoder
from tempbands.session import durable, stored

BLOCK_LINKS = 1_000_000
BLOCKS_AT_ONCE = 4  # in the memory of a task; each has several MB
PAIRS_AT_ONCE = 2_000_000
PART_BYTES = 500_000  # of text aligned at a time

BLOCKS = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " groups array<string>, pairs array<long>, times array<long>, byte0 binary, byte1 binary, byte2 binary, byte3 binary"
)
PLANES = ("byte0", "byte1", "byte2", "byte3")  # of the links' pair numbers; apart, they compress well
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Alignment(NamedTuple):
    """Groups and links of two tokenizations; tokens are numbered within their side."""

    group_a: np.ndarray  # the last B token of each A token's group
    group_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two sequences of tokens, given by where each ends; both cover the same bytes without gaps."""
    n = len(ends_a)
    last = np.searchsorted(ends_b, ends_a)  # the B token that holds an A token's last byte
    over = np.searchsorted(ends_a, ends_b)
    own = np.arange(n, n + len(ends_b))
    # Where both sides end together the group ends, and its B token points to itself.
    target = np.concatenate([n + last, np.where(ends_a[np.minimum(over, n - 1)] > ends_b, over, own)]) if n else own
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    first = np.searchsorted(ends_b, np.append(0, ends_a[:-1]), "right") if n else last
    times = last - first + 1
    linked_b = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first, times)
    return Alignment(target[:n] - n, target[n:] - n, np.repeat(np.arange(n), times), linked_b)


class Aligner:
    """Tokenizes and aligns texts, many at a time."""

    def __init__(self, source: Vocabulary, pieces: bytes):
        self.encoders = encoder(source), piece_encoder(pieces)
        self.tokens = [e.token_bytes() for e in self.encoders]
        self.sizes = [np.array(list(map(len, t)), np.int64) for t in self.tokens]
        # Every id as text with the mark that may follow it: within its side, and at the side's end.
        self.names = [
            np.array([f"{i}{mark}" for mark in marks for i in range(len(t))], object)
            for t, marks in zip(self.tokens, (",|", ",;"), strict=True)
        ]

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids of a space and the text on both sides; none unless both give back these bytes."""
        if not text:
            return b"", b""
        whole = (" " + text).encode("utf-8", "replace")
        a, b = self.encoders[0].encode(" " + text), self.encoders[1].encode(text)
        for side, found in enumerate((a, b)):
            if b"".join(map(self.tokens[side].__getitem__, memoryview(found).cast("I"))) != whole:
                return b"", b""
        return a, b

    def groups(self, sides: list[np.ndarray], found: Alignment, texts: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``texts`` tells the text of each B token."""
        names = np.empty(len(sides[0]) + len(sides[1]), object)
        groups = found.group_a, found.group_b
        for side in (0, 1):
            ends = np.append(groups[side][1:] != groups[side][:-1], True)
            before = np.searchsorted(groups[1 - side], groups[side], "right" if side else "left")
            names[before + np.arange(len(before))] = self.names[side][sides[side] + ends * len(self.tokens[side])]
        cuts = np.flatnonzero(np.append(texts[1:] != texts[:-1], True)) + 1  # after each text's last B token
        stops = cuts + np.searchsorted(found.group_a, cuts - 1, "right")
        return ["".join(names[a:b])[:-1] for a, b in zip([0, *stops], stops, strict=False)]

    def align_texts(self, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
        """Per text the counts and the groups' digest; and the linked id pairs of all texts, one after another."""
        encoded = [self.encode(text) for text in texts]
        sides = [ids(b"".join(e[side] for e in encoded)).astype(np.int64) for side in (0, 1)]
        counts = np.array([[len(a) // TOKEN_BYTES, len(b) // TOKEN_BYTES] for a, b in encoded], np.int64).reshape(-1, 2)
        rows = pd.DataFrame({"n_a": counts[:, 0], "n_b": counts[:, 1], "n_groups": 0, "n_links": 0, "groups": ""})
        if not len(sides[0]):
            return rows, np.zeros(0, np.int64)
        found = align(*(np.cumsum(self.sizes[side][sides[side]]) for side in (0, 1)))
        text_of = np.repeat(np.arange(len(texts)), counts[:, 1])
        last = found.group_b == np.arange(len(found.group_b))
        rows["n_groups"] = np.bincount(text_of[last], minlength=len(texts))
        rows["n_links"] = np.bincount(text_of[found.linked_b], minlength=len(texts))
        rows.loc[rows["n_b"] > 0, "groups"] = [hashlib.sha256(g.encode()).hexdigest() for g in self.groups(sides, found, text_of)]
        return rows, sides[0][found.linked_a] << 32 | sides[1][found.linked_b]


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list]]:
    """Ids and texts, about ``PART_BYTES`` at a time."""
    for batch in batches:
        at, size = 0, 0
        for n, text in enumerate(batch["text"]):
            size += len(text or "")
            if size >= PART_BYTES or n + 1 == len(batch):
                part = batch.iloc[at : n + 1]
                yield part["id"].tolist(), part["text"].tolist()
                at, size = n + 1, 0


def _block(number: int, held: list[tuple[list, pd.DataFrame, np.ndarray]]) -> pd.DataFrame:
    rows = pd.concat([h[1] for h in held])
    pairs, place, times = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")  # common pairs get small numbers, which compress well
    numbers = np.empty(len(pairs), "<u4")
    numbers[order] = np.arange(len(pairs))
    planes = numbers[place].view(np.uint8).reshape(-1, 4)
    return pd.DataFrame({
        "block": [number],
        "doc_ids": [[None if pd.isna(i) else int(i) for h in held for i in h[0]]],
        **{name: [rows[name].to_numpy()] for name in ("n_a", "n_b", "n_groups", "n_links")},
        "groups": [rows["groups"].tolist()],
        "pairs": [pairs[order]],
        "times": [times[order]],
        **{name: [planes[:, n].tobytes()] for n, name in enumerate(PLANES)},
    })


def aligned_blocks(docs: DataFrame, source: Vocabulary, pieces: bytes, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Documents in blocks, with their counts, group digests, distinct linked pairs and links, as ``BLOCKS``.

    ``docs`` has ``id`` and ``text``.  A link is the number of its pair in the block.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(source, pieces)
        number, held, links = TaskContext.get().partitionId() << 32, [], 0
        for doc_ids, texts in _parts(batches):
            rows, pairs = aligner.align_texts(texts)
            held.append((doc_ids, rows, pairs))
            links += len(pairs)
            if links >= block_links:
                yield _block(number, held)
                number, held, links = number + 1, [], 0
        if held:
            yield _block(number, held)

    return docs.mapInPandas(write, BLOCKS)


def _judge_by(pairs: np.ndarray, totals: np.ndarray, best: np.ndarray):
    """A function that gives every document its links' counts, as far as ``pairs`` (ascending) has them."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                at = np.minimum(np.searchsorted(pairs, block.pairs), len(pairs) - 1)
                known = pairs[at] == block.pairs if len(pairs) else np.zeros(len(at), bool)
                links = np.stack([np.frombuffer(getattr(block, p), np.uint8) for p in PLANES], axis=1).view("<u4").ravel()
                ends = np.append(0, np.cumsum(block.n_links))
                sums = lambda values: np.diff(np.append(0, np.cumsum(np.where(known, values[at], 0)[links]))[ends])
                yield pd.DataFrame({
                    "block": block.block, "place": np.arange(len(ends) - 1), "doc_id": pd.array(list(block.doc_ids), "Int64"),
                    "n_a": block.n_a, "n_b": block.n_b, "n_groups": block.n_groups, "n_links": block.n_links,
                    "n_best": sums(best), "count_sum": sums(totals), "groups_sha256": block.groups,
                })

    return judge


def align_vocabularies(
    docs: DataFrame,
    source: Vocabulary,
    pieces: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Align the byte-level tokens (A) and the pieces (B) of every text, put after a space.

    Returns per document, as ``ALIGNED``: the tokens on both sides, the groups, the links (pairs
    of tokens that share a byte), how many links are the most common in the corpus for
    their B id, ties included, the sum of the links' corpus counts, and a digest of
    the groups' ids.

    A null or empty text has no tokens, and neither has one that a vocabulary cannot give
    back byte for byte: its counts are 0 and its digest is ''.  Null and repeated ids
    are aligned row by row; other columns are ignored; no documents give no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    blocks = stored(aligned_blocks(texts, source, pieces), "alignment", BLOCKS_AT_ONCE)
    listed = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("pair")).select("pair.pairs", "pair.times")
    totals = durable(listed.groupBy("pairs").agg(F.sum("times").alias("total")))
    piece = F.col("pairs").bitwiseAND((1 << 32) - 1).alias("piece")
    most = totals.groupBy(piece).agg(F.max("total").alias("most"))
    judged = totals.select("*", piece).join(most, "piece").select("pairs", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    # The vocabularies limit how many pairs there can be; so many at a time go to all tasks.
    rounds = 1 + totals.count() // pairs_at_once

    def passes() -> Iterator[DataFrame]:
        for n in range(rounds):
            part = judged.where(F.pmod(F.xxhash64("pairs"), F.lit(rounds)) == n).toArrow().sort_by("pairs")
            yield blocks.mapInPandas(_judge_by(*(part[c].to_numpy() for c in ("pairs", "total", "best"))), f"block long, place int, {ALIGNED}")

    found = gathered(passes(), "aligned")
    same = [c.split()[0] for c in ALIGNED.split(", ") if c.split()[0] not in ("n_best", "count_sum")]
    summed = found.groupBy("block", "place").agg(
        *[F.first(c).alias(c) for c in same], F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return summed.select(*[c.split()[0] for c in ALIGNED.split(", ")])
