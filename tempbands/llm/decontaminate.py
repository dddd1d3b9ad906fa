"""Find benchmark passages in documents, also slightly altered ones.

Passages and documents are compared as streams of letters and digits, so spacing,
punctuation and ASCII case don't matter.  The q-gram lemma bounds what to look at:
a region within ``k`` edits of a passage of ``m`` characters shares at least
``m - q + 1 - k * q`` of its q-grams, and their diagonals (document position minus
passage position) differ by ``k`` at most.  Shared q-grams are counted in
overlapping bands of diagonals, and only bands that reach the bound are verified,
by an alignment restricted to the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempbands.llm.dropping import without_keys
from tempbands.llm.frames import gathered

Q = 8
_FILTER_BITS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

HITS = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"


@dataclass(frozen=True)
class LeakOptions:
    """Passages are cut into windows of ``window`` characters, ``stride`` apart.

    A fragment as long as a window misses at most half a stride of the nearest one, which
    the allowed edits cover; so it is found wherever in the passage it begins.
    """

    window: int = 64
    stride: int = 13
    edit_share: float = 0.1
    block_characters: int = 4_000_000  # of benchmark text indexed at a time


_FOLD = np.zeros(256, np.uint8)
_FOLD[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's letters and digits as folded UTF-8 bytes, and where each lies in the text's bytes."""
    folded = _FOLD[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    at = np.flatnonzero(folded)
    return np.ascontiguousarray(folded[at]), at


def _grams(stream: np.ndarray) -> np.ndarray:
    """Every q-gram as one integer, without copying."""
    if len(stream) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(stream) - Q + 1, "<u8", stream, strides=(1,))


def _ranges(first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + times[i] - 1`` for each ``i``, one after another."""
    return np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)


def banded_edits(pattern: np.ndarray, text: np.ndarray, first: int, width: int, most: int) -> tuple[int, int] | None:
    """Best alignment of ``pattern`` within the diagonals ``first`` to ``first + width - 1`` of ``text``.

    Returns the edits and where the aligned part of ``text`` ends, or None if more than
    ``most`` edits are needed.  Diagonals may begin before the text does.
    """
    region = np.zeros(len(pattern) + width, np.uint8)
    there = text[max(0, first) : max(0, first + len(region))]
    region[max(0, -first) :][: len(there)] = there
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)  # by diagonal; a match may start on any
    for i, letter in enumerate(pattern):
        swapped = costs + (region[i : i + width] != letter)
        dropped = np.append(costs[1:], most + 1) + 1
        costs = np.minimum.accumulate(np.minimum(swapped, dropped) - steps) + steps
        if costs.min() > most:
            return None
    best = int(costs.argmin())
    return int(costs[best]), min(first + len(pattern) + best, len(text))


class PassageIndex:
    """Benchmark passages by q-gram.  Each q-gram is held once; the windows over it follow from its place."""

    def __init__(self, items: list[tuple[int, str | None]], options: LeakOptions):
        streams = [(item_id, letters(text)[0]) for item_id, text in items]
        streams = [(item_id, stream) for item_id, stream in streams if len(stream) >= Q]
        self.item_ids = [item_id for item_id, _ in streams]
        self.text = np.concatenate([*(stream for _, stream in streams), np.zeros(0, np.uint8)])  # one after another
        lengths = np.array([len(stream) for _, stream in streams], np.int64)
        self.ends = np.cumsum(lengths)
        self.begins = self.ends - lengths
        self.sizes = np.minimum(lengths, options.window)  # of each item's windows
        # As many edits as asked for, but never so many that no q-gram need survive.
        self.edits = np.minimum((options.edit_share * self.sizes).astype(np.int64), (self.sizes - Q) // Q)
        self.least = self.sizes - Q + 1 - self.edits * Q
        starts = [
            begin + np.unique(np.append(np.arange(0, last, options.stride), last))
            for begin, last in zip(self.begins, lengths - self.sizes, strict=True)
        ]
        self.owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
        self.starts = np.concatenate([*starts, np.zeros(0, np.int64)])
        whole = np.ones(len(self.text), bool)  # q-grams that end in the item they begin in
        for n in range(1, Q):
            whole[self.ends - n] = False
        position = np.flatnonzero(whole).astype(np.int32)
        grams = _grams(self.text)[position]
        order = np.argsort(grams, kind="stable")
        self.grams, self.position = grams[order], position[order]
        self.bits = max(_FILTER_BITS, int(8 * len(grams)).bit_length())
        self.filter = np.zeros(1 << self.bits, bool)
        self.filter[self._slot(self.grams)] = True

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * _MULTIPLIER) >> np.uint64(64 - self.bits)

    def _shared(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the document and in the passages of every q-gram that both hold."""
        grams = _grams(stream)
        maybe = np.flatnonzero(self.filter[self._slot(grams)])
        first = np.minimum(np.searchsorted(self.grams, grams[maybe]), len(self.grams) - 1)
        same = self.grams[first] == grams[maybe]
        places, first = maybe[same], first[same]
        times = np.searchsorted(self.grams, grams[places], "right") - first
        return np.repeat(places, times), self.position[_ranges(first, times)].astype(np.int64)

    def _bands(self, owner: np.ndarray, diagonal: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cells of k + 1 diagonals; any match lies in two neighbouring ones, which make a band.

        Returns the cells, the one of each q-gram, whether the band that begins there
        reaches the bound, and the number of cells that each owner may have.
        """
        cell = diagonal // (self.edits[item] + 1)
        span = int(cell.max()) + 2
        cells, at, which, band = np.unique(owner * span + cell, return_index=True, return_inverse=True, return_counts=True)
        joined = np.flatnonzero(np.diff(cells) == 1)
        counts = band.copy()
        band[joined] += counts[joined + 1]
        return cells, which, band >= self.least[item[at]], span

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Passages in ``text``: item, start and end in characters (exact but for the edits), edits of the worst window."""
        stream, at = letters(text)
        if len(stream) < Q or not self.item_ids:
            return []
        places, position = self._shared(stream)
        if not len(places):
            return []
        # Whole items first: few have a band that any of their windows could reach the bound in.
        item = np.searchsorted(self.ends, position, "right")
        cells, which, enough, _ = self._bands(item, places - position + self.ends[item], item)
        enough[1:] |= enough[:-1] & (np.diff(cells) == 1)
        places, position = places[enough[which]], position[enough[which]]
        if not len(places):
            return []
        first = np.searchsorted(self.starts + self.sizes[self.owner] - Q, position)
        times = np.searchsorted(self.starts, position, "right") - first
        owner = _ranges(first, times)
        shift = int(self.sizes.max())
        diagonal = np.repeat(places - position, times) + self.starts[owner] + shift
        if not len(owner):
            return []
        cells, _, enough, span = self._bands(owner, diagonal, self.owner[owner])
        found: dict[int, list[int]] = {}
        for cell in cells[enough]:
            item, start = self.owner[cell // span], self.starts[cell // span]
            window, k = self.text[start : start + self.sizes[item]], int(self.edits[item])
            first = int(cell % span) * (k + 1) - shift - k
            aligned = banded_edits(window, stream, first, 4 * k + 2, k)
            if aligned is not None:
                edits, end = aligned
                start = int(at[max(0, end - len(window))])
                hit = found.setdefault(self.item_ids[item], [start, int(at[end - 1]) + 1, edits])
                hit[:] = [min(hit[0], start), max(hit[1], int(at[end - 1]) + 1), max(hit[2], edits)]
        raw = (text or "").encode("utf-8", "replace") if found else b""
        chars = lambda n: len(raw[:n].decode("utf-8", "ignore"))
        return sorted((item, chars(a), chars(b), edits) for item, (a, b, edits) in found.items())


def _finders(benchmark: DataFrame, options: LeakOptions) -> Iterator[Callable[[Column], Column]]:
    """Functions that find the passages of one block of ``benchmark`` each.

    The indexes of two blocks are held at most, so memory does not grow with the benchmark.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // options.block_characters
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()  # one block
        yield _find_in(PassageIndex([(r.item_id, r.text) for r in part], options))


def _find_in(index: PassageIndex):
    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([
                [dict(zip(("item_id", "start", "end", "edits"), hit, strict=True)) for hit in index.find(t)] for t in texts
            ], dtype=object)

    return find


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, start, end, edits``.

    Clean documents have no row; repeated documents have one each.  Null, empty and very
    short texts hold no passage, and null or very short items of ``benchmark(item_id,
    text)`` are never found.  An item listed twice is found once.
    """
    found = (docs.select("doc_id", F.inline(find(F.col("text")))) for find in _finders(benchmark, options))
    return gathered(found, "passages")


def without_leaks(docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, see ``benchmark_leaks``."""
    digest = F.sha2(docs["text"], 256)
    leaking = (
        docs.where(F.size(find(docs["text"])) > 0).select(digest.alias("digest")).distinct()
        for find in _finders(benchmark, options)
    )
    return without_keys(docs, gathered(leaking, "leaks"), digest)
