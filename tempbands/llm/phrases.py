"""Document fingerprints from Lempel-Ziv phrases.

A text is cut as a compressor would: each phrase is the longest one seen before in the
same text, plus one character.  Texts that would compress well together share
many phrases.  The phrases' hashes fall into bins, and the least hash of every bin
makes the fingerprint, so that two fingerprints estimate which share of all their
phrases the texts have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 256
CELL_ROWS = 2_000
MOST_CELLS = 20_000

COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def parse(text: str, phrases: set[str], begun: str = "") -> str:
    """Add the phrases of ``text`` to those found before; returns the phrase that is not complete.

    A text can be parsed in parts: ``begun`` is what the last part returned.
    """
    for letter in text:
        begun += letter
        if begun not in phrases:
            phrases.add(begun)
            begun = ""
    return begun


def fingerprint(phrases: set[str]) -> np.ndarray:
    """One byte per bin: 0 if no phrase falls into it, else 1 to 255 by the least hash."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, phrases), np.uint64, len(phrases))
    hashes.sort()
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    least = np.flatnonzero(np.append(True, bins[1:] != bins[:-1])[: len(bins)])
    found = np.zeros(BINS, np.uint8)
    found[bins[least]] = 1 + hashes[least] % np.uint64(255)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases (0 to 1); texts without any are alike."""
    used = (a > 0) | (b > 0)
    return float((a[used] == b[used]).mean()) if used.any() else 1.0


class Parsed:
    """A document with its fingerprint, and its phrases up to where an edit begins."""

    def __init__(self, doc_id: int, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.kept = len(self.text) - len(self.text) // 2
        self.head: set[str] = set()
        self.begun = parse(self.text[: self.kept], self.head)
        whole = self.head.copy()
        parse(self.text[self.kept :], whole, self.begun)
        self.fingerprint = fingerprint(whole)

    def compare(self, following: Parsed) -> tuple:
        """The row of ``COMPARED`` for this document, whose second half is overwritten by ``following``."""
        tail = following.text[: len(self.text) - self.kept]
        edited = hashlib.sha256((self.text[: self.kept] + tail).encode("utf-8", "replace")).hexdigest()
        phrases = self.head if self is not following else self.head.copy()
        parse(tail, phrases, self.begun)
        changed = fingerprint(phrases)
        shown = [base64.b64encode(f.tobytes()).decode() for f in (self.fingerprint, changed)]
        near = [likeness(self.fingerprint, f) for f in (changed, following.fingerprint)]
        return self.doc_id, len(self.text), edited, *shown, *near


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the one after it in its cell; the last is only there to be compared with."""
    last, cell = None, None
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            if row.cell != cell:
                last, cell = None, row.cell
            elif last is None:
                continue  # a repeated follower
            this = Parsed(None if pd.isna(row.id) else int(row.id), row.text)
            if last is not None:
                found.append(last.compare(this))
            last = None if row.follows else this
        columns = [c.split()[0] for c in COMPARED.split(", ")]
        rows = pd.DataFrame(found, columns=columns)
        yield rows.assign(doc_id=rows["doc_id"].astype("Int64"))


def compare_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and compare it with an edited version and with the next document.

    Documents follow each other by falling id, the last by the first.  In the edited
    version the second half of the text is replaced by as much of the next one's
    beginning.  Returns ``COMPARED``.  Equal texts have equal fingerprints.

    A null text counts as empty.  Rows without an id come last, and rows of the same id
    follow each other by their texts.  Other columns are ignored; no documents give
    no rows.
    """
    lowest = -(1 << 63)  # takes the place of a missing id
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    key = F.coalesce("id", F.lit(lowest))
    cells = min(MOST_CELLS, 1 + rows.count() // CELL_ROWS)
    shares = [n / cells for n in range(1, cells)] or [0.5]
    bounds = np.unique(rows.agg(F.percentile_approx(key, shares, 10 * MOST_CELLS)).first()[0] or []).astype(np.int64)

    @F.pandas_udf("int")
    def own_cell(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64)))

    firsts = sorted(rows.groupBy(own_cell(key).alias("cell")).agg(F.max(key).alias("first")).collect())  # MOST_CELLS at most
    # The first document of a cell also goes to the end of the one before it.
    follows = {r.first: firsts[(n + 1) % len(firsts)].cell for n, r in enumerate(firsts)}

    @F.pandas_udf("array<struct<cell: int, follows: boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys.to_numpy(np.int64))
        return pd.Series([
            [{"cell": c, "follows": False}] + ([{"cell": follows[k], "follows": True}] if k in follows else [])
            for c, k in zip(own.tolist(), keys.tolist(), strict=True)
        ], dtype=object)

    placed = rows.select("id", "text", F.inline(places(key))).repartition("cell")
    return placed.sortWithinPartitions("cell", "follows", F.desc_nulls_last("id"), "text").mapInPandas(_compare_neighbours, COMPARED)
