"""Ranked lexical search by scanning the texts, without an index of them.

The terms of all search items are put into one Aho-Corasick automaton, each between
two spaces, so that only whole words match.  One pass over a text, with everything
but letters and digits turned into spaces, then counts all terms at once.  The
automaton's outputs are numbers of terms; which items hold a term is a second,
short list, through which a document's counts become scores of all items together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempbands.llm.frames import gathered
from tempbands.session import stored

BLOCK_CHARACTERS = 1_000_000  # of items searched for at a time
SCORED_CELLS = 1_000_000  # documents times items scored at a time

COUNTED = "doc_id long, n long, terms array<int>, times array<long>"
FOUND = "item int, doc_id long, score long"

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
_FOLD = bytes(
    c if c >= 0x80 or chr(c).isalnum() else ord(" ") for c in bytes(range(256)).lower()
)


def folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(_FOLD)


@lru_cache(maxsize=1)
def _automaton(terms: tuple[bytes, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


def count_terms(text: str | None, terms: tuple[bytes, ...]) -> tuple[int, dict[int, int]]:
    """How many terms the text has, and how often each of ``terms`` stands in it."""
    words = folded(text)
    size = len(words.split())
    if not size or not terms:
        return size, {}
    guarded = f" {words.decode('latin-1')} "
    return size, Counter([number for _, number in _automaton(terms).iter(guarded)])


def _count(terms: tuple[bytes, ...]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [count_terms(text, terms) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n": [n for n, _ in found],
                "terms": [list(times) for _, times in found],
                "times": [list(times.values()) for _, times in found],
            })

    return count


class Scorer:
    """Scores documents for all items of a block, and keeps the best ``k`` of each."""

    def __init__(self, items: list[list[int]], weights: np.ndarray, documents: int, size: int, k: int):
        self.weights, self.documents, self.size, self.k, self.items = weights, documents, size, k, len(items)
        pairs = sorted((term, item) for item, terms in enumerate(items) for term in terms)
        self.item_of = np.array([item for _, item in pairs], np.int64)
        self.first = np.searchsorted([term for term, _ in pairs], np.arange(len(weights) + 1))
        self.least = np.ones(self.items, np.int64)
        self.best = pd.DataFrame({"item": [], "doc_id": [], "score": []}).astype({"item": "int64", "doc_id": "Int64", "score": "int64"})

    def scores(self, n: np.ndarray, document: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores of ``len(n)`` documents by item; ``document`` tells whose each term is."""
        m = 100 - 50 + 50 * n * self.documents // self.size
        parts = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * m[document]))
        items = self.first[terms + 1] - self.first[terms]
        at = np.arange(items.sum()) - np.repeat(np.cumsum(items) - items - self.first[terms], items)
        cell = np.repeat(document * self.items, items) + self.item_of[at]
        # Sums stay far below 2^53, so floating point is exact.
        return np.bincount(cell, np.repeat(parts, items), len(n) * self.items).astype(np.int64).reshape(len(n), self.items)

    def add(self, rows: pd.DataFrame) -> None:
        counts = rows["terms"].str.len().to_numpy()
        if not counts.sum():
            return
        flat = lambda name: np.concatenate(rows[name].to_numpy()).astype(np.int64)
        scores = self.scores(rows["n"].to_numpy(), np.repeat(np.arange(len(rows)), counts), flat("terms"), flat("times"))
        document, item = np.nonzero(scores >= self.least)
        found = pd.DataFrame({"item": item, "doc_id": rows["doc_id"].to_numpy()[document], "score": scores[document, item]})
        both = pd.concat([self.best, found.astype({"doc_id": "Int64"})]).sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
        self.best = both.groupby("item").head(self.k)
        full = self.best.groupby("item")["score"].agg(["size", "min"])
        full = full[full["size"] >= self.k]
        self.least[full.index] = full["min"]


def _best(scorer: Scorer):
    step = max(1, SCORED_CELLS // max(1, scorer.items))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            for at in range(0, len(batch), step):
                scorer.add(batch.iloc[at : at + step])
        yield scorer.best

    return best


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` with terms have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def search_texts(
    docs: DataFrame, items: DataFrame, k: int = 50, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id, rank`` (from 1), ``doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Terms are runs of ASCII letters
    (case does not matter), digits and other characters beyond ASCII.  Rare terms count more,
    and repeats in a document ever less, sooner so in long ones.  Equal scores go by ascending
    id, missing ids last; documents without any of an item's terms are not ranked.

    Items are taken in blocks, each with one pass over the texts, so the automaton's size does not
    grow with their number.  Null texts have no terms.  The texts of a repeated item id
    count as one; repeated documents are ranked one by one.  Other columns are ignored, and
    an empty table on either side gives an empty result.
    """
    asked = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_characters
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def passes() -> Iterator[DataFrame]:
        for block in range(blocks):
            rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()  # one block
            words = [sorted(set(folded(r.text).split())) for r in rows]
            terms = tuple(sorted({w for own in words for w in own}))
            number = {term: n for n, term in enumerate(terms)}
            counted = stored(texts.mapInPandas(_count(terms), COUNTED), "term-counts")
            documents, size = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
            holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # the block's terms
            weights = np.array([term_weight(documents, holding.get(n, 0)) for n in range(len(terms))], np.int64)
            scorer = Scorer([[number[w] for w in own] for own in words], weights, documents, size, k)
            ids = docs.sparkSession.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], f"item int, item_id {item_type}")
            yield counted.mapInPandas(_best(scorer), FOUND).join(F.broadcast(ids), "item").select(F.lit(block).alias("block"), "*")

    item_type = items.schema["item_id"].dataType.simpleString()
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = gathered(passes(), "found").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
