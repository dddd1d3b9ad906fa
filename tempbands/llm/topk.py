"""Exact top-k inner products with MaxScore pruning.

Vectors are small integers, kept in blocks.  Each block knows the largest and the
smallest value of every component (a query's "terms"), and with it how much each
term can add to a score at most.  For a query, the terms are sorted by that bound.
The non-essential ones are those which together cannot lift a candidate past the
query's current k-th score.  All candidates are scored on the essential terms
only; the others are probed just for candidates that remain competitive.  The
blocks' best lists are merged per query.  A task goes through several blocks of rows with
all queries at once, and each block starts with the thresholds that the last one left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempbands.session import durable

BLOCK_ROWS = 2048
TASK_ROWS = 8192
QUERY_ROWS = 4096
_EXACT = 1 << 53  # float64 sums of integers are exact below
_PROBED = 50_000  # candidates whose other terms are looked at together


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` per component; null if the vector or a component is null or not finite."""
    usable = vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class Queries:
    """A block of queries with the best rows found so far, which every further block of rows has to beat."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.largest = int(np.abs(vectors).max(initial=0))
        self.floats = vectors.astype(np.float64)
        self.threshold: np.ndarray | None = None  # k-th best scores, once all queries have k
        self.best = (np.zeros(0, np.int64),) * 3  # query, row id, score

    def search(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in a block of rows.  The terms are the vectors' components."""
        bound = self.largest * int(np.abs(rows).max()) * rows.shape[1]
        if bound >= 1 << 63:
            raise OverflowError("inner products exceed 64-bit integers")
        # Below 2^53 floating point gives the same integers, faster.
        queries, rows = (self.floats, rows.astype(np.float64)) if bound < _EXACT else (self.vectors, rows)
        if self.threshold is None:
            scores = queries @ rows.T
            competitive = np.ones(scores.shape, bool)
            rest = np.zeros_like(queries)
        else:
            ends = queries * rows.min(axis=0), queries * rows.max(axis=0)
            most, least = np.maximum(*ends), np.minimum(*ends)
            # From the narrowest range on: terms that together cannot lift a row to the threshold.
            order = np.argsort(most - least, axis=1, kind="stable")
            lift = least.sum(axis=1, keepdims=True) + np.cumsum(np.take_along_axis(most - least, order, 1), axis=1)
            spare = np.zeros(queries.shape, bool)
            np.put_along_axis(spare, order, lift < self.threshold[:, None], 1)
            rest = np.where(spare, queries, 0)
            scores = np.where(spare, 0, queries) @ rows.T
            competitive = scores >= (self.threshold - np.where(spare, most, 0).sum(axis=1))[:, None]
        competitive &= self.ids[:, None] != ids
        query, row = np.nonzero(competitive)
        found = scores[query, row]
        for at in range(0, len(query), _PROBED):  # the other terms, for competitive rows only
            part = slice(at, at + _PROBED)
            found[part] += (rest[query[part]] * rows[row[part]]).sum(axis=1)
        self._keep(query, ids[row], found.astype(np.int64))

    def _keep(self, *found: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(both) for both in zip(self.best, found, strict=True))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.searchsorted(query, np.arange(len(self.ids) + 1))
        kept = np.arange(len(query)) - first[query] < self.k
        self.best = query[kept], ids[kept], scores[kept]
        if (np.diff(first) >= self.k).all():
            self.threshold = scores[first[:-1] + self.k - 1]


def _unpack(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, "<i8").reshape(-1, width)


def exact_top_k(vectors: DataFrame, queries_every: int = 1, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest integer inner products among all other rows.

    ``vectors(vec_id, vector)`` holds arrays of integers; the rows whose id is divisible
    by ``queries_every`` are the queries.  Returns ``query_id, rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller id, and a query with fewer partners gets them
    all.

    Rows with a null id or vector take no part, and only vectors of the same length
    are compared.  An id that is repeated counts once, with the smallest of its
    vectors.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
    rows = durable(rows.where("id is not null and size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector")))
    chosen = rows.where(F.col("id") % queries_every == 0)
    parts = 1 + chosen.count() // QUERY_ROWS
    tasks = 1 + rows.count() // TASK_ROWS
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    blocks = chosen.groupBy(part.alias("part"), F.size("vector").alias("width")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")  # about QUERY_ROWS
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].str.len()):
                for at in range(0, len(rows), BLOCK_ROWS):
                    block = rows.iloc[at : at + BLOCK_ROWS]
                    yield pd.DataFrame({
                        "width": [width],
                        "ids": [block["id"].to_numpy("<i8").tobytes()],
                        "rows": [np.vstack(block["vector"]).astype("<i8").tobytes()],
                    })

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], Queries] = {}
        for batch in batches:
            for pair in batch.itertuples(index=False):
                queries = held.get((pair.part, pair.width))
                if queries is None:
                    ids = np.array([q["id"] for q in pair.queries], np.int64)
                    queries = held[pair.part, pair.width] = Queries(ids, np.array([q["vector"] for q in pair.queries], np.int64), k)
                queries.search(np.frombuffer(pair.ids, "<i8"), _unpack(pair.rows, pair.width))
        for queries in held.values():
            query, ids, scores = queries.best
            yield pd.DataFrame({"query_id": queries.ids[query], "vec_id": ids, "score": scores})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packed = rows.mapInPandas(pack, "width int, ids binary, rows binary")
    # Every block of queries meets every block of rows, spread over many tasks.
    packed = packed.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int")).withColumn("part", every(parts))
    pairs = packed.join(blocks.withColumn("task", every(tasks)), ["part", "task", "width"])
    found = pairs.select("part", "width", "ids", "rows", "queries").mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
