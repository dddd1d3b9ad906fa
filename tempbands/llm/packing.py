"""Best-fit packing of documents into token sequences of a fixed capacity.

Only the lengths decide where a piece goes, and there are at most ``capacity``
different ones.  So the packing is worked out on the histogram of lengths: pieces
above a third of the capacity, of which at most two fit together, are matched
greedily, the longest with the longest that fits; smaller ones then go, in falling
order, to the fullest sequences that still take them.  The result is a short list
of patterns with their multiplicities.  Every piece finds its own place in it by
its rank among the pieces of its length, so nothing is packed in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempbands.llm.tokens import TOKEN_BYTES, Vocabulary, encoder
from tempbands.session import durable

CAPACITY = 1024
END_OF_DOCUMENT = 2
_CELLS = 256


class _Gaps:
    """Open sequences by free room: patterns of lengths with how often each occurs."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]

    def add(self, pattern: tuple[int, ...], times: int) -> None:
        if times:
            self.open[self.capacity - sum(pattern)].append((pattern, times))

    def fill(self, gap: int, length: int, count: int) -> int:
        """Put up to ``count`` pieces into the sequences with just this gap; returns how many are left."""
        fit = gap // length
        patterns, self.open[gap] = self.open[gap], []
        for pattern, times in patterns:
            full = min(times, count // fit)
            self.add(pattern + (length,) * fit, full)
            times, count = times - full, count - full * fit
            if times and count:  # fewer than fill one
                self.add(pattern + (length,) * count, 1)
                times, count = times - 1, 0
            self.add(pattern, times)
        return count


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns ``(lengths, times)`` that hold ``counts[length]`` pieces of every length."""
    left = {n: c for n, c in counts.items() if c}
    gaps = _Gaps(capacity)
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in (n for n in large if n <= min(length, capacity - length)):
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            gaps.add((length, partner), pairs)
            left[length] -= pairs
            left[partner] -= pairs
            if not left[length]:
                break
        gaps.add((length,), left[length])
        left[length] = 0
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        count = left[length]
        for gap in range(length, capacity):
            if count and gaps.open[gap]:
                count = gaps.fill(gap, length, count)
        if count:
            fit = capacity // length
            gaps.add((length,) * fit, count // fit)
            gaps.add((length,) * (count % fit), 1 if count % fit else 0)
    return [x for patterns in gaps.open for x in patterns]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Runs of ranks: piece ``first + i`` of a length goes to sequence ``sequence + i``, at ``offset``."""
    rows, sequence, used = [], 0, {}
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def _pieces(text: Column, source: Vocabulary, capacity: int, end_id: int) -> Column:
    """Number of token ids and the checksum of every piece."""

    @F.pandas_udf("n_ids long, checksums array<long>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(source).encode, np.array([end_id], "<u4").tobytes()
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode(text or "") + end
                n = len(ids) // TOKEN_BYTES
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows.append((n, [zlib.crc32(ids[a * TOKEN_BYTES : b * TOKEN_BYTES]) for a, b in zip(cuts, cuts[1:], strict=False)]))
            yield pd.DataFrame(rows, columns=["n_ids", "checksums"])

    return of_texts(text)


def pack_documents(
    docs: DataFrame,
    tokenizer: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity``.

    Strings of special tokens in a text become these tokens.  ``end_id`` closes every
    document.  Only documents longer than the capacity are cut; all their pieces
    but the first are full.  Returns per piece: the id, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of the little-endian
    32-bit ids), ``sequence_id`` and ``offset`` in the sequence, without gaps.

    A null text is an empty one and holds only the end id.  Null and repeated ids
    are packed row by row; other columns are ignored; no documents give no rows.
    """
    read = docs.select(F.col(id_column).alias("id"), _pieces(F.col(text_column), tokenizer, capacity, end_id).alias("cut"))
    first = F.pmod(F.col("cut.n_ids") - 1, F.lit(capacity)) + 1
    pieces = read.select("id", first.alias("head"), F.posexplode("cut.checksums").alias("piece", "ids_crc32")).select(
        "id",
        "piece",
        F.when(F.col("piece") == 0, 0).otherwise(F.col("head") + (F.col("piece") - 1) * capacity).cast("long").alias("start"),
        F.when(F.col("piece") == 0, F.col("head")).otherwise(capacity).cast("long").alias("length"),
        "ids_crc32",
        F.monotonically_increasing_id().alias("row"),
    )
    pieces = durable(pieces).withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(_CELLS)))
    # Ranks among the pieces of a length: within a cell, then after the cells before it.
    counts = pieces.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = durable(counts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))))
    histogram = {r["length"]: r["rows"] for r in cells.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    places = _places(pack_lengths(histogram, capacity))
    keys = places["length"].to_numpy(np.int64) << 48 | places["first"].to_numpy(np.int64)
    sequence, offset = places["sequence"].to_numpy(np.int64), places["offset"].to_numpy(np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64)
        at = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + wanted - keys[at], "offset": offset[at]})

    in_cell = Window.partitionBy("length", "cell").orderBy("row")
    return (
        pieces.withColumn("rank", F.row_number().over(in_cell) - 1)
        .join(cells.select("length", "cell", "before"), ["length", "cell"])
        .withColumn("place", place("length", F.col("before") + F.col("rank")))
        .select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
