"""Dropping a few rows of a wide table without shuffling the others.

The keys to drop are first put into a bitmap of fixed size, which every task gets.
Rows that it rules out stay where they are; only the rest meets the exact keys in
a shuffle.  A false match costs time, never a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # half a million words of 64 bits at most, whatever the number of keys


def split_by_keys(rows: DataFrame, keys: DataFrame, key: Column, bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in the only column of ``keys``, and those whose key is not.

    With very many keys the bitmap fills up, and the first part grows to all rows.
    """
    place = lambda k: F.pmod(F.xxhash64(k), F.lit(bits))
    places = keys.select(place(F.col(f"`{keys.columns[0]}`")).alias("place"))
    words = F.broadcast(
        places.groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("set")
        )
    )
    found = (F.shiftright(place(key), 6) == words["word"]) & (F.getbit(words["set"], place(key) % 64) == 1)
    return rows.join(words, found, "left_semi"), rows.join(words, found, "left_anti")


def without_keys(rows: DataFrame, keys: DataFrame, key: Column, bits: int = BITS) -> DataFrame:
    """The rows whose ``key`` is null or not in the only column of ``keys``."""
    maybe, others = split_by_keys(rows, keys, key, bits)
    return maybe.join(keys, key == keys[keys.columns[0]], "left_anti").unionByName(others)
