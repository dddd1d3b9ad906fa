"""SimHash near-duplicate groups, found by covering locality-sensitive hashing.

Fingerprints are 64-bit SimHashes of word shingles.  For a radius of ``r`` bits,
``2^(r+1) - 1`` structured masks are used: bit ``i`` gets a non-zero vector
``m(i)`` of ``r + 1`` bits, and mask ``v`` keeps the bits whose ``m(i)`` has an odd
overlap with ``v``.  Any ``r`` differing bits leave some ``v`` that drops them all, so
two fingerprints within the radius agree under at least one mask: no pair is
missed.

Fingerprints that share a masked value are linked without comparing pairs: two
lie within ``r`` bits exactly if some value lies within ``r / 2`` bits of both, so
each announces itself to those values, restricted to the bits that its masks drop.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempbands.llm.components import connected_components
from tempbands.llm.dropping import split_by_keys
from tempbands.session import durable

BITS = 64
HASH_SEED = 42
_SLICE = 1 << 15


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, as an unsigned integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle counts as one shingle; one without words
    (null too) has fingerprint 0.  A bit is set if it is in over half the hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, _SLICE):
        part = hashes[at : at + _SLICE].astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The texts' SimHashes as signed 64-bit integers."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).astype(np.int64))

    return of_texts(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one drops any given ``radius`` bits."""
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if (1 + i % vectors & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` that join all fingerprints of ``prints(print)`` within ``radius`` bits.

    The links have the same connected components as all such pairs, and at most
    one per fingerprint and common neighbour is returned.  ``radius`` is even.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = [_signed(m) for m in covering_masks(radius)]
    table = F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")
    masked = prints.select("print").distinct().select("print", table).withColumn("kept", F.col("print").bitwiseAND(F.col("mask")))
    shared = durable(
        masked.groupBy("mask", "kept").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low < high")
    ).select("mask", "kept")
    dropped = (
        masked.join(shared, ["mask", "kept"]).groupBy("print").agg(F.bit_or(F.bitwise_not("mask")).alias("dropped"))
    )
    changes = [0, *(sum(1 << i for i in c) for n in range(1, radius // 2 + 1) for c in combinations(range(BITS), n))]
    change = F.explode(F.filter(
        F.array(*[F.lit(_signed(c)).cast("long") for c in changes]),
        lambda c: c.bitwiseAND(F.bitwise_not("dropped")) == 0,
    ))
    near = dropped.select("print", change.alias("change")).select("print", F.col("print").bitwiseXOR(F.col("change")).alias("centre"))
    # At most as many fingerprints share a centre as there are changes.
    groups = near.groupBy("centre").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return (
        groups.select(F.array_min("prints").alias("b"), F.explode("prints").alias("a")).where("a <> b").select("a", "b").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``<id>, fingerprint`` (signed long) and ``component_id``, the smallest id
    among all documents that can be reached over links of at most ``radius`` bits.

    Null and empty texts have fingerprint 0 and are linked like any others.
    Repeated rows stay repeated.  A null id never names a component unless all
    ids of the component are null.  Other columns are ignored; an empty table
    gives an empty result.
    """
    prints = durable(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("print")))
    firsts = durable(prints.groupBy("print").agg(F.min("id").alias("first")))
    components = connected_components(linked_fingerprints(firsts, radius)).withColumnRenamed("node", "print")
    placed = durable(
        firsts.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    )
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = durable(placed.join(named, "component").select("print", "component_id"))
    return prints.join(groups, "print").select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest ``doc_id``.

    All columns are kept.  Of rows that repeat the smallest id, one stays.  Rows
    without an id are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, radius=radius)
    copies = durable(groups.where("doc_id <> component_id").select("doc_id").distinct())
    repeated = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    maybe, others = split_by_keys(docs, copies.unionByName(repeated.select("doc_id")), docs["doc_id"])
    kept = maybe.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.unionByName(others).unionByName(maybe.where("doc_id is null"))
