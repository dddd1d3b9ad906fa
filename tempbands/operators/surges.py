"""Departments that have their peaks on the same days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempbands.session import durable

SETS_AT_ONCE = 100_000
ROWS_AT_ONCE = 65_536  # a set costs as much for few rows as for many
DEPTS = 128  # department numbers are below


def surging_rows(sales: DataFrame, times_mean: tuple[int, int]) -> DataFrame:
    """Add ``surges``: whether a row reaches ``times_mean`` (a fraction) of its department's mean in that store, itself above 0."""
    own = Window.partitionBy("store_id", "dept")  # one row per calendar day at most
    total, rows = F.sum("sales").over(own), F.count(F.lit(1)).over(own)
    enough = F.col("sales") * rows * times_mean[1] >= total * times_mean[0]
    return sales.withColumn("surges", (total > 0) & enough)


def _blocks(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The rows of all batches, ``ROWS_AT_ONCE`` or somewhat more at a time."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            yield np.concatenate(held)
            held = []
    if sum(map(len, held)):
        yield np.concatenate(held)


def _days_with_all(sets: list[list[int]]):
    """A function that counts, per set, the rows of ``depts`` that hold all of it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(sets), np.int64)
        for part in _blocks(batch["depts"].to_numpy() for batch in batches):
            there = np.zeros((DEPTS, -(-len(part) // 64) * 64), bool)
            there[np.concatenate(part), np.repeat(np.arange(len(part)), [len(depts) for depts in part])] = True
            days = np.packbits(there, axis=1).view(np.uint64)
            held += [int(np.bitwise_count(np.bitwise_and.reduce(days[depts])).sum(dtype=np.int64)) for depts in sets]
        yield pd.DataFrame({"number": np.arange(len(sets)), "trade_days": held})

    return count


def surging_together(sales: DataFrame, times_mean: tuple[int, int], least_share: tuple[int, int]) -> DataFrame:
    """Sets of departments that surge together on at least ``least_share`` (a fraction) of all store-days.

    Returns ``depts`` (ascending, comma-joined), ``surge_days``, ``trade_days`` (store-days on which all of them sold
    anything) and ``lift`` against departments that surge independently.  Frequent sets are
    mined in parallel; each block of store-days then counts them by its bitmaps.
    """
    rows = surging_rows(sales, times_mean)
    days = durable(rows.groupBy("store_id", "date").agg(
        F.collect_list("dept").alias("depts"), F.collect_list(F.when(F.col("surges"), F.col("dept"))).alias("surging")
    ))
    dept_days = lambda column: {r.dept: r["count"] for r in days.select(F.explode(column).alias("dept")).groupBy("dept").count().collect()}
    sold, surged = dept_days("depts"), dept_days("surging")
    shares = {dept: surged.get(dept, 0) / n for dept, n in sold.items()}
    all_days = days.count()
    schema = "depts string, surge_days long, trade_days long, lift double"
    if not all_days:
        return days.sparkSession.createDataFrame([], schema)
    # The exact limit is applied below, in integers.
    miner = FPGrowth(itemsCol="surging", minSupport=0.999 * least_share[0] / least_share[1])
    mined = miner.fit(days.select("surging")).freqItemsets.where(F.size("items") > 1)
    frequent = durable(mined.where(F.col("freq") * least_share[1] >= all_days * least_share[0]).select(F.sort_array("items").alias("items"), "freq"))
    rounds = 1 + frequent.count() // SETS_AT_ONCE
    found = []
    for n in range(rounds):
        sets = frequent.where(F.pmod(F.xxhash64("items"), F.lit(rounds)) == n).collect()
        listed = days.sparkSession.createDataFrame(
            [(i, ",".join(map(str, s["items"])), s.freq, float(np.prod([shares[d] for d in s["items"]]))) for i, s in enumerate(sets)],
            "number int, depts string, surge_days long, chance double",
        )
        counts = days.select("depts").mapInPandas(_days_with_all([s["items"] for s in sets]), "number int, trade_days long")
        found.append(listed.join(counts.groupBy("number").agg(F.sum("trade_days").alias("trade_days")), "number"))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select("depts", "surge_days", "trade_days", (F.col("surge_days") / F.col("trade_days") / F.col("chance")).alias("lift"))
