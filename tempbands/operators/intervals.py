"""How sure a temperature effect is, given that stores react differently: a bootstrap over stores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempbands.functions import dept_text
from tempbands.operators.recent_weather import CENTRE_F

RESAMPLES = 4000
BLOCK_STORES = 500
DIGITS = 6
PER_DEGREES = 10
SUMS = "dept int, resample int, squares double, products double"


def store_slopes(rows: DataFrame) -> DataFrame:
    """What each store says about a department's effect: sums of squares and products around the store's own means.

    Stores whose rows there all have the same temperature say nothing and are left out.
    """
    x, y = F.col("temp_f") - CENTRE_F, F.col("sales").cast("double")
    sums = rows.groupBy("dept", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"),
        (F.min(F.round("temp_f", DIGITS)) < F.max(F.round("temp_f", DIGITS))).alias("varies"),
    )
    return sums.where("varies").selectExpr("dept", "store_id", "xx - x * x / n as squares", "xy - x * y / n as products")


def effect_intervals(slopes: DataFrame, resamples: int = RESAMPLES, block_stores: int = BLOCK_STORES, seed: int = 1) -> DataFrame:
    """Effect of 10 °F on each department's sales, with the middle 95% of its resamples: ``dept, stores, effect, low, high``.

    ``slopes`` comes from ``store_slopes``.  A resample draws as many stores as there are, with replacement.  Stores are
    kept in blocks: how many of the draws fall into each block follows from the department's
    seed alone, so every task draws its own block's share and no stores are gathered.
    """
    stores = slopes.groupBy("dept").agg(
        F.count(F.lit(1)).alias("stores"), (PER_DEGREES * F.sum("products") / F.sum("squares")).alias("effect")
    )
    block = F.pmod(F.xxhash64("store_id"), F.ceil(F.col("stores") / block_stores)).cast("int")
    blocked = slopes.join(stores.select("dept", "stores"), "dept").withColumn("block", block)
    sizes = blocked.groupBy("dept", "block").agg(F.count(F.lit(1)).alias("size")).groupBy("dept").agg(
        F.sort_array(F.collect_list(F.struct("block", "size"))).alias("sizes")
    )

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("store_id")
        dept, own, sizes = int(rows["dept"].iloc[0]), int(rows["block"].iloc[0]), rows["sizes"].iloc[0]
        numbers, counts = [s["block"] for s in sizes], np.array([s["size"] for s in sizes])
        shares = np.random.default_rng([seed, dept]).multinomial(counts.sum(), counts / counts.sum(), resamples)
        times = np.random.default_rng([seed, dept, own + 1]).multinomial(shares[:, numbers.index(own)], np.full(len(rows), 1 / len(rows)))
        return pd.DataFrame({
            "dept": dept, "resample": np.arange(resamples),
            "squares": times @ rows["squares"].to_numpy(), "products": times @ rows["products"].to_numpy(),
        })

    drawn = blocked.join(sizes, "dept").groupBy("dept", "block").applyInPandas(draw, SUMS)
    effects = drawn.groupBy("dept", "resample").agg((PER_DEGREES * F.sum("products") / F.sum("squares")).alias("effect"))
    limits = effects.groupBy("dept").agg(
        F.expr("percentile_disc(0.025) within group (order by effect)").alias("low"),
        F.expr("percentile_disc(0.975) within group (order by effect)").alias("high"),
    )
    several = lambda name: F.when(F.col("stores") > 1, F.col(name)).alias(name)
    return stores.join(limits, "dept").select(dept_text("dept").alias("dept"), "stores", "effect", several("low"), several("high"))
