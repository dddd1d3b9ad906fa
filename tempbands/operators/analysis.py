"""Statistics over banded sales rows beyond the mean per band.

All aggregates are mergeable (counts, sums, co-moments, quantile and HLL
sketches), so Spark combines them partially before shuffling and a hot
location, department or band never gathers its rows in one task.  Windows
are used only over groups whose size is bounded by the number of bands or
departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempbands.functions import ALL, dept_order_keys
from tempbands.operators.aggregate import TOTAL_TYPE, mean_of

QUANTILE_ACCURACY = 10_000


def _finite_pairs(banded: DataFrame) -> DataFrame:
    t = F.col("temp_f")
    return banded.where(
        F.col("sales").isNotNull() & t.isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))
    ).withColumn("y", F.col("sales").cast("double"))


def band_lift(stats: DataFrame, keys=("location", "dept")) -> DataFrame:
    """Mean per band against the key's overall mean, from ``band_stats`` rows.

    The window spans one key's bands only, so at most one row per band.
    """
    keys = list(keys)
    with_sales = stats.where(F.col("sales_rows") > 0)
    per_key = Window.partitionBy(*keys)
    overall = mean_of(
        F.sum("total_sales").over(per_key).cast(TOTAL_TYPE), F.sum("sales_rows").over(per_key)
    )
    lifted = with_sales.select(*keys, "band_index", "mean_sales", overall.alias("overall_mean"))
    return lifted.withColumn(
        "lift",
        F.when(F.col("overall_mean") != 0, F.col("mean_sales") / F.col("overall_mean")),
    )


def _with_all_subtotal(banded: DataFrame, keys: list[str], aggs: list) -> DataFrame:
    """Aggregate per keys + dept and per keys alone (dept ``ALL``) in one pass."""
    sets = [[*keys, "dept"], keys]
    grouped = banded.groupingSets(sets, *keys, "dept").agg(*aggs, F.grouping("dept").alias("_g"))
    return grouped.withColumn(
        "dept", F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("dept"))
    ).drop("_g")


def temperature_slope(banded: DataFrame, keys=("location",)) -> DataFrame:
    """Least-squares line ``sales = intercept + slope * temp_f`` per key and dept.

    Uses rows with non-NULL sales and finite temperature; slope and intercept
    are NULL with fewer than two rows or a constant temperature.
    """
    keys = list(keys)
    pairs = _finite_pairs(banded)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.var_pop("temp_f").alias("_vx"),
        F.regr_slope("y", "temp_f").alias("_slope"),
        F.regr_intercept("y", "temp_f").alias("_intercept"),
    ]
    fitted = _with_all_subtotal(pairs, keys, aggs)
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return fitted.select(
        *keys,
        "dept",
        "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
    )


def temperature_correlation(banded: DataFrame) -> DataFrame:
    """Pearson correlation of sales and temperature per department."""
    pairs = _finite_pairs(banded)
    stats = pairs.groupBy("dept").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("temp_f").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.corr("y", "temp_f").alias("_r"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("dept", "n", F.when(ok, F.col("_r")).alias("r"))


def sales_quantiles(banded: DataFrame, quantiles=(0.1, 0.5, 0.9), accuracy: int = 1_000) -> DataFrame:
    """Approximate sales quantiles per department and band (exact row counts).

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    at most ``row_count / accuracy``.
    """
    rows = banded.where(F.col("sales").isNotNull())
    q = F.percentile_approx(F.col("sales").cast("double"), list(quantiles), accuracy)
    stats = rows.groupBy("dept", "band_index").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return stats.select("dept", "band_index", "row_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_location_days(banded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per band: exact joined rows and approximate distinct location-days (HLL++)."""
    return banded.groupBy("band_index").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.approx_count_distinct(F.struct("location", "date"), rsd).alias("location_days"),
    )


def equal_frequency_edges(banded: DataFrame, bands: int = 10, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Temperatures splitting finite-temperature rows into ``bands`` equal parts."""
    t = F.col("temp_f")
    finite = banded.where(t.isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(float("inf"))))
    probs = [i / bands for i in range(1, bands)]
    edges = finite.agg(F.percentile_approx("temp_f", probs, accuracy).alias("_e"))
    return edges.select(F.posexplode("_e").alias("_i", "edge_f")).select(
        (F.col("_i") + 1).cast("int").alias("edge_index"), "edge_f"
    )


def top_depts(stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` departments with the highest mean sales in each band.

    ``stats`` holds one row per department and band (all locations pooled);
    each band's window holds at most one row per department.
    """
    ranked = stats.where(F.col("dept").isNotNull() & (F.col("sales_rows") > 0))
    w = Window.partitionBy("band_index").orderBy(F.col("mean_sales").desc(), *dept_order_keys("dept"))
    ranked = ranked.withColumn("rank_in_band", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank_in_band") <= k).select("band_index", "rank_in_band", "dept", "mean_sales")


def location_daily_totals(banded: DataFrame) -> DataFrame:
    """Total sales per location and day beside that day's temperature."""
    return banded.groupBy("location", "date").agg(
        F.count("sales").alias("sales_rows"),
        F.sum("sales").cast(TOTAL_TYPE).alias("total_sales"),
        F.max("mean_k").alias("mean_k"),
        F.max("temp_f").alias("temp_f"),
        F.max("band_index").alias("band_index"),
    )


def band_mean_confidence(banded: DataFrame, keys=("location",), z: float = 1.96) -> DataFrame:
    """Mean sales per key, department (plus ``ALL``) and band with a normal interval.

    ``stddev_sales`` is the sample standard deviation (NULL below two rows),
    ``stderr`` its ratio to the square root of the row count, and
    ``ci_low``/``ci_high`` the mean minus/plus ``z`` standard errors.  The
    variance is a mergeable aggregate, and both levels come from one
    grouping-sets aggregation.
    """
    keys = list(keys)
    rows = banded.where(F.col("sales").isNotNull()).withColumn("_y", F.col("sales").cast("double"))
    sets = [[*keys, "dept", "band_index"], [*keys, "band_index"]]
    grouped = rows.groupingSets(sets, *keys, "dept", "band_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sales").cast(TOTAL_TYPE).alias("_total"),
        F.stddev_samp("_y").alias("stddev_sales"),
        F.grouping("dept").alias("_subtotal"),
    )
    mean = mean_of(F.col("_total"), F.col("n"))
    stderr = F.col("stddev_sales") / F.sqrt(F.col("n").cast("double"))
    return grouped.select(
        *keys,
        F.when(F.col("_subtotal") == 1, F.lit(ALL)).otherwise(F.col("dept")).alias("dept"),
        "band_index",
        "n",
        mean.alias("mean_sales"),
        "stddev_sales",
        stderr.alias("stderr"),
        (mean - F.lit(z) * stderr).alias("ci_low"),
        (mean + F.lit(z) * stderr).alias("ci_high"),
    )


def temperature_elasticity(banded: DataFrame, per_degrees: float = 10.0) -> DataFrame:
    """Per department: sales change per ``per_degrees`` °F, within locations.

    A pooled least-squares slope with location fixed effects: each location's
    sales and temperatures are centred on that location's own means, so a
    department is judged by how its sales move with the weather where it is,
    not by which places are warm.  The centred co-moments of each location
    come from ``covar_pop`` and ``var_pop`` (mergeable, numerically stable) and
    are summed per department.  ``pct_change`` relates the change to the
    department's mean sales.
    """
    pairs = _finite_pairs(banded).where(F.col("dept").isNotNull())
    per_place = pairs.groupBy("dept", "location").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.covar_pop("temp_f", "y") * F.count(F.lit(1))).alias("_sxy"),
        (F.var_pop("temp_f") * F.count(F.lit(1))).alias("_sxx"),
        F.sum("sales").cast(TOTAL_TYPE).alias("_total"),
    )
    per_dept = per_place.groupBy("dept").agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("locations"),
        F.sum("_sxy").alias("_sxy"),
        F.sum("_sxx").alias("_sxx"),
        F.sum("_total").cast(TOTAL_TYPE).alias("_total"),
    )
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    mean = mean_of(F.col("_total"), F.col("n"))
    change = slope * F.lit(per_degrees)
    return per_dept.select(
        "dept",
        "n",
        "locations",
        mean.alias("mean_sales"),
        change.alias("change_per_10f"),
        F.when(mean != 0, change / mean * F.lit(100.0)).alias("pct_change"),
    )
