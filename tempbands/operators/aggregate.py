"""Band statistics, location subtotals and the wide band report.

Statistics are additive (row count, non-NULL sales count, exact decimal sum),
so they aggregate partially on the map side before any shuffle: a hot location
or department collapses to one partial row per task instead of moving all of
its sales rows.  Subtotals and the pivot then run over that small table only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempbands.functions import ALL, DEFAULT_BANDS, Bands

TOTAL_TYPE = "decimal(28,2)"


def mean_of(total: Column, count: Column) -> Column:
    """Exact decimal total over a count, as double; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


STAT_COLUMNS = ("joined_rows", "sales_rows", "total_sales")


def detail_stats(banded: DataFrame, group: Sequence[str]) -> DataFrame:
    """Additive statistics per group: joined rows, non-NULL sales, exact total."""
    return banded.groupBy(*group).agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count("sales").alias("sales_rows"),
        F.sum("sales").cast(TOTAL_TYPE).alias("total_sales"),
    )


def sum_stats(stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge additive statistics rows per group."""
    return stats.groupBy(*group).agg(
        F.sum("joined_rows").alias("joined_rows"),
        F.sum("sales_rows").alias("sales_rows"),
        F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
    )


def add_subtotals(detail: DataFrame, keys: Sequence[str], dept: str = "dept") -> DataFrame:
    """Add a department ``ALL`` row per key and band, merged from the detail rows.

    One grouping-sets aggregation over the (small) detail table gives both
    levels, so the detail is computed once; ``grouping`` tells a subtotal from
    a department that is itself NULL.
    """
    keys = list(keys)
    sets = [[*keys, dept, "band_index"], [*keys, "band_index"]]
    merged = detail.groupingSets(sets, *keys, dept, "band_index").agg(
        F.sum("joined_rows").alias("joined_rows"),
        F.sum("sales_rows").alias("sales_rows"),
        F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
        F.grouping(dept).alias("_subtotal"),
    )
    label = F.when(F.col("_subtotal") == 1, F.lit(ALL)).otherwise(F.col(dept))
    return merged.select(*keys, label.alias(dept), "band_index", *STAT_COLUMNS)


def union_levels(detail: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Department rows followed by ``ALL`` rows, duplicates kept (by column name)."""
    return detail.unionByName(subtotals)


def with_mean(stats: DataFrame, group: Sequence[str]) -> DataFrame:
    return stats.select(
        *group, *STAT_COLUMNS, mean_of(F.col("total_sales"), F.col("sales_rows")).alias("mean_sales")
    )


def band_stats(
    banded: DataFrame,
    keys: Sequence[str] = ("location",),
    dept: str | None = "dept",
    with_subtotals: bool = True,
) -> DataFrame:
    """Counts, exact totals and means per key, department and band.

    ``banded`` holds one row per joined sales row with ``band_index`` set.
    With subtotals each key also gets department ``ALL`` over all of its rows:
    the row-weighted mean, not a mean of department means.
    """
    keys = list(keys)
    group = keys + ([dept] if dept else []) + ["band_index"]
    detail = detail_stats(banded, group)
    if dept and with_subtotals:
        detail = add_subtotals(detail, keys, dept)
    return with_mean(detail, group)


def pivot_bands(
    stats: DataFrame,
    keys: Sequence[str] = ("location", "dept"),
    bands: Bands = DEFAULT_BANDS,
    value: str = "mean_sales",
) -> DataFrame:
    """One row per key with one column per band, coldest first; empty bands NULL."""
    cells = [
        F.max(F.when(F.col("band_index") == F.lit(i), F.col(value))).alias(label)
        for i, label in enumerate(bands.labels)
    ]
    return stats.groupBy(*keys).agg(*cells)


def band_report_from_rows(
    banded: DataFrame,
    bands: Bands = DEFAULT_BANDS,
    keys: Sequence[str] = ("location",),
) -> DataFrame:
    """Wide report from banded rows: a row per key and department plus ``ALL``."""
    stats = band_stats(banded, keys=keys)
    return pivot_bands(stats, keys=[*keys, "dept"], bands=bands)


def unpivot_bands(
    report: DataFrame,
    keys: Sequence[str] = ("location", "dept"),
    bands: Bands = DEFAULT_BANDS,
    with_bounds: bool = True,
) -> DataFrame:
    """Band columns to ordered rows, keeping empty bands (NULL values).

    Adds ``band`` (the column name), ``band_index`` and, optionally, the band's
    bounds ``lo_f`` and ``hi_f``.
    """
    cells = []
    for i, label in enumerate(bands.labels):
        lo, hi = bands.bounds(i)
        fields = [
            F.lit(label).alias("band"),
            F.lit(i).alias("band_index"),
        ]
        if with_bounds:
            fields += [
                F.lit(lo).cast("double").alias("lo_f"),
                F.lit(hi).cast("double").alias("hi_f"),
            ]
        fields.append(F.col(label).cast("double").alias("value"))
        cells.append(F.struct(*fields))
    exploded = report.select(*keys, F.explode(F.array(*cells)).alias("cell"))
    return exploded.select(*keys, "cell.*")
