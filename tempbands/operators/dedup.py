"""Collapsing repeated deliveries and corrections to the latest row per key.

The latest row is picked with ``max(struct(...))``, an ordinary aggregate.
Sales and readings seldom repeat a key, so combining them before the shuffle would
only sort whole input files; they are shuffled first, by place and day, and
sorted in partitions of moderate size.
Struct ordering compares fields left to right with NULL lowest, and NaN
above every number, which gives the tie-breaking rules directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_KEY = ("store_id", "dept", "date")
READINGS_KEY = ("station_id", "date", "obs_type")


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (left to right, NULL lowest).

    NULL key parts form their own group.  Columns other than keys and order
    columns are carried along and must be decided by the order columns (when
    two rows tie on every order column the greater of the carried values
    wins).
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def latest_daily_sales(daily_sales: DataFrame) -> DataFrame:
    """Latest sales row per store, department and day.

    Greatest ``loaded_at`` wins; among equal load times the greatest sales,
    NULL lowest.  Identical repeats collapse.
    """
    return latest_rows(daily_sales.repartition("store_id", "date"), SALES_KEY, ("loaded_at", "sales"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Latest reading per station, date text and type.

    Greatest ``loaded_at`` wins; among equal load times the greatest value
    with NULL lowest and NaN above all numbers.
    """
    return latest_rows(readings.repartition("station_id", "date"), READINGS_KEY, ("loaded_at", "obs_value"))
