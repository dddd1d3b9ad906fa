"""Comparing hot days with normal ones that are alike in everything else."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempbands.functions import ALL, date_key, dept_text, text_to_date
from tempbands.operators.aggregate import TOTAL_TYPE, mean_of
from tempbands.operators.enrich import store_day_weather

PAIRS = "location string, hot_day date, normal_day date"


def match_days(hot: set[dt.date], normal: set[dt.date], most_days: int) -> list[tuple[dt.date, dt.date]]:
    """Pair hot with normal days, each used once: the closest first, then by earlier hot and normal day."""
    pairs, hot, normal = [], set(hot), set(normal)
    for gap in map(dt.timedelta, range(1, most_days + 1)):
        for day in sorted(hot):
            partner = next((d for d in (day - gap, day + gap) if d in normal), None)
            if partner:
                pairs.append((day, partner))
                hot.remove(day)
                normal.remove(partner)
    return pairs


def paired_days(days: DataFrame, most_days: int) -> DataFrame:
    """Hot and normal days of a place that are alike, as ``PAIRS``.

    ``days`` has ``location``, ``date`` (yyyyMMdd), ``hot`` (true or false) and ``wet``, which may be NULL.  Only days of the same
    weekday and the same ``wet`` are paired.  One task pairs one place's days of a weekday.
    """
    day = text_to_date("date")
    alike = days.select("location", day.alias("day"), "hot", F.coalesce(F.col("wet").cast("int"), F.lit(-1)).alias("rain"), F.weekday(day).alias("weekday"))

    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = match_days(set(rows["day"][rows["hot"]]), set(rows["day"][~rows["hot"]]), most_days)
        return pd.DataFrame(pairs, columns=["hot_day", "normal_day"]).assign(location=rows["location"].iloc[0])[["location", "hot_day", "normal_day"]]

    return alike.groupBy("location", "weekday", "rain").applyInPandas(pair, PAIRS)


def compare_paired_sales(pairs: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Mean sales on both sides of the pairs, per department and for all (``ALL``).

    A comparison is a store's department that sold on both days.
    """
    side = lambda day, hot: F.struct(date_key(day).alias("date"), F.lit(hot).alias("hot"))
    days = pairs.select("location", F.col("hot_day").alias("pair"), F.inline(F.array(side("hot_day", True), side("normal_day", False))))
    weather = store_day_weather(stores, days)
    on_day = (F.col("store_id") == F.col("_store")) & (F.col("date") == F.col("_day"))
    of = lambda hot: F.max(F.when(F.col("hot") == hot, F.col("sales")))
    both = sales.join(weather, on_day).groupBy("store_id", "dept", "pair").agg(of(True).alias("hot"), of(False).alias("normal"))
    total = lambda name: F.sum(name).cast(TOTAL_TYPE).alias(name)
    sums = both.where("hot is not null and normal is not null").rollup("dept").agg(
        F.grouping("dept").alias("all_depts"), F.count(F.lit(1)).alias("comparisons"), total("hot"), total("normal")
    )
    mean = lambda name: mean_of(F.col(name), F.col("comparisons"))
    dept: Column = F.when(F.col("all_depts") == 1, ALL).otherwise(dept_text("dept"))
    return sums.where("comparisons > 0").select(
        dept.alias("dept"), "comparisons", mean("hot").alias("hot_mean"), mean("normal").alias("normal_mean"),
        F.try_divide(mean("hot"), mean("normal")).alias("ratio"),
    )
