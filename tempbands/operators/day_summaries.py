"""Sales quantiles of any period from small stored summaries, one per day and department.

A summary is a KLL sketch: it keeps a bounded sample of the amounts with weights, and
sketches of several days merge into one for all of them, with the same relative error.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempbands.functions import ALL, dept_text
from tempbands.sinks.commit_log import append_commit, live_parts, next_seq

SKETCH_SIZE = 1000  # ranks are then off by some 0.3% at most; exact up to so many amounts
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
SUMMARIES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dept", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
])


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """All summaries under ``root``; none if nothing was added yet."""
    paths = list(live_parts(spark, root).values())
    return spark.read.schema(SUMMARIES).parquet(*paths) if paths else spark.createDataFrame([], SUMMARIES)


def add_days(spark: SparkSession, root: str, sales: DataFrame) -> None:
    """Summarise the days of ``sales(dept, date, sales)`` that have no summary yet; the others are not touched."""
    known = read_summaries(spark, root).select("date").distinct()
    cents = (F.col("sales") * 100).cast("long")
    fresh = sales.join(known, "date", "left_anti").groupBy("date", "dept").agg(
        F.count(F.lit(1)).alias("row_count"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch")
    )
    part = f"days-{uuid.uuid4().hex[:12]}"
    path = os.path.join(root, part)
    fresh.write.parquet(path)
    append_commit(spark, root, next_seq(spark, root), [part], {part: path})


def period_quantiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Low, middle and high sales per period and department, and for all (``ALL``), from the summaries alone.

    Periods include both their dates and may overlap.  One listed twice is answered once.
    """
    spark = summaries.sparkSession
    asked = F.broadcast(spark.createDataFrame(sorted(set(periods)), "first_date date, last_date date"))
    days = summaries.join(asked, F.col("date").between(F.col("first_date"), F.col("last_date")))
    merged = lambda rows, dept: rows.agg(F.sum("row_count").alias("row_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")).select(
        "first_date", "last_date", dept.alias("dept"), "row_count", "sketch"
    )
    by_dept = merged(days.groupBy("first_date", "last_date", "dept"), dept_text("dept"))
    both = by_dept.unionByName(merged(by_dept.groupBy("first_date", "last_date"), F.lit(ALL)))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) / 100
    return both.select("first_date", "last_date", "dept", "row_count", *[quantile(q).alias(name) for name, q in QUANTILES.items()])
