"""Results and plans that must hold whatever the size of the tables."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tempbands.functions import DEFAULT_BANDS
from tempbands.functions.means import exact_mean
from tempbands.operators import explore
from tempbands.plans import diagnostics
from tempbands.plans import explore as viewer
from tempbands.plans.report import band_report


@pytest.fixture(scope="module")
def large_report(spark):
    """150,000 report rows with all measures, made up for the test."""
    n = F.col("id")
    keys = [F.format_string("L%05d", n % 5000).alias("location"), (F.floor(n / 5000) + 1).cast("string").alias("dept")]
    values = [(n * (i + 1) % 997).cast("double").alias(label) for i, label in enumerate(DEFAULT_BANDS.labels)]
    return spark.range(150_000).select(*keys, *values).repartition(13, "dept")


def test_a_written_large_report_keeps_every_row_in_order(spark, scratch, large_report):
    path = os.path.join(scratch, "sorted")
    explore.sort_report(large_report).write.parquet(path)
    rows = spark.read.parquet(path).select("position", "location", F.col("dept").cast("int")).toPandas()
    rows = rows.sort_values("position")
    assert rows["position"].tolist() == list(range(1, 150_001))
    assert rows[["location", "dept"]].equals(rows[["location", "dept"]].sort_values(["location", "dept"]))


def test_chart_positions_follow_the_report(spark, scratch, large_report):
    path = os.path.join(scratch, "series")
    explore.chart_series(large_report.where("location < 'L02000'")).write.parquet(path)
    rows = spark.read.parquet(path)
    n = 60_000 * len(DEFAULT_BANDS.labels)
    found = rows.agg(F.count("*"), F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert tuple(found) == (n, 1, n, n)
    first = rows.where("position <= 13").orderBy("position").collect()
    assert [(r.location, r.dept, r.band_index) for r in first] == [("L00000", "1", i) for i in range(12)] + [("L00000", "2", 0)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_join_goes_by_location_alone(spark, small_dir):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        keys_of_joins = re.findall(r"Join \[([^\]]*)\]", _plan(band_report(spark, small_dir)))
        assert keys_of_joins and not any(re.fullmatch(r"location#\d+", k) for k in keys_of_joins)
        assert diagnostics.join_loss_report(spark, small_dir).count() == 5
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_chosen_location_is_filtered_at_the_scan(spark, small_dir):
    scans = [line for line in _plan(viewer.slice_report(spark, small_dir)).splitlines() if "stores.parquet" in line]
    assert scans and all(f"EqualTo(location,{viewer.HOT_LOCATION})" in line for line in scans)


def test_a_mean_on_a_band_edge_stays_on_it(spark):
    readings = [(v,) for v in (280.05, 286.25, 281.15, 285.15, 282.05, 284.25)]
    mean = spark.createDataFrame(readings, "k double").agg(exact_mean("k").alias("k")).first().k
    assert mean == 283.15
