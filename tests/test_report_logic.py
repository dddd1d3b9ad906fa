"""The band report on a hand-worked case, band edges, exact means and slices."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempbands.functions import DEFAULT_BANDS, Bands, band_index, kelvin_to_fahrenheit
from tempbands.functions.means import exact_mean
from tempbands.operators import explore
from tempbands.operators.aggregate import band_report_from_rows, band_stats, pivot_bands, unpivot_bands
from tempbands.operators.enrich import banded_rows, location_day_means, sales_with_temperature
from tests.builders import hand_tables
from tests.compare import sorted_rows

LABELS = DEFAULT_BANDS.labels


def hand_report(spark):
    t = hand_tables(spark)
    rows = sales_with_temperature(t["daily_sales"], t["stores"], t["stations"], t["readings"])
    return band_report_from_rows(banded_rows(rows))


def as_dict(report):
    out = {}
    for r in report.collect():
        out[(r["location"], r["dept"])] = {k: r[k] for k in LABELS if r[k] is not None}
    return out


def test_hand_worked_report(spark):
    got = as_dict(hand_report(spark))
    assert got == {
        ("AA North", "ALL"): {"f_20_30": 40.0, "f_40_50": 0.0},
        ("AA North", "1"): {"f_20_30": 20.0},
        ("AA North", "2"): {"f_20_30": 80.0},
        ("AA North", "10"): {"f_40_50": 0.0},
        ("BB South", "ALL"): {"f_le_0": -5.0, "f_gt_100": 7.5},
        ("BB South", "1"): {"f_le_0": -5.0, "f_gt_100": 7.5},
    }


def test_hand_worked_daily_means_and_joined_rows(spark):
    t = hand_tables(spark)
    means = {(r.location, r.date): r.mean_k for r in location_day_means(t["readings"], t["stations"]).collect()}
    assert len(means) == 5
    assert means[("AA North", "20200101")] == pytest.approx(272.0)
    rows = banded_rows(sales_with_temperature(t["daily_sales"], t["stores"], t["stations"], t["readings"]))
    assert rows.count() == 6


@pytest.mark.parametrize(
    "location, dept, n_rows, maximum",
    [
        (None, None, 6, 80.0),
        ("ALL", None, 6, 80.0),
        ("AA North", None, 1, 20.0),
        ("AA North", "10", 1, 0.0),
        (None, "ALL", 2, 40.0),
        ("ALL", "ALL", 2, 40.0),
        ("BB South", "2", 0, None),
    ],
)
def test_hand_worked_slices(spark, location, dept, n_rows, maximum):
    report = hand_report(spark)
    assert explore.slice_report(report, location, dept).count() == n_rows
    series = explore.chart_series(report, location, dept).collect()
    assert len(series) == 12 * n_rows
    if series:
        assert {r.slice_max for r in series} == {maximum}
        assert [r.position for r in series] == list(range(1, len(series) + 1))


def test_viewer_order(spark):
    report = hand_report(spark)
    order = [(r.location, r.dept) for r in explore.sort_report(report).orderBy("position").collect()]
    assert order == [
        ("AA North", "ALL"),
        ("AA North", "1"),
        ("AA North", "2"),
        ("AA North", "10"),
        ("BB South", "ALL"),
        ("BB South", "1"),
    ]
    facets = explore.report_facets(report).orderBy("facet", "position").collect()
    assert [r.value for r in facets if r.facet == "dept"] == ["ALL", "1", "2", "10"]
    assert [r.value for r in facets if r.facet == "location"] == ["ALL", "AA North", "BB South"]


# Pairs of adjacent doubles in kelvin on both sides of each 10 degree F edge.
EDGE_PAIRS = [
    (255.37222222222223, 0, 255.37222222222226, 1),
    (260.92777777777775, 1, 260.9277777777778, 2),
    (266.4833333333333, 2, 266.48333333333335, 3),
    (272.0388888888889, 3, 272.03888888888895, 4),
    (277.59444444444443, 4, 277.5944444444445, 5),
    (283.15, 5, 283.15000000000003, 6),
    (288.7055555555555, 6, 288.7055555555556, 7),
    (294.2611111111111, 7, 294.2611111111112, 8),
    (299.81666666666666, 8, 299.8166666666667, 9),
    (305.3722222222222, 9, 305.37222222222226, 10),
    (310.92777777777775, 10, 310.9277777777778, 11),
]


def test_band_edges(spark):
    values = [(k,) for lo, _, hi, _ in EDGE_PAIRS for k in (lo, hi)] + [(float("nan"),), (None,)]
    df = spark.createDataFrame(values, T.StructType([T.StructField("k", T.DoubleType())]))
    got = [r.b for r in df.select(band_index(kelvin_to_fahrenheit("k")).alias("b")).collect()]
    want = [b for _, lo_b, _, hi_b in EDGE_PAIRS for b in (lo_b, hi_b)] + [11, None]
    assert got == want


def test_custom_bands_validation():
    assert Bands((32.0, 70.0)).labels == ("f_le_32", "f_32_70", "f_gt_70")
    assert DEFAULT_BANDS.labels[0] == "f_le_0" and DEFAULT_BANDS.labels[-1] == "f_gt_100"
    with pytest.raises(ValueError):
        Bands((10.0, 5.0))


def test_exact_mean_is_order_independent(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(250, 310), 1) + rng.choice([0.0, 1e-13]) for _ in range(2000)]
    schema = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("v", T.DoubleType())])
    means = set()
    for parts in (1, 3, 7):
        rng.shuffle(values)
        df = spark.createDataFrame([(1, v) for v in values], schema).repartition(parts)
        means.add(df.groupBy("g").agg(exact_mean("v").alias("m")).first().m)
    assert len(means) == 1
    assert means.pop() == pytest.approx(math.fsum(values) / len(values), rel=1e-15)


def test_exact_mean_nan_null_and_empty(spark):
    schema = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([(1, 1.0), (1, None), (2, float("nan")), (2, 3.0), (3, None)], schema)
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("v").alias("m")).collect()}
    assert got[1] == 1.0 and math.isnan(got[2]) and got[3] is None


def test_subtotal_is_row_weighted_and_counts_add_up(spark, small_dir):
    from tempbands.plans.report import joined_sales

    rows = joined_sales(spark, small_dir)
    stats = band_stats(rows)
    is_detail = ~F.col("dept").eqNullSafe("ALL")
    detail = stats.where(is_detail).agg(F.sum("joined_rows")).first()[0]
    subtotal = stats.where(F.col("dept") == "ALL").agg(F.sum("joined_rows")).first()[0]
    assert detail == subtotal == rows.count()
    check = (
        stats.where(is_detail)
        .groupBy("location", "band_index")
        .agg((F.sum("total_sales") / F.sum("sales_rows")).cast("double").alias("m"))
        .join(stats.where(F.col("dept") == "ALL"), ["location", "band_index"])
        .where(F.abs(F.col("m") - F.col("mean_sales")) > 1e-9 * F.abs(F.col("m")))
    )
    assert check.count() == 0


def test_pivot_and_unpivot_round_trip(spark, small_dir):
    from tempbands.plans.report import band_report

    report = band_report(spark, small_dir)
    back = pivot_bands(unpivot_bands(report).withColumnRenamed("value", "mean_sales"))
    assert sorted_rows(back) == sorted_rows(report.select(*back.columns))


def test_partitioning_does_not_change_results(spark, small_dir):
    from tempbands.plans.report import band_report

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted_rows(band_report(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted_rows(band_report(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_viewer_filters_and_sql_views(spark):
    from tempbands.operators.aggregate import union_levels
    from tempbands.sources.tables import sql_over_views

    report = hand_report(spark)
    assert explore.filter_location(report, "AA North").count() == 1
    assert explore.filter_location_dept(report, "AA North", "2").count() == 1
    assert explore.filter_dept(report, "ALL").count() == 2
    both = union_levels(explore.filter_dept(report, "1"), explore.filter_dept(report, "ALL"))
    assert both.count() == 4
    depts = [r.dept for r in explore.sort_depts(report.select("dept").distinct()).orderBy("position").collect()]
    assert depts == ["ALL", "1", "2", "10"]
    counted = sql_over_views(spark, {"report": report}, "SELECT count(*) AS n FROM report WHERE dept = 'ALL'")
    assert counted.first().n == 2


def test_positions_are_consecutive_across_partitions(spark):
    from tempbands.operators.ordering import with_position

    df = spark.range(20000).select(((F.col("id") * 7919) % 20000).alias("k")).repartition(9)
    ranked = with_position(df, [F.col("k").asc()]).collect()
    assert [r.position for r in sorted(ranked, key=lambda r: r.k)] == list(range(1, 20001))
