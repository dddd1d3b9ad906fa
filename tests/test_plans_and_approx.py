"""Physical plans of the report, and approximate queries against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tempbands.plans import analysis
from tempbands.plans.report import band_report, band_report_for_period, joined_sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_report_runs_without_python(spark, small_dir):
    text = plan_text(band_report(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_band_report_reads_each_table_once_with_pruned_columns(spark, small_dir):
    text = plan_text(band_report(spark, small_dir))
    assert text.count("daily_sales.parquet") == 1
    assert text.count("readings.parquet") == 1
    assert "loaded_at" not in text.split("readings.parquet")[0].split("FileScan")[-1]


def test_period_filter_reaches_the_scans(spark, small_dir):
    text = plan_text(band_report_for_period(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2015-01-01)" in text


def _rank_ok(values: list[float], value: float, q: float, slack: float) -> bool:
    """True if ``value`` sits at a rank within ``slack`` of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1.0, slack * n)


def test_quantiles_within_rank_error(spark, small_dir):
    rows = joined_sales(spark, small_dir).where(F.col("sales").isNotNull())
    exact = {}
    for r in rows.select("dept", "band_index", F.col("sales").cast("double").alias("s")).collect():
        exact.setdefault((r.dept, r.band_index), []).append(r.s)
    got = analysis.approx_sales_quantiles_by_band(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r.dept, r.band_index)])
        assert r.row_count == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, v, q, 0.01)


def test_distinct_location_days_within_five_percent(spark, small_dir):
    rows = joined_sales(spark, small_dir)
    exact = {
        r.band_index: (r.n, r.d)
        for r in rows.groupBy("band_index")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("location", "date").alias("d"))
        .collect()
    }
    for r in analysis.approx_distinct_location_days(spark, small_dir).collect():
        n, d = exact[r.band_index]
        assert r.joined_rows == n
        assert abs(r.location_days - d) <= 0.05 * d


def test_equal_frequency_edges_within_rank_error(spark, small_dir):
    t = F.col("temp_f")
    values = sorted(
        r.temp_f
        for r in joined_sales(spark, small_dir).where(~F.isnan(t)).select("temp_f").collect()
    )
    edges = sorted(analysis.equal_frequency_band_edges(spark, small_dir).collect())
    assert [e.edge_index for e in edges] == list(range(1, 10))
    assert all(a.edge_f <= b.edge_f for a, b in zip(edges, edges[1:]))
    for e in edges:
        assert _rank_ok(values, e.edge_f, e.edge_index / 10, 0.01)


def test_sales_shuffle_uses_compact_keys(spark, small_dir):
    """With broadcasts off, as for large tables, sales shuffle on (store_id, date)."""
    from tempbands.plans.report import sales_with_temperature

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = sales_with_temperature(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert any("hashpartitioning(store_id" in line for line in exchanges)
    assert "SortMergeJoin [store_id" in plan


def test_a_hot_key_with_most_rows_is_counted_whole(spark):
    from tempbands.operators.aggregate import band_stats
    from tempbands.operators.enrich import banded_rows, sales_with_temperature
    from tests.builders import HAND_READINGS, HAND_SALES, HAND_STATIONS, HAND_STORES, frames, ts

    # One delivery repeated 6000 times, made up for the test: a key holding most rows.
    hot = [(1, 1, "2020-01-01", 10, ts("2020-01-02"))] * 6000
    t = frames(spark, HAND_STORES, HAND_STATIONS, HAND_READINGS, HAND_SALES + hot)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        rows = banded_rows(
            sales_with_temperature(t["daily_sales"].repartition(5), t["stores"], t["stations"], t["readings"])
        )
        stats = {(r.location, r.dept, r.band_index): (r.joined_rows, r.mean_sales) for r in band_stats(rows).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert stats[("AA North", "1", 3)] == (6002, (10 * 6001 + 30) / 6002)
    assert stats[("AA North", "ALL", 3)][0] == 6003
