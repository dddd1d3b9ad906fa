"""How often large tables are shuffled, and what tasks gather before: both must not grow faster than the tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tempbands.operators import dedup, forecast, quality, surges, weather_effects
from tempbands.operators.series import best_splits, best_stretches
from tempbands.session import stored
from tempbands.sources.tables import DAILY_SALES, STORES, read_sources
from tempbands.streaming.ingest import streaming_sales_ingest
from tests.builders import frames, money, ts

DAY = dt.date(2015, 3, 1)


def plan_lines(df) -> list[str]:
    """The physical plan, from the result down to the scans, without ids."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", line) for line in text.splitlines()]


def shuffles(df) -> list[str]:
    return [line for line in plan_lines(df) if " Exchange " in line]


def test_large_rows_are_stored_few_at_a_time(spark):
    import pyarrow.parquet as pq

    rows = stored(spark.range(10).coalesce(1).withColumn("text", F.lit("x")), "few_rows", 4)
    (file,) = [path.removeprefix("file:") for path in rows.inputFiles()]
    groups = pq.ParquetFile(file).metadata
    assert [groups.row_group(n).num_rows for n in range(groups.num_row_groups)] == [4, 4, 2]
    assert rows.count() == 10


def test_many_series_split_as_each_by_itself():
    random = np.random.default_rng(5)
    series = [np.round(random.normal(0, 3, n) + np.where(np.arange(n) < n // 2, 0, n % 7), 1) for n in range(1, 90)]
    series += [np.zeros(40), np.tile([1.0, 2.0], 30)]
    penalties = [float(n % 5) * 10 for n in range(len(series))]
    found = best_splits(series, 5, penalties)
    assert found == [best_stretches(values, 5, penalty) for values, penalty in zip(series, penalties, strict=True)]
    assert max(map(len, found)) > 2


def test_sales_are_shuffled_before_repeats_are_sorted_out(spark, small_dir):
    src = read_sources(spark, small_dir)
    for latest in (dedup.latest_daily_sales(src["daily_sales"]), dedup.latest_readings(src["readings"])):
        lines = plan_lines(latest)
        (at,) = [n for n, line in enumerate(lines) if " Exchange " in line]
        assert not [line for line in lines[at:] if "Aggregate" in line or "Sort" in line]


def test_validation_compares_facts_after_their_shuffle(spark, small_dir):
    src = read_sources(spark, small_dir)
    checks = quality.validate_sources(src["stores"], src["daily_sales"], src["stations"], src["readings"])
    assert len([line for line in shuffles(checks) if "REPARTITION_BY_COL" in line]) == 2


def test_repeated_sales_rows_and_keys_are_counted(spark):
    at = ts("2015-03-02")
    sales = [(1, 1, "2015-03-01", 5, at)] * 3 + [(1, 1, "2015-03-01", None, at), (9, None, "2015-03-01", 5, at), (9, None, "2015-03-01", 5, at)]
    t = frames(spark, [(1, "A"), (1, "B")], [], [], [*sales, (1, 2, "2015-03-01", 5, at)])
    rows = quality.validate_sources(t["stores"], t["daily_sales"], t["stations"], t["readings"]).where("table_name = 'daily_sales'").collect()
    assert {r.total_rows for r in rows} == {7}
    assert {r.check_name: r.failing_rows for r in rows} == {
        "unknown_store": 2, "null_dept": 2, "null_sales": 1, "repeated_row": 3, "repeated_key": 6
    }


def test_small_files_share_a_micro_batch(spark, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    sales = [(1, 1, DAY + dt.timedelta(n), money(n), dt.datetime(2015, 3, 2)) for n in range(6)]
    spark.createDataFrame(sales, DAILY_SALES).repartition(6).write.parquet(os.path.join(folder, "daily_sales.parquet"))
    spark.createDataFrame([(1, "A")], STORES).write.parquet(os.path.join(folder, "stores.parquet"))
    assert streaming_sales_ingest(spark, folder, out).count() == 6
    commits = os.listdir(os.path.join(out, "_checkpoints", "clean", "commits"))
    assert [name for name in commits if name.isdigit()] == ["0"]


def test_sets_are_counted_over_all_batches_together():
    batches = [pd.DataFrame({"depts": [np.array([1, 2, 3]), np.array([2, 3])]}), pd.DataFrame({"depts": [np.array([127, 2])]})]
    assert [len(block) for block in surges._blocks(b["depts"].to_numpy() for b in batches)] == [3]
    (counts,) = surges._days_with_all([[2], [2, 3], [1, 127]])(iter(batches))
    assert counts["trade_days"].tolist() == [3, 2, 0]


def test_sales_around_spells_are_shuffled_once(spark, small_dir):
    src = read_sources(spark, small_dir)
    spells = spark.createDataFrame([("A", "heat", DAY, DAY, 1)], "location string, kind string, start_date date, end_date date, days int")
    found = shuffles(weather_effects.sales_around_spells(spells, src["daily_sales"], src["stores"], 3))
    assert len([line for line in found if "hashpartitioning(location, day," in line]) <= 2  # sales and spells


def test_forecasts_go_by_one_row_per_weekday_and_band(spark):
    rows = [(1, 1, DAY - dt.timedelta(n), "A", 2.0, 3) for n in range(1, 71)]
    frame = spark.createDataFrame(rows, "store_id long, dept int, date date, location string, sales double, band_index int")
    cells = forecast.daily_cells(frame, DAY).collect()
    assert len(cells) == 7 and sum(c.rows for c in cells) == 70
    assert {(c.sales, c.usual) for c in cells} == {(20.0, 2.0)}
