"""Queries on sales over time, each against a plain version that loops over the clean table's rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tempbands.operators import day_summaries
from tempbands.operators.intervals import effect_intervals
from tempbands.operators.matching import match_days
from tempbands.operators.series import best_stretches, expected_totals
from tempbands.plans.quality import READINGS_REASON_SQL
from tempbands.streaming.silence import advance_alerts, silent_station_alerts
from tests.builders import frames, ts
from tests.compare import duck_from_folder

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_from_folder(small_dir)


def with_all(rows: pd.DataFrame):
    yield from ((str(dept), own) for dept, own in rows.groupby("dept"))
    yield "ALL", rows


def cheapest_split(values, least, penalty):
    """All splits, by their cost, number of stretches and starts."""
    n = len(values)

    def splits(start):
        yield (start,)
        for end in range(start + least, n - least + 1):
            yield from ((start, *rest) for rest in splits(end))

    spread = lambda part: float(((part - part.mean()) ** 2).sum())
    cost = lambda starts: sum(spread(values[a:b]) for a, b in zip(starts, [*starts[1:], n])) + penalty * (len(starts) - 1)
    return list(min((round(cost(s), 6), len(s), s) for s in splits(0))[2])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=16), st.integers(1, 4), st.sampled_from([0.5, 2.0, 9.0]))
def test_stretches_equal_an_exhaustive_search(values, least, penalty):
    values = np.array(values, float)
    assert best_stretches(values, least, penalty) == cheapest_split(values, least, penalty)


def test_long_series_split_where_the_level_was_changed():
    noise = np.random.default_rng(3).normal(0, 10, 730)
    noise[200:] += 25
    noise[500:] -= 60
    starts = best_stretches(noise, 28, 3 * math.log(730) * 100)
    assert len(starts) == 3 and abs(starts[1] - 200) < 12 and abs(starts[2] - 500) < 4
    assert best_stretches(np.full(730, 5.5), 28, 0.0) == [0]


def test_a_day_is_matched_once_and_only_within_reach():
    day = dt.date(2020, 1, 1)
    on = lambda *days: {day + n * DAY for n in days}
    numbers = lambda pairs: [((a - day).days, (b - day).days) for a, b in pairs]
    assert numbers(match_days(on(10, 20), on(13, 17, 60), 28)) == [(10, 13), (20, 17)]
    assert numbers(match_days(on(10, 12), on(8, 14, 11), 28)) == [(10, 11), (12, 14)]
    assert match_days(on(10), on(39), 28) == []


def plain_expected(days, totals, at, reach):
    near = [(d - at, t) for d, t in zip(days, totals) if d != at and abs(d - at) <= reach]
    rows = np.array([[*(np.arange(7) == away % 7), away] for away, _ in near], float).reshape(-1, 8)
    weights = np.sqrt([(1 - (abs(away) / (reach + 1)) ** 3) ** 3 for away, _ in near])
    goal = np.eye(8)[0]
    if not len(near) or np.linalg.matrix_rank(np.vstack([rows, goal])) > np.linalg.matrix_rank(rows):
        return math.nan
    fit = np.linalg.lstsq(rows * weights[:, None], np.array([t for _, t in near]) * weights, rcond=None)[0]
    return fit[0]


@pytest.mark.parametrize("share", [0.02, 0.1, 0.9])
def test_expected_totals_equal_a_plain_fit(share):
    draw = np.random.default_rng(int(share * 100))
    days = np.flatnonzero(draw.random(300) < share) + 16_000
    totals = draw.normal(5000, 900, len(days))
    want = [plain_expected(days, totals, at, 45) for at in days]
    assert expected_totals(days, totals, 45) == pytest.approx(want, nan_ok=True, rel=1e-7)


def test_new_days_leave_the_old_summaries_alone(spark, scratch):
    day = lambda n, value: (dt.date(2020, 1, n), 1, value)
    rows = lambda *days: spark.createDataFrame(days, "date date, dept int, sales double").withColumn("sales", F.col("sales").cast("decimal(18,2)"))
    day_summaries.add_days(spark, scratch, rows(day(1, 1.25), day(1, 2.0)))
    before = {tuple(r) for r in day_summaries.read_summaries(spark, scratch).collect()}
    day_summaries.add_days(spark, scratch, rows(day(1, 99.0), day(2, 3.0)))
    after = day_summaries.read_summaries(spark, scratch)
    assert before < {tuple(r) for r in after.collect()} and after.count() == 2
    row = day_summaries.period_quantiles(after, [(dt.date(2020, 1, 1), dt.date(2020, 1, 2))]).where("dept = 'ALL'").first()
    assert (row.row_count, row.p10, row.p50, row.p90) == (3, 1.25, 2.0, 3.0)


@pytest.mark.parametrize("block_stores", [2, 500])
def test_intervals_hold_the_middle_of_all_resamples(spark, block_stores):
    draw = np.random.default_rng(8)
    slopes = {dept: [(int(s), *map(float, (draw.uniform(1, 5), draw.normal(2, 3)))) for s in range(size)] for dept, size in ((1, 1), (2, 2), (3, 5), (4, 6))}
    frame = spark.createDataFrame([(d, *row) for d, rows in slopes.items() for row in rows], "dept int, store_id long, squares double, products double")
    for r in effect_intervals(frame, block_stores=block_stores).collect():
        rows = slopes[int(r.dept)]
        effect = lambda drawn: 10 * sum(x[2] for x in drawn) / sum(x[1] for x in drawn)
        assert r.stores == len(rows) and r.effect == pytest.approx(effect(rows))
        if len(rows) == 1:
            assert r.low is None and r.high is None
            continue
        all_effects = np.array([effect(drawn) for drawn in itertools.product(rows, repeat=len(rows))])
        share = lambda which: which.mean()
        assert share(all_effects <= r.low + 1e-9) >= 0.01 and share(all_effects < r.low - 1e-9) <= 0.04
        assert share(all_effects >= r.high - 1e-9) >= 0.01 and share(all_effects > r.high + 1e-9) <= 0.04


def plain_silences(signs, hours=72):
    clock, found = max(t for times in signs.values() for t in times), set()
    for station, times in signs.items():
        times = sorted(set(times))
        for last, following in zip(times, [*times[1:], None]):
            if (following or clock) - last > dt.timedelta(hours=hours):
                found.add((station, last, last + dt.timedelta(hours=hours), following))
    return found


def test_silences_equal_a_loop_over_all_readings(spark, small_dir, duck):
    rows = duck.execute(f"SELECT station_id, loaded_at::TIMESTAMP, strptime(date, '%Y%m%d') FROM ({READINGS_REASON_SQL}) WHERE reason IS NULL").fetchall()
    signs = defaultdict(list)
    for station, loaded, day in rows:
        if dt.timedelta(0) <= loaded - day <= dt.timedelta(hours=72):
            signs[station].append(loaded)
    assert {tuple(r) for r in silent_station_alerts(spark, small_dir).collect()} == plain_silences(signs)


def test_an_alert_comes_before_the_station_resumes_and_only_once(spark, scratch):
    """Stations and readings are made up for the test; every call is a restart of the stream."""
    day = lambda n: f"2020-01-{n:02}"
    reading = lambda station, n: (station, day(n).replace("-", ""), "TMAX", 280.0, ts(day(n), 6))
    stations = frames(spark, [], [("S1", "AA", "North"), ("S2", "AA", "South")], [], [])["stations"]
    steps = [
        ([reading("S1", 1), reading("S2", 1), reading("S2", 1)], 0, 0),
        ([reading("S2", n) for n in (2, 3, 4, 5)], 1, 0),  # S1 has been silent for more than 72 hours
        ([reading("S2", 6)], 1, 0),
        ([reading("S1", 9), reading("S2", 9)], 1, 1),
        ([reading("S1", 13)], 3, 2),  # S1 fell silent again and is back, S2 is silent
    ]
    for readings, silences, resumed in steps:
        frames(spark, [], [], readings, [])["readings"].write.mode("append").parquet(f"{scratch}/landing/readings.parquet")
        found = advance_alerts(spark, f"{scratch}/landing", stations, f"{scratch}/out").collect()
        assert (len(found), sum(r.resumed_at is not None for r in found)) == (silences, resumed), readings
    written = spark.read.parquet(f"{scratch}/out/alerts")
    assert written.count() == written.distinct().count()
