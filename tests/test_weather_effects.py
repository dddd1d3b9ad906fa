"""Weather effects on small made-up tables, and the nightly build's laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempbands.operators.steady import day_levels, steady_location_temperature
from tempbands.operators.weather_effects import growth_by_cause, weather_spells
from tests.builders import  frames, ts


def brute_force_levels(counts, sums):
    """Least squares over the whole design, one linked set of series at a time."""
    days, series = counts.shape
    rows, values = [], []
    for d, s in zip(*np.nonzero(counts), strict=True):
        weight = np.sqrt(counts[d, s])
        row = np.zeros(days + series)
        row[d] = row[days + s] = weight
        rows.append(row)
        values.append(weight * sums[d, s] / counts[d, s])
    found = np.linalg.lstsq(np.array(rows), np.array(values), rcond=None)[0]
    levels, offsets = found[:days], found[days:]
    group = list(range(series))  # series linked by common days
    for _ in range(series):
        for day in counts:
            own = np.flatnonzero(day)
            least = min(group[s] for s in own)
            for s in own:
                group[s] = least
    n = counts.sum(axis=0)
    for g in set(group):
        own = np.array([x == g for x in group])
        shift = (n * offsets)[own].sum() / n[own].sum()
        levels[counts[:, own].sum(axis=1) > 0] += shift
    return levels


@pytest.mark.parametrize("seed", range(8))
def test_day_levels_equal_least_squares(seed):
    random = np.random.default_rng(seed)
    counts = random.integers(0, 3, (40, 6)) * (random.random((40, 6)) < 0.5)
    if seed % 2:  # two sets of series without a common day
        counts[:20, :3] = 0
        counts[20:, 3:] = 0
    counts = counts[counts.sum(axis=1) > 0][:, counts.sum(axis=0) > 0].astype(float)
    sums = counts * random.normal(285, 8, counts.shape)
    assert np.allclose(day_levels(counts, sums), brute_force_levels(counts, sums), atol=1e-6)


def test_steady_temperature_ignores_a_missing_series(spark):
    # TMAX always lies 10 K above TMIN and is missing on the last day.
    rows = [("S1", f"2020010{d}", kind, 270.0 + d + up, ts("2020-02-01")) for d in range(1, 5) for kind, up in (("TMIN", 0), ("TMAX", 10))]
    tables = frames(spark, [], [("S1", "AA", "North"), ("S2", None, "South")], rows[:-1] + [("S2", "20200101", "TMIN", 280.0, ts("2020-02-01"))], [])
    found = {r.date: r for r in steady_location_temperature(tables["readings"], tables["stations"]).collect()}
    steps = [found[f"2020010{d + 1}"].steady_k - found[f"2020010{d}"].steady_k for d in (1, 2, 3)]
    assert np.allclose(steps, 1.0)
    assert found["20200104"].mean_k == 274.0 and len(found) == 4


def test_growth_factors_multiply_and_equal_weather_gives_one(spark):
    rows = [("A", "1", f"{year}0101", band, value) for year, value in ((2014, 10), (2015, 30)) for band in (3, 3, 7)]
    rows += [("A", "2", "20140101", 3, 5), ("B", None, "20140101", 3, 0), ("B", None, "20150101", 4, 8)]
    frame = spark.createDataFrame(rows, "location string, dept string, date string, band_index int, sales int")
    found = {(r.location, r.dept): r for r in growth_by_cause(frame.withColumn("sales", F.col("sales").cast("decimal(18,2)")), 2014, 2015).collect()}
    assert found.keys() == {("A", "1"), ("A", "ALL"), ("B", None), ("B", "ALL")}
    assert found["A", "1"].weather_factor == pytest.approx(1) and found["A", "1"].other_factor == pytest.approx(3)
    assert found["B", None].weather_factor is None and found["B", None].other_factor is None


def test_spells_end_at_days_without_temperature(spark):
    days = [("A", f"202002{d}", 305.0) for d in (26, 27, 28, 29)] + [("A", "20200301", 305.0), ("A", "20200303", 305.0), ("A", "20200304", 305.0)]
    found = weather_spells(spark.createDataFrame(days, "location string, date string, mean_k double"), 80, 20, 3).collect()
    assert [(r.kind, str(r.start_date), str(r.end_date), r.days) for r in found] == [("heat", "2020-02-26", "2020-03-01", 5)]
