"""Daily temperatures that don't jump when a station or observation type is missing.

Every series (a station's observations of one type) runs somewhat warmer or colder
than its place as a whole.  A plain daily mean therefore moves when a series has
no reading that day.  Here each location's readings are explained as a day level
plus a fixed offset of their series, by least squares, and the day level is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempbands.functions import location_key

STEADY = "location string, date string, readings long, mean_k double, steady_k double"


def day_levels(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Least-squares day levels from the readings' counts and sums, both days by series.

    Offsets, weighted by readings, sum to 0 within every set of series that are
    linked by common days.
    """
    per_day, per_series = counts.sum(axis=1), counts.sum(axis=0)
    shares = counts / per_day[:, None]
    # With the day levels eliminated, one equation per series is left.
    equations = np.diag(per_series) - counts.T @ shares
    linked = counts.T @ counts > 0
    while (wider := linked.astype(float) @ linked > 0).sum() > linked.sum():
        linked = wider
    # They leave each linked set's common offset open; these terms fix it at 0.
    equations += linked * np.outer(per_series, per_series) / (linked @ per_series)[:, None]
    offsets = np.linalg.solve(equations, sums.sum(axis=0) - shares.T @ sums.sum(axis=1))
    return (sums.sum(axis=1) - counts @ offsets) / per_day


def steady_location_temperature(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows ``STEADY``: per location and date text the number of readings, their plain mean and the steady level.

    ``readings`` should be clean (finite values).  They are first summed by series and
    day, so one location's fit sees at most one row per calendar day and series
    of the place, however many readings were delivered.
    """
    places = stations.select("station_id", location_key("state", "name").alias("location")).where("location is not null")
    series = readings.join(places, "station_id").groupBy("location", "date", "station_id", "obs_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("obs_value").alias("total")
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        day, dates = pd.factorize(rows["date"])
        own, names = pd.factorize(pd.MultiIndex.from_frame(rows[["station_id", "obs_type"]]))
        counts, sums = np.zeros((2, len(dates), len(names)))
        counts[day, own], sums[day, own] = rows["n"], rows["total"]
        n = counts.sum(axis=1)
        return pd.DataFrame({
            "location": rows["location"].iloc[0], "date": dates, "readings": n.astype(np.int64),
            "mean_k": sums.sum(axis=1) / n, "steady_k": day_levels(counts, sums),
        })

    return series.groupBy("location").applyInPandas(fit, STEADY)
