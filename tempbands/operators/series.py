"""Patterns in the daily sales of one store: lasting shifts of its level, and days far off the usual.

A series has one row per calendar day at most, so a task that fits one never sees more rows
than the calendar has days, however much the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTLIERS = "store_id long, date date, total decimal(28,2), expected double, deviation double, typical_deviation double"
DIGITS = 6  # of adjusted sales and deviations, so that nothing hangs on rounding noise
SERIES_AT_ONCE = 64
SAME = 1e-9  # relative difference up to which two splits cost the same


def best_stretches(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """``best_splits`` of one series."""
    return best_splits([values], least, [penalty])[0]


def best_splits(series: list[np.ndarray], least: int, penalties: list[float]) -> list[list[int]]:
    """Where the stretches of the cheapest split of each of ``series`` start.

    The cost is the squared distance from each stretch's mean, plus the series' penalty (0 or more)
    for every stretch but the first.  Stretches have ``least`` values at least.  Ties go to fewer
    stretches, then to earlier starts.  Series are searched ``SERIES_AT_ONCE`` together, those of similar length.
    """
    found = [[0]] * len(series)
    long = sorted((n for n, values in enumerate(series) if len(values) >= 2 * least), key=lambda n: len(series[n]))
    for at in range(0, len(long), SERIES_AT_ONCE):
        some = long[at : at + SERIES_AT_ONCE]
        for n, starts in zip(some, _split([series[n] for n in some], least, np.array([penalties[n] for n in some])), strict=True):
            found[n] = starts
    return found


def _split(series: list[np.ndarray], least: int, penalty: np.ndarray) -> list[list[int]]:
    """The search of ``best_splits``, from the last possible start to the first; all series end in the last column."""
    n = max(map(len, series))
    values = np.zeros((len(series), n))
    for row, own in zip(values, series, strict=True):
        row[n - len(own) :] = own - own.mean()
    before = np.zeros((len(series), 1))
    sums, squares = np.hstack([before, np.cumsum(values, axis=1)]), np.cumsum(values**2, axis=1)[:, -1]
    slack = SAME * np.maximum(1.0, squares)
    # Cheapest split of what follows each end, plus the squares of all values before it.
    cost = np.full((len(series), n + 1), np.inf)
    cost[:, n] = squares - penalty
    parts, after = np.zeros((len(series), n + 1), np.int64), np.full((len(series), n + 1), n)
    share, rows = 1 / np.arange(1, n + 1), np.arange(len(series))
    for start in range(n - least, -1, -1):
        first = start + least
        totals = sums[:, first:] - sums[:, start, None]
        totals *= totals
        totals *= share[least - 1 : n - start]
        np.subtract(cost[:, first:], totals, out=totals)
        least_total = totals.min(axis=1)
        tied = totals <= (least_total + slack)[:, None]
        best = first + tied.argmax(axis=1)
        several = np.flatnonzero(best != n - tied[:, ::-1].argmax(axis=1))
        if len(several):
            fewest = np.where(tied[several], parts[several, first:], n + 1)
            best[several] = first + fewest.argmin(axis=1)  # the earliest of them
        cost[:, start], parts[:, start], after[:, start] = least_total + penalty, parts[rows, best] + 1, best
    found = []
    for own, follows in zip(series, after.tolist(), strict=True):
        starts, at = [], n - len(own)
        while at < n:
            starts.append(at - n + len(own))
            at = follows[at]
        found.append(starts)
    return found


def without_weather(rows: DataFrame) -> DataFrame:
    """Add ``adjusted``: sales without what the day's temperature band usually does to them in that store and department."""
    own = Window.partitionBy("store_id", "dept")
    mean = lambda window: F.sum("sales").over(window).cast("double") / F.count("sales").over(window)
    overall = rows.withColumn("overall", mean(own))
    adjusted = F.col("sales").cast("double") - mean(Window.partitionBy("store_id", "dept", "band_index")) + F.col("overall")
    return overall.withColumn("adjusted", F.round(adjusted, DIGITS)).drop("overall")


def level_shifts(rows: DataFrame, least_rows: int, strictness: float) -> DataFrame:
    """Stretches of steady sales of every store and department, as ``store_id, dept, first_date, last_date, sales_rows, level``; each but the first starts with a shift.

    ``rows`` has ``store_id, dept, date, sales`` and ``band_index``.  A further stretch must lower the squared
    distances from the stretches' means by ``strictness`` times the logarithm of the number of
    rows, in units of the day-to-day noise.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["adjusted"].tolist()
            noise = [np.mean(np.diff(v) ** 2) / 2 if len(v) > 1 else 0.0 for v in values]
            starts = best_splits(values, least_rows, [strictness * np.log(len(v)) * x for v, x in zip(values, noise, strict=True)])
            sizes = [np.diff(np.append(s, len(v))) for s, v in zip(starts, values, strict=True)]
            own = np.repeat(np.arange(len(batch)), [len(s) for s in starts])
            each = lambda pick: np.concatenate([pick(*row) for row in zip(batch["days"], values, starts, sizes, strict=True)])
            yield pd.DataFrame({
                "store_id": batch["store_id"].to_numpy()[own], "dept": batch["dept"].to_numpy()[own],
                "first_day": each(lambda days, v, s, n: days[s]), "last_day": each(lambda days, v, s, n: days[s + n - 1]),
                "sales_rows": each(lambda days, v, s, n: n), "level": each(lambda days, v, s, n: np.add.reduceat(v, s) / n),
            })

    in_order = F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "adjusted"))).alias("rows")
    series = without_weather(rows).groupBy("store_id", "dept").agg(in_order).select("store_id", "dept", F.col("rows.day").alias("days"), "rows.adjusted")
    found = series.mapInPandas(split, "store_id long, dept int, first_day int, last_day int, sales_rows long, level double")
    dates = [F.date_from_unix_date(day).alias(name) for day, name in (("first_day", "first_date"), ("last_day", "last_date"))]
    return found.select("store_id", "dept", *dates, "sales_rows", "level")


def expected_totals(days: np.ndarray, totals: np.ndarray, reach: int) -> np.ndarray:
    """What the other days up to ``reach`` days away suggest for each day; NaN where they don't settle it.

    ``days`` are ascending day numbers.  Every day gets its own weighted least-squares line with one
    constant per weekday, where near days weigh most.
    """
    first, size = days[0] - reach, days[-1] - days[0] + 2 * reach + 1
    there, value = np.zeros(size), np.zeros(size)
    there[days - first] = 1
    value[days - first] = totals - totals.mean()
    away = np.arange(-reach, reach + 1)
    weight = (1 - (np.abs(away) / (reach + 1)) ** 3) ** 3 * (away != 0)
    weekday = (away[:, None] % 7 == np.arange(7)).astype(float)  # 0 is the day's own
    around = lambda series: np.lib.stride_tricks.sliding_window_view(series, 2 * reach + 1)[days - first - reach]
    sums = lambda series, power: around(series) @ (weekday * (weight * away**power)[:, None])
    known = around(there) @ (weekday * (away != 0)[:, None])
    with np.errstate(divide="ignore", invalid="ignore"):
        w, x, y = sums(there, 0), sums(there, 1), sums(value, 0)
        slope = np.where(known > 1, sums(value, 1) - x * y / w, 0).sum(axis=1) / np.where(known > 1, sums(there, 2) - x * x / w, 0).sum(axis=1)
        expected = (y[:, 0] - slope * x[:, 0]) / w[:, 0]
    return np.where((known[:, 0] > 0) & (known > 1).any(axis=1), expected + totals.mean(), np.nan)


def seasonal_outliers(sales: DataFrame, reach_days: int, times_typical: float) -> DataFrame:
    """Days on which a store's total was more than ``times_typical`` as far off as it typically is, as ``OUTLIERS``."""
    totals = sales.groupBy("store_id", "date").agg(F.sum("sales").cast("decimal(28,2)").alias("total"))

    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date", ignore_index=True)
        days = pd.to_datetime(series["date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        total = series["total"].astype(float).to_numpy()
        series["expected"] = expected_totals(days, total, reach_days)
        series["deviation"] = np.round(total - series["expected"], DIGITS)
        series = series[series["expected"].notna()]
        typical = series["deviation"].abs().median()
        return series[series["deviation"].abs() > times_typical * typical].assign(typical_deviation=typical)

    return totals.groupBy("store_id").applyInPandas(find, OUTLIERS)
