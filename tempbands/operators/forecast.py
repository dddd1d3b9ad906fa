"""Forecasts of daily sales, from each department's level, the weekday and the season's usual weather.

A store department's expected sales are its recent level, times what the weekday and the
temperature band do to that department's sales anywhere.  Both factors are learned over all
stores, so a department with few sales days gets them too.  The range around a forecast comes
from a trial: the days before the first one are forecast in the same way and compared with what was sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempbands.session import stored

SERIES = ["store_id", "dept"]
ACTIVE_DAYS = 30  # a department without sales for longer gets no forecast
HALF_LIFE_DAYS = 90  # after which a day counts half as much for the level
SEASON_REACH_DAYS = 10  # earlier years' days that show the usual weather of a date
CAUTION_ROWS = 30  # by which factors with few rows are drawn towards 1
LARGEST_FACTOR = 5.0
DIGITS = 9  # of a forecast, so that it doesn't hang on the order in which sales are summed
RANGE = (0.1, 0.5, 0.9)  # shares of actual sales below low, forecast and high


def _factor() -> Column:
    """How ``sales`` compare with ``usual`` ones, which are those of a row, in a group of ``daily_cells``."""
    rows = F.sum("rows")
    ratio = F.coalesce(F.try_divide(F.sum("sales"), F.sum(F.col("rows") * F.col("usual"))), F.lit(1.0))
    ratio = F.greatest(F.lit(1 / LARGEST_FACTOR), F.least(F.lit(LARGEST_FACTOR), ratio))
    return (rows * ratio + CAUTION_ROWS) / (rows + CAUTION_ROWS)


def usual_bands(place_days: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Temperature bands to expect: ``location, date, band_index, share`` for ``days`` dates from ``first_day`` on.

    They are those of the same season in the years before.  ``place_days`` has ``location, day, band_index``.
    """
    dates = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1)))
    alike = lambda date: F.pmod(F.datediff(date, "day") + SEASON_REACH_DAYS, F.lit(365)) <= 2 * SEASON_REACH_DAYS
    known = place_days.where((F.col("day") < F.lit(first_day)) & F.col("band_index").isNotNull())
    counts = known.select("location", "band_index", F.explode(F.filter(dates, alike)).alias("date")).groupBy(
        "location", "date", "band_index"
    ).agg(F.count(F.lit(1)).alias("seen"))
    return counts.withColumn("share", F.col("seen") / F.sum("seen").over(Window.partitionBy("location", "date"))).drop("seen")


def daily_cells(rows: DataFrame, first_day: dt.date) -> DataFrame:
    """The sales before ``first_day`` summed per store, department, weekday and temperature band.

    A day's weight for the level goes by its age.  ``usual`` is the department's mean in that store.
    """
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(first_day), "date") / HALF_LIFE_DAYS)
    cells = rows.where(F.col("date") < F.lit(first_day)).groupBy(*SERIES, "location", F.dayofweek("date").alias("weekday"), "band_index").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales").alias("sales"), F.max("date").alias("last_date"),
        F.sum(weight).alias("weight"), F.sum(weight * F.col("sales")).alias("weighted_sales"),
    )
    own = Window.partitionBy(*SERIES)
    return cells.withColumn("usual", F.sum("sales").over(own) / F.sum("rows").over(own))


def expected_sales(rows: DataFrame, place_days: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Expected sales ``store_id, dept, date, expected, known_rows`` of active departments, from the days before ``first_day``.

    ``rows`` has ``store_id, dept, date, location, sales`` (double) and ``band_index``; the last and the
    location may be NULL, which leaves the weather out.
    """
    past = stored(daily_cells(rows, first_day), "daily_cells")
    weekdays = past.groupBy("dept", "weekday").agg(_factor().alias("by_weekday"))
    past = past.join(weekdays, ["dept", "weekday"]).withColumn("usual", F.col("usual") * F.col("by_weekday"))
    bands = past.where("band_index is not null").groupBy("dept", "band_index").agg(_factor().alias("by_weather"))
    past = past.join(bands, ["dept", "band_index"], "left")

    factor = F.col("by_weekday") * F.coalesce("by_weather", F.lit(1.0))
    levels = past.groupBy(*SERIES, "location").agg(
        (F.sum("weighted_sales") / F.sum(F.col("weight") * factor)).alias("level"),
        F.sum("rows").alias("known_rows"),
        F.max("last_date").alias("last_date"),
    ).where(F.col("last_date") >= F.lit(first_day - dt.timedelta(ACTIVE_DAYS)))

    weather = (
        levels.select("location", "dept").distinct()
        .join(usual_bands(place_days, first_day, days), "location")
        .join(bands, ["dept", "band_index"], "left")
        .groupBy("location", "dept", "date")
        .agg(F.sum(F.col("share") * F.coalesce("by_weather", F.lit(1.0))).alias("by_weather"))
    )
    dates = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1)))).alias("date")
    ahead = levels.select(*SERIES, "location", "level", "known_rows", dates).withColumn("weekday", F.dayofweek("date"))
    # A weekday on which a department never sold anywhere has no factor.
    return (
        ahead.join(weekdays, ["dept", "weekday"], "left")
        .join(weather, ["location", "dept", "date"], "left")
        .select(
            *SERIES, "date", "known_rows",
            (F.col("level") * F.coalesce("by_weekday", F.lit(1.0)) * F.coalesce("by_weather", F.lit(1.0))).alias("expected"),
        )
    )


def _history() -> Column:
    """Departments with a similar number of known sales days, as the power of two below it."""
    return F.floor(F.log2("known_rows")).alias("history")


def forecast(rows: DataFrame, place_days: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Forecast and likely range ``store_id, dept, date, forecast, low, high`` for ``days`` dates from ``first_day`` on.

    Arguments as for ``expected_sales``.  Ranges come from departments with a similar number of
    known sales days.  Without any trial day the range is the forecast alone.
    """
    trial_day = first_day - dt.timedelta(days)
    trial = expected_sales(rows, place_days, trial_day, days)
    sold = rows.where((F.col("date") >= F.lit(trial_day)) & (F.col("date") < F.lit(first_day))).select(*SERIES, "date", "sales")
    missed = trial.join(sold, [*SERIES, "date"]).select(_history(), F.try_divide("sales", "expected").alias("ratio"))
    shares = F.percentile_approx("ratio", F.array(*map(F.lit, RANGE)), F.lit(10_000))
    ranges = missed.groupBy("history").agg(shares.alias("ratios"))
    everywhere = missed.agg(shares.alias("all_ratios"))  # one row
    ahead = expected_sales(rows, place_days, first_day, days).select("*", _history())
    ratios = F.coalesce("ratios", "all_ratios", F.array(F.lit(1.0), F.lit(1.0), F.lit(1.0)))
    # Where returns outweigh sales the order turns round.
    amounts = F.array_sort(F.transform(ratios, lambda ratio: F.round(ratio * F.col("expected"), DIGITS)))
    return ahead.join(ranges, "history", "left").crossJoin(everywhere).select(*SERIES, "date", amounts.alias("amounts")).select(
        *SERIES, "date", F.col("amounts")[1].alias("forecast"), F.col("amounts")[0].alias("low"), F.col("amounts")[2].alias("high")
    )
