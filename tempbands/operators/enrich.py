"""Joins that give sales a location and readings a location-day temperature.

Join strategy is left to Catalyst: the dimension tables (stores, stations)
broadcast automatically while their estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and fall back to shuffled joins when
they grow past it.  No explicit broadcast hint is used, so nothing is
broadcast without that size check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempbands.functions import (
    DEFAULT_BANDS,
    Bands,
    band_index,
    date_key,
    dept_text,
    kelvin_to_fahrenheit,
    location_key,
    text_to_date,
)
from tempbands.functions.means import exact_mean


def join_sales_stores(daily_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join of sales to stores on ``store_id = store``.

    A store number listed twice multiplies its sales rows, and sales of
    unknown stores drop out.
    """
    dim = stores.select(F.col("store").alias("_store"), "location")
    return daily_sales.join(dim, F.col("store_id") == F.col("_store"), "inner").drop("_store")


def store_sales(daily_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Every sales row with its store's location, text department and day key."""
    joined = join_sales_stores(daily_sales.select("store_id", "dept", "date", "sales"), stores)
    return joined.select(
        "store_id",
        "location",
        dept_text("dept").alias("dept"),
        date_key("date").alias("date"),
        "sales",
    )


def join_readings_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join of readings to stations on ``station_id``; unknown stations drop out."""
    return readings.join(stations, "station_id", "inner")


def located_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading of a known station with its state, name and location key."""
    joined = join_readings_stations(readings, stations)
    return joined.select(
        "station_id",
        "state",
        "name",
        location_key("state", "name").alias("location"),
        "date",
        "obs_type",
        "obs_value",
    )


def temperature_columns(mean_col: str, bands: Bands = DEFAULT_BANDS) -> list[Column]:
    """Fahrenheit and band of a mean in kelvin, as ``temp_f`` and ``band_index``."""
    temp_f = kelvin_to_fahrenheit(F.col(mean_col))
    return [temp_f.alias("temp_f"), band_index(temp_f, bands).alias("band_index")]


def location_day_means(
    readings: DataFrame,
    stations: DataFrame,
    obs_type: str | None = None,
    location_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Mean reading per location text and date text.

    Pools every observation type (or only ``obs_type`` when given), every
    station sharing the location text and every repeated row.  NULL values are
    skipped, a NaN makes the mean NaN, and a day whose values are all NULL has
    a NULL mean.  The mean is order-independent (see ``functions.means``).
    Stations are joined before aggregating (a broadcast while the station
    table is small), so partial aggregation on the map side already pools
    the observation types and stations of a place.  ``location_fn`` rewrites
    the station location text (for example to fold it) before pooling.
    """
    if obs_type is not None:
        readings = readings.where(F.col("obs_type") == F.lit(obs_type))
    location = location_key("state", "name")
    if location_fn is not None:
        location = location_fn(location)
    located = readings.select("station_id", "date", "obs_value").join(
        stations.select("station_id", location.alias("location")),
        "station_id",
        "inner",
    )
    return (
        located.where(F.col("location").isNotNull())
        .groupBy("location", "date")
        .agg(F.count(F.lit(1)).alias("readings"), exact_mean("obs_value").alias("mean_k"))
    )


def daily_location_temperature(
    readings: DataFrame, stations: DataFrame, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Daily mean temperature per state, station name and date text.

    Rows whose station has a NULL state or name drop out; malformed dates stay
    as their own text.  Adds Fahrenheit and the band.
    """
    located = readings.select("station_id", "date", "obs_value").join(
        stations.where(F.col("state").isNotNull() & F.col("name").isNotNull()),
        "station_id",
        "inner",
    )
    daily = located.groupBy("state", "name", "date").agg(
        F.count(F.lit(1)).alias("readings"), exact_mean("obs_value").alias("mean_k")
    )
    return daily.select(
        location_key("state", "name").alias("location"),
        "state",
        "name",
        "date",
        "readings",
        "mean_k",
        *temperature_columns("mean_k", bands),
    )


def store_day_weather(stores: DataFrame, location_days: DataFrame) -> DataFrame:
    """Each store row's location-days: ``location``, ``_store``, ``_day`` and their other columns.

    Only date texts that are real ``yyyyMMdd`` dates can equal a sales day
    key, so matching on the parsed DATE is the same as matching on the text.
    The result has one row per store row and weather day: far fewer rows
    than sales, which carry one row per store, department and day.

    Many stores can share one location, so the join also goes by day of the
    month: each store is repeated for the 31 of them, and no task gets a
    location's whole output.
    """
    weather = [c for c in location_days.columns if c not in ("location", "date")]
    days = location_days.select("location", text_to_date("date").alias("_day"), *weather).where(
        F.col("_day").isNotNull()
    )
    days = days.withColumn("_month_day", F.dayofmonth("_day"))
    every_day = F.explode(F.sequence(F.lit(1), F.lit(31))).alias("_month_day")
    spread = stores.select(F.col("store").alias("_store"), "location", every_day)
    return spread.join(days, ["location", "_month_day"]).select("location", "_store", "_day", *weather)


def sales_on_weather_days(daily_sales: DataFrame, stores: DataFrame, location_days: DataFrame) -> DataFrame:
    """Sales rows joined to their location's day, with all columns of ``location_days`` but its date text.

    Weather is first joined to the stores, so the large sales table is
    shuffled on compact keys (store number and DATE) and carries no location
    text through the shuffle.
    """
    store_days = store_day_weather(stores, location_days)
    sales = daily_sales.select("store_id", "dept", "date", "sales")
    on_day = (F.col("store_id") == F.col("_store")) & (F.col("date") == F.col("_day"))
    return sales.join(store_days, on_day, "inner").drop("_store", "_day")


def sales_with_temperature(
    daily_sales: DataFrame,
    stores: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    bands: Bands = DEFAULT_BANDS,
    obs_type: str | None = None,
    keep_store: bool = False,
    location_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Sales rows joined to their location's daily mean temperature and band.

    ``location_fn``, when given, rewrites store and station location texts alike
    before they are matched.
    """
    if location_fn is not None:
        stores = stores.withColumn("location", location_fn(F.col("location")))
    means = location_day_means(readings, stations, obs_type=obs_type, location_fn=location_fn)
    joined = sales_on_weather_days(daily_sales, stores, means.drop("readings"))
    columns = ["store_id"] if keep_store else []
    return joined.select(
        *columns,
        "location",
        dept_text("dept").alias("dept"),
        date_key("date").alias("date"),
        "sales",
        "mean_k",
        *temperature_columns("mean_k", bands),
    )


def banded_rows(with_temperature: DataFrame) -> DataFrame:
    """The rows that feed band statistics: those with a known band."""
    return with_temperature.where(F.col("band_index").isNotNull())
