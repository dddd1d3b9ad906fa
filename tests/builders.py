"""Small source tables built in tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tempbands.sources.tables import DAILY_SALES, READINGS, STATIONS, STORES

UTC = dt.timezone.utc


def ts(day: str, hour: int = 2) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frames(spark: SparkSession, stores, stations, readings, sales) -> dict[str, DataFrame]:
    """DataFrames from rows; sales rows are (store_id, dept, date, sales, loaded_at)."""
    return {
        "stores": spark.createDataFrame(stores, STORES),
        "stations": spark.createDataFrame(stations, STATIONS),
        "readings": spark.createDataFrame(readings, READINGS),
        "daily_sales": spark.createDataFrame(
            [(s, dp, d(day) if isinstance(day, str) else day, money(v), at) for s, dp, day, v, at in sales],
            DAILY_SALES,
        ),
    }


def write_folder(tables: dict[str, DataFrame], folder: str) -> str:
    """Write tables as ``<folder>/<name>.parquet`` folders, the layout queries read."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# The hand-worked case, made up for the tests: two stores share "AA North", whose weather pools two
# stations and every observation type; "BB South" has a cold and a hot day;
# lower-case "bb" matches no store; unknown stores and stations drop out.
HAND_STORES = [(1, "AA North"), (2, "AA North"), (3, "BB South"), (4, "CC Nowhere")]
HAND_STATIONS = [("S1", "AA", "North"), ("S2", "AA", "North"), ("S3", "BB", "South"), ("S4", "bb", "South")]
HAND_READINGS = [
    ("S1", "20200101", "TMIN", 266.0, ts("2020-01-02", 6)),
    ("S1", "20200101", "TMAX", 272.0, ts("2020-01-02", 6)),
    ("S2", "20200101", "TMAX", 278.0, ts("2020-01-02", 6)),
    ("S1", "20200102", "TAVG", 283.15, ts("2020-01-03", 6)),
    ("S3", "20200101", "TAVG", 250.0, ts("2020-01-02", 6)),
    ("S3", "20200102", "TAVG", 315.0, ts("2020-01-03", 6)),
    ("S4", "20200101", "TAVG", 300.0, ts("2020-01-02", 6)),
    ("S9", "20200101", "TAVG", 300.0, ts("2020-01-02", 6)),
]
HAND_SALES = [
    (1, 1, "2020-01-01", 10, ts("2020-01-02")),
    (2, 1, "2020-01-01", 30, ts("2020-01-02")),
    (1, 2, "2020-01-01", 80, ts("2020-01-02")),
    (1, 10, "2020-01-02", 0, ts("2020-01-03")),
    (3, 1, "2020-01-01", -5, ts("2020-01-02")),
    (3, 1, "2020-01-02", 7.5, ts("2020-01-03")),
    (1, 1, "2020-01-03", 999, ts("2020-01-04")),
    (4, 1, "2020-01-01", 999, ts("2020-01-02")),
    (9, 1, "2020-01-01", 999, ts("2020-01-02")),
]


def hand_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return frames(spark, HAND_STORES, HAND_STATIONS, HAND_READINGS, HAND_SALES)
