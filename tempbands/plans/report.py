"""The band report and its variants, each a whole query over a source folder.

Every function takes ``(spark, data_dir)`` plus optional parameters, reads the
four source tables from ``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempbands.functions import DEFAULT_BANDS, Bands, location_key
from tempbands.operators.aggregate import (
    band_report_from_rows,
    band_stats,
    pivot_bands,
    unpivot_bands,
)
from tempbands.operators.enrich import (
    banded_rows,
    daily_location_temperature as _daily_location_temperature,
    located_readings as _located_readings,
    sales_with_temperature as _sales_with_temperature,
    store_sales as _store_sales,
)
from tempbands.plans.common_sql import (
    band_case_sql,
    band_report_sql,
    band_stats_cte,
    joined_rows_ctes,
    pivot_select_sql,
)
from tempbands.sources.tables import read_source, read_sources


def joined_sales(
    spark: SparkSession,
    data_dir: str,
    bands: Bands = DEFAULT_BANDS,
    obs_type: str | None = None,
    keep_store: bool = False,
    location: str | None = None,
) -> DataFrame:
    """Banded sales rows (joined, with a known band) from a source folder.

    With a ``location``, only its stores and stations enter the joins.
    """
    src = read_sources(spark, data_dir)
    if location is not None:
        src["stores"] = src["stores"].where(F.col("location") == location)
        src["stations"] = src["stations"].where(location_key("state", "name") == location)
    return banded_rows(
        _sales_with_temperature(
            src["daily_sales"],
            src["stores"],
            src["stations"],
            src["readings"],
            bands=bands,
            obs_type=obs_type,
            keep_store=keep_store,
        )
    )


BAND_REPORT_SQL = band_report_sql()


def band_report(
    spark: SparkSession, data_dir: str, bands: Bands = DEFAULT_BANDS, location: str | None = None
) -> DataFrame:
    """Mean daily sales per temperature band for each location (or the one given) and department.

    Adds a row per location with department ``ALL`` over all of its rows.
    Band columns hold the mean of non-NULL sales in the band, NULL when empty.
    """
    return band_report_from_rows(joined_sales(spark, data_dir, bands, location=location), bands)


BAND_REPORT_BY_OBS_TYPE_SQL = band_report_sql(readings_filter="r.obs_type = 'TMAX'")


def band_report_by_obs_type(spark: SparkSession, data_dir: str, obs_type: str = "TMAX") -> DataFrame:
    """Band report whose daily temperature uses one observation type only."""
    return band_report_from_rows(joined_sales(spark, data_dir, obs_type=obs_type))


CUSTOM_EDGES = (32.0, 70.0)

BAND_REPORT_CUSTOM_BANDS_SQL = f"""
WITH {joined_rows_ctes(Bands(CUSTOM_EDGES))},{band_stats_cte()},
bands AS (SELECT * FROM (VALUES (0, NULL, 32.0), (1, 32.0, 70.0), (2, 70.0, NULL))
          AS t(band_index, lo_f, hi_f)),
keys AS (SELECT DISTINCT location, dept FROM stats)
SELECT k.location, k.dept, b.band_index, b.lo_f::DOUBLE AS lo_f, b.hi_f::DOUBLE AS hi_f,
       s.total_sales::DOUBLE / NULLIF(s.sales_rows, 0) AS mean_sales
FROM keys k CROSS JOIN bands b
LEFT JOIN stats s ON s.location = k.location AND s.dept IS NOT DISTINCT FROM k.dept
                 AND s.band_index = b.band_index
"""


def band_report_custom_bands(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = CUSTOM_EDGES
) -> DataFrame:
    """Band report with caller-chosen Fahrenheit edges, one row per band.

    Every band of every location and department appears, empty ones with a
    NULL mean, along with the band's bounds.
    """
    bands = Bands(tuple(edges))
    wide = band_report_from_rows(joined_sales(spark, data_dir, bands), bands)
    long = unpivot_bands(wide, bands=bands)
    return long.select("location", "dept", "band_index", "lo_f", "hi_f", F.col("value").alias("mean_sales"))


BAND_STATS_LONG_SQL = f"""
WITH {joined_rows_ctes()},{band_stats_cte()}
SELECT location, dept, band_index, joined_rows, sales_rows, total_sales,
       total_sales::DOUBLE / NULLIF(sales_rows, 0) AS mean_sales
FROM stats
"""


def band_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, exact totals and means per location, department and band, with ALL rows."""
    return band_stats(joined_sales(spark, data_dir))


DEPT_BAND_MEANS_ALL_LOCATIONS_SQL = f"""
WITH {joined_rows_ctes()},{band_stats_cte(keys='')}
{pivot_select_sql('dept')}
"""


def dept_band_means_all_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per band for each department over all locations, plus ALL."""
    stats = band_stats(joined_sales(spark, data_dir), keys=())
    return pivot_bands(stats, keys=["dept"])


STORE_BAND_REPORT_SQL = f"""
WITH {joined_rows_ctes()},{band_stats_cte(keys='store_id, location')}
{pivot_select_sql('store_id, location, dept')}
"""


def store_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band report per store rather than per pooled location."""
    rows = joined_sales(spark, data_dir, keep_store=True)
    return band_report_from_rows(rows, keys=("store_id", "location"))


PERIOD = ("2015-01-01", "2015-12-31")

BAND_REPORT_FOR_PERIOD_SQL = band_report_sql(
    sales_filter=f"s.date BETWEEN DATE '{PERIOD[0]}' AND DATE '{PERIOD[1]}'"
)


def band_report_for_period(
    spark: SparkSession, data_dir: str, from_date: str = PERIOD[0], to_date: str = PERIOD[1]
) -> DataFrame:
    """Band report over sales days in ``[from_date, to_date]``.

    The date range filters the sales scan (pushed down to Parquet) and the
    readings scan by the equivalent ``yyyyMMdd`` text range, so only the
    needed weather days are read.
    """
    src = read_sources(spark, data_dir)
    lo, hi = F.to_date(F.lit(from_date)), F.to_date(F.lit(to_date))
    sales = src["daily_sales"].where(F.col("date").between(lo, hi))
    key_lo, key_hi = from_date.replace("-", ""), to_date.replace("-", "")
    readings = src["readings"].where(F.col("date").between(F.lit(key_lo), F.lit(key_hi)))
    rows = banded_rows(_sales_with_temperature(sales, src["stores"], src["stations"], readings))
    return band_report_from_rows(rows)


REPORT_LONG_SQL = f"""
WITH {joined_rows_ctes()},{band_stats_cte()},
bands AS (SELECT * FROM (VALUES {', '.join(
    f"({i}, '{label}', {'NULL' if lo is None else float(lo)}, {'NULL' if hi is None else float(hi)})"
    for i, label in enumerate(DEFAULT_BANDS.labels)
    for lo, hi in [DEFAULT_BANDS.bounds(i)])}) AS t(band_index, band, lo_f, hi_f)),
keys AS (SELECT DISTINCT location, dept FROM stats)
SELECT k.location, k.dept, b.band, b.band_index, b.lo_f::DOUBLE AS lo_f, b.hi_f::DOUBLE AS hi_f,
       s.total_sales::DOUBLE / NULLIF(s.sales_rows, 0) AS value
FROM keys k CROSS JOIN bands b
LEFT JOIN stats s ON s.location = k.location AND s.dept IS NOT DISTINCT FROM k.dept
                 AND s.band_index = b.band_index
"""


def report_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band report unpivoted to one row per location, department and band."""
    return unpivot_bands(band_report(spark, data_dir))


STORE_SALES_SQL = """
SELECT s.store_id, so.location, CAST(s.dept AS VARCHAR) AS dept,
       strftime(s.date, '%Y%m%d') AS date, s.sales
FROM daily_sales s JOIN stores so ON s.store_id = so.store
"""


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its store's location and a ``yyyyMMdd`` day key."""
    src = read_sources(spark, data_dir)
    return _store_sales(src["daily_sales"], src["stores"])


LOCATED_READINGS_SQL = """
SELECT r.station_id, st.state, st.name, st.state || ' ' || st.name AS location,
       r.date, r.obs_type, r.obs_value
FROM readings r JOIN stations st ON r.station_id = st.station_id
"""


def located_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of a known station with its state, name and location key."""
    return _located_readings(read_source(spark, data_dir, "readings"), read_source(spark, data_dir, "stations"))


DAILY_LOCATION_TEMPERATURE_SQL = f"""
WITH d AS (
  SELECT st.state, st.name, r.date, count(*) AS readings, round(favg(r.obs_value), 10) AS mean_k
  FROM readings r JOIN stations st ON r.station_id = st.station_id
  WHERE st.state IS NOT NULL AND st.name IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT state || ' ' || name AS location, state, name, date, readings, mean_k,
       mean_k * 9 / 5 - 459.67 AS temp_f,
       {band_case_sql('(mean_k * 9 / 5 - 459.67)')} AS band_index
FROM d
"""


def daily_location_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature per state, name and date text, with Fahrenheit and band."""
    return _daily_location_temperature(
        read_source(spark, data_dir, "readings"), read_source(spark, data_dir, "stations")
    )


SALES_WITH_TEMPERATURE_SQL = f"""
WITH {joined_rows_ctes()}
SELECT location, dept, date, sales, mean_k, temp_f, band_index FROM with_band
"""


def sales_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows joined to their location-day mean temperature and band."""
    src = read_sources(spark, data_dir)
    return _sales_with_temperature(src["daily_sales"], src["stores"], src["stations"], src["readings"])


__all__ = [
    "band_report",
    "band_report_by_obs_type",
    "band_report_custom_bands",
    "band_report_for_period",
    "band_stats_long",
    "daily_location_temperature",
    "dept_band_means_all_locations",
    "joined_sales",
    "located_readings",
    "report_long",
    "sales_with_temperature",
    "store_band_report",
    "store_sales",
]
