"""Diagnostic queries: where rows drop out, dimension conflicts, coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempbands.operators import diagnostics
from tempbands.plans.common_sql import fold_sql, location_days_cte
from tempbands.plans.quality import VALID_DATE_SQL
from tempbands.sources.tables import read_source, read_sources

_PLACED_SQL = (
    "placed AS (SELECT DISTINCT state || ' ' || name AS location FROM stations "
    "WHERE state IS NOT NULL AND name IS NOT NULL)"
)

JOIN_LOSS_REPORT_SQL = f"""
WITH {location_days_cte()}, {_PLACED_SQL},
s AS (SELECT row_number() OVER () AS rid, * FROM daily_sales),
t AS (
  SELECT s.rid, any_value(s.sales) AS sales,
         max(CASE WHEN so.store IS NULL THEN 0
                  WHEN so.location IS NULL OR p.location IS NULL THEN 1
                  WHEN w.location IS NULL THEN 2
                  WHEN w.mean_k IS NULL THEN 3 ELSE 4 END) AS stage
  FROM s LEFT JOIN stores so ON s.store_id = so.store
  LEFT JOIN placed p ON p.location = so.location
  LEFT JOIN location_days w ON w.location = so.location AND w.date = strftime(s.date, '%Y%m%d')
  GROUP BY s.rid
),
o AS (SELECT * FROM (VALUES (0, 'unknown_store'), (1, 'no_station_location'), (2, 'no_weather_day'),
                            (3, 'null_temperature'), (4, 'joined')) AS v(stage, outcome))
SELECT o.outcome, count(t.rid) AS sales_rows, sum(t.sales) AS total_sales
FROM o LEFT JOIN t ON t.stage = o.stage GROUP BY o.outcome
"""


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row accounted for: joined, or the stage where it dropped out."""
    src = read_sources(spark, data_dir)
    return diagnostics.join_loss(src["daily_sales"], src["stores"], src["stations"], src["readings"])


NEAR_MISS_LOCATIONS_SQL = f"""
WITH {_PLACED_SQL},
sl AS (SELECT location, count(DISTINCT store) AS stores FROM stores WHERE location IS NOT NULL GROUP BY location),
um AS (SELECT * FROM sl WHERE location NOT IN (SELECT location FROM placed))
SELECT um.location AS store_location, p.location AS station_location, um.stores
FROM um JOIN placed p ON {fold_sql('um.location')} = {fold_sql('p.location')}
"""


def near_miss_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store locations matching a station only after folding case, spaces and Unicode form."""
    return diagnostics.near_miss_locations(read_source(spark, data_dir, "stores"), read_source(spark, data_dir, "stations"))


CONFLICTING_STORE_RECORDS_SQL = """
WITH r AS (SELECT store, count(*) AS records, count(DISTINCT location) AS locations
           FROM stores GROUP BY store HAVING count(*) > 1),
s AS (SELECT store_id, count(*) AS sales_rows FROM daily_sales GROUP BY store_id)
SELECT r.store, r.records, r.locations, coalesce(s.sales_rows, 0) AS sales_rows,
       coalesce(s.sales_rows, 0) * (r.records - 1) AS extra_joined_rows
FROM r LEFT JOIN s ON s.store_id = r.store
"""


def conflicting_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store numbers listed more than once and the sales rows each multiplies."""
    return diagnostics.conflicting_store_records(
        read_source(spark, data_dir, "stores"), read_source(spark, data_dir, "daily_sales")
    )


STATION_POOLING_SQL = """
WITH p AS (SELECT station_id, state || ' ' || name AS location FROM stations
           WHERE state IS NOT NULL AND name IS NOT NULL),
c AS (SELECT location, count(*) AS n FROM p GROUP BY location),
r AS (SELECT station_id, count(*) AS readings, count(DISTINCT date) AS days FROM readings GROUP BY station_id)
SELECT p.location, p.station_id, c.n AS stations_at_location,
       coalesce(r.readings, 0) AS readings, coalesce(r.days, 0) AS days
FROM p JOIN c USING (location) LEFT JOIN r USING (station_id)
"""


def station_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations pooled into each location's weather, with their reading counts."""
    return diagnostics.station_pooling(read_source(spark, data_dir, "stations"), read_source(spark, data_dir, "readings"))


STATION_COVERAGE_GAPS_SQL = f"""
WITH d AS (
  SELECT DISTINCT station_id, strptime(date, '%Y%m%d')::DATE AS day FROM readings
  WHERE station_id IN (SELECT station_id FROM stations)
    AND coalesce({VALID_DATE_SQL.format(c='date')}, FALSE) AND obs_value IS NOT NULL
),
n AS (SELECT station_id, day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS nxt FROM d)
SELECT station_id, day + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - day - 1 AS INTEGER) AS days
FROM n WHERE nxt - day > 1
"""


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a station sent no usable reading."""
    return diagnostics.station_coverage_gaps(
        read_source(spark, data_dir, "readings"), read_source(spark, data_dir, "stations")
    )


STORE_ACTIVITY_SPANS_SQL = """
WITH k AS (SELECT DISTINCT store FROM stores),
a AS (SELECT store_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS sales_days,
             count(DISTINCT CAST(dept AS VARCHAR) || '|' || CAST(date AS VARCHAR)) AS dept_days,
             count(*) AS sales_rows
      FROM daily_sales GROUP BY store_id)
SELECT a.store_id, k.store IS NOT NULL AS known, a.first_date, a.last_date, a.sales_days, a.dept_days, a.sales_rows
FROM a LEFT JOIN k ON k.store = a.store_id
"""


def store_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's first and last sales day and how many days it reported."""
    return diagnostics.store_activity_spans(
        read_source(spark, data_dir, "daily_sales"), read_source(spark, data_dir, "stores")
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT 'daily_sales' AS table_name,
       CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS lateness_days, count(*) AS row_count
FROM daily_sales GROUP BY 1, 2
UNION ALL
SELECT 'readings',
       CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)
            - CASE WHEN coalesce({VALID_DATE_SQL.format(c='date')}, FALSE)
                   THEN strptime(date, '%Y%m%d')::DATE END AS INTEGER),
       count(*)
FROM readings GROUP BY 1, 2
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their date sales and readings rows arrive."""
    return diagnostics.late_arrival_profile(
        read_source(spark, data_dir, "daily_sales"), read_source(spark, data_dir, "readings")
    )
