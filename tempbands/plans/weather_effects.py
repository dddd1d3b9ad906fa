"""Queries on what weather does to sales, each over a source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempbands.functions import dept_text
from tempbands.operators import quality, steady, weather_effects
from tempbands.operators.enrich import (
    banded_rows,
    location_day_means,
    sales_on_weather_days,
    sales_with_temperature,
    temperature_columns,
)
from tempbands.plans.common_sql import joined_rows_ctes, location_days_cte
from tempbands.plans.quality import READINGS_REASON_SQL, SALES_REASON_SQL
from tempbands.sources.tables import read_source, read_sources

BASE_YEAR, COMPARE_YEAR = 2014, 2015
UNSEASONABLE_F = 10.0
HEAT_ABOVE_F, COLD_UPTO_F, SPELL_DAYS, AROUND_DAYS = 80.0, 20.0, 3, 7
WET_MM = 1.0

CLEAN_CTES = f"""clean_sales AS (SELECT * EXCLUDE (reason) FROM ({SALES_REASON_SQL}) WHERE reason IS NULL),
clean_readings AS (SELECT * EXCLUDE (reason) FROM ({READINGS_REASON_SQL}) WHERE reason IS NULL)"""

WEATHER_ADJUSTED_GROWTH_SQL = f"""
WITH {joined_rows_ctes(sales_filter="s.sales IS NOT NULL")},
r AS (SELECT location, dept, left(date, 4)::INT AS y, band_index, sales FROM banded
      UNION ALL SELECT location, 'ALL', left(date, 4)::INT, band_index, sales FROM banded),
base AS (SELECT location, dept, sum(sales)::DOUBLE / count(*) AS base_mean FROM r WHERE y = {BASE_YEAR} GROUP BY ALL),
band AS (SELECT location, dept, band_index, sum(sales)::DOUBLE / count(*) AS band_mean FROM r WHERE y = {BASE_YEAR} GROUP BY ALL),
g AS (
  SELECT r.location, r.dept, any_value(base_mean) AS base_mean, sum(sales)::DOUBLE / count(*) AS actual_mean,
         avg(coalesce(band_mean, base_mean)) AS expected_mean
  FROM r JOIN base b ON b.location = r.location AND b.dept IS NOT DISTINCT FROM r.dept
  LEFT JOIN band n ON n.location = r.location AND n.dept IS NOT DISTINCT FROM r.dept AND n.band_index = r.band_index
  WHERE r.y = {COMPARE_YEAR} GROUP BY r.location, r.dept)
SELECT *, expected_mean / nullif(base_mean, 0) AS weather_factor, actual_mean / nullif(expected_mean, 0) AS other_factor FROM g
"""


def weather_adjusted_growth(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR, compare_year: int = COMPARE_YEAR
) -> DataFrame:
    """Each department's sales change between two years: the weather's part and the rest."""
    src = read_sources(spark, data_dir)
    in_year = lambda year: F.col("date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    sales = src["daily_sales"].where(F.col("sales").isNotNull() & (in_year(base_year) | in_year(compare_year)))
    rows = banded_rows(sales_with_temperature(sales, src["stores"], src["stations"], src["readings"]))
    return weather_effects.growth_by_cause(rows, base_year, compare_year)


UNSEASONABLE_DAY_SALES_SQL = f"""
WITH {CLEAN_CTES}, {joined_rows_ctes(sales_table="clean_sales", readings_table="clean_readings")},
f AS (SELECT location, date, substr(date, 5, 2)::INT AS month, mean_k * 9 / 5 - 459.67 AS temp_f FROM location_days),
d AS (SELECT *, round(temp_f - avg(temp_f) OVER (PARTITION BY location, month), 6) AS off FROM f),
r AS (SELECT b.location, b.dept, b.sales, d.month,
             CASE WHEN off >= {UNSEASONABLE_F} THEN 'warm' WHEN off <= -{UNSEASONABLE_F} THEN 'cold' ELSE 'usual' END AS day_type
      FROM banded b JOIN d USING (location, date)),
u AS (SELECT location, dept, month, sum(sales)::DOUBLE / count(*) AS usual_mean FROM r WHERE day_type = 'usual' GROUP BY ALL),
s AS (SELECT r.dept, r.month, r.day_type, count(*) AS sales_rows, sum(sales)::DOUBLE / count(*) AS mean_sales,
             avg(usual_mean) AS expected_sales
      FROM r JOIN u USING (location, dept, month) WHERE day_type <> 'usual' GROUP BY ALL)
SELECT *, mean_sales / nullif(expected_sales, 0) AS lift FROM s
"""


def unseasonable_day_sales(spark: SparkSession, data_dir: str, least_difference: float = UNSEASONABLE_F) -> DataFrame:
    """Sales on days unusually warm or cold for their month, against the month's usual days."""
    src = read_sources(spark, data_dir)
    means = location_day_means(quality.clean_readings(src["readings"], src["stations"]), src["stations"])
    days = weather_effects.label_unseasonable_days(means, least_difference)
    sales = quality.clean_sales(src["daily_sales"], src["stores"])
    return weather_effects.unseasonable_sales(sales_on_weather_days(sales, src["stores"], days))


WEATHER_SPELL_SALES_SQL = f"""
WITH {CLEAN_CTES}, {location_days_cte(readings_table="clean_readings")},
f AS (SELECT location, strptime(date, '%Y%m%d')::DATE AS day, round(mean_k * 9 / 5 - 459.67, 6) AS temp_f FROM location_days),
k AS (SELECT location, day, CASE WHEN temp_f > {HEAT_ABOVE_F} THEN 'heat' ELSE 'cold' END AS kind
      FROM f WHERE temp_f > {HEAT_ABOVE_F} OR temp_f <= {COLD_UPTO_F}),
n AS (SELECT *, day - row_number() OVER (PARTITION BY location, kind ORDER BY day)::INT AS run FROM k),
spells AS (SELECT location, kind, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS days
           FROM n GROUP BY location, kind, run HAVING count(*) >= {SPELL_DAYS}),
l AS (SELECT so.location, s.date, s.dept::VARCHAR AS dept, s.sales FROM clean_sales s JOIN stores so ON s.store_id = so.store),
t AS (SELECT location, date, dept, sum(sales)::DOUBLE AS total FROM l GROUP BY ALL
      UNION ALL SELECT location, date, 'ALL', sum(sales)::DOUBLE FROM l GROUP BY ALL)
SELECT p.location, kind, start_date, end_date, days, dept,
       avg(total) FILTER (t.date < start_date) AS before_mean,
       avg(total) FILTER (t.date BETWEEN start_date AND end_date) AS during_mean,
       avg(total) FILTER (t.date > end_date) AS after_mean
FROM spells p JOIN t ON t.location = p.location AND t.date BETWEEN start_date - {AROUND_DAYS} AND end_date + {AROUND_DAYS}
GROUP BY ALL
"""


def weather_spell_sales(
    spark: SparkSession,
    data_dir: str,
    heat_above: float = HEAT_ABOVE_F,
    cold_upto: float = COLD_UPTO_F,
    least_days: int = SPELL_DAYS,
    around_days: int = AROUND_DAYS,
) -> DataFrame:
    """Daily sales before, during and after each heat wave and cold spell, per department."""
    src = read_sources(spark, data_dir)
    means = location_day_means(quality.clean_readings(src["readings"], src["stations"]), src["stations"])
    spells = weather_effects.weather_spells(means, heat_above, cold_upto, least_days)
    sales = quality.clean_sales(src["daily_sales"], src["stores"])
    return weather_effects.sales_around_spells(spells, sales, src["stores"], around_days)


WET_DRY_BAND_REPORT_SQL = f"""
WITH {joined_rows_ctes()},
p AS (SELECT st.state || ' ' || st.name AS location, r.date, max(precip_mm) >= {WET_MM} AS wet
      FROM precipitation r JOIN stations st USING (station_id)
      WHERE precip_mm IS NOT NULL AND NOT isnan(precip_mm) AND precip_mm >= 0 GROUP BY ALL),
r AS (SELECT b.location, b.dept, b.band_index, b.sales, p.wet FROM banded b LEFT JOIN p USING (location, date)),
a AS (SELECT * FROM r UNION ALL SELECT location, 'ALL', band_index, sales, wet FROM r)
SELECT location, dept, band_index, count(*) FILTER (NOT wet) AS dry_rows, count(*) FILTER (wet) AS wet_rows,
       count(*) FILTER (wet IS NULL) AS unknown_rows,
       sum(sales) FILTER (NOT wet)::DOUBLE / nullif(count(sales) FILTER (NOT wet), 0) AS dry_mean,
       sum(sales) FILTER (wet)::DOUBLE / nullif(count(sales) FILTER (wet), 0) AS wet_mean
FROM a GROUP BY location, dept, band_index
"""


def wet_dry_band_report(spark: SparkSession, data_dir: str, least_mm: float = WET_MM) -> DataFrame:
    """Mean sales per temperature band on dry and on wet days."""
    src = read_sources(spark, data_dir)
    rain = weather_effects.wet_location_days(read_source(spark, data_dir, "precipitation"), src["stations"], least_mm)
    means = location_day_means(src["readings"], src["stations"])
    days = means.join(rain, ["location", "date"], "left").select("location", "date", "wet", *temperature_columns("mean_k"))
    rows = banded_rows(sales_on_weather_days(src["daily_sales"], src["stores"], days))
    return weather_effects.wet_dry_stats(rows.withColumn("dept", dept_text("dept")))


def steady_location_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature per location, free of jumps from missing stations or observation types."""
    stations = read_source(spark, data_dir, "stations")
    return steady.steady_location_temperature(quality.clean_readings(read_source(spark, data_dir, "readings"), stations), stations)
