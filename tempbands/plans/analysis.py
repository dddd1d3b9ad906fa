"""Analytical queries over banded sales rows and location-day temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempbands.functions import valid_date_text
from tempbands.operators import analysis
from tempbands.operators.aggregate import band_stats
from tempbands.operators.enrich import (
    daily_location_temperature as _daily_location_temperature,
    location_day_means,
    store_sales as _store_sales,
)
from tempbands.plans.common_sql import band_stats_cte, joined_rows_ctes, location_days_cte
from tempbands.plans.report import DAILY_LOCATION_TEMPERATURE_SQL, joined_sales
from tempbands.sources.tables import read_source, read_sources

BAND_SALES_LIFT_SQL = f"""
WITH {joined_rows_ctes()},{band_stats_cte()},
o AS (SELECT location, dept, sum(total_sales)::DOUBLE / sum(sales_rows) AS overall_mean
      FROM stats GROUP BY location, dept)
SELECT s.location, s.dept, s.band_index, s.total_sales::DOUBLE / s.sales_rows AS mean_sales,
       o.overall_mean,
       CASE WHEN o.overall_mean <> 0 THEN (s.total_sales::DOUBLE / s.sales_rows) / o.overall_mean END AS lift
FROM stats s JOIN o ON s.location = o.location AND s.dept IS NOT DISTINCT FROM o.dept
WHERE s.sales_rows > 0
"""


def band_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each band raises or lowers a department's mean sales."""
    return analysis.band_lift(band_stats(joined_sales(spark, data_dir)))


_PAIRS = "pairs AS (SELECT *, sales::DOUBLE AS y FROM banded WHERE sales IS NOT NULL AND isfinite(temp_f))"

SALES_TEMPERATURE_SLOPE_SQL = f"""
WITH {joined_rows_ctes()}, {_PAIRS},
g AS (
  SELECT location, dept, count(*) AS n, var_pop(temp_f) AS vx,
         regr_slope(y, temp_f) AS s, regr_intercept(y, temp_f) AS i
  FROM pairs GROUP BY location, dept
  UNION ALL
  SELECT location, 'ALL', count(*), var_pop(temp_f), regr_slope(y, temp_f), regr_intercept(y, temp_f)
  FROM pairs GROUP BY location
)
SELECT location, dept, n, CASE WHEN n >= 2 AND vx > 0 THEN s END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN i END AS intercept
FROM g
"""


def sales_temperature_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of sales against temperature per location and department."""
    return analysis.temperature_slope(joined_sales(spark, data_dir))


SALES_TEMPERATURE_CORRELATION_SQL = f"""
WITH {joined_rows_ctes()}, {_PAIRS}
SELECT dept, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(temp_f) > 0 AND var_pop(y) > 0 THEN corr(y, temp_f) END AS r
FROM pairs GROUP BY dept
"""


def sales_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of sales and temperature per department, all locations."""
    return analysis.temperature_correlation(joined_sales(spark, data_dir))


def approx_sales_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th sales percentiles per department and band."""
    return analysis.sales_quantiles(joined_sales(spark, data_dir))


def approx_distinct_location_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band, joined rows and the approximate number of distinct location-days."""
    return analysis.distinct_location_days(joined_sales(spark, data_dir))


def equal_frequency_band_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine Fahrenheit edges splitting joined rows into ten equally full bands."""
    return analysis.equal_frequency_edges(joined_sales(spark, data_dir))


TOP_DEPTS_PER_BAND_SQL = f"""
WITH {joined_rows_ctes()},
s AS (SELECT dept, band_index, sum(sales)::DOUBLE / count(sales) AS mean_sales
      FROM banded WHERE dept IS NOT NULL GROUP BY dept, band_index HAVING count(sales) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY band_index
        ORDER BY mean_sales DESC, try_cast(dept AS BIGINT), dept) AS rk FROM s)
SELECT band_index, CAST(rk AS INTEGER) AS rank_in_band, dept, mean_sales FROM r WHERE rk <= 5
"""


def top_depts_per_band(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The departments with the highest mean sales in each band, all locations pooled."""
    stats = band_stats(joined_sales(spark, data_dir), keys=(), with_subtotals=False)
    return analysis.top_depts(stats, k)


LOCATION_DAILY_TOTALS_SQL = f"""
WITH {joined_rows_ctes()}
SELECT location, date, count(sales) AS sales_rows, sum(sales) AS total_sales,
       max(mean_k) AS mean_k, max(temp_f) AS temp_f, max(band_index) AS band_index
FROM banded GROUP BY location, date
"""


def location_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per location and day beside the day's mean temperature."""
    return analysis.location_daily_totals(joined_sales(spark, data_dir))


BAND_EXPOSURE_SQL = f"""
WITH d AS ({DAILY_LOCATION_TEMPERATURE_SQL})
SELECT location, band_index, count(DISTINCT date) AS days
FROM d
WHERE band_index IS NOT NULL AND location IN (SELECT location FROM stores WHERE location IS NOT NULL)
GROUP BY location, band_index
"""


def band_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each store location spent in each temperature band."""
    daily = _daily_location_temperature(read_source(spark, data_dir, "readings"), read_source(spark, data_dir, "stations"))
    store_locations = read_source(spark, data_dir, "stores").select("location").where(F.col("location").isNotNull())
    at_stores = daily.join(store_locations.distinct(), "location", "left_semi")
    return (
        at_stores.where(F.col("band_index").isNotNull())
        .groupBy("location", "band_index")
        .agg(F.countDistinct("date").alias("days"))
    )


LOCATION_DAY_COVERAGE_SQL = f"""
WITH {location_days_cte()},
sd AS (SELECT DISTINCT so.location, strftime(s.date, '%Y%m%d') AS date
       FROM daily_sales s JOIN stores so ON s.store_id = so.store WHERE so.location IS NOT NULL),
wd AS (SELECT location, date FROM location_days
       WHERE mean_k IS NOT NULL AND regexp_full_match(date, '[0-9]{{8}}')
         AND try_strptime(date, '%Y%m%d') IS NOT NULL),
a AS (SELECT location, count(*) AS sales_days FROM sd GROUP BY location),
b AS (SELECT location, count(*) AS weather_days FROM wd GROUP BY location),
c AS (SELECT sd.location, count(*) AS matched_days FROM sd JOIN wd USING (location, date) GROUP BY sd.location)
SELECT a.location, a.sales_days, coalesce(b.weather_days, 0) AS weather_days,
       coalesce(c.matched_days, 0) AS matched_days
FROM a LEFT JOIN b USING (location) LEFT JOIN c USING (location)
"""


def location_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store location: days with sales, days with weather, and days with both."""
    src = read_sources(spark, data_dir)
    sales_days = (
        _store_sales(src["daily_sales"], src["stores"])
        .where(F.col("location").isNotNull())
        .select("location", "date")
        .distinct()
        .withColumn("_s", F.lit(1))
    )
    means = location_day_means(src["readings"], src["stations"])
    weather_days = (
        means.where(F.col("mean_k").isNotNull() & valid_date_text("date"))
        .select("location", "date")
        .withColumn("_w", F.lit(1))
    )
    both = sales_days.join(weather_days, ["location", "date"], "full_outer")
    per_location = both.groupBy("location").agg(
        F.count("_s").alias("sales_days"),
        F.count("_w").alias("weather_days"),
        F.count(F.when(F.col("_s").isNotNull() & F.col("_w").isNotNull(), 1)).alias("matched_days"),
    )
    return per_location.where(F.col("sales_days") > 0)


BAND_MEAN_CONFIDENCE_SQL = f"""
WITH {joined_rows_ctes()},
p AS (SELECT * FROM banded WHERE sales IS NOT NULL),
g AS (
  SELECT location, dept, band_index, count(*) AS n, sum(sales)::DOUBLE / count(*) AS m,
         stddev_samp(sales::DOUBLE) AS s
  FROM p GROUP BY location, dept, band_index
  UNION ALL
  SELECT location, 'ALL', band_index, count(*), sum(sales)::DOUBLE / count(*), stddev_samp(sales::DOUBLE)
  FROM p GROUP BY location, band_index
)
SELECT location, dept, band_index, n, m AS mean_sales, s AS stddev_sales, s / sqrt(n) AS stderr,
       m - 1.96 * s / sqrt(n) AS ci_low, m + 1.96 * s / sqrt(n) AS ci_high
FROM g
"""


def band_mean_confidence(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Mean sales per location, department and band with a 95% normal interval.

    Shows whether the difference between two band means is larger than the
    noise of daily sales.
    """
    return analysis.band_mean_confidence(joined_sales(spark, data_dir), z=z)


DEPT_TEMPERATURE_ELASTICITY_SQL = f"""
WITH {joined_rows_ctes()}, {_PAIRS},
g AS (
  SELECT dept, location, count(*) AS n, covar_pop(temp_f, y) * count(*) AS sxy,
         var_pop(temp_f) * count(*) AS sxx, sum(sales) AS total
  FROM pairs WHERE dept IS NOT NULL GROUP BY dept, location
),
d AS (SELECT dept, sum(n) AS n, count(*) AS locations, sum(sxy) AS sxy, sum(sxx) AS sxx,
             sum(total)::DOUBLE / sum(n) AS mean_sales FROM g GROUP BY dept)
SELECT dept, n, locations, mean_sales,
       CASE WHEN sxx > 0 THEN sxy / sxx * 10 END AS change_per_10f,
       CASE WHEN sxx > 0 AND mean_sales <> 0 THEN sxy / sxx * 10 / mean_sales * 100 END AS pct_change
FROM d
"""


def dept_temperature_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each department's sales change per 10 °F, within locations.

    Ranks departments by weather sensitivity with location fixed effects, so
    a department is not credited for being sold mostly in warm places.
    """
    return analysis.temperature_elasticity(joined_sales(spark, data_dir))


__all__ = [
    "approx_distinct_location_days",
    "approx_sales_quantiles_by_band",
    "band_exposure",
    "band_mean_confidence",
    "dept_temperature_elasticity",
    "band_sales_lift",
    "equal_frequency_band_edges",
    "location_daily_totals",
    "location_day_coverage",
    "sales_temperature_correlation",
    "sales_temperature_slope",
    "top_depts_per_band",
]
