"""Data-quality, cleaning and de-duplication queries over a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempbands.functions import DEFAULT_BANDS, fold_text
from tempbands.operators import dedup, quality
from tempbands.operators.aggregate import band_report_from_rows, unpivot_bands
from tempbands.operators.enrich import banded_rows, sales_with_temperature
from tempbands.plans.common_sql import band_report_sql, fold_sql
from tempbands.plans.report import BAND_REPORT_SQL, band_report
from tempbands.session import work_path
from tempbands.sinks.files import write_split
from tempbands.sources.tables import read_source, read_sources

VALID_DATE_SQL = "(regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL)"
VALID_TYPE_SQL = "{c} IN ('TMAX', 'TMIN', 'TAVG', 'TOBS')"
OUT_OF_RANGE_SQL = "({c} IS NOT NULL AND NOT isnan({c}) AND ({c} < 173.15 OR {c} > 338.15))"

READINGS_REASON_SQL = f"""
SELECT r.station_id, r.date, r.obs_type, r.obs_value, r.loaded_at AT TIME ZONE 'UTC' AS loaded_at,
  CASE WHEN k.station_id IS NULL THEN 'unknown_station'
       WHEN NOT coalesce({VALID_DATE_SQL.format(c='r.date')}, FALSE) THEN 'bad_date'
       WHEN NOT coalesce({VALID_TYPE_SQL.format(c='r.obs_type')}, FALSE) THEN 'bad_type'
       WHEN r.obs_value IS NULL THEN 'null_value'
       WHEN isnan(r.obs_value) THEN 'nan_value'
       WHEN {OUT_OF_RANGE_SQL.format(c='r.obs_value')} THEN 'out_of_range' END AS reason
FROM readings r LEFT JOIN (SELECT DISTINCT station_id FROM stations) k ON r.station_id = k.station_id
"""

SALES_REASON_SQL = """
SELECT s.store_id, s.dept, s.date, s.sales, s.loaded_at AT TIME ZONE 'UTC' AS loaded_at,
  CASE WHEN k.store IS NULL THEN 'unknown_store'
       WHEN s.dept IS NULL THEN 'null_dept'
       WHEN s.dept < 1 OR s.dept > 99 THEN 'bad_dept'
       WHEN s.sales IS NULL THEN 'null_sales' END AS reason
FROM daily_sales s LEFT JOIN (SELECT DISTINCT store FROM stores) k ON s.store_id = k.store
"""


def _count(table: str, check: str, condition: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, "
        f"count(*) FILTER (WHERE {condition}) AS failing_rows, count(*) AS total_rows FROM {table}"
    )


def _repeated_key(table: str, keys: str) -> str:
    return (
        f"SELECT '{table}', 'repeated_key', "
        f"(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {table} GROUP BY {keys}) WHERE c > 1), "
        f"(SELECT count(*) FROM {table})"
    )


def _repeated_row(table: str) -> str:
    return (
        f"SELECT '{table}', 'repeated_row', "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), "
        f"(SELECT count(*) FROM {table})"
    )


VALIDATE_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _count("stores", "null_location", "location IS NULL"),
        _repeated_key("stores", "store"),
        _count("daily_sales", "unknown_store", "store_id NOT IN (SELECT store FROM stores)"),
        _count("daily_sales", "null_dept", "dept IS NULL"),
        _count("daily_sales", "null_sales", "sales IS NULL"),
        _repeated_row("daily_sales"),
        _repeated_key("daily_sales", "store_id, dept, date"),
        _count("stations", "null_state", "state IS NULL"),
        _repeated_key("stations", "station_id"),
        _count("readings", "unknown_station", "station_id NOT IN (SELECT station_id FROM stations)"),
        _count("readings", "bad_date", f"NOT coalesce({VALID_DATE_SQL.format(c='date')}, FALSE)"),
        _count("readings", "bad_type", f"NOT coalesce({VALID_TYPE_SQL.format(c='obs_type')}, FALSE)"),
        _count("readings", "null_value", "obs_value IS NULL"),
        _count("readings", "nan_value", "isnan(obs_value)"),
        _count("readings", "out_of_range", OUT_OF_RANGE_SQL.format(c="obs_value")),
        _repeated_row("readings"),
    ]
)


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check on the four source tables.

    The declared schemas are checked first, when the tables are read.
    """
    src = read_sources(spark, data_dir)
    return quality.validate_sources(src["stores"], src["daily_sales"], src["stations"], src["readings"])


QUARANTINE_READINGS_SQL = f"SELECT * FROM ({READINGS_REASON_SQL}) WHERE reason IS NOT NULL"


def quarantine_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split readings into a clean table and a quarantine table with reasons.

    Writes ``<out_dir>/clean_readings`` and ``<out_dir>/quarantined_readings``
    (a fresh folder under the checkpoint directory when ``out_dir`` is not
    given) and returns the quarantined rows read back.
    """
    out_dir = out_dir or work_path(spark, "quarantine_readings")
    reasoned = quality.readings_with_reason(read_source(spark, data_dir, "readings"), read_source(spark, data_dir, "stations"))
    clean, flagged = write_split(
        reasoned, "reason", os.path.join(out_dir, "clean_readings"), os.path.join(out_dir, "quarantined_readings")
    )
    return spark.read.parquet(flagged)


QUARANTINE_DAILY_SALES_SQL = f"SELECT * FROM ({SALES_REASON_SQL}) WHERE reason IS NOT NULL"


def quarantine_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split daily sales into a clean table and a quarantine table with reasons.

    Writes ``<out_dir>/clean_daily_sales`` and
    ``<out_dir>/quarantined_daily_sales`` and returns the quarantined rows.
    """
    out_dir = out_dir or work_path(spark, "quarantine_daily_sales")
    reasoned = quality.sales_with_reason(read_source(spark, data_dir, "daily_sales"), read_source(spark, data_dir, "stores"))
    clean, flagged = write_split(
        reasoned, "reason", os.path.join(out_dir, "clean_daily_sales"), os.path.join(out_dir, "quarantined_daily_sales")
    )
    return spark.read.parquet(flagged)


BAND_REPORT_CLEAN_SQL = band_report_sql(
    prelude=f"""clean_sales AS (SELECT * EXCLUDE (reason) FROM ({SALES_REASON_SQL}) WHERE reason IS NULL),
clean_readings AS (SELECT * EXCLUDE (reason) FROM ({READINGS_REASON_SQL}) WHERE reason IS NULL),""",
    sales_table="clean_sales",
    readings_table="clean_readings",
)


def band_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band report over the rows that pass every quarantine check."""
    src = read_sources(spark, data_dir)
    sales = quality.clean_sales(src["daily_sales"], src["stores"])
    readings = quality.clean_readings(src["readings"], src["stations"])
    return band_report_from_rows(banded_rows(sales_with_temperature(sales, src["stores"], src["stations"], readings)))


LATEST_SALES_SQL = """
SELECT store_id, dept, date, sales, loaded_at AT TIME ZONE 'UTC' AS loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, dept, date
                               ORDER BY loaded_at DESC, sales DESC NULLS LAST) AS rn
  FROM daily_sales) WHERE rn = 1
"""

LATEST_DAILY_SALES_SQL = LATEST_SALES_SQL


def latest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of each store, department and day."""
    return dedup.latest_daily_sales(read_source(spark, data_dir, "daily_sales"))


BAND_REPORT_LATEST_SALES_SQL = band_report_sql(
    prelude=f"""latest_sales AS ({LATEST_SALES_SQL}),
distinct_readings AS (SELECT DISTINCT * FROM readings),""",
    sales_table="latest_sales",
    readings_table="distinct_readings",
)


def latest_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Source tables with sales corrections applied and repeated readings removed."""
    src = read_sources(spark, data_dir)
    src["daily_sales"] = dedup.latest_daily_sales(src["daily_sales"])
    src["readings"] = src["readings"].distinct()
    return src


def band_report_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band report after sales corrections and without repeated deliveries."""
    src = latest_sources(spark, data_dir)
    rows = sales_with_temperature(src["daily_sales"], src["stores"], src["stations"], src["readings"])
    return band_report_from_rows(banded_rows(rows))


def _long_sql(source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT location, dept, {i} AS band_index, {label} AS value FROM {source}"
        for i, label in enumerate(DEFAULT_BANDS.labels)
    )


REPORT_DIFF_SQL = f"""
WITH before_report AS ({BAND_REPORT_SQL}),
after_report AS ({BAND_REPORT_LATEST_SALES_SQL}),
b AS ({_long_sql('before_report')}),
a AS ({_long_sql('after_report')})
SELECT coalesce(b.location, a.location) AS location,
       CASE WHEN b.location IS NULL THEN a.dept ELSE b.dept END AS dept,
       coalesce(b.band_index, a.band_index) AS band_index,
       b.value AS value_before, a.value AS value_after
FROM b FULL OUTER JOIN a
  ON b.location = a.location AND b.dept IS NOT DISTINCT FROM a.dept AND b.band_index = a.band_index
WHERE (b.value IS NULL) <> (a.value IS NULL)
   OR abs(b.value - a.value) > 1e-9 * greatest(abs(b.value), abs(a.value))
"""


def report_cells_diff(before: DataFrame, after: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Cells (location, dept, band) whose value differs between two reports."""
    b = unpivot_bands(before, with_bounds=False).select(
        "location", "dept", "band_index", F.col("value").alias("value_before")
    )
    a = unpivot_bands(after, with_bounds=False).select(
        F.col("location").alias("_l"), F.col("dept").alias("_d"), F.col("band_index").alias("_b"),
        F.col("value").alias("value_after"),
    )
    cond = (b["location"] == a["_l"]) & b["dept"].eqNullSafe(a["_d"]) & (b["band_index"] == a["_b"])
    joined = b.join(a, cond, "full_outer")
    vb, va = F.col("value_before"), F.col("value_after")
    differs = (vb.isNull() != va.isNull()) | (
        F.abs(vb - va) > F.lit(rel_tol) * F.greatest(F.abs(vb), F.abs(va))
    )
    matched_before = F.col("location").isNotNull()
    return joined.where(differs).select(
        F.coalesce("location", "_l").alias("location"),
        F.when(matched_before, F.col("dept")).otherwise(F.col("_d")).alias("dept"),
        F.coalesce("band_index", "_b").alias("band_index"),
        "value_before",
        "value_after",
    )


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells that change when sales corrections and de-duplication apply."""
    return report_cells_diff(band_report(spark, data_dir), band_report_latest_sales(spark, data_dir))


BAND_REPORT_FOLDED_LOCATIONS_SQL = band_report_sql(
    station_location=fold_sql("st.state || ' ' || st.name"),
    store_location=fold_sql("so.location"),
)


def band_report_folded_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band report matching store and station locations after folding text."""
    src = read_sources(spark, data_dir)
    rows = sales_with_temperature(
        src["daily_sales"], src["stores"], src["stations"], src["readings"], location_fn=fold_text
    )
    return band_report_from_rows(banded_rows(rows))
