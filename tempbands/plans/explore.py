"""Viewer queries over the band report: slices, ordering, facets and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempbands.functions import ALL, DEFAULT_BANDS
from tempbands.operators import explore
from tempbands.plans.common_sql import band_report_sql
from tempbands.plans.report import band_report

HOT_LOCATION = "IL KELMORVAN JUNCTION 2 NE"


def _report_cte() -> str:
    return f"report AS (\n{band_report_sql()}\n)"


def dept_order_sql(c: str) -> str:
    """Viewer order of a department column: ALL, numeric, other text, NULL."""
    return (
        f"CASE WHEN {c} = 'ALL' THEN 0 WHEN try_cast({c} AS BIGINT) IS NOT NULL THEN 1 "
        f"WHEN {c} IS NOT NULL THEN 2 ELSE 3 END, try_cast({c} AS BIGINT) NULLS LAST, {c} NULLS LAST"
    )


def _report_of(spark: SparkSession, data_dir: str, location: str | None) -> DataFrame:
    """The report, built for one location alone if one is chosen."""
    return band_report(spark, data_dir, location=None if location == ALL else location)


SLICE_REPORT_SQL = f"""
WITH {_report_cte()}
SELECT * FROM report WHERE location = '{HOT_LOCATION}' AND dept = '1'
"""


def slice_report(
    spark: SparkSession, data_dir: str, location: str | None = HOT_LOCATION, dept: str | None = None
) -> DataFrame:
    """Wide report rows for one viewer selection of location and department."""
    return explore.slice_report(_report_of(spark, data_dir, location), location, dept)


SORTED_REPORT_SQL = f"""
WITH {_report_cte()}
SELECT *, row_number() OVER (ORDER BY location NULLS LAST, {dept_order_sql('dept')}) AS position
FROM report
"""


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole band report in viewer order with an explicit position."""
    return explore.sort_report(band_report(spark, data_dir))


REPORT_FACETS_SQL = f"""
WITH {_report_cte()},
loc AS (SELECT location AS value FROM report WHERE location IS NOT NULL UNION SELECT 'ALL'),
dep AS (SELECT DISTINCT dept AS value FROM report)
SELECT 'location' AS facet, value,
       CAST(row_number() OVER (ORDER BY CASE WHEN value = 'ALL' THEN 0 ELSE 1 END, value) AS INTEGER) AS position
FROM loc
UNION ALL
SELECT 'dept' AS facet, value, CAST(row_number() OVER (ORDER BY {dept_order_sql('value')}) AS INTEGER)
FROM dep
"""


def report_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered location and department lists a viewer offers for filtering."""
    return explore.report_facets(band_report(spark, data_dir))


def _long_report_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT location, dept, '{label}' AS band, {i} AS band_index, {label} AS value FROM report"
        for i, label in enumerate(DEFAULT_BANDS.labels)
    )


CHART_SERIES_SQL = f"""
WITH {_report_cte()},
long AS ({_long_report_sql()}),
m AS (SELECT max(value) FILTER (WHERE NOT isnan(value)) AS slice_max FROM long)
SELECT location, dept, band, band_index, value, slice_max,
       row_number() OVER (ORDER BY location NULLS LAST, {dept_order_sql('dept')}, band_index) AS position
FROM long, m
"""


def chart_series(
    spark: SparkSession, data_dir: str, location: str | None = None, dept: str | None = None
) -> DataFrame:
    """Chart data: the sliced report as ordered band/value pairs with the slice maximum."""
    return explore.chart_series(_report_of(spark, data_dir, location), location, dept)
