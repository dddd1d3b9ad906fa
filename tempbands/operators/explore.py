"""What a report viewer does with the band report, as Spark operators.

Slicing by location and department, viewer ordering, the facet lists offered
for filtering, and the chart series with the slice maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempbands.functions import ALL, DEFAULT_BANDS, Bands, dept_order_keys
from tempbands.operators.aggregate import unpivot_bands
from tempbands.operators.ordering import (
    location_facet_order_keys,
    report_order_keys,
    with_position,
)


def filter_location(report: DataFrame, location: str, default_dept: str = "1") -> DataFrame:
    """One location chosen, no department: that location's default department."""
    return report.where((F.col("location") == F.lit(location)) & (F.col("dept") == F.lit(default_dept)))


def filter_location_dept(report: DataFrame, location: str, dept: str) -> DataFrame:
    """Exact match on location and department."""
    return report.where((F.col("location") == F.lit(location)) & (F.col("dept") == F.lit(dept)))


def filter_dept(report: DataFrame, dept: str) -> DataFrame:
    """One department at every location; ``ALL`` picks the subtotal rows."""
    return report.where(F.col("dept") == F.lit(dept))


def slice_report(
    report: DataFrame, location: str | None = None, dept: str | None = None, default_dept: str = "1"
) -> DataFrame:
    """Report rows of one viewer selection, unchanged.

    * location unset or ``ALL``: no location filter;
    * location set, department unset: that location's ``default_dept`` only;
    * both set: that pair;
    * department only: that department at every location (``ALL`` picks
      the subtotal rows).
    """
    if location == ALL:
        location = None
    if location is not None and dept is None:
        return filter_location(report, location, default_dept)
    if location is not None:
        return filter_location_dept(report, location, dept)
    if dept is not None:
        return filter_dept(report, dept)
    return report


def sort_locations(df: DataFrame, column: str = "location") -> DataFrame:
    """Rows in location facet order (``ALL`` first, then code-point order) with a position."""
    return with_position(df, location_facet_order_keys(column))


def sort_depts(df: DataFrame, column: str = "dept") -> DataFrame:
    """Rows in department order (``ALL``, numeric, other text, NULL) with a position."""
    return with_position(df, dept_order_keys(column))


def sort_report(report: DataFrame) -> DataFrame:
    """The report in viewer order with an explicit 1-based ``position``."""
    return with_position(report, report_order_keys())


def distinct_locations(report: DataFrame) -> DataFrame:
    """Distinct report locations plus the ``ALL`` wildcard, in facet order."""
    values = report.select(F.col("location").alias("value")).where(F.col("value").isNotNull())
    values = values.unionByName(report.sparkSession.range(1).select(F.lit(ALL).alias("value"))).distinct()
    return sort_locations(values, "value")


def distinct_depts(report: DataFrame) -> DataFrame:
    """Distinct report departments in facet order (``ALL`` only if present)."""
    return sort_depts(report.select(F.col("dept").alias("value")).distinct(), "value")


def report_facets(report: DataFrame) -> DataFrame:
    """Both facet lists, each with a 1-based position."""
    loc = distinct_locations(report).select(F.lit("location").alias("facet"), "value", "position")
    dep = distinct_depts(report).select(F.lit("dept").alias("facet"), "value", "position")
    return loc.unionByName(dep).select("facet", "value", F.col("position").cast("int").alias("position"))


def max_value(series: DataFrame, value: str = "value") -> DataFrame:
    """One row: the largest non-NULL, non-NaN value (NULL if none)."""
    v = F.col(value)
    return series.agg(F.max(F.when(~F.isnan(v), v)).alias("slice_max"))


def chart_series(
    report: DataFrame,
    location: str | None = None,
    dept: str | None = None,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """The data behind the chart: slice, unpivot, order, attach the slice maximum."""
    # Report rows are numbered first; their bands then follow by arithmetic.
    sliced = sort_report(slice_report(report, location, dept)).withColumnRenamed("position", "_row")
    series = unpivot_bands(sliced, keys=("location", "dept", "_row"), bands=bands, with_bounds=False)
    top = max_value(series).withColumn("_one", F.lit(1))
    # The maximum is a single row, so this join broadcasts one row.
    with_max = series.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one").drop("_one")
    position = ((F.col("_row") - 1) * len(bands.labels) + F.col("band_index") + 1).alias("position")
    return with_max.select("location", "dept", "band", "band_index", "value", "slice_max", position)
