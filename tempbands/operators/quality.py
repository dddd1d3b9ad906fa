"""Data-quality checks and quarantine reasons for the source tables.

Existence checks join against the distinct keys of a dimension table, which
Catalyst broadcasts while it is small and shuffles otherwise.  Row-level
checks are plain column predicates evaluated in the scan's code-generated
stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempbands.functions import (
    MAX_DEPT,
    MAX_KELVIN,
    MIN_DEPT,
    MIN_KELVIN,
    VALID_OBS_TYPES,
    valid_date_text,
)

READINGS_COLUMNS = ("station_id", "date", "obs_type", "obs_value", "loaded_at")
SALES_COLUMNS = ("store_id", "dept", "date", "sales", "loaded_at")


def _flag_known(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(keys.withColumn(flag, F.lit(True)), key, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def valid_obs_type(c="obs_type") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(*VALID_OBS_TYPES), F.lit(False))


def out_of_range(c="obs_value") -> Column:
    v = F.col(c) if isinstance(c, str) else c
    return v.isNotNull() & ~F.isnan(v) & ((v < F.lit(MIN_KELVIN)) | (v > F.lit(MAX_KELVIN)))


def readings_with_reason(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with the first failing check as ``reason`` (NULL when clean).

    Order: unknown_station, bad_date, bad_type, null_value, nan_value,
    out_of_range.
    """
    flagged = _flag_known(readings, "station_id", stations, "station_id", "_known")
    v = F.col("obs_value")
    reason = (
        F.when(~F.col("_known"), F.lit("unknown_station"))
        .when(~valid_date_text("date"), F.lit("bad_date"))
        .when(~valid_obs_type(), F.lit("bad_type"))
        .when(v.isNull(), F.lit("null_value"))
        .when(F.isnan(v), F.lit("nan_value"))
        .when(out_of_range(), F.lit("out_of_range"))
    )
    return flagged.select(*READINGS_COLUMNS, reason.alias("reason"))


def sales_with_reason(daily_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales rows with the first failing check as ``reason`` (NULL when clean).

    Order: unknown_store, null_dept, bad_dept, null_sales.  Zero and negative
    sales are valid.
    """
    flagged = _flag_known(daily_sales, "store_id", stores, "store", "_known")
    dept = F.col("dept")
    reason = (
        F.when(~F.col("_known"), F.lit("unknown_store"))
        .when(dept.isNull(), F.lit("null_dept"))
        .when((dept < MIN_DEPT) | (dept > MAX_DEPT), F.lit("bad_dept"))
        .when(F.col("sales").isNull(), F.lit("null_sales"))
    )
    return flagged.select(*SALES_COLUMNS, reason.alias("reason"))


def clean_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return readings_with_reason(readings, stations).where(F.col("reason").isNull()).drop("reason")


def clean_sales(daily_sales: DataFrame, stores: DataFrame) -> DataFrame:
    return sales_with_reason(daily_sales, stores).where(F.col("reason").isNull()).drop("reason")


def _check_rows(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """One-row aggregate of check counts to one row per check."""
    cells = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failing_rows")) for c in checks]
    long = counts.select(F.explode(F.array(*cells)).alias("c"), F.col("total_rows").cast("long"))
    return long.select(F.lit(table).alias("table_name"), "c.check_name", "c.failing_rows", "total_rows")


def _repeat_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows grouped by all their columns with a multiplicity ``_n``.

    NULLs group with NULLs and NaN with NaN, so ``sum(_n - 1)`` counts
    repeated rows.  Every later check weighs groups by ``_n``.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))


def _repeated_key(k: Column) -> Column:
    return F.coalesce(F.sum(F.when(k > 1, k)), F.lit(0))


def validate_sources(
    stores: DataFrame, daily_sales: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Rows failing each data-quality check, one row per table and check.

    Each table is read once, and its repeated keys and rows are found without
    self-joins.  Facts are shuffled before they are compared, so the memory of a
    task goes by the size of a shuffle partition, not of an input file.
    """
    n = F.col("_n")

    by_store = stores.groupBy("store").agg(
        F.count(F.lit(1)).alias("_k"), F.count(F.when(F.col("location").isNull(), 1)).alias("_null")
    )
    stores_counts = by_store.agg(
        F.sum("_k").alias("total_rows"),
        F.sum("_null").alias("null_location"),
        _repeated_key(F.col("_k")).alias("repeated_key"),
    )
    out = _check_rows("stores", stores_counts, ["null_location", "repeated_key"])

    # Nearly every sales row has a key of its own.  One shuffle and one sort bring repeats together;
    # groups would take several times the rows' memory.
    same_key = Window.partitionBy("store_id", "dept", "date")
    same_row = Window.partitionBy(*SALES_COLUMNS).orderBy("loaded_at")
    sales_rows = daily_sales.repartition("store_id", "dept", "date").select(
        "*", F.row_number().over(same_row).alias("_nth"), F.count(F.lit(1)).over(same_key).alias("_k")
    )
    count_if = lambda condition: F.count(F.when(condition, 1))
    sales_counts = _flag_known(sales_rows, "store_id", stores, "store", "_known").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(~F.col("_known")).alias("unknown_store"),
        count_if(F.col("dept").isNull()).alias("null_dept"),
        count_if(F.col("sales").isNull()).alias("null_sales"),
        count_if(F.col("_nth") > 1).alias("repeated_row"),
        count_if(F.col("_k") > 1).alias("repeated_key"),
    )
    out = out.unionByName(
        _check_rows(
            "daily_sales",
            sales_counts,
            ["unknown_store", "null_dept", "null_sales", "repeated_row", "repeated_key"],
        )
    )

    by_station = stations.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_k"), F.count(F.when(F.col("state").isNull(), 1)).alias("_null")
    )
    stations_counts = by_station.agg(
        F.sum("_k").alias("total_rows"),
        F.sum("_null").alias("null_state"),
        _repeated_key(F.col("_k")).alias("repeated_key"),
    )
    out = out.unionByName(_check_rows("stations", stations_counts, ["null_state", "repeated_key"]))

    reading_groups = _flag_known(
        _repeat_counts(readings.repartition("station_id", "date"), list(READINGS_COLUMNS)), "station_id", stations, "station_id", "_known"
    )
    v = F.col("obs_value")
    readings_counts = reading_groups.agg(
        F.sum(n).alias("total_rows"),
        F.sum(F.when(~F.col("_known"), n).otherwise(0)).alias("unknown_station"),
        F.sum(F.when(~valid_date_text("date"), n).otherwise(0)).alias("bad_date"),
        F.sum(F.when(~valid_obs_type(), n).otherwise(0)).alias("bad_type"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("null_value"),
        F.sum(F.when(F.isnan(v), n).otherwise(0)).alias("nan_value"),
        F.sum(F.when(out_of_range(), n).otherwise(0)).alias("out_of_range"),
        F.sum(n - 1).alias("repeated_row"),
    )
    out = out.unionByName(
        _check_rows(
            "readings",
            readings_counts,
            ["unknown_station", "bad_date", "bad_type", "null_value", "nan_value", "out_of_range", "repeated_row"],
        )
    )
    return out.select(
        "table_name",
        "check_name",
        F.coalesce("failing_rows", F.lit(0)).cast("long").alias("failing_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
    )
