"""The source tables and their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("location", T.StringType()),
    ]
)

DAILY_SALES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("dept", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("sales", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("obs_type", T.StringType()),
        T.StructField("obs_value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRECIPITATION = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("precip_mm", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "stores": STORES,
    "daily_sales": DAILY_SALES,
    "stations": STATIONS,
    "readings": READINGS,
    "precipitation": PRECIPITATION,
}

# What the band report needs; rain is only read where it is asked for.
REPORT_SOURCES = ("stores", "daily_sales", "stations", "readings")

MICRO_BATCH_BYTES = 512 * 1024 * 1024


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Verify declared columns and types, then project to them in declared order.

    Extra columns are ignored (and never read, thanks to column pruning).
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table: the local folder ``<dir>/<name>`` if there is one, else ``<dir>/<name>.parquet``."""
    folder = os.path.join(data_dir, name)
    return folder if "://" not in data_dir and os.path.isdir(folder) else f"{folder}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from Parquet, checked against its schema."""
    declared = SOURCE_SCHEMAS[name]
    return check_schema(spark.read.parquet(table_path(data_dir, name)), declared, name)


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four tables of the band report, keyed by name."""
    return {name: read_source(spark, data_dir, name) for name in REPORT_SOURCES}


def stream_path(data_dir: str, name: str) -> str:
    """Path for a file stream of a source table.

    A folder (a landing area receiving new files) is streamed as is.  A file
    stream needs a folder or a pattern, so a single file is streamed through a
    pattern that matches exactly that file.
    """
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_source_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int | None = MICRO_BATCH_BYTES) -> DataFrame:
    """A source table as a file stream with its declared schema.

    A micro-batch takes about ``bytes_per_trigger`` of files, one file at least, so that many small
    files don't make many micro-batches; without it, all files that have arrived.
    """
    stream = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if bytes_per_trigger:
        stream = stream.option("maxBytesPerTrigger", bytes_per_trigger)
    return stream.parquet(stream_path(data_dir, name))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name DataFrames as temporary views so SQL can refer to them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register ``tables`` as views and run ``query`` over them with Spark SQL."""
    register_views(spark, tables)
    return spark.sql(query)
