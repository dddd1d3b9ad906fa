"""Reading whole source tables from a relational database in parallel ranges."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

USER_ENV = "TEMPBANDS_JDBC_USER"
PASSWORD_ENV = "TEMPBANDS_JDBC_PASSWORD"


def connection_properties(
    user: str | None = None, password: str | None = None, driver: str | None = None, **extra: str
) -> dict[str, str]:
    """JDBC properties; credentials come from arguments or the environment."""
    props = dict(extra)
    user = user if user is not None else os.environ.get(USER_ENV)
    password = password if password is not None else os.environ.get(PASSWORD_ENV)
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Minimum and maximum of ``column``, computed by the database (one row)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower_bound=None,
    upper_bound=None,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Load a whole table, in ``num_partitions`` parallel range queries.

    Spark's range split gives the first range every value below its upper
    stride (and NULLs) and the last every value above its lower stride, so
    rows outside the bounds are neither lost nor repeated.  Without bounds,
    the database's own minimum and maximum are used.
    """
    props = dict(properties or connection_properties())
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        if lo is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
    if upper_bound <= lower_bound:
        upper_bound = lower_bound + 1
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
