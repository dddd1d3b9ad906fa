"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tempbands.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``, from any store Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def gathered(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """All rows of ``parts`` (one at least), each written to the shared checkpoint folder before the next is made."""
    folder = None
    for part in parts:
        spark, schema = part.sparkSession, part.schema
        folder = folder or f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        part.write.mode("append").parquet(folder)
        del part  # and with it what its functions hold
    return spark.read.schema(schema).parquet(folder)
