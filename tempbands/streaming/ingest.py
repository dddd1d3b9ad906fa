"""Streaming ingestion: clean rows to one table, failing rows to quarantine.

Each output is a Parquet file sink with its own checkpoint.  File sinks log
the files of every committed micro-batch, and readers of the output folder
see only logged files, so a restarted query neither loses nor repeats rows.
The classification is a stream-static join with the dimension's distinct
keys plus column predicates.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempbands.operators.quality import readings_with_reason, sales_with_reason
from tempbands.plans.quality import READINGS_REASON_SQL, SALES_REASON_SQL
from tempbands.session import work_path
from tempbands.sources.tables import DAILY_SALES, READINGS, read_source, read_source_stream


STREAMING_SALES_INGEST_SQL = (
    f"SELECT store_id, dept, date, sales, loaded_at FROM ({SALES_REASON_SQL}) WHERE reason IS NULL"
)
STREAMING_READINGS_INGEST_SQL = (
    f"SELECT station_id, date, obs_type, obs_value, loaded_at FROM ({READINGS_REASON_SQL}) WHERE reason IS NULL"
)


def start_ingest(
    stream: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    clean_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the clean and the quarantine sink over one classified stream."""
    reasoned = classify(stream)
    queries = []
    for name, rows, path in (
        ("clean", reasoned.where(F.col("reason").isNull()).drop("reason"), clean_path),
        ("quarantine", reasoned.where(F.col("reason").isNotNull()), quarantine_path),
    ):
        writer = rows.writeStream.format("parquet").option(
            "checkpointLocation", os.path.join(checkpoint_root, name)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def streaming_sales_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest daily sales as a stream; returns the clean table."""
    out_dir = out_dir or work_path(spark, "sales_ingest")
    stores = read_source(spark, data_dir, "stores")
    clean = os.path.join(out_dir, "clean_daily_sales")
    _run(
        start_ingest(
            read_source_stream(spark, data_dir, "daily_sales"),
            lambda df: sales_with_reason(df, stores),
            clean,
            os.path.join(out_dir, "quarantined_daily_sales"),
            os.path.join(out_dir, "_checkpoints"),
        )
    )
    return spark.read.schema(DAILY_SALES).parquet(clean)


def streaming_readings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest readings as a stream; returns the clean table."""
    out_dir = out_dir or work_path(spark, "readings_ingest")
    stations = read_source(spark, data_dir, "stations")
    clean = os.path.join(out_dir, "clean_readings")
    _run(
        start_ingest(
            read_source_stream(spark, data_dir, "readings"),
            lambda df: readings_with_reason(df, stations),
            clean,
            os.path.join(out_dir, "quarantined_readings"),
            os.path.join(out_dir, "_checkpoints"),
        )
    )
    return spark.read.schema(READINGS).parquet(clean)
