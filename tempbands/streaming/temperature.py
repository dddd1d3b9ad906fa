"""Daily mean temperature per location, maintained from a stream of readings.

A streaming aggregation keeps, per state, station name and date text, the
reading count and the additive state of the mean; no watermark is set, so a
reading arriving any time later still updates its day.  Each micro-batch's
updated rows are upserted into a table (``sinks.upsert``), keyed by the
micro-batch id so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempbands.functions import DEFAULT_BANDS, Bands, band_index, kelvin_to_fahrenheit, location_key
from tempbands.functions.means import mean_from_state, mean_state
from tempbands.plans.report import DAILY_LOCATION_TEMPERATURE_SQL
from tempbands.session import work_path
from tempbands.sinks.upsert import PART, merge_latest, read_table
from tempbands.sources.replay import replay
from tempbands.sources.tables import read_source, read_source_stream

KEY = ("state", "name", "date")

STREAMING_DAILY_TEMPERATURE_SQL = DAILY_LOCATION_TEMPERATURE_SQL


def _partition():
    return F.concat(F.lit("m"), F.regexp_replace(F.substring("date", 1, 6), "[^0-9]", "_"))


def daily_state_stream(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Streaming aggregate: reading count and mean state per state, name and date."""
    located = readings.select("station_id", "date", "obs_value").join(
        stations.where(F.col("state").isNotNull() & F.col("name").isNotNull()), "station_id"
    )
    return located.groupBy(*KEY).agg(F.count(F.lit(1)).alias("readings"), *mean_state("obs_value"))


def upsert_updates(table_path: str):
    """A ``foreachBatch`` function that upserts updated aggregate rows."""

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("_epoch", F.lit(epoch).cast("long"))
        merge_latest(batch.sparkSession, table_path, rows, KEY, ("_epoch",), _partition(), [f"epoch-{epoch}"])

    return merge


def temperature_from_state(state: DataFrame, bands: Bands = DEFAULT_BANDS) -> DataFrame:
    mean_k = mean_from_state()
    temp_f = kelvin_to_fahrenheit(mean_k)
    return state.select(
        location_key("state", "name").alias("location"),
        *KEY,
        F.col("readings").cast("long").alias("readings"),
        mean_k.alias("mean_k"),
        temp_f.alias("temp_f"),
        band_index(temp_f, bands).alias("band_index"),
    )


def advance_temperature(spark: SparkSession, landing: str, stations: DataFrame, out_dir: str) -> DataFrame:
    """Take in the readings that arrived in ``landing`` since the last call; returns the table so far."""
    table = os.path.join(out_dir, "daily_temperature_state")
    aggregated = daily_state_stream(read_source_stream(spark, landing, "readings", bytes_per_trigger=None), stations)
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert_updates(table))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = T.StructType([*aggregated.schema.fields, T.StructField("_epoch", T.LongType())])
    state = read_table(spark, table, schema)
    state = spark.createDataFrame([], schema) if state is None else state.drop(PART)
    return temperature_from_state(state.drop("_epoch"))


def streaming_daily_temperature(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings in load order, in several micro-batches; returns daily mean temperature per location.

    ``out_dir`` must be new.
    """
    out_dir = out_dir or work_path(spark, "daily_temperature_stream")
    stations, landing = read_source(spark, data_dir, "stations"), os.path.join(out_dir, "landing")
    advance = lambda folder: advance_temperature(spark, folder, stations, out_dir)
    replay({"readings": read_source(spark, data_dir, "readings")}, landing, advance)
    return advance(landing)
