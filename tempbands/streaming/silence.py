"""Alerts for weather stations that stop reporting, while readings arrive as a stream.

Per station the stream's state holds when it was last heard of.  A timer on the stream's
clock fires once the allowed silence is over, and the alert is written then; when the
station reports again, a second row completes it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tempbands.functions import text_to_date
from tempbands.operators import quality
from tempbands.session import work_path
from tempbands.sources.replay import replay
from tempbands.sources.tables import read_source, read_source_stream

SILENT_HOURS = 72
EVENTS = "station_id string, last_seen long, alert_at long, resumed_at long"


def signs_of_life(readings: DataFrame, stations: DataFrame, most_hours: int = SILENT_HOURS) -> DataFrame:
    """When usable readings arrived that are at most ``most_hours`` old: ``station_id, loaded_at``.

    Readings delivered later don't show that a station works now.  Age counts from 00:00 UTC of the reading's day.
    """
    seconds = F.unix_micros("loaded_at") - F.unix_date(text_to_date("date")).cast("long") * 86_400_000_000
    recent = (seconds >= 0) & (seconds <= most_hours * 3_600_000_000)
    return quality.clean_readings(readings, stations).where(recent).select("station_id", "loaded_at")


def watch(silence: int):
    """The stateful function: one station's new signs of life, or its timer, to rows of ``EVENTS``; all in microseconds."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (last,) = state.get if state.exists else (None,)
        found = []
        if state.hasTimedOut:
            found.append((key[0], last, last + silence, None))
            state.update((last,))
        else:
            for now in sorted(int(micros) for batch in batches for micros in batch["micros"]):
                if last is not None and now - last > silence:
                    found.append((key[0], last, last + silence, now))
                last = now if last is None else max(last, now)
            state.update((last,))
            # Fires once the clock has passed it, which it cannot have yet.
            state.setTimeoutTimestamp(max((last + silence) // 1000, state.getCurrentWatermarkMs() + 1))
        if found:
            rows = pd.DataFrame(found, columns=["station_id", "last_seen", "alert_at", "resumed_at"])
            yield rows.astype({"resumed_at": "Int64"})

    return step


def advance_alerts(spark: SparkSession, landing: str, stations: DataFrame, out_dir: str, hours: int = SILENT_HOURS) -> DataFrame:
    """Take in the readings that arrived in ``landing`` since the last call; returns all silences so far.

    Rows may arrive in any order within one call, but not before those of earlier calls.  A stopped
    run continues from its checkpoint; the file sink keeps each alert once.
    """
    signs = signs_of_life(read_source_stream(spark, landing, "readings", bytes_per_trigger=None), stations, hours)
    timed = signs.withWatermark("loaded_at", "0 seconds").withColumn("micros", F.unix_micros("loaded_at"))
    events = timed.groupBy("station_id").applyInPandasWithState(
        watch(hours * 3_600_000_000), EVENTS, "last_seen long", "append", GroupStateTimeout.EventTimeTimeout
    )
    events = events.select("station_id", *[F.timestamp_micros(c).alias(c) for c in events.columns[1:]])
    alerts = os.path.join(out_dir, "alerts")
    events.writeStream.format("parquet").option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(
        availableNow=True
    ).start(alerts).awaitTermination()
    written = spark.read.schema(events.schema).parquet(alerts)
    return written.groupBy("station_id", "last_seen", "alert_at").agg(F.max("resumed_at").alias("resumed_at"))


def silent_station_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings in load order and return every silence of a station, with when it ended.

    ``out_dir`` must be new; alerts are written to its folder ``alerts`` as they are raised.
    """
    out_dir = out_dir or work_path(spark, "station_alerts")
    stations, landing = read_source(spark, data_dir, "stations"), os.path.join(out_dir, "landing")
    advance = lambda folder: advance_alerts(spark, folder, stations, out_dir)
    replay({"readings": read_source(spark, data_dir, "readings")}, landing, advance)
    return advance(landing)
