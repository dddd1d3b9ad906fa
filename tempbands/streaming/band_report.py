"""The band report maintained continuously from sales and readings streams.

Both fact tables are read as streams and tagged into one stream; each
micro-batch is folded into ``plans.incremental.BandReportState``, which keeps
additive location-day state, re-bands only the days the micro-batch touches
(so a late reading moves sales counted earlier) and commits a new report
snapshot under the micro-batch id.  A micro-batch replayed after a restart is
recognised by its id and skipped, so nothing counts twice; nothing is dropped
for lateness, because no watermark discards state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempbands.plans.incremental import BandReportState
from tempbands.plans.report import BAND_REPORT_SQL
from tempbands.session import work_path
from tempbands.sources.replay import replay
from tempbands.sources.tables import read_source, read_source_stream


STREAMING_BAND_REPORT_SQL = BAND_REPORT_SQL


def tagged_stream(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """One stream of both fact tables: a kind tag and the columns that the report needs of either kind."""
    s = sales.select(F.lit("sale").alias("kind"), "store_id", "dept", "date", "sales")
    r = readings.select(F.lit("reading").alias("kind"), "station_id", F.col("date").alias("date_text"), "obs_value")
    return s.unionByName(r, allowMissingColumns=True)


def fold_into(state: BandReportState):
    """A ``foreachBatch`` function folding each micro-batch into ``state``."""

    def fold(batch: DataFrame, epoch: int) -> None:
        state.apply(
            batch.where(F.col("kind") == "sale").select("store_id", "dept", "date", "sales"),
            batch.where(F.col("kind") == "reading").select("station_id", F.col("date_text").alias("date"), "obs_value"),
            [f"epoch-{epoch:012d}"],  # ids sort in the order of the batches
        )

    return fold


def advance_report(state: BandReportState, landing: str, checkpoint: str) -> None:
    """Fold the sales and readings that arrived in ``landing`` since the last call into the report.

    All progress is kept under ``checkpoint`` and in the state, so a stopped call is
    simply repeated.
    """
    sales = read_source_stream(state.spark, landing, "daily_sales", bytes_per_trigger=None)
    readings = read_source_stream(state.spark, landing, "readings", bytes_per_trigger=None)
    query = (
        tagged_stream(sales, readings)
        .writeStream.foreachBatch(fold_into(state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_band_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream both fact tables in load order, in several micro-batches, and return the maintained report.

    ``out_dir`` must be new.
    """
    out_dir = out_dir or work_path(spark, "band_report_stream")
    state = BandReportState(
        spark, os.path.join(out_dir, "state"), read_source(spark, data_dir, "stores"), read_source(spark, data_dir, "stations")
    )
    facts = {name: read_source(spark, data_dir, name) for name in ("daily_sales", "readings")}
    checkpoint = os.path.join(out_dir, "_checkpoint")
    replay(facts, os.path.join(out_dir, "landing"), lambda landing: advance_report(state, landing, checkpoint))
    return state.report()
