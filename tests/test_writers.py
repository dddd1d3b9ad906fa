"""Upserts, incremental refresh, streaming, report files and published tables."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tempbands.operators.enrich import sales_with_temperature
from tempbands.plans import io
from tempbands.sinks.publish import publish_table
from tempbands.sinks.upsert import PART, read_table
from tempbands.sources.report_csv import read_report, read_report_long, write_report
from tempbands.sources.tables import DAILY_SALES, READINGS
from tempbands.streaming import ingest
from tests.builders import hand_tables, ts
from tests.compare import sorted_rows


def test_streaming_ingest_restarts_without_duplicates(spark, scratch):
    t = hand_tables(spark)
    landing = os.path.join(scratch, "landing")
    t["daily_sales"].where(F.col("store_id") <= 2).coalesce(1).write.parquet(landing, mode="append")
    out = os.path.join(scratch, "out")

    def run():
        queries = ingest.start_ingest(
            spark.readStream.schema(DAILY_SALES).parquet(landing),
            lambda df: ingest.sales_with_reason(df, t["stores"]),
            os.path.join(out, "clean"),
            os.path.join(out, "quarantine"),
            os.path.join(out, "_checkpoints"),
        )
        for q in queries:
            q.awaitTermination()

    run()
    t["daily_sales"].where(F.col("store_id") > 2).coalesce(1).write.parquet(landing, mode="append")
    run()
    run()
    clean = spark.read.parquet(os.path.join(out, "clean"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert clean.count() + quarantined.count() == t["daily_sales"].count()
    assert {r.reason for r in quarantined.collect()} == {"unknown_store"}


# Keys made up for the test, with commas, quotes and outer spaces.
ODD_KEYS = [(' Comma, "quoted" ', "1"), ("trailing ", "ALL"), ("plain", None)]


def test_report_csv_round_trip_keeps_keys_and_empty_bands(spark, scratch):
    from tempbands.sources.report_csv import report_schema

    rows = [(loc, dept, *([1.5] + [None] * 11)) for loc, dept in ODD_KEYS]
    report = spark.createDataFrame(rows, report_schema())
    path = os.path.join(scratch, "report")
    write_report(report, path, header=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    assert sorted_rows(read_report(spark, path, header=True)) == sorted_rows(report)
    with pytest.raises(Exception):
        write_report(report, path, header=True)


def test_read_report_long_with_any_measures(spark, scratch):
    path = os.path.join(scratch, "measures.csv")
    with open(path, "w") as fh:
        fh.write("location,dept,age 0-9,b,c\n")
        fh.write('"X, Y",1,3.5,NaN,oops\n')
        fh.write("Z,ALL,,2,-1\n")
    got = {(r.location, r.measure): (r.position, r.value) for r in read_report_long(spark, path).collect()}
    assert got[("X, Y", "age 0-9")] == (1, 3.5)
    assert got[("X, Y", "b")] == (2, None) and got[("X, Y", "c")] == (3, None)
    assert got[("Z", "age 0-9")] == (1, None) and got[("Z", "c")] == (3, -1.0)


def test_batch_job_argument_count_and_single_headerless_file(spark, scratch, small_dir, monkeypatch):
    assert io.main([]) == 2
    assert io.main(["a", "b"]) == 2
    out = os.path.join(scratch, "job")
    rows = io.band_report_job(spark, small_dir, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert not fh.readline().startswith("location,")
    from tempbands.plans.report import band_report

    assert sorted_rows(rows) == sorted_rows(band_report(spark, small_dir))


def test_publish_replaces_whole_and_survives_a_failed_run(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    publish_table(spark, first, "published_test", scratch)
    publish_table(spark, second, "published_test", scratch)
    assert sorted_rows(spark.table("published_test")) == [(2, "b"), (3, "c")]
    failing = second.select((F.col("k") / F.lit(0)).cast("int").alias("k"), "v")
    with pytest.raises(Exception):
        publish_table(spark, failing.where(F.raise_error(F.lit("boom")).isNull()), "published_test", scratch)
    assert sorted_rows(spark.table("published_test")) == [(2, "b"), (3, "c")]
    publish_table(spark, second, "published_test", scratch)
    assert sorted_rows(spark.table("published_test")) == [(2, "b"), (3, "c")]


def test_batch_job_command_line(spark, scratch, small_dir, monkeypatch):
    monkeypatch.setenv(io.SOURCE_DIR_ENV, small_dir)
    out = os.path.join(scratch, "cli")
    assert io.main([out]) == 0
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    with pytest.raises(Exception):
        io.main([out])


def test_streamed_daily_temperature_takes_late_readings(spark, scratch):
    from tempbands.streaming import temperature

    t = hand_tables(spark)
    landing = os.path.join(scratch, "landing")
    t["readings"].coalesce(1).write.parquet(landing, mode="append")
    table = os.path.join(scratch, "table")
    checkpoint = os.path.join(scratch, "_checkpoint")

    def run():
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(landing)
        q = (
            temperature.daily_state_stream(stream, t["stations"])
            .writeStream.outputMode("update")
            .foreachBatch(temperature.upsert_updates(table))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        fields = temperature.daily_state_stream(t["readings"], t["stations"]).schema.fields
        schema = T.StructType([*fields, T.StructField("_epoch", T.LongType())])
        state = read_table(spark, table, schema)
        return {
            (r.location, r.date): (r.readings, r.mean_k)
            for r in temperature.temperature_from_state(state.drop(PART, "_epoch")).collect()
        }

    first = run()
    assert first[("AA North", "20200101")] == (3, pytest.approx(272.0))
    late = spark.createDataFrame([("S2", "20200101", "TMIN", 264.0, ts("2020-03-01", 6))], READINGS)
    late.coalesce(1).write.parquet(landing, mode="append")
    second = run()
    assert second[("AA North", "20200101")] == (4, pytest.approx(270.0))
    assert run() == second
