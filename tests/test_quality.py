"""Quarantine reasons, text folding, latest rows and join-loss accounting on built rows."""

from __future__ import annotations

import unicodedata

from tempbands.functions import fold_text
from tempbands.operators import quality
from tempbands.operators.dedup import latest_daily_sales
from tempbands.sources import jdbc
from tests.builders import frames, hand_tables, ts


def test_reading_reasons_in_order(spark):
    stations = spark.createDataFrame([("S1", "AA", "X")], "station_id string, state string, name string")
    rows = [
        ("S9", "bad", "oops", None, ts("2020-01-02")),
        ("S1", "2020-01-01", "TMAX", 280.0, ts("2020-01-02")),
        ("S1", "", "TMAX", 280.0, ts("2020-01-02")),
        ("S1", "20200230", "TMAX", 280.0, ts("2020-01-02")),
        ("S1", "20200101", "tmax", 280.0, ts("2020-01-02")),
        ("S1", "20200101", "TMAX", None, ts("2020-01-02")),
        ("S1", "20200101", "TMAX", float("nan"), ts("2020-01-02")),
        ("S1", "20200101", "TMAX", 0.0, ts("2020-01-02")),
        ("S1", "20200101", "TMAX", 338.15, ts("2020-01-02")),
        ("S1", "20200229", "TOBS", 173.15, ts("2020-01-02")),
    ]
    schema = "station_id string, date string, obs_type string, obs_value double, loaded_at timestamp"
    readings = spark.createDataFrame(rows, schema)
    got = [r.reason for r in quality.readings_with_reason(readings, stations).collect()]
    assert sorted(got, key=str) == sorted(
        [
            "unknown_station",
            "bad_date",
            "bad_date",
            "bad_date",
            "bad_type",
            "null_value",
            "nan_value",
            "out_of_range",
            None,
            None,
        ],
        key=str,
    )


def test_sales_reasons_in_order(spark):
    t = frames(
        spark,
        [(1, "A"), (1, "A")],
        [],
        [],
        [
            (7, None, "2020-01-01", None, ts("2020-01-02")),
            (1, None, "2020-01-01", 5, ts("2020-01-02")),
            (1, 0, "2020-01-01", 5, ts("2020-01-02")),
            (1, 100, "2020-01-01", 5, ts("2020-01-02")),
            (1, 3, "2020-01-01", None, ts("2020-01-02")),
            (1, 3, "2020-01-01", -2, ts("2020-01-02")),
            (1, 99, "2020-01-01", 0, ts("2020-01-02")),
        ],
    )
    got = [r.reason for r in quality.sales_with_reason(t["daily_sales"], t["stores"]).collect()]
    assert got == ["unknown_store", "null_dept", "bad_dept", "bad_dept", "null_sales", None, None]


def test_fold_text(spark):
    # Place names made up for the test; one spells N with a combining tilde.
    decomposed = "IL Pe" + unicodedata.normalize("NFD", "ñ") + "a  Dam "
    df = spark.createDataFrame([(decomposed,), ("il PEÑA dam",), (None,)], "t string")
    got = [r.f for r in df.select(fold_text("t").alias("f")).collect()]
    assert got == ["IL PEÑA DAM", "IL PEÑA DAM", None]


def test_latest_sales_row_rules(spark):
    t = frames(
        spark,
        [],
        [],
        [],
        [
            (1, 1, "2020-01-01", 10, ts("2020-01-02")),
            (1, 1, "2020-01-01", 20, ts("2020-01-05")),
            (1, 1, "2020-01-01", 20, ts("2020-01-05")),
            (1, None, "2020-01-01", None, ts("2020-01-05")),
            (1, None, "2020-01-01", 4, ts("2020-01-05")),
        ],
    )
    got = {r.dept: (float(r.sales), r.loaded_at.day) for r in latest_daily_sales(t["daily_sales"]).collect()}
    assert got == {1: (20.0, 5), None: (4.0, 5)}


def test_jdbc_credentials_come_from_the_environment(monkeypatch):
    # User name and password made up for the test.
    monkeypatch.setenv(jdbc.USER_ENV, "reader")
    monkeypatch.setenv(jdbc.PASSWORD_ENV, "not-a-real-secret")
    props = jdbc.connection_properties()
    assert props == {"user": "reader", "password": "not-a-real-secret"}
    assert jdbc.connection_properties(user="other")["user"] == "other"


def test_validation_counts_add_up(spark, odd_dir):
    from tempbands.plans.quality import validate_source_tables

    rows = validate_source_tables(spark, odd_dir).collect()
    assert len(rows) == 16
    assert all(0 <= r.failing_rows <= r.total_rows for r in rows)
    assert {r.table_name for r in rows} == {"stores", "daily_sales", "stations", "readings"}


def test_folded_report_ignores_case_and_spacing(spark, scratch):
    import os

    from tempbands.plans.quality import band_report_folded_locations
    from tests.builders import HAND_READINGS, HAND_SALES, write_folder
    from tests.compare import sorted_rows

    clean = write_folder(hand_tables(spark), os.path.join(scratch, "clean"))
    # The same places spelled with other case and spacing, made up for the test.
    messy_stores = [(1, " aa  north"), (2, "AA North "), (3, "bb south"), (4, "CC Nowhere")]
    messy_stations = [("S1", "aa", "NORTH"), ("S2", "AA", "North"), ("S3", "BB", "South"), ("S4", "bb", "South")]
    messy = write_folder(
        frames(spark, messy_stores, messy_stations, HAND_READINGS, HAND_SALES), os.path.join(scratch, "messy")
    )
    want = sorted_rows(band_report_folded_locations(spark, clean))
    assert sorted_rows(band_report_folded_locations(spark, messy)) == want
    assert {r[0] for r in want} == {"AA NORTH", "BB SOUTH"}
