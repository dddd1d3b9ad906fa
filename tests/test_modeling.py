"""Sampling, the held-out sales model and location clusters."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tempbands.plans import modeling
from tempbands.plans.report import band_report
from tests.compare import sorted_rows


def test_sampling_everything_gives_the_full_report(spark, small_dir):
    full = modeling.band_report_sampled(spark, small_dir, fraction=1.0)
    assert sorted_rows(full) == sorted_rows(band_report(spark, small_dir))


def test_sample_is_a_subset_of_the_report_keys(spark, small_dir):
    sampled = {(r.location, r.dept) for r in modeling.band_report_sampled(spark, small_dir, 0.2).collect()}
    keys = {(r.location, r.dept) for r in band_report(spark, small_dir).collect()}
    assert sampled and sampled <= keys


def test_model_beats_the_training_mean_on_later_days(spark, small_dir):
    scored = modeling.sales_temperature_model(spark, small_dir)
    assert scored.count() > 0
    rows = modeling.model_rows(modeling.joined_sales(spark, small_dir))
    train_mean = rows.where(F.col("day") < F.lit(modeling.SPLIT_DAY)).agg(F.avg("sales")).first()[0]
    errors = scored.agg(
        F.avg((F.col("prediction") - F.col("sales")) ** 2).alias("model"),
        F.avg((F.lit(train_mean) - F.col("sales")) ** 2).alias("baseline"),
    ).first()
    assert math.sqrt(errors.model) < 0.8 * math.sqrt(errors.baseline)


def test_departments_that_start_late_are_predicted(spark, small_dir, monkeypatch):
    joined = modeling.joined_sales(spark, small_dir)
    late = joined.where(F.col("date") >= "20150701").limit(50).withColumn("dept", F.lit("made-up late department"))
    monkeypatch.setattr(modeling, "joined_sales", lambda *_: joined.unionByName(late))
    scored = modeling.sales_temperature_model(spark, small_dir).where(F.col("dept") == "made-up late department")
    found = scored.agg(F.count("*"), F.count("prediction")).first()
    assert tuple(found) == (late.where("sales is not null").count(),) * 2 and found[0] > 0


def test_clusters_cover_each_location_once_and_repeat(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.01")
    first = modeling.location_weather_clusters(spark, folder, k=2)
    rows = first.collect()
    locations = [r.location for r in rows]
    assert len(locations) == len(set(locations)) > 0
    assert all(0 <= r.cluster < 2 and len(r.profile) == 12 for r in rows)
    second = modeling.location_weather_clusters(spark, folder, k=2)
    assert sorted((r.location, r.cluster) for r in rows) == sorted((r.location, r.cluster) for r in second.collect())
