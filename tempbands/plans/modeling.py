"""Exploration and learning on top of the banded sales rows.

* ``band_report_sampled``: a quick report on a random fraction of sales rows;
* ``sales_temperature_model``: a distributed linear model of daily sales from the
  usual level of the department at its location, temperature (with a
  per-department slope) and weekday, trained on earlier days and scored on later ones;
* ``location_weather_clusters``: k-means over each location's band profile
  (band mean over overall mean), grouping places that respond alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempbands.functions import ALL, DEFAULT_BANDS
from tempbands.operators.aggregate import band_report_from_rows, band_stats
from tempbands.operators.analysis import band_lift
from tempbands.operators.enrich import banded_rows, sales_with_temperature
from tempbands.plans.report import joined_sales
from tempbands.session import durable
from tempbands.sources.tables import read_sources

SPLIT_DAY = dt.date(2015, 7, 1)
LEVEL_PRIOR_ROWS = 10.0  # rows that the department's overall mean counts for in a location's level


def band_report_sampled(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Band report over a Bernoulli sample of the sales rows.

    Sampling runs in the sales scan, before any shuffle, so the work after
    the scan shrinks with the fraction.  Weather is used in full, since
    sampling readings would change the daily means themselves.
    """
    src = read_sources(spark, data_dir)
    sales = src["daily_sales"].sample(withReplacement=False, fraction=fraction, seed=seed)
    rows = sales_with_temperature(sales, src["stores"], src["stations"], src["readings"])
    return band_report_from_rows(banded_rows(rows))


def model_rows(banded: DataFrame) -> DataFrame:
    """Rows usable for learning: known sales, finite temperature, a weekday."""
    t = F.col("temp_f")
    day = F.try_to_date(F.col("date"), "yyyyMMdd")
    return banded.where(
        F.col("sales").isNotNull() & F.col("dept").isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(float("inf")))
    ).select(
        "location",
        "dept",
        day.alias("day"),
        F.dayofweek(day).cast("string").alias("weekday"),
        "temp_f",
        F.col("sales").cast("double").alias("sales"),
    )


def usual_levels(train: DataFrame) -> DataFrame:
    """Mean sales of each department at each location (``level``), drawn to its overall mean where rows are few.

    Rows with a NULL location are the departments' overall means, for locations not
    seen in training; the one with a NULL department too is the mean of all rows.
    """
    stats = train.groupingSets([["location", "dept"], ["dept"], []], "location", "dept").agg(
        F.sum("sales").alias("total"), F.count("sales").alias("rows")
    )
    overall = stats.where("location is null").select("dept", (F.col("total") / F.col("rows")).alias("overall"))
    prior = F.lit(LEVEL_PRIOR_ROWS)
    level = F.when(F.col("location").isNull(), F.col("overall")).otherwise(
        (F.col("total") + prior * F.col("overall")) / (F.col("rows") + prior)
    )
    return stats.join(overall.withColumnRenamed("dept", "of_dept"), F.col("dept").eqNullSafe(F.col("of_dept"))).select(
        "location", "dept", level.alias("level")
    )


def with_level(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``level`` to rows; departments not seen in training get the mean of all training rows."""
    known = levels.where("location is not null")
    overall = levels.where("location is null and dept is not null").select("dept", F.col("level").alias("overall"))
    general = levels.where("location is null and dept is null").select(F.col("level").alias("general"))  # one row
    return (
        rows.join(overall, "dept", "left").join(known, ["location", "dept"], "left").crossJoin(F.broadcast(general))
        .withColumn("level", F.coalesce("level", "overall", "general")).drop("overall", "general")
    )


def sales_model_pipeline() -> Pipeline:
    """Level, department and weekday one-hot; temperature, its square, and their
    effect per department and in proportion to the level; least squares with light L2.

    Only departments and weekdays are indexed, so the model's width is fixed
    however many locations there are."""
    index = StringIndexer(inputCols=["dept", "weekday"], outputCols=["dept_i", "weekday_i"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["dept_i", "weekday_i"], outputCols=["dept_v", "weekday_v"], handleInvalid="keep")
    temp = VectorAssembler(inputCols=["temp_f", "temp_f2"], outputCol="temp_v")
    by_dept = Interaction(inputCols=["dept_v", "temp_v"], outputCol="dept_temp_v")
    by_level = Interaction(inputCols=["level", "temp_v"], outputCol="level_temp_v")
    features = VectorAssembler(
        inputCols=["level", "dept_v", "weekday_v", "temp_v", "dept_temp_v", "level_temp_v"], outputCol="features"
    )
    model = LinearRegression(featuresCol="features", labelCol="sales", regParam=1e-3, maxIter=50)
    return Pipeline(stages=[index, onehot, temp, by_dept, by_level, features, model])


def sales_temperature_model(spark: SparkSession, data_dir: str, split_day: dt.date = SPLIT_DAY) -> DataFrame:
    """Train on sales days before ``split_day`` and predict the later ones.

    Returns one row per held-out sales row, also of departments not seen in training:
    location, dept, day, weekday, temp_f, sales and prediction.
    """
    rows = model_rows(joined_sales(spark, data_dir)).withColumn("temp_f2", F.col("temp_f") * F.col("temp_f"))
    rows = durable(rows)  # every fitting step reads them
    train = rows.where(F.col("day") < F.lit(split_day))
    test = rows.where(F.col("day") >= F.lit(split_day))
    levels = durable(usual_levels(train))
    fitted = sales_model_pipeline().fit(with_level(train, levels))
    scored = fitted.transform(with_level(test, levels))
    return scored.select("location", "dept", "day", "weekday", "temp_f", "sales", "prediction")


def band_profiles(report_stats: DataFrame) -> DataFrame:
    """Per location: band mean over overall mean for each band (1.0 where empty)."""
    lifted = band_lift(report_stats.where(F.col("dept") == F.lit(ALL)))
    cells = [
        F.coalesce(F.max(F.when(F.col("band_index") == i, F.col("lift"))), F.lit(1.0)).alias(label)
        for i, label in enumerate(DEFAULT_BANDS.labels)
    ]
    return lifted.groupBy("location").agg(*cells)


def location_weather_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 11) -> DataFrame:
    """Cluster locations by their band profile with k-means.

    Returns location, cluster and the profile (one lift per band).  With fewer than
    ``k`` locations each is a cluster of its own.
    """
    profiles = durable(band_profiles(band_stats(joined_sales(spark, data_dir))))
    labels = list(DEFAULT_BANDS.labels)
    vectors = VectorAssembler(inputCols=labels, outputCol="features").transform(profiles)
    if vectors.count() > k:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
        clustered = model.transform(vectors)
    else:  # at most k rows
        clustered = vectors.withColumn("cluster", F.row_number().over(Window.orderBy("location")) - 1)
    return clustered.select(
        "location", F.col("cluster").cast("int").alias("cluster"), vector_to_array("features").alias("profile")
    )
