"""The band report as a CSV file, written and read back losslessly.

Empty bands are written as ``NaN`` and read back as NULL.  Keys are written
exactly as stored: the writer's default whitespace trimming is turned off, and
fields holding commas or quotes are quoted with doubled quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempbands.functions import DEFAULT_BANDS, Bands

KEY_COLUMNS = ("location", "dept")

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}


def report_schema(bands: Bands = DEFAULT_BANDS, keys: Sequence[str] = KEY_COLUMNS) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    fields += [T.StructField(label, T.DoubleType()) for label in bands.labels]
    return T.StructType(fields)


def write_report(
    report: DataFrame,
    path: str,
    header: bool = False,
    single_file: bool = True,
    keys: Sequence[str] = KEY_COLUMNS,
) -> str:
    """Write a wide report as CSV; fails if ``path`` exists.

    ``single_file`` gathers the finished report into one part file.  The
    report is already aggregated (a row per location and department), and the
    shuffle to one partition happens after the aggregation, so only the final
    file write runs as a single task.
    """
    measures = [c for c in report.columns if c not in keys]
    out = report.select(
        *keys, *[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in measures]
    )
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", header).csv(path)
    return path


def read_report(
    spark: SparkSession,
    path: str,
    header: bool = True,
    bands: Bands = DEFAULT_BANDS,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Read a wide report CSV back with typed band columns; NaN and blanks are NULL.

    A headed file is read by its header names; a headerless one by the
    band layout's column names.
    """
    schema = report_schema(bands, keys)
    reader = spark.read.options(**CSV_OPTIONS).option("header", header).option("enforceSchema", False)
    raw = reader.schema(schema).csv(path)
    measures = [c for c in raw.columns if c not in keys]
    return raw.select(*keys, *[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in measures])


def read_report_long(spark: SparkSession, path: str, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Read a headed report CSV with any measure columns into typed long rows.

    Every header column other than the keys is a measure, in header order.
    One row per data line and measure: ``measure``, 1-based ``position`` and
    ``value`` (NaN, blank or non-numeric text become NULL).
    """
    raw = spark.read.options(**CSV_OPTIONS).option("header", True).option("inferSchema", False).csv(path)
    measures = [c for c in raw.columns if c not in keys]
    cells = []
    for i, name in enumerate(measures, start=1):
        value = F.col(f"`{name}`").try_cast("double")
        cells.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.lit(i).alias("position"),
                F.when(~F.isnan(value), value).alias("value"),
            )
        )
    long = raw.select(*keys, F.explode(F.array(*cells)).alias("_m"))
    return long.select(*keys, "_m.measure", "_m.position", "_m.value")
