"""Report files, the batch job and table publication."""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from tempbands.functions import DEFAULT_BANDS
from tempbands.operators.aggregate import band_report_from_rows
from tempbands.operators.enrich import banded_rows, sales_with_temperature
from tempbands.plans.report import BAND_REPORT_SQL, band_report
from tempbands.session import build_session, work_path
from tempbands.sinks.publish import publish_table
from tempbands.sources.report_csv import read_report, read_report_long, write_report
from tempbands.sources.tables import read_sources

SOURCE_DIR_ENV = "TEMPBANDS_SOURCE_DIR"

EXPORT_REPORT_CSV_SQL = BAND_REPORT_SQL
BAND_REPORT_JOB_SQL = BAND_REPORT_SQL
PUBLISH_REPORT_TABLE_SQL = BAND_REPORT_SQL

READ_REPORT_CSV_SQL = "WITH report AS (" + BAND_REPORT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT location, dept, '{label}' AS measure, {i} AS position, {label} AS value FROM report"
    for i, label in enumerate(DEFAULT_BANDS.labels, start=1)
)


def export_report_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the band report to one headed CSV file and read it back."""
    path = path or work_path(spark, "band_report_csv")
    write_report(band_report(spark, data_dir), path, header=True)
    return read_report(spark, path, header=True)


def read_report_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Band report written as a headed CSV, read back as typed long rows."""
    path = path or work_path(spark, "band_report_csv")
    write_report(band_report(spark, data_dir), path, header=True)
    return read_report_long(spark, path)


def run_band_report_job(spark: SparkSession, sources: dict[str, DataFrame], output_path: str) -> str:
    """Build the band report from the four sources and write one headerless CSV file."""
    rows = sales_with_temperature(sources["daily_sales"], sources["stores"], sources["stations"], sources["readings"])
    return write_report(band_report_from_rows(banded_rows(rows)), output_path, header=False)


def band_report_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The batch job over a Parquet source folder; returns the written file's rows."""
    output_path = output_path or work_path(spark, "band_report_job")
    run_band_report_job(spark, read_sources(spark, data_dir), output_path)
    return read_report(spark, output_path, header=False)


def publish_report_table(
    spark: SparkSession, data_dir: str, name: str = "band_report", root: str | None = None
) -> DataFrame:
    """Publish the band report as table ``name``, replacing the previous version whole."""
    root = root or work_path(spark, "published")
    return publish_table(spark, band_report(spark, data_dir), name, root)


USAGE = "usage: python -m tempbands OUTPUT_PATH   (sources: $TEMPBANDS_SOURCE_DIR)"


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m tempbands OUTPUT_PATH``.

    Reads the four source tables (Parquet) from ``$TEMPBANDS_SOURCE_DIR``,
    builds the band report and writes it as one headerless CSV part file.
    Exits with status 2 on a wrong argument count, and fails if the output
    path already exists.
    """
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print(USAGE, file=sys.stderr)
        return 2
    source_dir = os.environ.get(SOURCE_DIR_ENV)
    if not source_dir:
        print(f"{SOURCE_DIR_ENV} must name the folder holding the source tables", file=sys.stderr)
        return 2
    spark = build_session(app_name="tempbands-band-report")
    run_band_report_job(spark, read_sources(spark, source_dir), args[0])
    return 0
