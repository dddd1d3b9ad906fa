"""Upserts into a partitioned Parquet table, restartable and idempotent.

A merge keeps, per key, the greatest row by an order (``latest_rows``) over
the rows already in the table and the incoming batch.  Only the partitions the
batch touches are read and rewritten (copy-on-write per partition), so a batch
costs the size of the partitions it touches, not of the table.

Rewritten partitions go to new folders; a single commit-log entry then makes
them live (see ``commit_log``).  Nothing is overwritten or deleted, so:

* readers see the table before or after a merge, never half of it;
* a merge stopped before its commit leaves the table as it was, and running
  it again gives the same table;
* a batch id already committed is skipped, and the latest-row rule is itself
  idempotent, so a repeated batch changes nothing.

Where many small batches arrive, ``append_batches`` is cheaper: every batch becomes
a part of its own, ``read_latest`` picks the latest row per key over all parts, and
``compact`` folds the parts into one from time to time.

Superseded folders stay on storage until an operator removes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempbands.operators.dedup import latest_rows
from tempbands.sinks.commit_log import append_commit, append_commits, committed_batches, live_parts, next_seq
from tempbands.sinks.files import write_partitioned

PART = "_part"
DATA_DIR = "data"


def _with_part(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != PART] + [T.StructField(PART, T.StringType())])


def read_table(
    spark: SparkSession, table_path: str, schema: T.StructType, parts: Sequence[str] | None = None
) -> DataFrame | None:
    """The live rows of the table (optionally of some parts only), or None."""
    live = live_parts(spark, table_path)
    if parts is not None:
        live = {p: path for p, path in live.items() if p in set(parts)}
    if not live:
        return None
    return spark.read.schema(_with_part(schema)).parquet(*sorted(live.values()))


def merge_latest(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition: Column,
    merge_ids: Sequence[str],
) -> bool:
    """Merge ``batch`` into the table at ``table_path``; False if already merged.

    ``partition`` computes a row's table partition from its key columns (for
    example its month), so one key always lives in one partition.
    ``merge_ids`` names the batches this merge covers; they commit together.
    """
    merge_ids = list(merge_ids)
    done = committed_batches(spark, table_path, merge_ids)
    if done.issuperset(merge_ids):
        return False
    columns = [c for c in batch.columns if c != PART]
    incoming = batch.select(*columns).withColumn(PART, partition.cast("string"))
    # One value per touched partition: bounded by the span a batch covers.
    touched = sorted(r[0] for r in incoming.select(PART).distinct().collect())
    existing = read_table(spark, table_path, batch.select(*columns).schema, parts=touched)
    if existing is not None:
        # Part folders are read as leaves, so the part is recomputed from the key.
        incoming = existing.select(*columns).withColumn(PART, partition.cast("string")).unionByName(incoming)
    merged = latest_rows(incoming, [*keys, PART], order)
    folder = os.path.join(table_path, DATA_DIR, f"{merge_ids[-1]}-{uuid.uuid4().hex[:8]}")
    # Rebalance by partition so each partition gets few files, sized by
    # adaptive execution (large partitions split, small ones coalesced).
    merged.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(folder)
    parts = {p: os.path.join(folder, f"{PART}={p}") for p in touched}
    append_commit(spark, table_path, next_seq(spark, table_path), merge_ids, parts)
    return True


def append_batches(
    spark: SparkSession,
    table_path: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    batch: Column,
    batch_ids: Sequence[str],
) -> list[str]:
    """Add batches to a table read with ``read_latest``; returns the ids added.

    ``batch`` computes each row's batch id.  Batches already committed are left
    out.  The others are written in one pass, each as its own part with one row per
    key, and get one commit each, in the order of ``batch_ids``.
    """
    done = committed_batches(spark, table_path, batch_ids)
    pending = [b for b in batch_ids if b not in done]
    if not pending:
        return []
    named = rows.withColumn(PART, batch.cast("string")).where(F.col(PART).isin(pending))
    folder = os.path.join(table_path, DATA_DIR, f"{pending[-1]}-{uuid.uuid4().hex[:8]}")
    _, paths = write_partitioned(latest_rows(named, [*keys, PART], order), PART, folder)
    commits = {b: {b: paths[b]} if b in paths else {} for b in pending}
    append_commits(spark, table_path, next_seq(spark, table_path), commits)
    return pending


def read_latest(
    spark: SparkSession, table_path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """The latest row per key over all parts of the table, or None."""
    rows = read_table(spark, table_path, schema)
    return None if rows is None else latest_rows(rows.drop(PART), keys, order)


def compact(spark: SparkSession, table_path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]) -> None:
    """Replace all parts of a table read with ``read_latest`` by one part that holds its latest rows."""
    parts = live_parts(spark, table_path)
    if len(parts) < 2:
        return
    folder = os.path.join(table_path, DATA_DIR, f"compacted-{uuid.uuid4().hex[:8]}")
    read_latest(spark, table_path, schema, keys, order).write.mode("errorifexists").parquet(folder)
    merged = {**dict.fromkeys(parts, ""), "compacted": folder}
    append_commit(spark, table_path, next_seq(spark, table_path), [os.path.basename(folder)], merged)
