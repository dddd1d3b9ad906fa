"""Viewer orderings and a distributed 1-based position.

A global ``row_number()`` window moves every row into one task.  Instead
``with_position`` range-partitions the rows by the sort keys, numbers them
within each partition, and adds the row counts of the preceding partitions.
Only one row per partition meets in a single task, so the cost does not grow
with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempbands.functions import ALL, dept_order_keys
from tempbands.session import durable


def location_order_keys(c="location") -> list[Column]:
    """Locations in code-point order (byte order of UTF-8), NULL last."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.asc_nulls_last()]


def location_facet_order_keys(c="location") -> list[Column]:
    """As ``location_order_keys`` with the ``ALL`` wildcard first."""
    col = F.col(c) if isinstance(c, str) else c
    return [F.when(col == F.lit(ALL), 0).otherwise(1), col.asc_nulls_last()]


def report_order_keys(location="location", dept="dept") -> list[Column]:
    """Viewer order of report rows: by location, then department."""
    return location_order_keys(location) + dept_order_keys(dept)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``; rows come out sorted.

    The order must be total (no ties) for positions to be deterministic.
    """
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Stored once: counting and numbering must see the same partitions, and a
    # second range shuffle would draw other boundaries.
    tagged = durable(
        ranged.withColumn("_pos_part", F.spark_partition_id()).withColumn("_pos_id", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id keeps the partition number in the upper 31
    # bits and the row number within the partition in the lower 33 bits.
    row = F.col("_pos_id") - F.shiftleft(F.col("_pos_part").cast("long"), 33)
    counts = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    preceding = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pos_part", F.coalesce(F.sum("_pos_n").over(preceding), F.lit(0)).alias("_pos_offset")
    )
    # One row per partition: a size bounded by the partition count, not the data.
    numbered = tagged.join(F.broadcast(offsets), "_pos_part")
    return numbered.select(*df.columns, (F.col("_pos_offset") + row + 1).alias(name)).sortWithinPartitions(name)
