"""Consistent-hash sharding with bounded loads.

Keys and shards are hashed onto one ring.  Every shard owns many small arcs
(virtual nodes), so a key's first choice is the next shard clockwise, and adding
a shard takes over only the arcs in front of its own nodes.  Every shard also
has a fixed capacity.  Rows that find their shard full continue clockwise to the
next one with room, which makes the row counts of any two shards differ by one
at most, whatever the keys are.

The rows are only ever counted by ring point.  Where they overflow is settled on
those counts, a table bounded by the number of ring points.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RING_POINTS = 1 << 14
VIRTUAL_NODES = 128


def ring_arcs(shards: int, virtual_nodes: int = VIRTUAL_NODES, points: int = RING_POINTS) -> list[dict]:
    """Arcs of the ring: first and last point, and all shards in clockwise order from there."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()
            point = int.from_bytes(digest, "little") % points
            while point in owner:  # two nodes on one point: the later moves on
                point = (point + 1) % points
            owner[point] = shard
    nodes = sorted(owner)
    arcs = []
    # Walked backwards, so that the clockwise order of an arc follows from the next arc's.
    order = list(dict.fromkeys(owner[p] for p in nodes))
    for i in reversed(range(len(nodes))):
        shard = owner[nodes[i]]
        order = [shard, *(s for s in order if s != shard)]
        first = nodes[i - 1] + 1 if i else 0
        arcs.append({"first": first, "last": nodes[i], "clockwise": order})
    if nodes[-1] < points - 1:  # beyond the last node the ring starts again
        arcs.append({"first": nodes[-1] + 1, "last": points - 1, "clockwise": arcs[-1]["clockwise"]})
    return arcs


def _ring_table(spark, shards: int, virtual_nodes: int) -> DataFrame:
    """One row per ring point with its clockwise order of shards."""
    arcs = F.from_json(
        F.lit(json.dumps(ring_arcs(shards, virtual_nodes))),
        "array<struct<first: int, last: int, clockwise: array<int>>>",
    )
    return (
        spark.range(1)
        .select(F.explode(arcs).alias("arc"))
        .select(F.explode(F.sequence("arc.first", "arc.last")).alias("point"), "arc.clockwise")
    )


def _overflow_pieces(overflow: Column, room: Column, capacity: Column) -> Column:
    """Hand out the overflow of each ring point, in ring order, to the next shards with room."""

    def offer(point):
        def place(state, shard):
            free = F.element_at(state.room, shard + 1)
            taken = F.least(state.left, free)
            piece = F.struct(
                point.point.alias("point"),
                state.first.alias("first"),
                taken.alias("rows"),
                shard.alias("shard"),
                (F.element_at(capacity, shard + 1) - free).alias("slot"),
            )
            return F.when(taken > 0, F.struct(
                (state.left - taken).alias("left"),
                (state.first + taken).alias("first"),
                F.transform(state.room, lambda r, i: F.when(i == shard, r - taken).otherwise(r)).alias("room"),
                F.concat(state.pieces, F.array(piece)).alias("pieces"),
            )).otherwise(state)

        return place

    def step(state, point):
        start = F.struct(
            point.excess.alias("left"), point.stay.alias("first"),
            state.room.alias("room"), state.pieces.alias("pieces"),
        )
        done = F.aggregate(point.clockwise, start, offer(point))
        return F.struct(done.room.alias("room"), done.pieces.alias("pieces"))

    none = F.array().cast("array<struct<point: int, first: bigint, rows: bigint, shard: int, slot: bigint>>")
    return F.aggregate(overflow, F.struct(room.alias("room"), none.alias("pieces")), step).pieces


def shard_rows(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Place every row of ``rows`` into one of ``shards`` shards.

    ``rows`` should be narrow: the key and what must travel with it.  Returns
    its columns plus ``shard`` (from 0) and ``slot``, the row's place in its
    shard, without gaps from 0.  Row counts of the shards differ by one at most.

    A null key is a key like any other.  Repeated rows are counted before they
    are shuffled and are told apart only by their slot, so one key may hold any
    share of the table.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    names = rows.columns
    data = F.struct(*[F.col(f"`{n}`") for n in names])
    distinct = (
        rows.select(data.alias("data"), F.xxhash64(F.col(f"`{key}`")).alias("spot"))
        .groupBy("data", "spot")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("point", F.pmod("spot", F.lit(RING_POINTS)).cast("int"))
    )
    counts = distinct.groupBy("point").agg(F.sum("copies").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    own = Window.partitionBy("shard").orderBy("point").rowsBetween(Window.unboundedPreceding, -1)
    ring = F.broadcast(_ring_table(spark, shards, virtual_nodes))  # RING_POINTS rows
    points = (
        counts.join(ring, "point")
        .withColumn("shard", F.col("clockwise")[0])
        .withColumn("total", total)
        .withColumn("capacity", F.expr(f"total div {shards} + int(shard < total % {shards})"))
        .withColumn("before", F.coalesce(F.sum("rows").over(own), F.lit(0)))
        .withColumn("stay", F.greatest(F.lit(0), F.least("rows", F.col("capacity") - F.col("before"))))
        .withColumn("excess", F.col("rows") - F.col("stay"))
    )
    capacity = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(F.col("total") / shards) + (s < F.col("total") % shards).cast("bigint"),
    )
    excess = F.when(F.col("excess") > 0, F.struct("point", "excess", "stay", "clockwise"))
    moved = (
        points.withColumn("kept", F.sum("stay").over(Window.partitionBy("shard")))
        .agg(
            F.max("total").alias("total"),
            F.map_from_entries(F.collect_set(F.struct("shard", "kept"))).alias("kept"),
            F.array_sort(F.collect_list(excess)).alias("overflow"),
        )
        .withColumn("capacity", capacity)
        .withColumn("room", F.transform("capacity", lambda c, s: c - F.coalesce(F.col("kept")[s], F.lit(0))))
        .select(F.explode(_overflow_pieces(F.col("overflow"), F.col("room"), F.col("capacity"))).alias("p"))
        .select("p.*")
    )
    stayed = points.where("stay > 0").select(
        "point", F.lit(0).cast("bigint").alias("first"), F.col("stay").alias("rows"), "shard", F.col("before").alias("slot")
    )
    pieces = stayed.unionByName(moved).groupBy("point").agg(
        F.collect_list(F.struct("first", "rows", "shard", "slot")).alias("pieces")
    )
    in_point = Window.partitionBy("point").orderBy("spot", "data").rowsBetween(Window.unboundedPreceding, -1)
    copy = F.col("from") + F.col("copy")
    piece = F.filter("pieces", lambda p: (copy >= p.first) & (copy < p.first + p.rows))[0]
    return (
        distinct.withColumn("from", F.coalesce(F.sum("copies").over(in_point), F.lit(0)))
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)))
        .join(F.broadcast(pieces), "point")  # at most RING_POINTS rows
        .withColumn("piece", piece)
        .select("data.*", F.col("piece.shard").alias("shard"), (F.col("piece.slot") + copy - F.col("piece.first")).alias("slot"))
    )
