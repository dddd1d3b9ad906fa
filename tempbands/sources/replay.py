"""Replaying stored tables as streams, in the order in which their rows were loaded."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVALS = 4


def replay(tables: dict[str, DataFrame], landing: str, advance: Callable[[str], None], arrivals: int = ARRIVALS) -> None:
    """Let the rows of ``tables`` arrive under the new folder ``landing``, oldest load first.

    The time between the first and the last ``loaded_at`` is cut into ``arrivals`` equal
    spans.  Each span's rows are added to ``<landing>/<name>.parquet``, then
    ``advance(landing)`` is called, which should run a stream over them to its end.
    Rows without a load time arrive first.  Empty tables arrive as such.
    """
    loads = reduce(DataFrame.unionByName, (t.select(F.unix_seconds("loaded_at").alias("at")) for t in tables.values()))
    first, last = loads.agg(F.min("at"), F.max("at")).first()
    first, last = first or 0, last or 0
    cuts = [first + (last - first) * n // arrivals for n in range(1, arrivals)]
    loaded_at = F.col("loaded_at")
    for n in range(arrivals):
        for name, table in tables.items():
            since = loaded_at >= F.timestamp_seconds(F.lit(cuts[n - 1])) if n else F.lit(True)
            until = loaded_at < F.timestamp_seconds(F.lit(cuts[n])) if n < len(cuts) else F.lit(True)
            arrived = since & until if n else until | loaded_at.isNull()
            table.where(arrived).write.mode("append" if n else "errorifexists").parquet(os.path.join(landing, f"{name}.parquet"))
        advance(landing)
