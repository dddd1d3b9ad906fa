"""Publishing a DataFrame as a named table that is replaced whole.

Each run writes a complete new version to its own folder; only when that write
has succeeded does the catalog entry switch to it (``ALTER TABLE ... SET
LOCATION``, a metadata change).  Readers resolving the table therefore see
the previous version or the new one, never a mix, and a failed run leaves the
previous version in place.  Earlier versions stay on storage for recovery.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and point table ``name`` at it."""
    version = f"v-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(root, name, version)
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(path)}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{_quote(path)}'")
    return spark.table(name)
