"""Prepare a text corpus for training, stage by stage.

Toxic documents go first, then near copies and documents that hold benchmark
passages; secrets are blacked out, and what is left is packed into training
sequences.  Each stage's result is written as Parquet and read by the next, so a
run can be inspected, and a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tempbands.llm.frames import read_table
from tempbands.llm.stages import drop_copies, drop_leaks, drop_toxic, pack, redact_secrets
from tempbands.session import checkpoint_root

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result.

    The stages' tables are kept in a new folder under the shared checkpoint folder.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
