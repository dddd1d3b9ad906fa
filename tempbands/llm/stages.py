"""The steps that prepare a text corpus for training, each on the documents that the last one kept.

Every function takes ``(spark, docs, data_dir)``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempbands.llm.credentials import redacted
from tempbands.llm.decontaminate import without_leaks
from tempbands.llm.frames import read_table
from tempbands.llm.packing import pack_documents
from tempbands.llm.queries import not_toxic
from tempbands.llm.simhash import drop_near_duplicates
from tempbands.llm.tokens import vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic; all of them if no label can be used."""
    return not_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind and ``n_chars`` brought up to date."""
    clean = docs.withColumn("text", redacted(docs["text"]))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return pack_documents(docs, vocabulary())
