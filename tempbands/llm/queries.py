"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns the full
result with production settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempbands.llm.alignment import align_vocabularies
from tempbands.llm.credentials import STRONG_KINDS, secret_spans
from tempbands.llm.decontaminate import benchmark_leaks
from tempbands.llm.frames import read_table
from tempbands.llm.licenses import license_mentions
from tempbands.llm.packing import pack_documents
from tempbands.llm.phrases import compare_fingerprints
from tempbands.llm.sharding import shard_rows
from tempbands.llm.simhash import near_duplicate_groups
from tempbands.llm.term_search import search_texts
from tempbands.llm.token_matrices import token_matrices
from tempbands.llm.tokens import piece_model, vocabulary
from tempbands.llm.topk import exact_top_k, integer_vector
from tempbands.llm.toxicity import learned_scores, toxicity_scores
from tempbands.llm.url_templates import Rule, filter_urls

TOXIC_FROM = 0.3

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary())


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard (0 to 7) and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, "doc_id", shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def leaked_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with where they stand."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of packed token-id matrices."""
    return token_matrices(read_table(spark, data_dir, "documents"), vocabulary())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding, by exact integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors, queries_every=100)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Toxicity of ``docs``, learned from all labels but the held-out ones."""
    return toxicity_scores(docs, labels.where(~held_out(F.col("doc_id"))))


def not_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic; all of them if the labels teach nothing."""
    scores = learned_scores(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs if scores is None else docs.where(scores < TOXIC_FROM)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    strong = F.filter("spans", lambda s: s.kind.isin(*STRONG_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in STRONG_KINDS), F.sha2(listed(strong), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", license_mentions(docs).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word",
        F.array_join("found.base_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score",
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document; names of special tokens are plain text."""
    return align_vocabularies(read_table(spark, data_dir, "documents"), vocabulary()._replace(special=()), piece_model())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprint of every document, compared with an edited version's and the next document's."""
    return compare_fingerprints(read_table(spark, data_dir, "documents"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return search_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
