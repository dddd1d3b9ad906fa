"""The corpus pipeline on tables with odd labels.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tempbands.llm.queries import held_out


@pytest.mark.parametrize("labels", ["none", "unmatched", "held out"])
def test_labels_that_teach_nothing_drop_no_document(spark, scratch, labels):
    docs = spark.createDataFrame([(i, f"text {i} of its own " + chr(97 + i) * 9) for i in range(20)], "doc_id long, text string")
    ids = {
        "none": docs.where("false"),
        "unmatched": docs.withColumn("doc_id", F.col("doc_id") + 1000),
        "held out": docs.where(held_out(F.col("doc_id"))),
    }
    docs.write.parquet(f"{scratch}/documents.parquet")
    ids[labels].select("doc_id", F.lit(1).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 20
    assert corpus_pipeline.run(spark, scratch).count() > 0


SPARE = ("leaking", "digest", "word", "set", "place", "print", "id", "component_id", "row of this id", "score", "length", "cut", "n_chars")


def test_stages_keep_clean_documents_and_columns_of_any_name(spark, scratch):
    passage = "Which of the seven rivers named in the third chapter reaches the northern sea before the first snow falls in autumn?"
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choices("abdefilmnorstu", k=6)) for _ in range(n))
    story = prose(200)
    texts = {0: prose(90), 1: story, 2: story, 3: f"{prose(40)} {passage} {prose(40)}", 4: f"{prose(30)} password = made0up1by2the3test", 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = docs.select("*", *[F.lit(7).alias(name) for name in SPARE])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", *SPARE], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept.keys() == {0, 1, 4, 5}  # the second story, the leaked passage and the second empty text went
    assert kept[1] == story and kept[4].endswith(" [assign]") and kept[5] is None
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == kept.keys()
