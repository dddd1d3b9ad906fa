"""Rows are dropped by key, however full the bitmap is."""

import pytest

from tempbands.llm.dropping import BITS, split_by_keys, without_keys


@pytest.mark.parametrize("bits", [64, 256, BITS])  # 64 bits match nearly every key falsely
def test_the_same_rows_stay_with_false_matches(spark, bits):
    rows = spark.createDataFrame([(None if i == 7 else i, i % 5, str(i)) for i in range(500)] + [(3, 0, "again")], "id long, word long, set string")
    keys = spark.createDataFrame([(i,) for i in range(0, 500, 3)] + [(9999,), (3,)], "id long")
    kept = without_keys(rows, keys, rows["id"], bits)
    assert kept.columns == rows.columns
    assert sorted(r.set for r in kept.collect()) == sorted(str(i) for i in range(500) if i % 3 or i == 7)
    maybe, others = split_by_keys(rows, keys, rows["id"], bits)
    assert maybe.count() + others.count() == 501 and not {r.id for r in others.collect()} & {r.id for r in keys.collect()}


def test_no_keys_drop_nothing(spark):
    rows = spark.createDataFrame([(1,), (None,)], "id long")
    assert without_keys(rows, rows.where("false"), rows["id"]).count() == 2
    assert without_keys(rows.where("false"), rows, rows["id"]).count() == 0
