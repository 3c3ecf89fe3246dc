"""Bit tables of marked values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapreport.llm import marks


def test_table_reaches_the_driver_packed(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("the words of the table were collected as rows")

    values = spark.range(300_000).select(F.xxhash64("id").alias("v"))
    v = np.array([r["v"] for r in values.collect()], np.int64).view(np.uint64)
    for name in ("toPandas", "collect"):
        monkeypatch.setattr(DataFrame, name, refuse)
        monkeypatch.setattr(type(values), name, refuse)
    table = marks.mark_table(values).value
    bits = np.unique(v & np.uint64(len(table) * 64 - 1))
    expected = np.zeros(len(table), np.uint64)
    np.bitwise_or.at(expected, (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    assert len(table) > marks.PIECE_WORDS and np.array_equal(table, expected)


def test_small_and_empty_tables(spark):
    assert not marks.mark_table(spark.range(0).selectExpr("id AS v")).value.any()
    table = marks.mark_table(spark.createDataFrame([(-1,), (5,)], "v long")).value
    assert np.flatnonzero(table).tolist() == [0, len(table) - 1]
