"""The dimension join: fan-out, NULL keys and unmatched keys."""

from __future__ import annotations

from compare import assert_same_rows, spark_rows
from snapreport.operators.join import join_dimension, without_match


def tables(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")], "k bigint, v string")
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (2, None), (None, "n")], "k bigint, t string")
    return fact, dim


def test_join_fans_out_and_drops_null_keys(spark):
    fact, dim = tables(spark)
    expected = [(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (1, "b", "y"), (2, "c", None)]
    joined = join_dimension(fact, dim, "k")
    assert joined.columns == ["k", "v", "t"]
    assert_same_rows(spark_rows(joined), expected)


def test_without_match_keeps_null_and_unmatched_keys(spark):
    fact, dim = tables(spark)
    keys = dim.select("k").where("k IS NOT NULL").distinct()
    assert_same_rows(spark_rows(without_match(fact, keys, "k")), [(None, "d"), (5, "e")])
