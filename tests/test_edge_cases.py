"""Report semantics on hand-built tables: NULLs, repeats, fan-out, text order."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import EXPECTED_REPORT, EXPECTED_WITHOUT_TOKEN, detail_df, master_df
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from snapreport.operators.ordering import name_order, total_as_text_order, total_numeric_order, with_position
from snapreport.plans import report
from snapreport.sources.files import MissingColumnError, bind_columns


def test_report_fixture(spark):
    got = report.live_connections(detail_df(spark), master_df(spark))
    assert_same_rows(spark_rows(got), EXPECTED_REPORT)


def test_report_without_token_fixture(spark):
    got = report.without_token(detail_df(spark))
    assert_same_rows(spark_rows(got), EXPECTED_WITHOUT_TOKEN)


def test_newest_week_is_global(spark):
    # A newer week with only an unlisted tier empties the report.
    rows = detail_df(spark).unionByName(
        detail_df(spark, [("Alpha", "a1", 1, "Other", 1, dt.date(2015, 9, 12), 1)])
    )
    assert report.live_connections(rows, master_df(spark)).count() == 0


def test_empty_detail(spark):
    empty = detail_df(spark).limit(0)
    assert report.live_connections(empty, master_df(spark)).count() == 0


def test_text_order_and_positions(spark):
    rep = report.live_connections(detail_df(spark), master_df(spark))
    got = with_position(rep, total_as_text_order()).orderBy("position").collect()
    assert [(r.position, r.applicationname, r.apptoken) for r in got] == [
        (1, "Theta", "t8"), (2, "Epsilon", "t5"), (3, "Iota", None), (4, "Alpha", "t1"),
        (5, "Delta", "t4a"), (6, "Delta", "t4b"), (7, "Gamma", "t3"), (8, "Beta", "t2"),
    ]
    numeric = with_position(rep, total_numeric_order()).orderBy("position").collect()
    assert numeric[-1].applicationname == "Alpha"


def test_positions_span_partitions(spark):
    # Many partitions: positions stay 1..n in order, with no gaps.
    df = spark.range(0, 5000, 1, 13).select(((F.col("id") * 7919) % 5000).alias("k"))
    got = with_position(df.repartition(11), [F.col("k")]).collect()
    assert sorted((r.position, r.k) for r in got) == [(i + 1, i) for i in range(5000)]


def test_name_order_nulls_first(spark):
    df = spark.createDataFrame([("b", "x", "t"), (None, "x", "t"), ("B", "x", "t"), ("a", None, "t")],
                               "applicationname string, masterappidshort string, apptoken string")
    got = with_position(df, name_order()).orderBy("position").collect()
    assert [r.applicationname for r in got] == [None, "B", "a", "b"]


def test_bind_columns_by_name(spark):
    df = detail_df(spark).select("load_ts", "WEEKENDDATE", "current_flag", "sub_type",
                                 "masterappid", "masterappidshort", "applicationname", "realmid")
    bound = bind_columns(df)
    assert bound.columns == ["applicationname", "masterappidshort", "masterappid", "sub_type",
                             "current_flag", "weekenddate"]
    with pytest.raises(MissingColumnError):
        bind_columns(df.drop("sub_type"))
