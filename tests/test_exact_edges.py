"""Files of differing types, clean columns and clashing tier names."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from snapreport.jobs.audits import write_quarantine
from snapreport.plans.trends import wide_column_names
from snapreport.schema import DETAIL_SCHEMA
from snapreport.sources.files import SchemaMismatchError, read_declared


def test_a_second_file_of_another_type_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="types-") + "/t.parquet"
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in DETAIL_SCHEMA.fields])
    row.write.parquet(folder)
    row.write.mode("append").parquet(folder)
    assert read_declared(spark, folder, DETAIL_SCHEMA).count() == 2
    row.withColumn("masterappid", F.lit(1)).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, folder, DETAIL_SCHEMA)


def test_clean_table_has_the_columns_of_the_detail_only(spark):
    folder = tempfile.mkdtemp(prefix="split-")
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in DETAIL_SCHEMA.fields])
    clean, quarantine = write_quarantine(row, folder)
    assert spark.read.parquet(clean).columns == DETAIL_SCHEMA.fieldNames()
    assert spark.read.parquet(quarantine).columns == [*DETAIL_SCHEMA.fieldNames(), "reason"]


def test_tier_names_do_not_clash_with_report_columns():
    names = wide_column_names(["Total", "no_tier", "QBO Free", "QBO FREE"])
    assert names == {"QBO Free": "QBO Free", "QBO FREE": "QBO FREE#2", "Total": "Total#2", "no_tier": "no_tier#2"}
