"""Quarantine: every input row lands in exactly one of the two written tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, spark_rows
from conftest import data_dir
from snapreport.jobs.audits import read_quarantine_table, write_quarantine
from snapreport.sources.files import read_detail


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_plus_quarantined_is_the_input(spark, scale, tmp_path):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    out = str(tmp_path / "split")
    clean_dir, quarantine_dir = write_quarantine(read_detail(spark, tables), out)
    assert os.path.isdir(clean_dir.replace("file:", "")) and os.path.isdir(quarantine_dir.replace("file:", ""))
    clean = read_quarantine_table(spark, out, "clean")
    quarantined = read_quarantine_table(spark, out, "quarantine")
    assert clean.columns == read_detail(spark, tables).columns
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_masterappid", "null_weekenddate", "bad_current_flag"}
    both = clean.unionByName(quarantined.drop("reason"))
    assert_same_rows(spark_rows(both), spark_rows(read_detail(spark, tables)))
    assert clean.where("masterappid IS NULL OR weekenddate IS NULL OR current_flag IS NULL "
                       "OR current_flag NOT IN (0, 1)").count() == 0
