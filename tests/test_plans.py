"""Physical plans: pushdown, pruning, partial aggregation and no single-partition window."""

from __future__ import annotations

import os

import pytest

from compare import plan_text
from conftest import data_dir
from snapreport.jobs import reports, trends


@pytest.fixture(scope="module")
def tables():
    d = data_dir("sf0.01")
    if not os.path.isdir(d):
        pytest.skip("no sf0.01 tables")
    return d


def scan_sections(plan: str) -> list[str]:
    sections = [s.strip() for s in plan.split("\n\n")]
    return [s for s in sections if s.startswith("(") and "Scan parquet" in s.split("\n")[0]]


def test_report_scan_is_pruned_and_filtered(spark, tables):
    plan = plan_text(reports.report_live_connections(spark, tables))
    detail_scan = [s for s in scan_sections(plan) if "sub_type" in s and "ReadSchema" in s][0]
    assert "EqualTo(weekenddate,ScalarSubquery" in detail_scan
    assert "In(sub_type, [QBO Free,QBO Sub,QBO Trial])" in detail_scan
    read_schema = [ln for ln in detail_scan.split("\n") if ln.startswith("ReadSchema")][0]
    assert "realmid" not in read_schema and "load_ts" not in read_schema


def test_report_sums_before_first_shuffle(spark, tables):
    plan = plan_text(reports.report_live_connections(spark, tables))
    first_exchange = plan.index("Exchange")
    tree = plan[: plan.index("\n\n")]
    assert tree.count("HashAggregate") == 4
    assert "partial_sum(current_flag" in plan
    # The detail side is aggregated per application id before the join.
    assert tree.index("HashAggregate") < tree.index("Join")
    assert first_exchange > 0


def test_positions_window_only_over_partition_sizes(spark, tables):
    # The rows are sorted once (checkpointed); the only window runs over one row per
    # partition, inside the broadcast side of the join that adds offsets.
    tree = plan_text(reports.sort_total_as_text(spark, tables)).split("\n\n")[0]
    lines = tree.split("\n")
    window = next(i for i, ln in enumerate(lines) if "Window" in ln)
    broadcast = next(i for i, ln in enumerate(lines) if "BroadcastExchange" in ln)
    assert broadcast < window
    main_side = lines[: broadcast]
    assert not any("Exchange" in ln for ln in main_side)


def test_distinct_count_spreads_hot_key(spark, tables):
    # Distinct companies are found on (application, company) first, so one hot
    # application is spread across partitions by company.
    plan = plan_text(trends.distinct_realms_per_app(spark, tables))
    parts = [ln for ln in plan.split("\n") if "hashpartitioning(" in ln]
    assert any("masterappid" in ln and "realmid" in ln for ln in parts)


@pytest.mark.parametrize("job", [reports.report_as_of_week, trends.week_over_week_change,
                                 trends.apps_dropped_latest_week])
def test_week_filters_reach_the_scan(spark, tables, job):
    detail_scan = [s for s in scan_sections(plan_text(job(spark, tables))) if "sub_type" in s][0]
    pushed = [ln for ln in detail_scan.split("\n") if ln.startswith("PushedFilters")][0]
    assert "EqualTo(weekenddate,ScalarSubquery" in pushed or "In(weekenddate, [" in pushed
