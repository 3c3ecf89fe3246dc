"""The live-connections report against its equivalent SQL on the stored test tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir, duck_views
from snapreport.jobs import reports
from snapreport.plans import report

CASES = [
    (reports.report_live_connections, report.LIVE_CONNECTIONS_SQL),
    (reports.report_without_token, report.WITHOUT_TOKEN_SQL),
    (reports.report_as_of_week, report.PREVIOUS_WEEK_REPORT_SQL),
    (reports.project_report_pairs, report.PAIRED_ROWS_SQL),
    (reports.weekly_history_report, report.WEEKLY_HISTORY_SQL),
    (reports.weekly_history_without_token, report.WEEKLY_HISTORY_WITHOUT_TOKEN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    con = duck_views(tables)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(con, sql))
