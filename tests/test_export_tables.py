"""File-writing jobs over the stored test tables, read back and compared with their SQL."""

from __future__ import annotations

import inspect
import os

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir, duck_views
from inbox import URL, FolderTransport
from snapreport.jobs import exports

CASES = [
    (exports.export_live_connections, exports.EXPORT_LINES_SQL),
    (exports.export_numeric_order, exports.EXPORT_LINES_NUMERIC_SQL),
    (exports.export_split_parts, exports.EXPORT_PARTS_SQL),
    (exports.sink_csv, exports.EXPORT_LINES_SQL),
    (exports.sink_run_stamped, exports.RUN_STAMPED_NAMES_SQL),
    (exports.sink_skip_empty, exports.SKIP_EMPTY_SQL),
    (exports.backfill_weekly_exports, exports.BACKFILL_LINES_SQL),
    (exports.store_detail_by_week, exports.ROWS_PER_WEEK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_written_files_match_equivalent_sql(spark, tmp_path, scale, job, sql):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    sends = "upload_url" in inspect.signature(job).parameters
    receiver = {"upload_url": URL, "transport": FolderTransport(str(tmp_path))} if sends else {}
    assert_same_rows(spark_rows(job(spark, tables, **receiver)), duck_rows(duck_views(tables), sql))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_strict_export_refuses_nulls_and_writes_nothing(spark, scale, tmp_path):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    folder = tmp_path / "out"
    with pytest.raises(exports.NullInReportError):
        exports.export_strict_nulls(spark, tables, URL, folder=str(folder))
    assert not folder.exists() or [p.name for p in folder.iterdir() if not p.name.startswith(("_", "."))] == []
