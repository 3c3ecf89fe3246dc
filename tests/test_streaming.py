"""Streaming jobs over detail files that arrive in batches, with a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

from fixtures import DETAIL_ROWS, EXPECTED_REPORT, detail_df, master_df

from compare import assert_same_rows, spark_rows
from inbox import FolderTransport
from snapreport.jobs import exports
from snapreport.plans import report, trends
from pyspark import cloudpickle

from snapreport.streaming import live_report, tier_totals, weekly_exports

W, OLD = dt.date(2015, 9, 5), dt.date(2015, 8, 29)

# Test helpers defined here run inside micro-batches; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def new_dir(prefix):
    return tempfile.mkdtemp(prefix=f"snapreport-{prefix}-")


def drop_file(spark, rows, source, n):
    """Write one batch of detail rows as one Parquet file into the stream's source folder."""
    staging = os.path.join(new_dir("staging"), "f")
    detail_df(spark, rows).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    os.replace(os.path.join(staging, part), os.path.join(source, f"batch-{n:03d}.parquet"))


def batches():
    old = [r for r in DETAIL_ROWS if r[5] == OLD]
    newest = [r for r in DETAIL_ROWS if r[5] == W]
    no_week = [r for r in DETAIL_ROWS if r[5] is None]
    late_old = [("Omega", "o1", 1, "QBO Sub", 1, OLD, 3)]
    return [old, newest[:5], no_week + late_old, newest[5:]]


def test_live_report_stream_with_restart(spark):
    source, state, ckpt = new_dir("src"), new_dir("state"), new_dir("ckpt")
    master = master_df(spark)
    parts = batches()
    for i, rows in enumerate(parts[:2]):
        drop_file(spark, rows, source, i)
    live_report.run_live_connections(spark, source, master, state, ckpt, max_files_per_trigger=1).awaitTermination()
    for i, rows in enumerate(parts[2:], start=2):
        drop_file(spark, rows, source, i)
    live_report.run_live_connections(spark, source, master, state, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(spark_rows(live_report.read_live_connections(spark, state)), EXPECTED_REPORT)
    # A newer week replaces the whole report.
    drop_file(spark, [("Beta", "b2", 2, "QBO Free", 1, dt.date(2015, 9, 12), 2)], source, 9)
    live_report.run_live_connections(spark, source, master, state, ckpt).awaitTermination()
    assert spark_rows(live_report.read_live_connections(spark, state)) == [("Beta", "b2", "t2", 2, 0, 2, 0)]


def test_tier_totals_stream_counts_late_rows(spark):
    source, result, ckpt = new_dir("src"), new_dir("res"), new_dir("ckpt")
    parts = batches()
    for i, rows in enumerate(parts[:3]):
        drop_file(spark, rows, source, i)
    tier_totals.run_weekly_tier_totals(spark, source, result, ckpt, max_files_per_trigger=1).awaitTermination()
    drop_file(spark, parts[3], source, 3)
    tier_totals.run_weekly_tier_totals(spark, source, result, ckpt, max_files_per_trigger=1).awaitTermination()
    every = detail_df(spark, [r for p in parts for r in p])
    assert_same_rows(spark_rows(tier_totals.read_weekly_tier_totals(spark, result)),
                     spark_rows(trends.weekly_tier_totals(every)))


def test_export_each_new_week(spark):
    source, state, ckpt = new_dir("src"), new_dir("state"), new_dir("ckpt")
    out, inbox = new_dir("out"), new_dir("inbox")
    parts = batches()
    for i, rows in enumerate(parts):
        drop_file(spark, rows, source, i)

    def run_time(week):
        return dt.datetime.combine(week, dt.time(23, 0))

    weekly_exports.run_export_each_new_week(
        spark, source, master_df(spark), state, ckpt, out, "http://sink.invalid/u",
        transport=FolderTransport(inbox), run_time=run_time, max_files_per_trigger=1,
    ).awaitTermination()
    assert_complete_files(spark, state, out, [r for p in parts for r in p])


def assert_complete_files(spark, state, out, rows):
    """Every week with report rows has one file, and it holds the report over all its rows."""
    log = weekly_exports.read_export_log(spark, state).where("file_name is not null").collect()
    names = {r.weekenddate: r.file_name for r in log}
    history = report.weekly_history(detail_df(spark, rows), master_df(spark))
    assert names.keys() == {r[0] for r in history.select("weekenddate").distinct().collect()}
    assert sorted(n for n in os.listdir(out) if not n.startswith("_")) == sorted(names.values())
    for week, name in names.items():
        got = exports.read_back(spark, [f"{out}/{name}"]).drop("line").collect()
        expected = history.where(history.weekenddate == week).drop("weekenddate").collect()
        assert sorted(str(tuple(r)) for r in got) == sorted(
            str(tuple(None if v in (None, "") else str(v) for v in r)) for r in expected
        )


def test_one_batch_with_several_weeks(spark):
    source, state, ckpt, out = new_dir("src"), new_dir("state"), new_dir("ckpt"), new_dir("out")
    rows = [r for p in batches() for r in p]
    drop_file(spark, rows, source, 0)
    weekly_exports.run_export_each_new_week(
        spark, source, master_df(spark), state, ckpt, out, "http://sink.invalid/u", transport=FolderTransport(new_dir("in"))
    ).awaitTermination()
    assert_complete_files(spark, state, out, rows)


class FailOnce:
    """Makes the first export fail, as a driver lost in the middle of a micro-batch."""

    def __init__(self, marker):
        self.marker = marker

    def __call__(self, week):
        if not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise RuntimeError("stopped in the middle of a batch")
        return dt.datetime.combine(week, dt.time(23, 0))


def test_failed_batch_is_replayed_once(spark):
    source, state, ckpt = new_dir("src"), new_dir("state"), new_dir("ckpt")
    out, inbox = new_dir("out"), new_dir("inbox")
    for i, rows in enumerate(batches()):
        drop_file(spark, rows, source, i)
    clock = FailOnce(os.path.join(new_dir("marker"), "failed"))

    def run():
        return weekly_exports.run_export_each_new_week(
            spark, source, master_df(spark), state, ckpt, out, "http://sink.invalid/u",
            transport=FolderTransport(inbox), run_time=clock, max_files_per_trigger=1,
        )

    q = run()
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None
    run().awaitTermination()
    assert_complete_files(spark, state, out, [r for p in batches() for r in p])
