"""The export file, its delivery and the run-stamped names, on hand-built tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from inbox import URL, FolderTransport
from fixtures import EXPORT_BYTES, EXPORT_NAME, RUN_TS, detail_df, master_df, write_tables

from snapreport.jobs import exports
from snapreport.plans import report
from snapreport.sinks.storage import Storage


# Test transports are defined here; ship them to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def new_dir(prefix):
    return tempfile.mkdtemp(prefix=f"snapreport-{prefix}-")


def visible(folder):
    return sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))


class ScriptedTransport:
    """Answers from a fixed list of statuses and records each request in a folder."""

    def __init__(self, statuses, folder):
        self.statuses = statuses
        self.folder = folder

    def post(self, url, body, length, content_type):
        n = len(glob.glob(os.path.join(self.folder, "*.json")))
        status = self.statuses[min(n, len(self.statuses) - 1)]
        with open(os.path.join(self.folder, f"{n:04d}.json"), "w") as f:
            json.dump({"url": url, "status": status}, f)
        return status, f"answer {status}"


def requests_in(folder):
    return [json.load(open(p)) for p in sorted(glob.glob(os.path.join(folder, "*.json")))]


def fixture_report(spark):
    return report.live_connections(detail_df(spark), master_df(spark))


def test_export_golden_bytes_and_delivery(spark):
    out, inbox = new_dir("out"), new_dir("inbox")
    result = exports.export_report(spark, fixture_report(spark), out, RUN_TS, "http://sink.invalid/upload",
                                   transport=FolderTransport(inbox))
    assert visible(out) == [EXPORT_NAME]
    assert open(os.path.join(out, EXPORT_NAME), "rb").read() == EXPORT_BYTES
    assert result.data_lines == 8
    reqs = requests_in(inbox)
    assert len(reqs) == 1
    assert reqs[0]["url"] == f"http://sink.invalid/upload?name={EXPORT_NAME}"
    body = open(glob.glob(os.path.join(inbox, "*.body"))[0], "rb").read()
    assert b'name="file"' in body and EXPORT_BYTES in body
    row = result.manifest.collect()[0]
    assert (row.file_name, row.size_bytes, row.attempts, row.status, row.ok) == (
        EXPORT_NAME, len(EXPORT_BYTES), 1, 200, True)


def test_read_back_lines(spark):
    out = new_dir("out")
    result = exports.export_report(spark, fixture_report(spark), out, RUN_TS, None)
    got = exports.read_back(spark, result.files).orderBy("line").collect()
    assert [(r.line, r.application_name, r.total) for r in got][:4] == [
        (1, "Theta", None), (2, "Epsilon", "0"), (3, "Iota", "1"), (4, "Alpha", "10")]
    assert got[2].application_token is None


def test_numeric_order(spark):
    out = new_dir("out")
    result = exports.export_report(spark, fixture_report(spark), out, RUN_TS, None, order="numeric")
    lines = open(result.files[0].replace("file:", ""), "rb").read().decode().split("\r\n")
    assert lines[-2].startswith("Alpha,")


def test_strict_nulls_writes_and_sends_nothing(spark):
    out, inbox = new_dir("out"), new_dir("inbox")
    with pytest.raises(exports.NullInReportError, match="apptoken|total|qbosub"):
        exports.export_report(spark, fixture_report(spark), out, RUN_TS, "http://sink.invalid/u",
                              on_null="error", transport=FolderTransport(inbox))
    assert visible(out) == [] and os.listdir(inbox) == []


@pytest.mark.parametrize("variant", ["newer_week_other_tier", "empty_detail"])
def test_empty_report_writes_nothing(spark, variant):
    detail = detail_df(spark)
    if variant == "empty_detail":
        detail = detail.limit(0)
    else:
        detail = detail.unionByName(detail_df(spark, [("Alpha", "a1", 1, "Other", 1, dt.date(2015, 9, 12), 1)]))
    out, inbox = new_dir("out"), new_dir("inbox")
    result = exports.export_report(spark, report.live_connections(detail, master_df(spark)), out, RUN_TS,
                                   "http://sink.invalid/u", transport=FolderTransport(inbox))
    assert result.data_lines == 0 and result.files == []
    assert os.listdir(out) == [] and os.listdir(inbox) == []


def test_retry_then_success(spark):
    out, log = new_dir("out"), new_dir("log")
    result = exports.export_report(spark, fixture_report(spark), out, RUN_TS, "http://sink.invalid/u",
                                   transport=ScriptedTransport([503, 200], log))
    reqs = requests_in(log)
    assert [r["status"] for r in reqs] == [503, 200]
    assert reqs[0]["url"] == reqs[1]["url"]
    row = result.manifest.collect()[0]
    assert (row.attempts, row.status, row.ok) == (2, 200, True)


def test_split_parts(spark):
    out, inbox = new_dir("out"), new_dir("inbox")
    result = exports.export_report(spark, fixture_report(spark), out, RUN_TS, "http://sink.invalid/u",
                                   max_lines=3, transport=FolderTransport(inbox))
    names = [f.rsplit("/", 1)[-1] for f in result.files]
    assert names == [f"Appliveconnections-07-09-2015-14-05-09-part-{i:05d}.csv" for i in (1, 2, 3)]
    joined = b""
    header = EXPORT_BYTES.split(b"\r\n", 1)[0] + b"\r\n"
    for f in result.files:
        data = open(f.replace("file:", ""), "rb").read()
        assert data.startswith(header)
        joined += data[len(header):]
    assert header + joined == EXPORT_BYTES
    assert len(requests_in(inbox)) == 3 and result.manifest.count() == 3


def test_rerun_replaces_only_its_file(spark):
    out = new_dir("out")
    other = os.path.join(out, "Appliveconnections-01-01-2015-00-00-00.csv")
    open(other, "wb").write(b"other run\r\n")
    stale = os.path.join(out, "_staging-interrupted")
    os.makedirs(stale)
    open(os.path.join(stale, "part-00000.csv"), "w").write("Application Name,Ap")
    for _ in range(2):
        exports.export_report(spark, fixture_report(spark), out, RUN_TS, None)
    assert visible(out) == ["Appliveconnections-01-01-2015-00-00-00.csv", EXPORT_NAME]
    assert open(os.path.join(out, EXPORT_NAME), "rb").read() == EXPORT_BYTES
    assert open(other, "rb").read() == b"other run\r\n"
    listed = exports.list_export_files(spark, out).orderBy("file_name").collect()
    assert [(r.file_name, r.data_lines) for r in listed] == [
        ("Appliveconnections-01-01-2015-00-00-00.csv", 0), (EXPORT_NAME, 8)]


def test_run_stamped_names(spark):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2015, 9, 7, 14, 5, 9, 999000), "out/weekly"),
         (2, dt.datetime(2024, 1, 2, 3, 4, 5), "out/adhoc/")],
        "run_id bigint, run_ts timestamp_ntz, csv_dir string")
    got = exports.run_stamped_names(runs).orderBy("run_id").collect()
    assert [(r.file_name, r.file_path) for r in got] == [
        (EXPORT_NAME, f"out/weekly/{EXPORT_NAME}"),
        ("Appliveconnections-02-01-2024-03-04-05.csv", "out/adhoc/Appliveconnections-02-01-2024-03-04-05.csv")]


def test_backfill_one_file_per_week(spark):
    tables = write_tables(spark, new_dir("tables"))
    out = new_dir("backfill")
    got = exports.backfill_weekly_exports(spark, tables, out)
    assert visible(out) == ["Appliveconnections-week-2015-08-29.csv", "Appliveconnections-week-2015-09-05.csv"]
    newest = got.where("weekenddate = '2015-09-05'").orderBy("line").collect()
    assert [r.application_name for r in newest] == ["Theta", "Epsilon", "Iota", "Alpha", "Delta", "Delta",
                                                   "Gamma", "Beta"]
    older = got.where("weekenddate = '2015-08-29'").collect()
    assert [(r.line, r.application_name, r.total) for r in older] == [(1, "Alpha", "5")]


def test_storage_lists_visible_files(spark):
    folder = new_dir("store")
    open(os.path.join(folder, "a.csv"), "w").write("x")
    open(os.path.join(folder, "_hidden"), "w").write("x")
    assert Storage(spark).list_files(folder) == [("a.csv", 1)]


def test_scheduled_runs_share_files(spark):
    tables = write_tables(spark, new_dir("tables"))
    runs = [
        (1, dt.datetime(2015, 9, 7, 14, 5, 9), "weekly", "http://sink.invalid/a"),
        (2, dt.datetime(2015, 9, 7, 14, 5, 9), "weekly", "http://sink.invalid/b"),
        (3, dt.datetime(2015, 9, 8, 0, 0, 1), "adhoc/", "http://sink.invalid/a"),
    ]
    spark.createDataFrame(runs, "run_id bigint, run_ts timestamp_ntz, csv_dir string, upload_url string") \
        .write.parquet(os.path.join(tables, "export_runs.parquet"))
    out, inbox = new_dir("sched"), new_dir("inbox")
    got = exports.export_scheduled_runs(spark, tables, out, transport=FolderTransport(inbox)).orderBy("run_id").collect()
    assert [(r.run_id, r.file_path, r.data_lines) for r in got] == [
        (1, f"weekly/{EXPORT_NAME}", 8), (2, f"weekly/{EXPORT_NAME}", 8),
        (3, "adhoc/Appliveconnections-08-09-2015-00-00-01.csv", 8)]
    assert visible(os.path.join(out, "weekly")) == [EXPORT_NAME]
    assert open(os.path.join(out, "weekly", EXPORT_NAME), "rb").read() == EXPORT_BYTES
    urls = sorted(r["url"] for r in requests_in(inbox))
    assert urls == sorted([f"http://sink.invalid/a?name={EXPORT_NAME}", f"http://sink.invalid/b?name={EXPORT_NAME}",
                           "http://sink.invalid/a?name=Appliveconnections-08-09-2015-00-00-01.csv"])


def test_awkward_values_round_trip(spark):
    names = ["a,b", 'say "hi"', " pad ", "l1\nl2", "a\\b", "café 🚀", "", None, "l1\r\nl2", "l1\rl2"]
    rows = [(n, f"s{i}", f"t{i}", i, i, 0, 0) for i, n in enumerate(names)]
    rep = spark.createDataFrame(
        rows, "applicationname string, masterappidshort string, apptoken string, total bigint, "
              "qbosub bigint, qbofree bigint, qbotrial bigint")
    out = new_dir("out")
    result = exports.export_report(spark, rep, out, RUN_TS, None)
    data = open(os.path.join(out, EXPORT_NAME), "rb").read()
    assert not data.startswith(b"\xef\xbb\xbf")
    for encoded in (b'"a,b",s0', b'"say ""hi""",s1', b" pad ,s2", b'"l1\nl2",s3', b"a\\b,s4",
                    "café 🚀,s5".encode("utf-8"), b"\r\n,s6", b"\r\n,s7", b'"l1\r\nl2",s8', b'"l1\rl2",s9'):
        assert encoded in data, encoded
    back = {r.appid: r.application_name for r in exports.read_back(spark, result.files).collect()}
    assert back == {f"s{i}": (n if n else None) for i, n in enumerate(names)}


def test_skip_empty_job_for_a_week_without_rows(spark):
    tables = write_tables(spark, new_dir("tables"))
    for week, expected in (("1999-01-02", (0, 0, 0)), ("2015-09-05", (8, 1, 1)), (None, (8, 1, 1))):
        out, inbox = new_dir("out"), new_dir("inbox")
        got = exports.sink_skip_empty(spark, tables, "http://sink.invalid/u", week=week, folder=out, transport=FolderTransport(inbox))
        assert tuple(got.first()) == expected
        assert len(visible(out)) == expected[1]
        assert len([n for n in os.listdir(inbox) if n.endswith(".json")]) == expected[2]


def test_split_rerun_with_fewer_rows_is_refused(spark):
    out = new_dir("out")
    exports.export_report(spark, fixture_report(spark), out, RUN_TS, None, max_lines=3)
    before = {n: open(os.path.join(out, n), "rb").read() for n in visible(out)}
    with pytest.raises(FileExistsError, match="part-00003"):
        exports.export_report(spark, fixture_report(spark).where("total > 1"), out, RUN_TS, None, max_lines=3)
    assert {n: open(os.path.join(out, n), "rb").read() for n in visible(out)} == before


@pytest.mark.parametrize("step", ["write", "rename"])
def test_a_stopped_run_keeps_the_old_file_and_leaves_no_staging(spark, monkeypatch, step):
    out = new_dir("out")
    exports.export_report(spark, fixture_report(spark), out, RUN_TS, None)
    rep = fixture_report(spark)
    if step == "write":
        lines = rep.select(*[F.raise_error(F.lit("stopped")).cast("string").alias(c) for c in rep.columns])
    else:
        lines = exports.export_lines(rep, exports.total_as_text_order())
        monkeypatch.setattr(Storage, "replace", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(Exception, match="stopped"):
        exports.write_single_csv(spark, lines, out, EXPORT_NAME)
    assert os.listdir(out) == [EXPORT_NAME]
    assert open(os.path.join(out, EXPORT_NAME), "rb").read() == EXPORT_BYTES


def test_scheduled_run_uses_an_absolute_folder_as_given(spark):
    tables, given, root = write_tables(spark, new_dir("tables")), new_dir("given"), new_dir("root")
    spark.createDataFrame([(1, RUN_TS, given, URL)], "run_id bigint, run_ts timestamp_ntz, csv_dir string, upload_url string") \
        .write.parquet(os.path.join(tables, "export_runs.parquet"))
    exports.export_scheduled_runs(spark, tables, root, transport=FolderTransport(new_dir("inbox")))
    assert visible(given) == [EXPORT_NAME] and visible(root) == []


def test_one_file_from_many_sorted_pieces(spark):
    """Every task sorts and renders a piece; the single writer only joins them in order."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = spark.range(5000).selectExpr(
        "concat('Name \"', id % 7, '\"') AS applicationname", "string(id) AS masterappidshort", "'t' AS apptoken",
        "(id * 7919) % 5003 AS total", "0L AS qbosub", "0L AS qbofree", "0L AS qbotrial",
    )
    out = new_dir("pieces")
    spark.conf.set(key, "false")
    try:
        rendered = exports.render_lines(exports.export_lines(rows, exports.total_as_text_order()))
        exports.write_rendered(spark, rendered, out, EXPORT_NAME)
    finally:
        spark.conf.unset(key)
    pieces = rendered.groupBy(F.spark_partition_id()).count().collect()
    assert len(pieces) > 1 and max(p["count"] for p in pieces) < 2500
    expected = sorted((str(i * 7919 % 5003), f"Name \"{i % 7}\"", str(i)) for i in range(5000))
    lines = ['"' + name.replace('"', '""') + f'",{short},t,{total},0,0,0' for total, name, short in expected]
    header = EXPORT_BYTES.split(b"\r\n")[0].decode()
    assert open(os.path.join(out, EXPORT_NAME), "rb").read().decode() == "\r\n".join([header, *lines, ""])
