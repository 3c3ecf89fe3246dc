"""The command line runs the weekly export end to end."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from fixtures import EXPORT_BYTES, EXPORT_NAME, write_tables

from inbox import URL, FolderTransport
from snapreport.__main__ import main


def test_cli_export(spark, monkeypatch):
    tables = write_tables(spark, tempfile.mkdtemp(prefix="snapreport-cli-"))
    out = os.path.join(tempfile.mkdtemp(prefix="snapreport-cli-"), "weekly")
    inbox = tempfile.mkdtemp(prefix="snapreport-cli-inbox-")
    monkeypatch.setattr("snapreport.__main__.HttpTransport", lambda timeout, headers: FolderTransport(inbox, headers))
    assert main(["export", "--tables", tables, "--out", out, "--upload-url", URL, "--upload-header", "Authorization=made up=",
                 "--run-ts", "2015-09-07T14:05:09"]) == 0
    assert open(os.path.join(out, EXPORT_NAME), "rb").read() == EXPORT_BYTES
    assert len([n for n in os.listdir(inbox) if n.endswith(".body")]) == 1
    (request,) = [json.load(open(p)) for p in glob.glob(os.path.join(inbox, "*.json"))]
    assert request["headers"] == {"Authorization": "made up="}
