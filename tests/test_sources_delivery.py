"""Declared-type reads, request shape of deliveries, and the delivery transports."""

from __future__ import annotations

import email.message
import email.parser
import io
import os
import tempfile
import urllib.error
import urllib.request
import urllib.response

import pytest
from fixtures import LOAD
from snapreport.sources.files import SchemaMismatchError, read_detail


def test_wrong_stored_type_fails(spark):
    folder = tempfile.mkdtemp(prefix="snapreport-types-")
    # masterappid stored as int instead of bigint: the read must fail, not widen.
    spark.createDataFrame(
        [("A", "a", 1, "QBO Sub", 1, None, 1, LOAD)],
        "applicationname string, masterappidshort string, masterappid int, sub_type string, "
        "current_flag int, weekenddate date, realmid bigint, load_ts timestamp_ntz",
    ).write.parquet(os.path.join(folder, "app_conn_detail.parquet"))
    with pytest.raises(SchemaMismatchError, match="masterappid"):
        read_detail(spark, folder)


class Receiver:
    """Keeps the one request it gets in memory."""

    def post(self, url, body, length, content_type):
        self.url, self.body, self.content_type = url, b"".join(body), content_type
        assert len(self.body) == length
        return 201, "r"
