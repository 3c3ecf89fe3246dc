"""Near-miss tiers and token variants on hand-built rows."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, spark_rows
from fixtures import LOAD
from snapreport.plans import audits
from snapreport.schema import DETAIL_SCHEMA, MASTER_SCHEMA

W = dt.date(2024, 6, 1)


def test_near_miss_tiers(spark):
    tiers = ["QBO Sub", "qbo sub", "QBO Sub ", "  QBO   sub", "QBO  Trial", "QBO FREE", "QBO Subs",
             "Other", None, "qbo sub"]
    rows = [("A", "a", 1, t, 1 if i % 3 else None, W, i, LOAD) for i, t in enumerate(tiers)]
    rows.append(("A", "a", 1, "QBO FREE", 1, dt.date(2024, 5, 25), 99, LOAD))
    got = audits.near_miss_tiers(spark.createDataFrame(rows, DETAIL_SCHEMA))
    # Flags are NULL for rows 0, 3, 6 and 9; the older week's row is not counted.
    assert_same_rows(spark_rows(got), [
        ("qbo sub", "QBO Sub", 2, 1),
        ("QBO Sub ", "QBO Sub", 1, 1),
        ("  QBO   sub", "QBO Sub", 1, None),
        ("QBO  Trial", "QBO Trial", 1, 1),
        ("QBO FREE", "QBO Free", 1, 1),
    ])


def test_token_variants(spark):
    rows = [(1, "ABC"), (1, "abc"), (1, " abc "), (1, "abc"), (1, "xyz"), (2, "ABC"), (3, "q"), (3, None),
            (None, "abc"), (4, "Tok"), (4, "Tok")]
    got = audits.token_variants(spark.createDataFrame([(*r, LOAD) for r in rows], MASTER_SCHEMA))
    assert_same_rows(spark_rows(got), [(1, "ABC", 3, 1), (1, "abc", 3, 2), (1, " abc ", 3, 1)])
