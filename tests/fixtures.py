"""Small hand-built detail and master tables with known report results.

All rows are made up for the tests. Each detail row is repeated ``copies`` times.
"""

from __future__ import annotations

import datetime as dt

from snapreport.schema import DETAIL_SCHEMA, MASTER_SCHEMA

W = dt.date(2015, 9, 5)
OLD = dt.date(2015, 8, 29)
LOAD = dt.datetime(2015, 9, 6, 2, 0, 0)

# (applicationname, masterappidshort, masterappid, sub_type, current_flag, weekenddate, copies)
DETAIL_ROWS = [
    ("Alpha", "a1", 1, "QBO Sub", 1, W, 6),
    ("Alpha", "a1", 1, "QBO Free", 1, W, 3),
    ("Alpha", "a1", 1, "QBO Trial", 1, W, 1),
    ("Alpha", "a1", 1, "QBO Sub", 1, OLD, 5),
    ("Alpha", "a1", 1, "Other", 1, W, 4),
    ("Alpha", "a1", 1, "qbo sub", 1, W, 1),
    ("Alpha", "a1", 1, None, 1, W, 1),
    ("Alpha", "a1", 1, "QBO Sub", 1, None, 1),
    ("Beta", "b2", 2, "QBO Sub", 1, W, 9),
    ("Gamma", "g3", 3, "QBO Free", 1, W, 1),
    ("Delta", "d4", 4, "QBO Trial", 1, W, 2),
    ("Epsilon", "e5", 5, "QBO Sub", 0, W, 1),
    ("Zeta", "z6", 6, "QBO Sub", 1, W, 1),
    ("Eta", "h7", None, "QBO Sub", 1, W, 1),
    ("Theta", "t8", 8, "QBO Sub", None, W, 1),
    ("Iota", "i9", 9, "QBO Sub", 1, W, 1),
]

MASTER_ROWS = [
    (1, "t1"), (2, "t2"), (3, "t3"), (3, "t3"), (4, "t4a"), (4, "t4b"),
    (5, "t5"), (8, "t8"), (9, None), (10, "t10"), (None, "tn"),
]

EXPECTED_REPORT = [
    ("Alpha", "a1", "t1", 10, 6, 3, 1),
    ("Beta", "b2", "t2", 9, 9, 0, 0),
    ("Delta", "d4", "t4a", 2, 0, 0, 2),
    ("Delta", "d4", "t4b", 2, 0, 0, 2),
    ("Epsilon", "e5", "t5", 0, 0, 0, 0),
    ("Gamma", "g3", "t3", 2, 0, 2, 0),
    ("Iota", "i9", None, 1, 1, 0, 0),
    ("Theta", "t8", "t8", None, None, 0, 0),
]

EXPECTED_WITHOUT_TOKEN = [
    ("Alpha", "a1", 10, 6, 3, 1),
    ("Beta", "b2", 9, 9, 0, 0),
    ("Delta", "d4", 2, 0, 0, 2),
    ("Epsilon", "e5", 0, 0, 0, 0),
    ("Eta", "h7", 1, 1, 0, 0),
    ("Gamma", "g3", 1, 0, 1, 0),
    ("Iota", "i9", 1, 1, 0, 0),
    ("Theta", "t8", None, None, 0, 0),
    ("Zeta", "z6", 1, 1, 0, 0),
]

RUN_TS = dt.datetime(2015, 9, 7, 14, 5, 9)
EXPORT_NAME = "Appliveconnections-07-09-2015-14-05-09.csv"
EXPORT_BYTES = (
    "Application Name,Appid,Application Token,Total,Qbo Sub,Qbo Free,Qbo Trial\r\n"
    "Theta,t8,t8,,,0,0\r\n"
    "Epsilon,e5,t5,0,0,0,0\r\n"
    "Iota,i9,,1,1,0,0\r\n"
    "Alpha,a1,t1,10,6,3,1\r\n"
    "Delta,d4,t4a,2,0,0,2\r\n"
    "Delta,d4,t4b,2,0,0,2\r\n"
    "Gamma,g3,t3,2,0,2,0\r\n"
    "Beta,b2,t2,9,9,0,0\r\n"
).encode("utf-8")


def detail_df(spark, rows=DETAIL_ROWS):
    out = []
    realm = 1000
    for name, short, app, tier, flag, week, copies in rows:
        realm += 1
        out += [(name, short, app, tier, flag, week, realm, LOAD)] * copies
    return spark.createDataFrame(out, DETAIL_SCHEMA)


def master_df(spark, rows=MASTER_ROWS):
    return spark.createDataFrame([(a, t, LOAD) for a, t in rows], MASTER_SCHEMA)


def write_tables(spark, folder, detail_rows=DETAIL_ROWS, master_rows=MASTER_ROWS):
    """Store the fixture tables as Parquet in ``folder``, as a tables folder."""
    detail_df(spark, detail_rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/app_conn_detail.parquet")
    master_df(spark, master_rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/app_master.parquet")
    return folder
