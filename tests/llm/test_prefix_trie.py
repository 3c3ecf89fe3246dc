"""The trie of conversations against a plain count of all beginnings."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from snapreport.llm.prefix_trie import marked_conversations, member_digests, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(rows):
    seqs = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in rows]
    nodes = {s[:d] for _, s in seqs for d in range(len(s) + 1)}
    members = {p: sorted(c for c, s in seqs if s[: len(p)] == p) for p in nodes}
    children = {p: [q for q in nodes if len(q) == len(p) + 1 and q[:-1] == p] for p in nodes}
    below = {p: [q for q in nodes if q[: len(p)] == p] for p in nodes}
    saved = {p: (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0 for p in nodes}
    return sorted(
        (
            members[p][0],
            len(p),
            members[p[:-1]][0] if p else -1,
            len(members[p]),
            len(children[p]),
            sum(not children[q] for q in below[p]),
            sum(saved[q] for q in below[p]),
            sha256(",".join(str(c) for c, s in sorted(seqs) if s == p).encode()).hexdigest(),
        )
        for p in nodes
    )


def found(spark, rows, slice_rows):
    marked = marked_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    nodes = prefix_trie(marked, slice_rows).join(member_digests(marked), "mark", "left").collect()
    none = sha256(b"").hexdigest()
    return sorted(
        (
            r["name"],
            r["depth"],
            -1 if r["parent_name"] is None else r["parent_name"],
            r["members"],
            r["n_children"],
            r["n_leaves"],
            r["saved_words"],
            r["ends_sha256"] or none,
        )
        for r in nodes
    )


@pytest.mark.parametrize("slice_rows", [3, 7, 10_000])
def test_equals_brute_force(spark, slice_rows):
    # Chat turns made up for the test, of few different texts so that beginnings recur.
    rng = random.Random(slice_rows)
    texts = ["", "one", "two words", "now three words", None]
    rows = [
        (i, [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 9]))])
        for i in range(60)
    ]
    rows += [(100 + i, rows[1][1]) for i in range(15)] + [(200, None), rows[5], (300, rows[9][1] + [("user", "more")])]
    assert found(spark, rows, slice_rows) == brute_force(rows)


def test_empty_and_single(spark):
    assert found(spark, [], 5) == []
    assert found(spark, [(7, [])], 5) == brute_force([(7, [])])
