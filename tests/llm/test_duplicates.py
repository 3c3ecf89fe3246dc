"""Exact duplicates, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from snapreport.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from snapreport.operators.components import component_roots
from snapreport.llm.repeated_spans import remove_repeated_spans, repeated_spans
from snapreport.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, hash string, kept boolean"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_exact_duplicates_match_brute_force(spark):
    texts = ["a b", "ab", "a  b", None, "", " \t\r", "b a", "a b", "x" * 70, "x" * 70 + "y", "x" * 69 + " x", "ab"]
    groups: dict[str, list] = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]+", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(table(spark, texts)).collect()}
    assert got == expected
    kept = drop_exact_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "hash", "kept"]
    assert {r["doc_id"] for r in kept.collect()} == {i for i, x in expected.items() if x[2]}


def test_a_bit_table_that_is_full_changes_nothing(spark):
    texts = [str(i // 2) for i in range(300)]
    few = exact_duplicates(table(spark, texts), filter_bits=64).orderBy("doc_id").collect()
    assert few == exact_duplicates(table(spark, texts)).orderBy("doc_id").collect()


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The quick\tbrown fox THE quick brown fox jumps É the quick brown"
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) & (2**64 - 1) == expected
    assert fingerprint("Two words") & (2**64 - 1) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("limit", [1 << 14, 8])
def test_links_connect_all_near_fingerprints(spark, limit):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(3))) & (2**64 - 1) for c in centres for _ in range(12)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    bits = np.array(values, np.int64).view(np.uint64)
    parent = list(range(len(bits)))
    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2):
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    expected = {v: min(values[j] for j in range(len(values)) if parent[j] == parent[i]) for i, v in enumerate(values)}
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    roots = {r["a"]: r["b"] for r in component_roots(fingerprint_links(prints, 2, limit)).collect()}
    assert {v: roots.get(v, v) for v in values} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["a"]: r["b"] for r in component_roots(links).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_near_duplicates_on_odd_rows(spark):
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(table(spark, [None, "a b c d", "", "A b c D", "zz yy xx"])).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4}
    assert {r["doc_id"] for r in drop_near_duplicates(table(spark, [None, "a b", "", "A b"])).collect()} == {0, 1}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    def made(n):
        return "".join(rng.choice("abcde é") for _ in range(n))
    passage = made(260)
    texts = [made(300) + passage + made(50), passage[:230], made(20) + passage[40:], "a" * 500, made(900), None, "", passage[:198]]
    texts += [texts[4], "ab" * 150]
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            starts[d[i : i + 200]] = starts.get(d[i : i + 200], 0) + 1
    expected = {}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - 199):
            if starts[d[k : k + 200]] > 1:
                gone[k : k + 200] = [True] * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected[i] = (len(d), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), hashlib.sha256(kept).hexdigest())
    got = {
        r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
        for r in remove_repeated_spans(table(spark, texts)).collect()
    }
    assert got == expected


def test_repeated_passages_where_ids_repeat(spark):
    # Texts made up for the test.
    rng = random.Random(8)
    made = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, alone = made(250), made(400)
    rows = [(3, passage + made(150)), (3, alone), (3, "short"), (None, made(10) + passage), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["n_bytes"], r["n_removed"]) for r in remove_repeated_spans(docs).collect())
    assert got == [(0, 0), (5, 0), (260, 250), (400, 0), (400, 250)]


def test_passages_of_frequent_anchors_are_compared_by_a_join(spark):
    # Texts made up for the test: one passage, cut at different places.
    rng = random.Random(9)
    made = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = made(400)
    docs = table(spark, [made(60) + passage[i : i + 300] + made(60) for i in range(0, 100, 7)])

    def covered(group_runs):
        return {
            (r["t"], k) for r in repeated_spans(docs, "text", group_runs=group_runs).collect() for k in range(r["start"], r["end"])
        }

    assert covered(1) == covered(1000) != set()


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_row_of_each_group_stays_where_ids_repeat(spark, drop):
    # Texts made up for the test, too different to be near duplicates.
    rng = random.Random(4)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(40)) for _ in range(5))
    rows = [(3, a, "x"), (3, b, "x"), (1, a, None), (5, c, "y"), (5, c, "y"), (None, d, "z"), (None, d, "z"), (None, d, "w"), (None, e, None)]
    rows += [(8, None, None), (7, "", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string").repartition(3)
    got = sorted((str(r["doc_id"]), r["text"], str(r["mark"])) for r in drop(docs).collect())
    none = [r for r in got if r[1] == d]
    assert len(none) == 1
    assert [r for r in got if r[1] != d] == sorted([("3", b, "x"), ("1", a, "None"), ("5", c, "y"), ("None", e, "None"), ("7", "", "q")])


def test_empty_tables(spark):
    for operator in (exact_duplicates, drop_exact_duplicates, near_duplicates, remove_repeated_spans):
        assert operator(table(spark, ["x"]).limit(0)).count() == 0
