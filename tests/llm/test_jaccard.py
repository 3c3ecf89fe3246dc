"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from snapreport.llm.jaccard import similar_documents


def shingle_set(text, k=4):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def brute_force(rows, percent):
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    members = {}
    for i in range(len(sets)):
        members.setdefault(find(i), []).append(sets[i][0])
    return sorted((sets[i][0], len(sets[i][1]), min(members[find(i)])) for i in range(len(sets)))


def edited(words, n, rng):
    """The words with ``n`` of them replaced, or some cut off."""
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"x{rng.randrange(10**9)}"
    return out[: max(2, len(out) - rng.choice([0, 0, 3, 12]))]


@pytest.mark.parametrize("percent", [60, 85])
def test_equals_all_pairs(spark, percent):
    # Texts made up for the test: copies of copies, so that many pairs lie near the threshold.
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 30, 120]))]
        family = [base]
        for _ in range(rng.choice([1, 4, 25])):
            family.append(edited(rng.choice(family), rng.randrange(5), rng))
        texts += [" ".join(f) for f in family]
    shared = " ".join(rng.choice(vocabulary) for _ in range(80))
    texts += [f"{shared} {' '.join(rng.choice(vocabulary) for _ in range(20))}" for _ in range(40)]
    texts += [texts[0]] * 9 + [texts[0].upper().replace(" ", "\n\t"), "", " \n", None, "one", "One", "one two", "ÉTÉ", "été"]
    rng.shuffle(texts)
    rows = [(i + 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted(tuple(r) for r in similar_documents(docs, percent=percent).collect())
    assert got == brute_force(rows, percent)


def test_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []
    odd = spark.createDataFrame([(1, "a b", 5, b"x"), (1, "a b", 6, None), (2, "A  b", 7, b"")], "doc_id long, text string, n int, set binary")
    assert sorted(tuple(r) for r in similar_documents(odd).collect()) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]
