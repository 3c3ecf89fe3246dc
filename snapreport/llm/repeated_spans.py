"""Removal of passages that occur more than once in the corpus, exact to the byte.

Every string of 2k bytes names an anchor: the k-byte string in it that hashes lowest. Equal
strings name equal anchors, so neighbouring places with one anchor form a run that can only
match runs of the same anchor. Four steps narrow the corpus down:

1. count the anchors, and mark those that occur again in a bit table;
2. list the runs of marked anchors; runs with equal text are repeated as a whole;
3. where runs of one anchor differ, compare their strings;
4. cut the covered bytes out of each document.

Bit tables only spare work: a bit shared by chance lists a run too many and changes no result.
Strings count as equal if the 64-bit hashes of their anchors and of their whole texts agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.marks import is_marked, mark_table
from snapreport.session import materialize

MIN_BYTES = 200
#: Places worked through at once; memory grows with it, not with the text.
SLICE_BYTES = 1 << 20
#: Runs of one anchor compared in memory; beyond, their strings are compared by a join.
GROUP_RUNS = 50_000

_RANDOM = np.random.default_rng(11)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_PLACES = _RANDOM.integers(1, 1 << 63, MIN_BYTES, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mix(a: np.ndarray) -> np.ndarray:
    a = a ^ (a >> np.uint64(32))
    a *= _MIX
    a ^= a >> np.uint64(29)
    return a


@lru_cache(maxsize=8)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Per run: first place and hash of the anchor; and running sums over the text."""
    half = length // 2
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    parts = _mix((sums[half:] - sums[:-half]) * down[: len(data) - half + 1])
    low = (parts & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(parts), dtype=np.uint64)
    size = 1
    while 2 * size <= half + 1:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    n = len(data) - length + 1
    anchor = (np.minimum(low[:n], low[half + 1 - size :][:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return first, parts[anchor[first]], sums


def runs(data: np.ndarray, length: int = MIN_BYTES) -> tuple[np.ndarray, ...]:
    """Per run: first place, number of places, hash of the anchor, hash of the run's text; and the hash of each string.

    The hash of a string comes from two sums over the text before its end and before its start.
    """
    first, anchor, sums = _anchors(data, length)
    whole = (sums[length:] - sums[:-length]) * _powers(1 << max(16, len(data).bit_length()))[1][: len(data) - length + 1]
    n = np.diff(np.append(first, len(whole)))
    place = np.arange(len(whole)) - np.repeat(first, n)
    text = _mix(np.add.reduceat(whole * _PLACES[place], first) + n.astype(np.uint64))
    return first, n, anchor, text, whole


def _slices(text: str, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text with their first place, such that each string lies whole in one of them."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for i in range(0, len(data) - length + 1, SLICE_BYTES):
        yield i, data[i : i + SLICE_BYTES + length - 1]


def _text_key(text: str) -> list[Column]:
    """Two hashes that identify a text."""
    return [F.xxhash64(text).alias("t"), F.xxhash64(F.lit("text"), text).alias("u")]


def _batch(names: str, columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    joined = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c if c.dtype == np.int64 else c.view(np.int64)) for c in joined], names.split())


def repeated_spans(docs: DataFrame, text: str, length: int = MIN_BYTES, group_runs: int = GROUP_RUNS) -> DataFrame:
    """``(t, u, start, end)`` in bytes of the texts with the hashes ``t`` and ``u``.

    Together the rows cover each string of ``length`` bytes that also starts elsewhere.
    """
    known = docs.select(*_text_key(text), F.col(text).alias("content")).where(F.octet_length("content") >= length)

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str]]:
        """At most two copies of each text: they show that it is repeated, and more add nothing."""
        seen: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            for i, key in enumerate(zip(batch.column("t").to_pylist(), batch.column("u").to_pylist())):
                seen[key] += 1
                if seen[key] <= 2:
                    yield *key, batch.column("content")[i].as_py()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, _, content in texts_of(batches):
            held += [_anchors(data, length)[1] for _, data in _slices(content, length)]
            if len(held) >= 1000:
                yield _batch("v", [held])
                held = []
        yield _batch("v", [held])

    again = known.mapInArrow(anchors, "v long").groupBy("v").count().where("count > 1")
    repeated = mark_table(again.select("v"))

    def places(t: int, first: np.ndarray) -> np.ndarray:
        return _mix(first.astype(np.uint64) * _MIX + np.uint64(t & 0xFFFFFFFFFFFFFFFF))

    names = "t u first n anchor same place"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in names.split()]
        for t, u, content in texts_of(batches):
            for at, data in _slices(content, length):
                first, n, anchor, same, _ = runs(data, length)
                on = is_marked(repeated.value, anchor)
                if on.any():
                    first = first[on] + at
                    keys = (np.full(len(first), k, np.int64) for k in (t, u))
                    for column, more in zip(held, (*keys, first, n[on], anchor[on], same[on], places(t, first))):
                        column.append(more)
            if len(held[0]) >= 1000:
                yield _batch(names, held)
                held = [[] for _ in held]
        yield _batch(names, held)

    found = materialize(known.mapInArrow(listed, ", ".join(f"{c} long" for c in names.split())))
    same = materialize(found.groupBy("anchor", "same").agg(F.count("*").alias("times"), F.min("place").alias("place")))
    as_whole = found.join(same.where("times > 1").select("anchor", "same"), ["anchor", "same"]).select(
        "t", "u", F.col("first").alias("start"), (F.col("first") + F.col("n") + length - 1).alias("end")
    )

    # Of runs with equal text one is compared with those that differ.
    differ = same.groupBy("anchor").agg(F.count("*").alias("texts"), F.min("times").alias("least")).where("texts > 1 and least = 1")
    compared = materialize(same.join(differ, "anchor").select("anchor", F.col("place").alias("v"), "texts"))
    chosen = mark_table(compared.select("v"))
    held_in = found.join(compared.select(F.col("v").alias("place")), "place", "left_semi").select(F.col("t").alias("v"))
    holders = mark_table(held_in.distinct())

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def written() -> pa.RecordBatch:
            columns = list(zip(*held)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "t", "u", "first", "hashes"])

        for t, u, content in texts_of(batches):
            if not is_marked(holders.value, np.array([t], np.int64).view(np.uint64))[0]:
                continue
            for at, data in _slices(content, length):
                first, n, anchor, _, whole = runs(data, length)
                for i in np.flatnonzero(is_marked(chosen.value, places(t, first + at))):
                    held.append((int(anchor[i].view(np.int64)), t, u, int(first[i]) + at, whole[first[i] : first[i] + n[i]].view(np.int64)))
            if len(held) >= 5000:
                yield written()
                held = []
        yield written()

    lists = known.mapInArrow(strings, "anchor long, t long, u long, first long, hashes array<long>")
    large = materialize(compared.where(F.col("texts") > group_runs).select("anchor").distinct())
    if large.isEmpty():
        return as_whole.unionByName(_spans_in_groups(lists, length))
    lists = materialize(lists)
    single = lists.join(large, "anchor").select("anchor", "t", "u", "first", F.posexplode("hashes").alias("at", "hash"))
    twice = single.groupBy("anchor", "hash").count().where("count > 1").select("anchor", "hash")
    start = F.col("first") + F.col("at")
    joined = single.join(twice, ["anchor", "hash"]).select("t", "u", start.alias("start"), (start + length).alias("end"))
    return as_whole.unionByName(_spans_in_groups(lists.join(large, "anchor", "left_anti"), length)).unionByName(joined)


def _spans_in_groups(lists: DataFrame, length: int) -> DataFrame:
    """The spans covered by strings that occur in several runs of an anchor, or twice in one."""

    def group(rows: list[tuple]) -> Iterator[tuple]:
        hashes = np.concatenate([r[4] for r in rows])
        _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = times[at] > 1
        begin = 0
        for _, t, u, first, own in rows:
            on = np.flatnonzero(np.diff(np.concatenate([[0], again[begin : begin + len(own)], [0]]).astype(np.int8)))
            begin += len(own)
            for start, end in on.reshape(-1, 2).tolist():
                yield t, u, first + start, first + end + length - 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            found: list[tuple] = []
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for *row, hashes in zip(*columns, batch.column(4)):
                if held and held[0][0] != row[0]:
                    if len(held) > 1:
                        found += group(held)
                    held = []
                held.append((*row, hashes.values.to_numpy()))
            yield spans(found)
        yield spans(list(group(held)) if held else [])

    def spans(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found)) or [()] * 4], ["t", "u", "start", "end"])

    return lists.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "t long, u long, start long, end long")


def _cut(content: str | None, spans) -> tuple[int, int, int, bytes]:
    data = np.frombuffer((content or "").encode("utf-8", "replace"), np.uint8)
    if spans is None:
        return len(data), 0, 0, data.tobytes()
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["end"] for s in spans], -1)
    gone = np.cumsum(change)[:-1] > 0
    begun = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
    return len(data), int(gone.sum()), begun, data[~gone].tobytes()


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if a string of ``length`` (even) bytes that also starts anywhere else covers it, in the
    same document or another. Strings are judged on the input. ``kept`` may begin or end within
    a character. A null text counts as empty; rows are told apart by their texts, so ids may
    repeat or be null; repeated rows count as copies; other columns play no part; an empty table
    gives an empty result.
    """

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            yield pd.DataFrame([_cut(t, s) for t, s in zip(texts, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    # Written before the join, so that Spark can split a hot group of copies.
    spans = materialize(repeated_spans(docs, text, length).groupBy("t", "u").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    joined = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("content"), *_text_key(text)).join(spans, ["t", "u"], "left")
    result = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")("content", "spans")
    return joined.select(F.col("id").alias(doc_id), result.alias("cut")).select(doc_id, "cut.*")
