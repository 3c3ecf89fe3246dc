"""Near duplicates by SimHash, found with the general pigeonhole principle.

Two fingerprints that differ in at most ``t`` bits differ little in some part of their bits:
for m parts with thresholds that add up to t - m + 1, at least one part keeps to its own
threshold (a part with threshold -1 is never looked at). Bits that vary together go to one
part, so the other parts tell texts apart better, and dynamic programming deals out the
thresholds that cost the fewest probes and candidates. A probe is a mask: fingerprints that
agree under it are candidates, and their whole distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.rows import keep_one, row_mark
from snapreport.operators.components import component_roots
from snapreport.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
_SEED = 42
#: Candidates under one mask are compared in one task up to this number, and split by more bits beyond.
GROUP_LIMIT = 1 << 14


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text as a signed number; 0 without any word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n].tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 14):
        hashes = np.array([digest(joined[s:e], _SEED) for s, e in zip(starts[i : i + (1 << 14)], ends[i : i + (1 << 14)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            n += len(bits)
            both += bits.T.astype(np.float32) @ bits.astype(np.float32)
        at = np.arange(BITS * BITS + 1)
        yield pd.DataFrame({"at": at, "n": np.append(both.reshape(-1), n).astype(np.int64)})

    rows = prints.select("print").mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(BITS * BITS + 1)
    for r in rows:
        found[r["at"]] = r["n"]
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of almost equal size, those that vary together side by side."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))))
        found.append(group)
    return found


def _near(p: np.ndarray, most: int) -> list[float]:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of bits set with chance ``p``."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for d in 2 * p * (1 - p):
        chance = chance * (1 - d) + np.append(0, chance[:-1]) * d
    return np.cumsum(chance).tolist()


def allocate(n: int, p: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Estimated cost and thresholds of the parts, which add up to ``distance - parts + 1``."""
    best = {0: (0.0, [])}
    for part in parts:
        near = _near(p[part], distance)
        cost = {-1: 0.0} | {t: n * comb(len(part), t) + n * n / 2 * near[t] for t in range(min(distance, len(part)) + 1)}
        longer: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, c in cost.items():
                if total + t not in longer or spent + c < longer[total + t][0]:
                    longer[total + t] = (spent + c, [*chosen, t])
        best = longer
    return best[distance - len(parts) + 1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def probe_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Masks such that fingerprints within ``distance`` agree under at least one of them."""
    p = np.diag(both) / max(n, 1)
    plans = [(allocate(n, p, parts, distance), parts) for parts in (correlated_parts(n, both, m) for m in range(1, distance + 2))]
    (_, thresholds), parts = min(plans, key=lambda x: x[0][0])
    return [
        _signed(set(part) - set(open_bits))
        for part, t in zip(parts, thresholds)
        if t >= 0
        for open_bits in combinations(part, t)
    ]


def _finer(mask: int, distance: int) -> list[int]:
    """``mask`` with each of ``distance + 1`` shares of the other bits."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    own = [b for b in range(BITS) if mask >> b & 1]
    return sorted({_signed(own + free[k :: distance + 1]) for k in range(distance + 1)})


def _probes(prints: DataFrame, masks: list[int], distance: int, limit: int) -> DataFrame:
    """``(mask, print)`` rows in which no group that agrees under its mask exceeds ``limit``.

    A larger group is dealt out again under finer masks. That ends: with few bits left open a
    group cannot have more than ``limit`` different fingerprints.
    """
    agreed = F.col("print").bitwiseAND(F.col("mask")).alias("agreed")
    at_most = prints.count() * len(masks)
    rows = prints.select("print", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    done = None
    while True:
        large = rows.groupBy("mask", agreed).count().where(F.col("count") > limit).select("mask", "agreed")
        large = materialize(large, at_most)
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        keyed = rows.select("print", "mask", agreed)
        small = keyed.join(large, ["mask", "agreed"], "left_anti").select("print", "mask")
        done = small if done is None else done.unionByName(small)
        masks = sorted({m for m in masks})
        finer = prints.sparkSession.createDataFrame([(m, f) for m in masks for f in _finer(m, distance)], "mask long, finer long")
        rows = keyed.join(large, ["mask", "agreed"]).join(F.broadcast(finer), "mask").select("print", F.col("finer").alias("mask"))
        rows = materialize(rows)
        at_most = rows.count()
        masks = [f for m in masks for f in _finer(m, distance)]


def _linked(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """(value, smallest value of its component) for sorted different values linked within ``distance``."""
    while len(values) > 1:
        root, values = values[0], values[1:]
        open_values = [root]
        while open_values and len(values):
            near = np.bitwise_count(values ^ open_values.pop()) <= distance
            if near.any():
                found, values = values[near], values[~near]
                open_values += list(found)
                for v in found:
                    yield int(v), int(root)


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints (column ``print``, distinct) within ``distance``.

    Pairs are not listed: each group of candidates gives at most one link for a member.
    """
    n, both = _bit_statistics(prints)
    probes = _probes(prints, probe_masks(n, both, distance), distance, limit)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            mask, agreed, value = (rows[c].to_numpy() for c in ("mask", "agreed", "print"))
            starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (agreed[1:] != agreed[:-1])))
            held = rows.iloc[starts[-1] :]
            yield links(value, starts, starts[1:])
        if held is not None:
            yield links(held["print"].to_numpy(), np.array([0]), np.array([len(held)]))

    def links(value: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
        starts = starts[: len(ends)]
        several = ends - starts > 1
        found = [x for s, e in zip(starts[several], ends[several]) for x in _linked(value[s:e].view(np.uint64), distance)]
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (
        probes.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("agreed"), "print")
        .repartition("mask", "agreed")
        .sortWithinPartitions("mask", "agreed", "print")
        .mapInPandas(verify, "a long, b long")
    )


def _rooted(marked: DataFrame, distance: int, at_most: int) -> DataFrame:
    """``(print, first, root)``: the smallest ``doc`` of each fingerprint and the fingerprint that names its component.

    ``at_most`` is the number of rows of ``marked``.
    """
    prints = materialize(marked.groupBy("print").agg(F.min("doc").alias("first")), at_most)
    roots = component_roots(fingerprint_links(prints, distance)).select(F.col("a").alias("print"), F.col("b").alias("root"))
    return prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    The component is named by the smallest id that can be reached over links of at most
    ``distance`` bits. A text that is null or has no word has fingerprint 0 and links like any
    other. Repeated rows give repeated rows; other columns play no part; an empty table gives
    an empty result.
    """
    marked = materialize(docs.select(F.col(doc_id).alias("doc"), fingerprint_of(F.col(text), shingle_words).alias("print")))
    rooted = _rooted(marked, distance, marked.count())
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("doc").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without all but one of each group of near duplicates.

    The row with the smallest id stays. The choice is made row by row: ids may repeat or be null,
    and of identical rows one stays. Texts without a word are near duplicates of each other; an
    empty table stays empty.
    """
    marked = materialize(docs.select(F.col(doc_id).alias("doc"), row_mark(docs).alias("mark"), fingerprint_of(F.col(text)).alias("print")))
    n = marked.count()
    rooted = _rooted(marked, MAX_DISTANCE, n)
    sizes = marked.groupBy("print").agg(F.count("*").alias("n")).join(rooted, "print").groupBy("root").agg(F.sum("n").alias("n"))
    # Written before the join, so that Spark can split a hot group of copies.
    several = materialize(rooted.join(sizes.where("n > 1"), "root").select("print", "root"), n)
    return keep_one(docs, marked.join(several, "print").select("mark", F.col("root").alias("group"), F.col("doc").alias("rank")), n)
