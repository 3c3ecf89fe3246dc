"""A trie of conversations: which beginnings they share, and what sharing them saves.

Equal conversations are counted once and sorted, so that neighbours share the most turns.
Each slice of the sorted rows becomes a forest of its own. The numbers of turns that neighbours
share are edges, joined in descending depth (union-find): a join of two components is where
their paths meet, and everything below it is finished. Only the paths to the first and the last
row of a slice can go on in another slice. They are left over as two rows with what has been
counted along them, and the next level joins those rows in the same way, until one slice
holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapreport.llm.text import words
from snapreport.session import materialize

#: Rows joined into one forest in memory.
SLICE_ROWS = 10_000
_MARK = 32  # characters of the key for each turn


def marked_conversations(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """``(conv, key, words)``: equal turns have equal parts of ``key``; ``words`` counts those of each turn.

    ``turns`` is an array of (role, text). Null turns, roles and texts count as empty.
    """

    def part(t, name: str):
        return F.coalesce(t[name], F.lit(""))

    def mark(t):
        return F.md5(F.concat(F.length(part(t, "role")).cast("string"), F.lit(":"), part(t, "role"), part(t, "text")))

    some = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    return conversations.select(
        F.col(conv_id).alias("conv"),
        F.array_join(F.transform(some, mark), "").alias("key"),
        F.transform(some, lambda t: F.size(words(part(t, "text")))).alias("words"),
    )


class _Count:
    """What is known of one node: its members, and its finished children with all below them."""

    __slots__ = ("n", "conv", "children", "leaves", "saved", "open_rows")

    def __init__(self, n=0, conv=None, children=0, leaves=0, saved=0):
        self.n, self.conv, self.children, self.leaves, self.saved = n, conv, children, leaves, saved
        self.open_rows: list[list] = []  # finished children that wait for this node's name

    def add(self, other: _Count) -> None:
        self.n += other.n
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.open_rows += other.open_rows
        if self.conv is None or other.conv is not None and other.conv < self.conv:
            self.conv = other.conv


def _shared(a: str, b: str) -> int:
    """Turns that two keys have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // _MARK
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * _MARK] == b[: middle * _MARK]:
            low = middle
        else:
            high = middle - 1
    return low


def join_paths(keys: list[str], lengths: list[list[int]], counts: list[list[_Count]], last: bool) -> tuple[list[list], list[int]]:
    """Finished nodes of sorted different ``keys``, and the rows that stay open: none if ``last``.

    ``counts`` holds what is known along each path, from the root on. Those of the open rows are
    brought up to date. A node is [mark, depth, name, parent's name, parent's mark, members,
    children, leaves, saved words].
    """
    nodes: list[list] = []
    open_rows = [] if last else sorted({0, len(keys) - 1})
    root = list(range(len(keys)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def finish(i: int, depth: int) -> None:
        """Close the nodes of a component down to, but without, ``depth``."""
        path = counts[i]
        while len(path) > depth + 1:
            node, at = path.pop(), len(path)
            leaves = node.leaves + (node.children == 0)
            saved = node.saved + ((node.n - 1) * lengths[i][at - 1] if at else 0)
            row = [md5(keys[i][: at * _MARK].encode()).hexdigest(), at, node.conv, None, None, node.n, node.children, leaves, saved]
            nodes.append(row)
            for child in node.open_rows:
                child[3] = node.conv
            if at:
                above = _Count(node.n, node.conv, 1, leaves, saved)
                above.open_rows.append(row)
                path[-1].add(above)

    edges = sorted(((_shared(keys[i - 1], keys[i]), i) for i in range(1, len(keys))), key=lambda e: -e[0])
    for depth, i in edges:
        a, b = find(i - 1), find(i)
        if b in open_rows and a not in open_rows:
            a, b = b, a
        for c in (a, b):
            if c not in open_rows:
                finish(c, depth)
        for d in range(depth + 1):
            counts[a][d].add(counts[b][d])
            if b in open_rows:
                counts[b][d] = _Count()
        root[b] = a
    if last and keys:
        finish(find(0), -1)
    for i in open_rows:
        for d, node in enumerate(counts[i]):
            for child in node.open_rows:
                child[4] = md5(keys[i][: d * _MARK].encode()).hexdigest()
    return nodes, open_rows


_VALUES = ("n", "conv", "children", "leaves", "saved")
_NODE = ("mark", "depth", "name", "parent_name", "parent", "members", "n_children", "n_leaves", "saved_words")


def _joined(paths: DataFrame, kind: str, slice_rows: int, parts: int, last: bool) -> DataFrame:
    """One level over ``parts`` ranges of keys (0: as Spark sees fit): rows of finished nodes (``mark`` not null) and of paths that stay open."""
    path = ["key", "words", *_VALUES]

    def join(rows: list[list], conv: pa.DataType) -> pa.RecordBatch:
        keys, lengths, *values = rows
        counts = [[_Count(*v) for v in zip(*row)] for row in zip(*values)]
        nodes, left = join_paths(keys, lengths, counts, last)
        still = [[keys[i], lengths[i], *([getattr(c, v) for c in counts[i]] for v in _VALUES)] for i in left]
        found = [[*n, *[None] * len(path)] for n in nodes] + [[*[None] * len(_NODE), *p] for p in still]
        kinds = [pa.string(), pa.int64(), conv, conv, pa.string(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32())]
        kinds += [pa.list_(conv if v == "conv" else pa.int64()) for v in _VALUES]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], [*_NODE, *path])

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[] for _ in path]
        conv = None
        for batch in batches:
            conv = batch.schema.field("conv").type.value_type
            for column, more in zip(held, batch.columns):
                column += more.to_pylist()
            while len(held[0]) >= slice_rows and not last:
                yield join([c[:slice_rows] for c in held], conv)
                held = [c[slice_rows:] for c in held]
        if held[0]:
            yield join(held, conv)

    ordered = paths.select(*path)
    ordered = ordered.repartitionByRange(parts, "key").sortWithinPartitions("key") if parts else ordered.orderBy("key")
    return ordered.mapInArrow(
        level,
        f"mark string, depth long, name {kind}, parent_name {kind}, parent string, members long, n_children long, n_leaves long,"
        f" saved_words long, key string, words array<int>, n array<long>, conv array<{kind}>, children array<long>,"
        " leaves array<long>, saved array<long>",
    )


def prefix_trie(marked: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per node: each different beginning of the conversations of :func:`marked_conversations`.

    ``mark`` identifies the beginning and ``depth`` counts its turns; the root has none. ``name``
    is the smallest id among the conversations that begin so, ``parent_name`` that of the node
    above (null for the root), ``members`` their number. ``n_leaves`` counts the nodes without
    children at or below the node. ``saved_words`` adds up, over the same nodes, the words of the
    last turn for each member but one. Repeated rows count as further members; a conversation
    without turns belongs to the root; an empty table gives an empty result.
    """
    kind = marked.schema["conv"].dataType.simpleString()
    same = marked.groupBy("key").agg(F.count("*").alias("n"), F.min("conv").alias("conv"), F.first("words").alias("words"))
    nothing = F.transform("words", lambda w: F.lit(0).cast("long"))

    def at_end(value):
        return F.concat(nothing, F.array(value.cast("long")))

    paths = materialize(
        same.select(
            "key",
            "words",
            at_end(F.col("n")).alias("n"),
            F.concat(F.transform("words", lambda w: F.lit(None).cast(kind)), F.array("conv")).alias("conv"),
            *[at_end(F.lit(0)).alias(v) for v in ("children", "leaves", "saved")],
        )
    )
    levels = []
    while True:
        n = paths.count()
        last = n <= slice_rows
        # Rounded down, so that one part at least fills a slice: a slice of two rows leaves both open.
        parts = 1 if last else len(levels) and n // slice_rows
        found = materialize(_joined(paths, kind, slice_rows, parts, last))
        levels.append(found.where("mark is not null").drop("key", "words", *_VALUES))
        if last:
            break
        paths = found.where("mark is null")
    nodes = levels[0]
    if len(levels) > 1:
        later = levels[1]
        for level in levels[2:]:
            later = later.unionByName(level)
        nodes = nodes.unionByName(later)
        above = later.select(F.col("mark").alias("parent"), F.col("name").alias("found"))
        nodes = nodes.join(above, "parent", "left").withColumn("parent_name", F.coalesce("parent_name", "found"))
    return nodes.select("mark", "depth", "name", "parent_name", "members", "n_children", "n_leaves", "saved_words")


def member_digests(marked: DataFrame) -> DataFrame:
    """``(mark, ends_sha256)``: SHA-256 of the ascending, comma-joined ids of the conversations that end at a node.

    Ids stream through in order, so a node with very many members needs no memory for them.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state = None, sha256()
        for batch in batches:
            done = []
            for mark, conv in zip(batch["mark"], batch["conv"].astype(str)):
                if mark == at:
                    state.update(b"," + conv.encode())
                else:
                    if at is not None:
                        done.append((at, state.hexdigest()))
                    at, state = mark, sha256(conv.encode())
            yield pd.DataFrame(done, columns=["mark", "ends_sha256"])
        if at is not None:
            yield pd.DataFrame([(at, state.hexdigest())], columns=["mark", "ends_sha256"])

    ends = marked.select(F.md5("key").alias("mark"), "conv")
    return ends.repartition("mark").sortWithinPartitions("mark", "conv").mapInPandas(digest, "mark string, ends_sha256 string")
