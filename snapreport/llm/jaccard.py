"""Documents linked by the Jaccard similarity of their word shingles, exact at any threshold.

Equal sets of shingles are one set. Each set is listed under its rarest shingles, as many as it
takes for two similar sets to share one. Two relations spare most comparisons:

- Place: what stands before a shared shingle can't be shared, so the place of a shingle bounds
  the size of a partner. Each entry of a list is a span of sizes, lists are sorted by it, and
  all entries out of reach are skipped as a block.
- Likeness: each set is first compared with one leader of its lists. The sets like a leader are
  its followers; their links to others follow from the leader's, as the Jaccard distance obeys the
  triangle inequality. Only where that leaves a doubt are followers compared themselves.

Links found are enough to connect all similar sets; pairs within a group of copies aren't listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.marks import is_marked, mark_table
from snapreport.llm.shingles import shingles
from snapreport.operators.components import component_roots
from snapreport.session import materialize

SHINGLE_WORDS = 4
MIN_PERCENT = 85
#: Bounds of the table that tells frequent shingles: one byte for each slot, a slot for about 1024 bytes of text.
LEAST_SLOTS, MOST_SLOTS, SLOT_BYTES = 1 << 16, 1 << 24, 1024
_CHUNK = 1 << 14


def _name(hashes: np.ndarray) -> bytes:
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _slots(hashes: np.ndarray, n: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - n.bit_length() + 1)).astype(np.int64)


def frequencies(docs: DataFrame, text: str, shingle_words: int) -> np.ndarray:
    """How common the shingles of each slot are, over all documents, on a logarithmic scale.

    It only orders the shingles; slots shared by chance cost time, never a link.
    """
    size = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    slots = min(max(1 << (size // SLOT_BYTES).bit_length(), LEAST_SLOTS), MOST_SLOTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(slots, np.uint32)
        for batch in batches:
            for value in batch.column(0):
                np.add.at(seen, _slots(shingles(value.as_py(), shingle_words), slots), 1)
        parts = [seen[i : i + _CHUNK].tobytes() for i in range(0, slots, _CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["part", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, seen in zip(*(c.to_pylist() for c in batch.columns)):
                total[part] = total.get(part, 0) + np.frombuffer(seen, np.uint32).astype(np.float64)
        scale = [np.round(6 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(scale, pa.binary())], ["part", "seen"])

    counted = docs.select(text).mapInArrow(count, "part int, seen binary").repartition("part")
    rows = {r["part"]: r["seen"] for r in counted.mapInArrow(add, "part int, seen binary").collect()}
    return np.frombuffer(b"".join(rows[i] for i in sorted(rows)) or bytes(slots), np.uint8)


def _entries(hashes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set, and for each the largest partner that may share it first."""
    n = len(hashes)
    order = np.argsort(common[_slots(hashes, len(common))], kind="stable")
    most = (100 + percent) * (n - np.arange(n)) // percent - n
    listed = int((100 * most >= percent * n).sum())
    return hashes[order[:listed]], most[:listed].astype(np.int32)


def marked_sets(docs: DataFrame, doc_id: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: ``doc``, size ``n`` and id ``set`` of its shingles, and its list entries.

    The entries are null where the same task has listed an equal set before.
    """
    common = docs.sparkSession.sparkContext.broadcast(frequencies(docs, text, shingle_words))
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = set()
        for batch in batches:
            n, names, keys, most = [], [], [], []
            for value in batch.column(1):
                hashes = shingles(value.as_py(), shingle_words)
                name = _name(hashes) if len(hashes) else None
                n.append(len(hashes))
                names.append(name)
                if name is None or name in listed:
                    keys.append(None)
                    most.append(None)
                else:
                    listed.add(name)
                    found = _entries(hashes, common.value, percent)
                    keys.append(found[0].view(np.int64))
                    most.append(found[1])
            arrays = [pa.array(n, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(most, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc", "n", "set", "keys", "most"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(mark, f"doc {kind}, n long, set binary, keys array<long>, most array<int>")


def _names(column: pa.Array) -> np.ndarray:
    """16-byte ids as an array of numpy."""
    return np.array(column.to_pylist(), "V16") if len(column) else np.zeros(0, "V16")


def _binary(names: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in names], pa.binary())


def shared_entries(marked: DataFrame) -> DataFrame:
    """Entries ``(key, set, n, most)`` of lists with several sets, each with the list's ``leader``.

    The leader has the most room for partners: few of its shingles are rarer than the shared one,
    so it lies in the middle of its like. It is null where sizes rule it out as a partner.
    """
    rows = marked.where("keys is not null").select("set", "n", F.explode(F.arrays_zip("keys", "most")).alias("e"))
    rows = rows.select(F.col("e.keys").alias("key"), "set", "n", F.col("e.most").cast("long").alias("most"))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, written = None, False  # the first row of the list in work
        for batch in batches:
            if not batch.num_rows:
                continue
            key, n, most = (batch.column(i).to_numpy() for i in (0, 2, 3))
            # Only rows with a neighbour of the same key need their ids decoded.
            same = np.append(False, key[1:] == key[:-1])
            near = same | np.append(same[1:], False)
            if first is not None and first[0] == key[0]:
                near |= key == key[0]
            last = len(key) - 1
            near[last] = True
            at = np.flatnonzero(near)
            key, n, most, name = key[at], n[at], most[at], _names(batch.column(1).take(pa.array(at)))
            held = first is not None and first[0] == key[0]
            if held:
                key, name, n, most = (np.append(np.array([f], c.dtype), c) for f, c in zip(first, (key, name, n, most)))
            repeated = np.append(False, (key[1:] == key[:-1]) & (name[1:] == name[:-1]))
            key, name, n, most = (c[~repeated] for c in (key, name, n, most))
            begins = np.append(True, key[1:] != key[:-1])
            head = np.maximum.accumulate(np.where(begins, np.arange(len(key)), 0))
            several = ~begins | np.append(~begins[1:], False)
            out = several.copy()
            if held and written:
                out[0] = False
            written = bool(several[-1]) or held and written and head[-1] == 0
            first = [c[head[-1]] for c in (key, name, n, most)]
            fits = ~begins & (n <= most[head]) & (n[head] <= most)
            leader = np.where(fits, name[head], np.zeros(1, "V16"))
            rows = np.flatnonzero(out)
            leaders = [leader[i].tobytes() if fits[i] else None for i in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[rows]), _binary(name[rows]), pa.array(n[rows]), pa.array(most[rows]), pa.array(leaders, pa.binary())],
                ["key", "set", "n", "most", "leader"],
            )

    ordered = rows.repartition("key").sortWithinPartitions("key", F.col("n") - F.col("most"), "set")
    return ordered.mapInArrow(lead, "key long, set binary, n long, most long, leader binary")


class _Comparison:
    """Compares sets by the whole texts of one document each.

    First only the numbers of shingles in each of a few classes are compared. They bound what two sets
    can have in common, which settles most pairs at a small part of the cost.
    """

    def __init__(self, docs: DataFrame, stand_ins: DataFrame, doc_id: str, text: str, shingle_words: int, percent: int):
        self.docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        self.stand_ins, self.shingle_words, self.percent = stand_ins, shingle_words, percent

    def _with_contents(self, pairs: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """``pairs`` with ``of`` the hashes of each side, as arrays ``left`` and ``right``."""
        words = self.shingle_words
        sets = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        # The texts stay where they are: a bit table tells the tasks whose they are to hash.
        wanted = mark_table(sets.join(self.stand_ins, "set").select(F.xxhash64("doc").alias("v")))

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chosen = np.flatnonzero(is_marked(wanted.value, batch.column(0).to_numpy().view(np.uint64)))
                found = [shingles(batch.column(1)[i].as_py(), words) for i in chosen.tolist()]
                names = pa.array([_name(h) for h in found], pa.binary())
                yield pa.RecordBatch.from_arrays([names, pa.array([of(h) for h in found], pa.list_(pa.int64()))], ["set", "held"])

        texts = self.docs.select(F.xxhash64("id"), "text")
        contents = materialize(texts.mapInArrow(hashed, "set binary, held array<long>"))
        for side, into in (("a", "left"), ("b", "right")):
            pairs = pairs.join(contents.select(F.col("set").alias(side), F.col("held").alias(into)), side)
        return pairs

    def _judged(self, counted: DataFrame) -> DataFrame:
        """``(a, b, distance, linked)`` from ``common`` and the sum of both sizes; once for each pair."""
        whole = F.col("both") - F.col("common")
        linked = 100 * F.col("common") >= self.percent * whole
        return materialize(counted.distinct().select("a", "b", (1 - F.col("common") / whole).alias("distance"), linked.alias("linked")))

    def of(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b) with whether they are ``linked`` and their ``distance``, or a lower bound of it."""
        zero = F.lit(0).cast("long")
        classes = self._with_contents(materialize(pairs), lambda h: np.bincount((h >> np.uint64(56)).astype(np.int64), minlength=256))
        most = F.aggregate(F.zip_with("left", "right", lambda x, y: F.least(x, y)), zero, lambda x, y: x + y)
        both = F.aggregate(F.concat("left", "right"), zero, lambda x, y: x + y)
        bounded = self._judged(classes.select("a", "b", most.alias("common"), both.alias("both")))
        close = self._with_contents(bounded.where("linked").select("a", "b"), lambda h: h.view(np.int64))
        common, both = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
        exact = self._judged(close.select("a", "b", common.alias("common"), both.alias("both")))
        return bounded.where("not linked").unionByName(exact)


def _near_families(lists: DataFrame) -> DataFrame:
    """Different pairs ``(a, b)`` of families with entries in one list whose spans of sizes meet."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # entries of the last list that later ones may still reach
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(0).to_numpy(), _names(batch.column(1)), batch.column(2).to_numpy(), batch.column(3).to_numpy()]
            old = 0
            if held is not None and held[0][0] == new[0][0]:
                old = len(held[0])
                new = [np.append(h, c) for h, c in zip(held, new)]
            key, name, least, most = new
            lists = np.cumsum(np.append(False, key[1:] != key[:-1])) << 40
            farthest = np.maximum.accumulate(most + lists) - lists  # of all entries up to here in the list
            i = np.arange(max(old, 1), len(key))
            found_a, found_b = [], []
            step = 1
            while len(i):
                i = i[i >= step]
                i = i[(key[i] == key[i - step]) & (farthest[i - step] >= least[i])]
                meet = i[(least[i] <= most[i - step]) & (least[i - step] <= most[i])]
                found_a.append(name[meet])
                found_b.append(name[meet - step])
                step += 1
            a, b = np.concatenate(found_a or [name[:0]]), np.concatenate(found_b or [name[:0]])
            yield pa.RecordBatch.from_arrays([_binary(a), _binary(b)], ["a", "b"])
            reach = (key == key[-1]) & (most >= least[-1])
            held = [c[reach] for c in new] if reach.any() else None

    ordered = lists.repartition("key").sortWithinPartitions("key", "least")
    pairs = ordered.mapInArrow(pair, "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def set_links(docs: DataFrame, marked: DataFrame, doc_id: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all sets of ``marked`` with at least ``percent`` in common."""
    shared = materialize(shared_entries(marked))
    listed = marked.where("keys is not null").select("set", "doc").join(shared.select("set").distinct(), "set", "left_semi")
    comparison = _Comparison(docs, materialize(listed.groupBy("set").agg(F.min("doc").alias("doc"))), doc_id, text, shingle_words, percent)

    votes = shared.where("leader is not null").groupBy("set", "leader").agg(F.count("*").alias("votes"))
    best = votes.groupBy("set").agg(F.max(F.struct("votes", "leader"))["leader"].alias("leader"))
    stars = comparison.of(best.select(F.col("set").alias("a"), F.col("leader").alias("b")))
    followed = stars.where("linked").select(F.col("b").alias("set")).distinct()
    families = (
        stars.where("linked")
        .join(followed.withColumnRenamed("set", "a"), "a", "left_anti")
        .select(F.col("a").alias("set"), F.col("b").alias("family"), F.col("distance").alias("off"))
    )
    families = materialize(families)
    entries = shared.drop("leader").join(families, "set", "left")
    entries = materialize(entries.withColumn("family", F.coalesce("family", "set")).withColumn("off", F.coalesce("off", F.lit(0.0))))

    lists = entries.groupBy("key", "family").agg(F.min("n").alias("least"), F.max("most").alias("most"))
    widths = families.groupBy("family").agg(F.max("off").alias("width"))
    compared = comparison.of(_near_families(lists))
    links = stars.where("linked").select("a", "b").unionByName(compared.where("linked").select("a", "b"))
    # A follower can only be linked across two families if the leaders are near enough.
    reach = 1 - percent / 100 + 1e-9
    width = F.coalesce("a_width", F.lit(0.0)) + F.coalesce("b_width", F.lit(0.0))
    doubtful = compared.where("not linked")
    for side in ("a", "b"):
        doubtful = doubtful.join(widths.select(F.col("family").alias(side), F.col("width").alias(f"{side}_width")), side, "left")
    doubtful = materialize(doubtful.where((width > 0) & (width + reach >= F.col("distance"))).select("a", "b", "distance"))
    if doubtful.isEmpty():
        return links
    links = materialize(links)
    roots = materialize(component_roots(links))
    for side in ("a", "b"):
        doubtful = doubtful.join(roots.select(F.col("a").alias(side), F.col("b").alias(f"{side}_root")), side, "left")
    apart = F.coalesce("a_root", "a") != F.coalesce("b_root", "b")
    # The entries of the smaller family look for partners in the lists of the larger one.
    sizes = materialize(entries.groupBy("family").agg(F.count("*").alias("size"), F.max("off").alias("width")))
    doubtful = doubtful.where(apart).select("a", "b", "distance")
    for side in ("a", "b"):
        doubtful = doubtful.join(sizes.select(F.col("family").alias(side), F.struct("size", F.col("family").alias("name"), "width").alias(f"{side}_size")), side)
    small, large = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    doubtful = materialize(doubtful.select(small["name"].alias("left_family"), large["name"].alias("right_family"), large["width"].alias("width"), "distance"))

    def side_of(name: str) -> DataFrame:
        return entries.select("key", *[F.col(c).alias(f"{name}_{c}") for c in ("family", "set", "n", "most", "off")])

    left, right = side_of("left"), side_of("right")
    near_enough: Column = F.col("left_off") + F.col("width") + reach >= F.col("distance")
    asking = materialize(left.join(doubtful, "left_family").where(near_enough))
    met: Column = (F.col("left_n") <= F.col("right_most")) & (F.col("right_n") <= F.col("left_most"))
    members = (
        asking.join(right, ["key", "right_family"])
        .where(met & (F.col("left_off") + F.col("right_off") + reach >= F.col("distance")))
        .select(F.col("left_set").alias("a"), F.col("right_set").alias("b"))
        .distinct()
    )
    return links.unionByName(comparison.of(members).where("linked").select("a", "b"))


def similar_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked if they have at least ``percent`` of their different shingles in
    common; ``component_id`` is the smallest id reachable over links. A document without words, or
    without text, has no shingle and is linked with nothing. Repeated rows give repeated rows;
    other columns play no part; an empty table gives an empty result.
    """
    marked = materialize(marked_sets(docs, doc_id, text, shingle_words, percent))
    roots = component_roots(set_links(docs, marked, doc_id, text, shingle_words, percent))
    firsts = marked.where("set is not null").groupBy("set").agg(F.min("doc").alias("first"))
    rooted = firsts.join(roots.select(F.col("a").alias("set"), F.col("b").alias("root")), "set", "left").withColumn("root", F.coalesce("root", "set"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written before the join, so that Spark can split a hot group of copies.
    named = materialize(rooted.join(components, "root").select("set", "component_id"))
    return marked.select("doc", "n", "set").join(named, "set", "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )
