"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts count as equal when they are identical without white space. A first scan groups the
documents by length and by the hash of a short prefix. Only documents whose group has more
than one member get the hash of their full text in a second scan. The groups that survive
are marked in a bit table of fixed size, so no text is shuffled and nothing that grows with
the corpus is broadcast; a bit shared by chance costs a needless hash, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.rows import keep_one, row_mark
from snapreport.llm.text import bind, text_or_empty, without_white_space
from snapreport.session import materialize

PREFIX_CHARS = 64
#: Bits of the table that marks surviving groups (512 KB).
FILTER_BITS = 1 << 22


def full_hash(text: str) -> Column:
    """SHA-256 of the text without white space, in lower-case hex; null counts as empty."""
    return F.sha2(without_white_space(text_or_empty(text)), 256)


def _group_bit(text: str, prefix_chars: int, bits: int) -> tuple[Column, Column]:
    """The (length, prefix hash) group of a text, and its bit in the table."""
    key = bind(
        without_white_space(text_or_empty(text)),
        lambda t: F.xxhash64(F.length(t), F.substring(t, 1, prefix_chars)),
    )
    return key, F.pmod(key, F.lit(bits))


def _surviving_bits(docs: DataFrame, text: str, prefix_chars: int, bits: int) -> DataFrame:
    """One row with the bit table, as 64-bit numbers, of groups with several members."""
    key, _ = _group_bit(text, prefix_chars, bits)
    marked = (
        docs.select(key.alias("key"))
        .groupBy("key")
        .count()
        .where("count > 1")
        .select(F.pmod("key", F.lit(bits)).alias("bit"))
        .select(
            F.expr("bit div 64").alias("at"),
            F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("mask"),
        )
    )
    unmarked = docs.sparkSession.range(bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("mask"))
    return (
        marked.unionByName(unmarked)
        .groupBy("at")
        .agg(F.bit_or("mask").alias("mask"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "mask")))["mask"].alias("table"))
    )


def _hashed(docs: DataFrame, doc_id: str, text: str, carry: dict[str, Column], prefix_chars: int, filter_bits: int) -> DataFrame:
    """``(doc, chars, carried, hash)`` per row; the hash is null where no other text can be equal."""
    _, bit = _group_bit(text, prefix_chars, filter_bits)
    table = _surviving_bits(docs, text, prefix_chars, filter_bits).scalar()
    survives = F.expr("(shiftright(word, cast(bit % 64 as int)) & 1) = 1")
    return materialize(
        docs.select(
            F.col(doc_id).alias("doc"),
            F.length(text_or_empty(text)).alias("chars"),
            F.col(text).alias("content"),
            bit.alias("bit"),
            F.struct(F.lit(0).alias("none"), *[c.alias(n) for n, c in carry.items()]).alias("carried"),
            table.alias("table"),
        )
        .withColumn("word", F.get("table", F.expr("cast(bit div 64 as int)")))
        .select("doc", "chars", "carried", F.when(survives, full_hash("content")).alias("hash"))
    )


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    carry: dict[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Of equal texts the one with the most characters in its original form stays, then the
    smallest id. A null text counts as empty, and all empty texts are equal. Rows that repeat
    an id with equal text are one document: each counts in ``group_size`` and all share the
    decision. Other columns of ``docs`` play no part. An empty table gives an empty result.
    """
    carry = carry or {}
    hashed = _hashed(docs, doc_id, text, carry, prefix_chars, filter_bits)
    alone = hashed.where("hash is null").select(
        "doc", "carried", F.col("doc").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    alike = hashed.where("hash is not null")
    # Written before the join: Spark splits a hot group of copies only where both sides of a join
    # come straight from a shuffle, not from an aggregation.
    groups = materialize(
        alike.groupBy("hash").agg(
            F.min(F.struct((-F.col("chars")).alias("order"), "doc"))["doc"].alias("keep_id"),
            F.count("*").alias("group_size"),
        )
    )
    together = alike.join(groups, "hash").select("doc", "carried", "keep_id", "group_size")
    return alone.unionByName(together).select(
        F.col("doc").alias(doc_id),
        "keep_id",
        "group_size",
        F.col("keep_id").eqNullSafe(F.col("doc")).alias("kept"),
        *[F.col("carried")[n].alias(n) for n in carry],
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without all but one of each group of equal texts.

    The choice is that of :func:`exact_duplicates`, but made row by row: ids may repeat or be null,
    and of identical rows one stays. A null text counts as empty; an empty table stays empty.
    """
    hashed = _hashed(docs, doc_id, text, {"mark": row_mark(docs)}, PREFIX_CHARS, FILTER_BITS).where("hash is not null")
    rank = F.struct((-F.col("chars")).alias("order"), "doc")
    groups = hashed.select(F.col("carried.mark").alias("mark"), F.col("hash").alias("group"), rank.alias("rank"))
    return keep_one(docs, groups, at_most=hashed.count())
