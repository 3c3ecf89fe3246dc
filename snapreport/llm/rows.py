"""Keeping exactly one row of each group, also where ids repeat or are null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.session import materialize


def row_mark(docs: DataFrame) -> Column:
    """A 128-bit hash of all columns: rows with one mark are the same row again."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Nulls leave the hash as it is, so their places are hashed too.
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("row"), nulls, *columns).alias("b"))


def keep_one(docs: DataFrame, groups: DataFrame, at_most: int | None = None) -> DataFrame:
    """The rows of ``docs`` without those that ``groups`` makes superfluous.

    ``groups`` holds ``(mark, group, rank)`` for each row that may have to go, with its
    :func:`row_mark`. Of each group the row with the smallest rank stays, of equal ranks that
    with the smallest mark, and of identical rows one. ``at_most`` is a bound for the rows of ``groups``.
    """
    marks = materialize(groups.groupBy("group", "rank", "mark").agg(F.count("*").alias("times")), at_most)
    # Written before the join, so that Spark can split a hot group.
    best = materialize(marks.groupBy("group").agg(F.min(F.struct("rank", "mark"))["mark"].alias("best")), at_most)
    decided = marks.join(best, "group")
    gone = decided.where("mark <> best").select("mark")
    again = materialize(decided.where("mark = best and times > 1").select("mark"), at_most)
    marked = docs.select(F.struct("*").alias("row"), row_mark(docs).alias("mark"))
    kept = marked.join(gone, "mark", "left_anti")
    if again.isEmpty():
        return kept.select("row.*")
    once = kept.join(again, "mark", "left_semi").dropDuplicates(["mark"])
    return kept.join(again, "mark", "left_anti").unionByName(once).select("row.*")
