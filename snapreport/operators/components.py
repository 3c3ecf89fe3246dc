"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapreport.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``(a, b)`` with one row per linked value ``a`` that is not the smallest of its component ``b``.

    ``links`` has the comparable columns ``a`` and ``b``. Each round hangs neighbours on the
    smallest value near them, first the larger ones, then the smaller; the number of rounds
    grows with the logarithm of a component's width. Links are only ever joined and grouped, so
    no component meets in one task.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = materialize(now), None
    while True:
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            return now
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("b"))
        down = up.join(lowest.withColumnRenamed("b", "low"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # At most one row from ``lowest`` for each link, and two from ``down``.
        now = materialize(lowest.unionByName(down).distinct(), at_most=3 * state["n"])
