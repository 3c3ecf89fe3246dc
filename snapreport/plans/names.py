"""Applications whose names are nearly the same: a set-similarity join on runs of three characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.session import materialize

MIN_SIMILARITY = 0.8


def folded_name(name: str) -> Column:
    """A name in lower case, without outer white space and with single blanks inside."""
    return F.lower(F.btrim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _pieces(name: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(name) - 2)
    runs = F.transform(starts, lambda i: F.substring(name, i, F.lit(3)))
    return F.array_distinct(F.when(F.length(name) < 3, F.array(name)).otherwise(runs))


def similar_names(names: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, similarity)`` with a < b of the distinct ``name`` values of ``names``.

    Names that have ``percent`` of their pieces in common also share one of the rarest of each, so
    only those few pieces are joined, and only with names of similar length.
    """
    whole = materialize(names.select("name", _pieces(F.col("name")).alias("pieces")))
    single = whole.select("name", F.explode("pieces").alias("piece"))
    ranked = single.join(single.groupBy("piece").agg(F.count("*").alias("seen")), "piece").groupBy("name")
    sorted_pieces = ranked.agg(F.array_sort(F.collect_list(F.struct("seen", "piece"))).alias("pieces"))
    n = F.size("pieces")
    listed = n - F.ceil(n * percent / 100).cast("int") + 1
    entries = materialize(
        sorted_pieces.select("name", n.alias("n"), F.explode(F.slice("pieces", F.lit(1), listed)).alias("p")).select("name", "n", "p.piece")
    )
    left, right = (entries.select("piece", F.col("name").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    alike = (100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))
    pairs = left.join(right, "piece").where((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()
    for x in "ab":
        pairs = pairs.join(whole.select(F.col("name").alias(x), F.col("pieces").alias(f"pieces_{x}")), x)
    common, either = F.size(F.array_intersect("pieces_a", "pieces_b")), F.size(F.array_union("pieces_a", "pieces_b"))
    return pairs.where(100 * common >= percent * either).select("a", "b", (common / either).alias("similarity"))


def similar_application_names(detail: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of application ids with nearly the same name, and in how many weeks both had rows.

    No shared week hints that one replaced the other. All names an id ever had count; the
    greatest similarity of a pair is given.
    """
    known = detail.where("masterappid IS NOT NULL")
    names = materialize(known.select("masterappid", folded_name("applicationname").alias("name")).where("name <> ''").distinct())
    different = names.select("name").distinct()
    pairs = similar_names(different, round(100 * min_similarity)).unionByName(
        different.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(1.0).alias("similarity"))
    )
    for x in "ab":
        pairs = pairs.join(names.select(F.col("name").alias(x), F.col("masterappid").alias(f"id_{x}")), x)
    found = materialize(
        pairs.where("id_a <> id_b")
        .groupBy(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"))
        .agg(F.max("similarity").alias("similarity"))
    )
    weeks = known.groupBy("masterappid").agg(F.collect_set("weekenddate").alias("weeks"))
    for x in "ab":
        found = found.join(weeks.select(F.col("masterappid").alias(f"id_{x}"), F.col("weeks").alias(f"weeks_{x}")), f"id_{x}")
    shared = F.size(F.array_intersect("weeks_a", "weeks_b")).cast("long")
    return found.select("id_a", "id_b", "similarity", shared.alias("shared_weeks"))
