"""How long connections last, how many companies an application reaches, and whether a weekly load is whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapreport.plans.companies import connection_spells, live_weeks

#: A load with fewer than this share of the usual rows counts as broken.
BROKEN_SHARE = 0.72
#: Earlier weeks that tell what is usual, and how many there must be.
USUAL_WEEKS, LEAST_WEEKS = 8, 4
#: Size of a sketch as a power of two: a standard error of about 1.6 %.
SKETCH_SIZE = 12


def connection_survival(detail: DataFrame) -> DataFrame:
    """Per application and spell length: the share of connections expected to last longer (Kaplan and Meier).

    A spell that still runs counts as unfinished from its length on. Spells that began in the
    oldest week are left out, since their true start is unknown.
    """
    oldest = detail.select(F.min("weekenddate")).scalar()
    by_length = (
        connection_spells(detail)
        .where(F.col("first_week") != oldest)
        .groupBy("masterappid", F.col("weeks").cast("long").alias("weeks"))
        .agg(F.count("*").alias("n"), F.count_if(~F.col("still_live")).alias("ended"))
    )
    # At most one row per stored week lies in a window.
    longer = Window.partitionBy("masterappid").orderBy(F.desc("weeks"))
    shorter = Window.partitionBy("masterappid").orderBy("weeks").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_length.withColumn("at_risk", F.sum("n").over(longer))
    return at_risk.select(
        "masterappid", "weeks", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("survival")
    )


def weekly_load_check(detail: DataFrame, broken_share: float = BROKEN_SHARE) -> DataFrame:
    """Per application and week: its rows, and whether so few arrived that the load looks broken.

    A week is held against the median of the weeks before it, so one broken load doesn't hide the
    next, and later weeks change no verdict. With few earlier weeks nothing counts as broken.
    """
    before = Window.partitionBy("masterappid").orderBy("weekenddate").rowsBetween(-USUAL_WEEKS, -1)
    counts = detail.where("masterappid IS NOT NULL AND weekenddate IS NOT NULL").groupBy("masterappid", "weekenddate").agg(F.count("*").alias("n_rows"))
    known = counts.withColumn("usual", F.sort_array(F.collect_list("n_rows").over(before)))
    median = F.get("usual", F.floor(F.size("usual") / 2).cast("int"))
    broken = (F.size("usual") >= LEAST_WEEKS) & (F.col("n_rows") < broken_share * median)
    return known.select("masterappid", "weekenddate", "n_rows", F.coalesce(broken, F.lit(False)).alias("broken"))


def store_company_sketches(detail: DataFrame, folder: str) -> None:
    """Store one mergeable sketch of the live companies for each application and week."""
    live = live_weeks(detail).select("masterappid", "realmid", F.explode("live_weeks").alias("weekenddate"))
    sketches = live.groupBy("masterappid", "weekenddate").agg(F.hll_sketch_agg("realmid", SKETCH_SIZE).alias("companies"))
    sketches.write.mode("errorifexists").parquet(folder)


def companies_by_period(spark: SparkSession, folder: str, kinds: tuple[str, ...] = ("quarter", "year")) -> DataFrame:
    """Distinct live companies per application and period, and how many stayed from the period before.

    Only the stored sketches are read. Both numbers are estimates: ``stayed`` is what both periods
    count together beyond their union.
    """
    weeks = spark.read.parquet(folder)
    period = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.trunc("weekenddate", k).alias("start")) for k in kinds]))
    merged = (
        weeks.select("masterappid", "companies", period.alias("p"))
        .groupBy("masterappid", F.col("p.kind").alias("period_kind"), F.col("p.start").alias("period_start"))
        .agg(F.hll_union_agg("companies").alias("companies"))
    )
    months = F.when(F.col("period_kind") == "quarter", 3).when(F.col("period_kind") == "month", 1).otherwise(12)
    earlier = merged.select("masterappid", "period_kind", F.add_months("period_start", months).alias("period_start"), F.col("companies").alias("before"))
    both = merged.join(earlier, ["masterappid", "period_kind", "period_start"], "left")
    size = F.hll_sketch_estimate
    stayed = size("companies") + size("before") - size(F.hll_union("companies", "before"))
    return both.select(
        "masterappid", "period_kind", "period_start", size("companies").alias("companies"), F.greatest(F.coalesce(stayed, F.lit(0)), F.lit(0)).cast("long").alias("stayed")
    )
