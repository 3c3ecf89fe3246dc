"""Report orders and 1-based positions computed without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapreport.schema import REPORT_KEYS
from snapreport.session import materialize

# monotonically_increasing_id() keeps the partition index in the upper 31 bits and the
# record number within the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def name_order(keys: Sequence[str] = REPORT_KEYS) -> list[Column]:
    """Ascending by each key, NULL first, in code-point order."""
    return [F.col(k).asc_nulls_first() for k in keys]


def total_as_text_order(keys: Sequence[str] = REPORT_KEYS, total: str = "total") -> list[Column]:
    """The export file's order: total compared as text (10 before 2), then the keys."""
    return [F.col(total).cast("string").asc_nulls_first(), *name_order(keys)]


def total_numeric_order(keys: Sequence[str] = REPORT_KEYS, total: str = "total") -> list[Column]:
    """Total as a number ascending, NULL first, then the keys."""
    return [F.col(total).asc_nulls_first(), *name_order(keys)]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ``order`` (a total order gives 1..n, no ties).

    A window without a partition would move every row into one task. Instead the rows
    are range-partitioned and sorted in parallel, each row is tagged with its partition
    and its index inside it, and the tagged rows are checkpointed once so both uses
    below read the same rows. Partition sizes are counted (one row per partition) and
    turned into starting offsets, and the offsets are broadcast back: their size is
    bounded by the number of partitions, not by the data.
    """
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(
            name,
            (F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("int"),
        )
        .select(name, *df.columns)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans a per-partition top-k merged once, so only k rows per
    task move; the at most k rows are then ranked in one partition, bounded by k.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order))).select(name, *df.columns)
