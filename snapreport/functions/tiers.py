"""Column expressions for subscription tiers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapreport.schema import REPORT_TIERS


def is_report_tier(tier_col: str = "sub_type", tiers: Iterable[str] = REPORT_TIERS) -> Column:
    """True when the tier is exactly one of ``tiers``; NULL (so: dropped) for a NULL tier.

    Comparison is exact: case, blanks and Unicode all count.
    """
    return F.col(tier_col).isin(list(tiers))


def tier_measure(
    tier: str, measure: str = "current_flag", tier_col: str = "sub_type"
) -> Column:
    """The measure when the row's tier is ``tier``, else 0.

    A NULL or non-matching tier takes the 0 branch, so the result is NULL only when the
    tier matches and the measure itself is NULL.
    """
    return F.when(F.col(tier_col) == F.lit(tier), F.col(measure)).otherwise(F.lit(0))


def tier_measures(
    tiers: Mapping[str, str] = REPORT_TIERS,
    measure: str = "current_flag",
    tier_col: str = "sub_type",
) -> list[Column]:
    """One aliased :func:`tier_measure` column per ``{tier value: column name}`` entry."""
    return [tier_measure(v, measure, tier_col).alias(name) for v, name in tiers.items()]


def fold_tier(col: Column | str) -> Column:
    """Tier text with outer blanks removed, inner runs of blanks collapsed, lower-cased.

    Two tier values that fold equal differ only by case or blanks.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.trim(c), " {2,}", " "))
