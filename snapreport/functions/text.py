"""Rendering report values as the text the export file carries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(col: str) -> Column:
    """An integral column as plain decimal digits (minus sign if negative); NULL stays NULL."""
    return F.col(col).cast("string")


def to_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text, names and order unchanged."""
    return df.select(*[as_text(c).alias(c) for c in df.columns])


def null_columns(df: DataFrame, columns: Iterable[str] | None = None) -> list[str]:
    """Names of the columns in ``columns`` that hold at least one NULL (one pass)."""
    columns = list(columns or df.columns)
    if not columns:
        return []
    row = df.agg(
        *[F.max(F.col(c).isNull().cast("int")).alias(c) for c in columns]
    ).first()
    return [c for c in columns if row[c] == 1]
