"""Column expressions and samples shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside a lambda of a higher-order function Spark evaluates an inlined expression again
    for every element; a lambda variable is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def words(text: Column) -> Column:
    """The runs of characters other than :data:`WHITE_SPACE`, in order; none for an empty text."""
    for char in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def adjacent(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine(value, next value)`` for each value; the next of the last one is null."""
    return F.zip_with(values, F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), combine)


def smallest_by_hash(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, the same ones on every run: those whose key hashes lowest."""
    return rows.orderBy(F.xxhash64(key), key).limit(n)
