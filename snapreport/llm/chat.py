"""Training text for preferences: one prompt, a chosen and a rejected completion.

Two conversations begin alike; the turns they share become the prompt, which is written
once. What follows in each is a completion, with the spans to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.text import bind

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text) in order.

    Turns of one number are ordered by role and text. A conversation is one training text, so
    it is held in one row.
    """
    row = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return (
        turns.groupBy(F.col(conv_id))
        .agg(F.array_sort(F.collect_list(row)).alias("rows"))
        .select(F.col(conv_id), F.transform("rows", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))
    )


def _plain(value: Column) -> Column:
    """Text in which no turn can be forged: a blank breaks up the marks of the format."""
    return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(CLOSE))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), "")


def _trained_spans(turns: Column) -> Column:
    """(start, end) in characters of what is trained: the trained role's texts with their closing mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(_head(t))
        end = begin + F.length(_body(t))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.when(t["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def format_preferences(pairs: DataFrame, key: str = "conv_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """One row per pair: ``prompt``, both completions and the spans to train on in each.

    ``chosen`` and ``rejected`` are arrays of (role, text). ``shared_turns`` counts the turns of
    the longest common beginning; two nulls are equal there. A null conversation counts as one
    without turns, a null text as empty. If one conversation continues the other, or both are
    equal, a completion is empty. Other columns are left out; repeated rows stay.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    a, b = F.coalesce(F.col(chosen), none), F.coalesce(F.col(rejected), none)
    same = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    shared = bind(
        F.array_position(same, F.lit(False)),
        lambda at: F.when(at > 0, at - 1).otherwise(F.size(a)).cast("int"),
    )
    known = pairs.select(F.col(key).alias("key"), a.alias("a"), b.alias("b"), shared.alias("n"))
    rest = {name: F.slice(c, F.col("n") + 1, F.size(c) + 1) for name, c in (("chosen", F.col("a")), ("rejected", F.col("b")))}
    return known.select("key", "n", F.slice("a", F.lit(1), F.col("n")).alias("common"), *[c.alias(k) for k, c in rest.items()]).select(
        F.col("key").alias(key),
        F.col("n").alias("shared_turns"),
        _rendered(F.col("common")).alias("prompt"),
        _rendered(F.col("chosen")).alias("chosen"),
        _trained_spans(F.col("chosen")).alias("chosen_spans"),
        _rendered(F.col("rejected")).alias("rejected"),
        _trained_spans(F.col("rejected")).alias("rejected_spans"),
    )
