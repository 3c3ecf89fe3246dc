"""Broadcast bit tables that let tasks pass over what another step has ruled out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapreport.session import materialize

#: Bounds for the bits of a table.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 30
#: Words of 64 bits in a piece, the part of a table that one task packs; and about how many pieces the driver takes at once.
PIECE_WORDS, PIECES_AT_ONCE = 1 << 15, 16


def is_marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit of each value is set; also true for a few others, by chance."""
    bit = values & np.uint64(len(table) * 64 - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _packed(words: pd.DataFrame) -> pd.DataFrame:
    """One piece of a table as bytes, from its words that are not zero."""
    piece = np.zeros(PIECE_WORDS, np.int64)
    piece[words["word"].to_numpy() % PIECE_WORDS] = words["mask"].to_numpy()
    return pd.DataFrame({"piece": [words["word"].iloc[0] // PIECE_WORDS], "packed": [piece.tobytes()]})


def mark_table(values: DataFrame):
    """A broadcast bit table with the column ``v`` of ``values`` marked, of at least 16 bits for each value.

    Tasks pack the table in pieces. The driver takes a few of them at a time, so it needs the memory of
    the table alone, :data:`MOST_BITS` at most.
    """
    values = materialize(values)
    bits = min(max(1 << (16 * values.count()).bit_length(), LEAST_BITS), MOST_BITS)
    pieces = (
        values.select(F.col("v").bitwiseAND(F.lit(bits - 1)).alias("bit"))
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("mask"))
        .withColumn("piece", F.expr(f"word div {PIECE_WORDS}"))
        .repartition(-(-bits // (64 * PIECE_WORDS * PIECES_AT_ONCE)), "piece")
        .groupBy("piece")
        .applyInPandas(_packed, "piece long, packed binary")
    )
    table = np.zeros(bits // 64, np.uint64)
    for piece, packed in pieces.toLocalIterator():
        start = piece * PIECE_WORDS
        table[start : start + PIECE_WORDS] = np.frombuffer(packed, np.uint64)[: len(table) - start]
    return values.sparkSession.sparkContext.broadcast(table)
