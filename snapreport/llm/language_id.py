"""Language of each text: a subword classifier with calibrated rejection.

The classifier learns from a bounded sample of labelled texts; every document is then
predicted from its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.subwords import SubwordClassifier, train

#: About so many documents of each class are read, and passages of so many characters at so many places of each.
ROWS_PER_CLASS = 1_500
PASSAGES = 3
PASSAGE_CHARS = 240
#: Share of accepted predictions that must be right on the calibration passages.
PRECISION = 0.99
UNKNOWN = "und"


def labelled_passages(
    docs: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", rows_per_class: int = ROWS_PER_CLASS
) -> list[tuple[str, str]]:
    """(passage, label) pairs of a bounded sample, the same on every run.

    Each class gives about ``rows_per_class`` documents, those whose id hashes lowest, so a
    class is represented whatever its share.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).cast("string").alias("label"), F.col(text).alias("content")
    )
    shares = {r["label"]: min(1.0, rows_per_class / r["n"]) for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return []
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    step = F.greatest(F.length("content") / PASSAGES, F.lit(PASSAGE_CHARS)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring("content", i * step + 1, F.lit(PASSAGE_CHARS))
    )
    rows = (
        labelled.where(draw < share[F.col("label")])
        .select("id", "label", F.posexplode(pieces).alias("at", "passage"))
        .where(F.col("passage").rlike("\\p{L}"))
        .collect()
    )
    rows.sort(key=lambda r: (str(r["id"]), r["at"], r["label"], r["passage"]))
    return [(r["passage"], r["label"]) for r in rows]


@dataclass
class LanguageModel:
    classifier: SubwordClassifier
    #: Predictions of a lower probability are rejected.
    least: float


def train_language_model(passages: list[tuple[str, str]], precision: float = PRECISION) -> LanguageModel | None:
    """The model, or None without any labelled passage.

    Every fifth passage is kept from training and sets the rejection threshold: the lowest
    probability above which the share of right answers reaches ``precision``.
    """
    if not passages:
        return None
    kept = passages[::5] if len(passages) >= 50 else []
    seen = [p for i, p in enumerate(passages) if i % 5] if kept else passages
    classifier = train([t for t, _ in seen], [c for _, c in seen])
    least = 0.0
    if kept:
        p = classifier.posteriors([t for t, _ in kept])
        right = np.array([classifier.classes[k] == c for k, (_, c) in zip(p.argmax(axis=1), kept)])
        order = np.argsort(-p.max(axis=1), kind="stable")
        good = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision
        least = float(p.max(axis=1)[order[np.flatnonzero(good)[-1]]]) if good.any() else 1.0
    return LanguageModel(classifier, least)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang``, ``score`` (calibrated probability) and ``accepted`` for a text column.

    A text that is null or has no letter is ``und`` with score 0 and not accepted, and so is
    every text when there was nothing to learn from.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return nothing

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.classifier.classes, dtype=object)
        for texts in batches:
            p = model.classifier.posteriors(t or "" for t in texts)
            best = p.max(axis=1, initial=0.0)
            yield pd.DataFrame({"lang": names[p.argmax(axis=1)] if len(p) else [], "score": best, "accepted": best >= model.least})

    predicted = F.pandas_udf(predict, "lang string, score double, accepted boolean")(text)
    return F.when(F.coalesce(text, F.lit("")).rlike("\\p{L}"), predicted).otherwise(nothing)
