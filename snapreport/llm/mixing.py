"""Mixing of domains to target weights, with soft membership.

A classifier trained on labelled rows gives each document a probability for each domain.
Every document then gets a rate, its expected number of copies, such that the expected
tokens of the domains match the targets: nonnegative least squares by projected gradient
steps. A step needs only the domain totals, a few numbers that Spark adds up over all
documents, and a document's rate follows from its own probabilities and those steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.language_id import labelled_passages
from snapreport.llm.subwords import SubwordClassifier, train
from snapreport.session import materialize

#: Exponent that evens out the domains' own shares where no targets are given.
SMOOTHING = 0.7
MAX_STEPS = 40
TOLERANCE = 0.002


@dataclass
class MixingPlan:
    classifier: SubwordClassifier | None
    targets: dict[str, float]  # expected tokens of each domain
    steps: list[list[float]] = field(default_factory=list)
    least_rate: float = 0.0

    def rate(self, posterior: Column) -> Column:
        """The rate of a document with these domain probabilities."""
        rate = F.lit(1.0)
        for step in self.steps:
            move = sum((posterior[k] * g for k, g in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(self.least_rate), rate - move)
        return rate

    def posterior(self, text: Column) -> Column:
        """Probabilities of the domains, in the order of ``targets``; those of a null text follow from the classes alone."""
        classifier = self.classifier

        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(list(classifier.posteriors(t or "" for t in texts)), dtype=object)

        return F.pandas_udf(predict, "array<double>")(text)


def tokens_of(text: Column) -> Column:
    """About the tokens of a text: one for four bytes."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)


def plan_mixing(
    docs: DataFrame,
    examples: DataFrame,
    domain: str,
    weights: dict[str, float] | None = None,
    least_rate: float = 1.0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> MixingPlan:
    """Fit the rates for ``docs``.

    ``examples`` are rows with a text and its ``domain``; a bounded sample of them trains the
    classifier. ``weights`` are the wanted shares of the domains found there; by default their
    own shares, evened out by :data:`SMOOTHING`. The total is the smallest at which no domain
    has to shrink. With ``least_rate`` 1 no document is lost; with 0 the fit is free.
    Without examples or tokens every rate is 1.
    """
    passages = labelled_passages(examples, domain, doc_id, text)
    if not passages:
        return MixingPlan(None, {})
    classifier = train([t for t, _ in passages], [c for _, c in passages])
    plan = MixingPlan(classifier, dict.fromkeys(classifier.classes, 0.0), least_rate=least_rate)
    known = materialize(docs.select(tokens_of(F.col(text)).alias("n"), plan.posterior(F.col(text)).alias("p")))
    k = range(len(classifier.classes))
    p, n = F.col("p"), F.col("n")

    def totals(values: list[Column]) -> np.ndarray:
        found = known.agg(*[F.coalesce(F.sum(v), F.lit(0.0)).cast("double").alias(f"v{i}") for i, v in enumerate(values)]).first()
        return np.array(list(found), float)

    both = totals([n * p[i] * p[j] for i in k for j in k]).reshape(len(k), len(k))
    now = both.sum(axis=1)
    if not now.sum():
        return plan
    if weights is None:
        share = (now / now.sum()) ** SMOOTHING
    else:
        share = np.array([weights.get(c, 0.0) for c in classifier.classes])
    share = np.maximum(share / share.sum(), 1e-9)
    wanted = share * (now[share > 1e-6] / share[share > 1e-6]).max()
    plan.targets = dict(zip(classifier.classes, wanted.tolist()))
    scale = np.maximum(now, 1e-9)
    length = 1 / np.linalg.eigvalsh(both / np.sqrt(np.outer(scale, scale)))[-1]
    for _ in range(MAX_STEPS):
        gap = now - wanted
        if np.abs(gap).sum() <= TOLERANCE * wanted.sum():
            break
        plan.steps.append((length * gap / scale).tolist())
        rate = plan.rate(p)
        after = totals([n * rate * p[i] for i in k])
        still = np.abs(after - now).sum() <= 1e-5 * wanted.sum()
        now = after
        if still:
            break
    return plan


def _copies(doc_id: str, rate: Column) -> Column:
    """A whole number with the rate as its mean, the same on every run."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def document_rates(docs: DataFrame, plan: MixingPlan, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, likeliest ``domain``, ``tokens``, ``rate`` and ``copies``.

    Repeated rows are rated alike; an empty table gives an empty result.
    """
    if plan.classifier is None:
        return docs.select(
            F.col(doc_id),
            F.lit(None).cast("string").alias("domain"),
            tokens_of(F.col(text)).alias("tokens"),
            F.lit(1.0).alias("rate"),
            F.lit(1).cast("long").alias("copies"),
        )
    names = F.array(*[F.lit(c) for c in plan.classifier.classes])
    known = docs.select(F.col(doc_id), tokens_of(F.col(text)).alias("tokens"), plan.posterior(F.col(text)).alias("p"))
    return known.select(
        F.col(doc_id),
        F.get(names, (F.array_position("p", F.array_max("p")) - 1).cast("int")).alias("domain"),
        "tokens",
        plan.rate(F.col("p")).alias("rate"),
    ).withColumn("copies", _copies(doc_id, F.col("rate")))


def mix(docs: DataFrame, plan: MixingPlan, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, each as often as its rate asks."""
    if plan.classifier is None:
        return docs
    known = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), plan.posterior(F.col(text)).alias("p"))
    return (
        known.select("doc", _copies("id", plan.rate(F.col("p"))).alias("copies"))
        .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select("doc.*")
    )
