"""Severity of toxic language by cumulative-link ordinal regression.

Ordered grades share one weight for each word feature and differ only in their thresholds:
P(grade > k) = logistic(score - threshold k). A text's severity is its expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.text import smallest_by_hash

#: At most so many labelled documents of each kind are learned from, none longer than MAX_CHARS.
ROWS_PER_LABEL = 3_000
MAX_CHARS = 20_000
PREFIX_CHARS = 5
#: A feature counts if so many sampled texts have it and its link to the label is so many deviations strong.
MIN_TEXTS, MIN_DEVIATIONS = 5, 4.0

#: Log odds from which a feature alone makes a text suspect.
SUSPECT_ODDS = 4.0
#: The feature of a text that has any feature tied to toxic texts: one slur is enough.
ANY = "?"

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str) -> set[str]:
    """The different words of a text, and the beginnings of its longer words, marked ``*``."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:PREFIX_CHARS] + "*" for w in words if len(w) > PREFIX_CHARS}


def different_texts(found: list[set[str]]) -> list[int]:
    """Positions of texts that do not share their longest words with an earlier one.

    Copies of one toxic text would make each of its words look toxic.
    """
    seen: set[str] = set()
    chosen = []
    for i, fs in enumerate(found):
        longest = sorted(fs, key=lambda f: (-len(f), f))[:3]
        if len(longest) < 3 or seen.isdisjoint(longest):
            chosen.append(i)
        seen.update(longest)
    return chosen


@dataclass
class SeverityModel:
    weights: dict[str, float]
    suspect: frozenset[str]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each k."""
        found = features(text or "") & self.weights.keys()
        score = sum(self.weights[f] for f in sorted(found))
        if not found.isdisjoint(self.suspect):
            score += self.weights[ANY]
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def telling_features(found: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """Features tied to the label, with their log odds."""
    with_it = Counter(f for fs, t in zip(found, toxic) if t for f in fs)
    without = Counter(f for fs, t in zip(found, toxic) if not t for f in fs)
    n, m = int(toxic.sum()), int((~toxic).sum())
    told = {}
    for f in sorted(with_it.keys() | without.keys()):
        a, b = with_it[f], without[f]
        if a + b < MIN_TEXTS:
            continue
        odds = np.log((a + 0.5) / (n - a + 0.5)) - np.log((b + 0.5) / (m - b + 0.5))
        spread = np.sqrt(1 / (a + 0.5) + 1 / (b + 0.5) + 1 / (n - a + 0.5) + 1 / (m - b + 0.5))
        if abs(odds) > MIN_DEVIATIONS * spread or (b == 0 and a >= 4 * MIN_TEXTS):
            told[f] = float(odds)
    return told


def severity_grades(found: list[set[str]], toxic: np.ndarray, told: dict[str, float]) -> np.ndarray:
    """Grades from a yes-or-no label: 0 if not toxic, 2 for the toxic texts densest in telling features, else 1."""
    density = np.array([sum(told.get(f, 0) > 0 for f in fs) / max(len(fs), 1) for fs in found])
    middle = np.median(density[toxic]) if toxic.any() else 0.0
    return np.where(toxic, 1 + (density > middle), 0)


def fit(found: list[set[str]], grades: np.ndarray, told: dict[str, float], steps: int = 400, decay: float = 1e-3) -> SeverityModel:
    """Maximum likelihood of the cumulative-link model by gradient steps (Adam) from zero weights."""
    suspect = frozenset(f for f, odds in told.items() if odds > SUSPECT_ODDS)
    names = sorted([*told, ANY])
    at = {f: i for i, f in enumerate(names)}
    pairs = [(r, at[f]) for r, fs in enumerate(found) for f in sorted(fs & told.keys())]
    pairs += [(r, at[ANY]) for r, fs in enumerate(found) if not fs.isdisjoint(suspect)]
    row, col = np.array(pairs, np.int64).reshape(-1, 2).T
    top = max(1, int(grades.max(initial=0)))
    n = max(len(found), 1)
    rates = [np.clip((grades <= k).mean() if len(grades) else 0.5, 1e-3, 1 - 1e-3) for k in range(top)]
    first = np.log(np.array(rates) / (1 - np.array(rates)))
    values = np.concatenate([np.zeros(len(names)), first])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, cuts = values[: len(names)], values[len(names) :]
        score = np.bincount(row, weights[col], minlength=len(found))[: len(found)]
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        high = 1 / (1 + np.exp(np.clip(score - edges[grades + 1], -500, 500)))
        low = 1 / (1 + np.exp(np.clip(score - edges[grades], -500, 500)))
        chance = np.maximum(high - low, 1e-9)
        by_score = 1 - high - low
        back = np.zeros_like(values)
        back[: len(names)] = np.bincount(col, by_score[row], minlength=len(names)) / n + decay * weights
        for k in range(top):
            back[len(names) + k] = (
                ((high * (1 - high) / -chance) * (grades == k)).sum() + ((low * (1 - low) / chance) * (grades == k + 1)).sum()
            ) / n
        mean = 0.9 * mean + 0.1 * back
        square = 0.99 * square + 0.01 * back**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[len(names) :] = np.maximum.accumulate(values[len(names) :] + 1e-6 * np.arange(top))
    return SeverityModel(dict(zip(names, values.tolist())), suspect, values[len(names) :])


def train_severity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", rows_per_label: int = ROWS_PER_LABEL
) -> SeverityModel:
    """A model from the texts of labelled documents (columns ``doc_id`` and ``toxic`` of ``labels``).

    Of each label at most ``rows_per_label`` ids are used, the same on every run. Without
    toxic or without clean examples every text gets severity 0.
    """
    known = labels.select(F.col(doc_id).alias("id"), (F.col("toxic") > 0).alias("toxic")).dropna().distinct()
    chosen = smallest_by_hash(known.where("toxic"), "id", rows_per_label).unionByName(
        smallest_by_hash(known.where("not toxic"), "id", rows_per_label)
    )
    rows = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("content"))
        .where(F.length("content") <= MAX_CHARS)
        .join(F.broadcast(chosen), "id")
        .collect()
    )
    rows.sort(key=lambda r: (str(r["id"]), r["toxic"], r["content"]))
    toxic = np.array([r["toxic"] for r in rows], bool)
    if not toxic.any() or toxic.all():
        return SeverityModel({}, frozenset(), np.array([np.inf]))
    found = [features(r["content"]) for r in rows]
    chosen = different_texts(found)
    found, toxic = [found[i] for i in chosen], toxic[chosen]
    told = telling_features(found, toxic)
    return fit(found, severity_grades(found, toxic, told), told)


def severity_of(text: Column, model: SeverityModel) -> Column:
    """A struct of ``severity`` (expected grade), ``grade`` (the likeliest) and ``toxic`` (grade above 0 is likelier than not)."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            above = np.array([model.above(t) for t in texts]).reshape(-1, len(model.thresholds))
            grade = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]), axis=1)
            yield pd.DataFrame({"severity": above.sum(axis=1), "grade": grade.argmax(axis=1), "toxic": above[:, 0] > 0.5})

    return F.pandas_udf(predict, "severity double, grade int, toxic boolean")(text)


def toxicity(docs: DataFrame, model: SeverityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``severity``, ``grade`` and ``toxic``.

    The whole text counts; a null or empty one has no features, so its severity is that of the
    thresholds alone. Repeated rows give repeated rows; an empty table gives an empty result.
    """
    return docs.select(F.col(doc_id), severity_of(F.col(text), model).alias("found")).select(F.col(doc_id), "found.*")
