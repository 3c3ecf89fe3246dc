"""A linear text classifier on averaged embeddings of hashed subwords, in numpy.

A text becomes the mean of the embeddings of its byte n-grams; a linear softmax on that mean
gives the classes. Once trained, the embeddings are multiplied by the output weights, so a
prediction only adds up one small row for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

ORDERS = (3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 12
#: Texts are worked through in slices of about so many bytes.
SLICE_BYTES = 1 << 20

_GAP = 32
#: ASCII letters stay, other ASCII characters count as a gap between words.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else _GAP for b in range(256)], np.uint8)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of ``texts`` (``BUCKETS`` where there is none), and where each text begins.

    An n-gram may begin or end at a gap, but not span one, so texts do not mix.
    """
    parts = [b" " + t.lower().encode("utf-8", "replace") + b" " for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]]).astype(np.int64)
    data = _FOLDED[np.frombuffer(b"".join(parts), np.uint8)]
    inner = data != _GAP
    codes = np.full((len(data), len(ORDERS)), BUCKETS, np.int32)
    wide = data.astype(np.uint32)
    for k, n in enumerate(ORDERS):
        m = len(data) - n + 1
        if m <= 0:
            continue
        h = np.full(m, n, np.uint32)
        valid = np.ones(m, bool)
        for i in range(n):
            h = (h ^ wide[i : i + m]) * np.uint32(0x01000193)
            if 0 < i < n - 1:
                valid &= inner[i : i + m]
        h ^= h >> np.uint32(15)
        codes[:m, k] = np.where(valid, h % np.uint32(BUCKETS), BUCKETS)
    return codes.reshape(-1), starts * len(ORDERS)


@dataclass
class SubwordClassifier:
    classes: list[str]
    table: np.ndarray  # one row of class scores for each bucket, and a last one of zeros
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros((0, len(self.classes)))
        codes, starts = subwords(texts)
        total = np.add.reduceat(self.table[codes], starts, axis=0)
        count = np.add.reduceat((codes < BUCKETS).astype(np.int64), starts)
        return total / np.maximum(count, 1)[:, None] + self.bias

    def posteriors(self, texts: Iterable[str]) -> np.ndarray:
        """Class probabilities, one row for each text."""
        found = [softmax(self.logits(part) / self.temperature) for part in slices(texts)]
        return np.concatenate(found) if found else np.zeros((0, len(self.classes)))


def slices(texts: Iterable[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 128, rate: float = 4.0) -> SubwordClassifier:
    """Stochastic gradient descent over the texts, then a temperature fitted on a held-back fifth.

    The same input in the same order gives the same model.
    """
    classes = sorted(set(labels))
    y = np.searchsorted(classes, labels)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    held, rest = order[: len(texts) // 5], order[len(texts) // 5 :]
    embed = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embed[BUCKETS] = 0
    out = rng.normal(0, 0.1, (DIMENSIONS, len(classes))).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    steps = max(1, epochs * -(-len(rest) // batch))
    step = 0
    for _ in range(epochs):
        rest = rng.permutation(rest)
        for i in range(0, len(rest), batch):
            rows = rest[i : i + batch]
            codes, starts = subwords([texts[r] for r in rows])
            owner = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(codes))))
            real = codes < BUCKETS
            codes, owner = codes[real], owner[real]
            count = np.maximum(np.bincount(owner, minlength=len(rows)), 1)[:, None].astype(np.float32)
            mean = np.zeros((len(rows), DIMENSIONS), np.float32)
            present, first = np.unique(owner, return_index=True)
            if len(present):
                mean[present] = np.add.reduceat(embed[codes], first, axis=0)
            mean /= count
            error = softmax(mean @ out + bias).astype(np.float32)
            error[np.arange(len(rows)), y[rows]] -= 1
            now = rate * (1 - step / steps)
            step += 1
            back = (error @ out.T) / count
            by_code = np.argsort(codes, kind="stable")
            used, first = np.unique(codes[by_code], return_index=True)
            if len(used):
                embed[used] -= now * np.add.reduceat(back[owner[by_code]], first, axis=0)
            out -= now * (mean.T @ error) / len(rows)
            bias -= now * error.mean(axis=0)
    model = SubwordClassifier(classes, embed @ out, bias)
    if len(held):
        logits = np.concatenate([model.logits(part) for part in slices(texts[r] for r in held)])
        grid = np.geomspace(0.05, 5, 40)
        loss = [-np.log(softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model
