"""Packing of tokenized documents into training sequences of equal length and similar cost.

Attention costs a document of n tokens about ``linear * n + quadratic * n * n``. Documents
are taken in descending length, and each goes to the sequence of the lowest cost so far that
has room for it. Where none has, the document is cut and fills the cheapest sequence with
any room left. Each task packs its own documents in groups of bounded size, so nothing is
shuffled; what a group has beyond full sequences fills sequences of a power of two.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
#: Tokens packed together; memory of a task grows with it.
GROUP_TOKENS = 4_000_000
#: Cost of a token alone, and of a pair of tokens of one document.
LINEAR, QUADRATIC = 1.0, 1 / 4096
END_ID = 2
#: Encoded words that a worker remembers, and as many older ones; the same for parts of words.
KNOWN_WORDS = 400_000

#: Letters and numbers among the lower-case characters up to U+024F, and the parts a text is split into.
_LETTERS, _NUMBERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"
_RARE = re.compile(r"[^!-~\xa1-\u024f\u2010-\u2027\u20ac]")
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")
#: Byte-level vocabularies write each byte as a letter: visible ones as themselves, the others from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so what it knows is kept."""
    return WordEncoder(definition, end_id)


class _Known(dict):
    """What ``find`` gave for each key. When full, only what was used since the last time stays."""

    def __init__(self, find: Callable[[str], bytes | None]):
        super().__init__()
        self.find, self.before = find, {}

    def __missing__(self, key: str) -> bytes | None:
        value = self.before[key] if key in self.before else self.find(key)
        if len(self) >= KNOWN_WORDS:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Ids of whole texts for a byte-pair tokenizer that lower-cases, and splits at white space, letters and signs.

    Words recur, and so do their parts, so each is encoded once and remembered. Texts with rarer
    characters, or with a special token, go through the tokenizer itself.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = _tokenizer(definition)
        # Control characters that Python alone takes for white space.
        self.special = [*"\x1c\x1d\x1e\x1f", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.end = struct.pack("<I", end_id)
        self.parts = _Known(self._part)
        self.words = _Known(self._word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, with the end id."""
        return [self._text(t) + self.end for t in texts]

    def _text(self, text: str) -> bytes:
        if not any(s in text for s in self.special):
            ids = list(map(self.words.__getitem__, text.lower().split()))
            if None not in ids:
                return b"".join(ids)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes | None:
        """Ids of a lower-case word; none if it has a rarer character."""
        if _RARE.search(word):
            return None
        return b"".join(map(self.parts.__getitem__, _PARTS.findall(word)))

    def _part(self, part: str) -> bytes:
        ids = [t.id for t in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        return struct.pack(f"<{len(ids)}I", *ids)


def assign(
    lengths: list[int], size: int = SEQUENCE_TOKENS, linear: float = LINEAR, quadratic: float = QUADRATIC
) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover all ``lengths``."""
    pieces, n = [], 0
    left = []
    for d, length in enumerate(lengths):
        full = length // size
        for k in range(full):
            pieces.append((d, k * size, size, n, 0))
            n += 1
        if length % size:
            left.append((length % size, d, full * size))
    total = sum(x[0] for x in left)
    rest = total % size
    room = np.array([size] * (total // size) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], np.int64)
    filled = np.zeros(len(room), np.int64)
    cost = np.zeros(len(room))
    for length, d, start in sorted(left, key=lambda x: (-x[0], x[1])):
        while length:
            fits = room >= length
            at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            take = min(length, int(room[at]))
            pieces.append((d, start, take, n + at, int(filled[at])))
            room[at] -= take
            filled[at] += take
            cost[at] += linear * take + quadratic * take * take
            start += take
            length -= take
    return pieces


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its ids.

    ``tokenizer`` is the file of a tokenizer, by default the lower-casing word tokenizer in the
    folder ``TOKENIZER_DIR``. ``ids`` holds little-endian 32-bit numbers. Every document, a null
    or empty one too, ends with ``end_id``. ``sequence_id`` is unique in the result; offsets in
    a sequence run from 0 without a gap. Repeated rows are packed each on its own; other columns
    play no part; an empty table gives an empty result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition, end_id)
        first = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        names: list = []
        held = 0

        def packed() -> pd.DataFrame:
            nonlocal first
            pieces = assign([len(x) // 4 for x in ids], size)
            frame = pd.DataFrame(
                [
                    (names[d], start, n, len(ids[d]) // 4, first + seq, offset, ids[d][4 * start : 4 * (start + n)])
                    for d, start, n, seq, offset in pieces
                ],
                columns=["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            first += 1 + max(p[3] for p in pieces)
            return frame

        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i : i + 256]
                ids += encoder.encode([t or "" for t in part["content"]])
                names += part["doc"].tolist()
                held += sum(len(x) for x in ids[-len(part) :]) // 4
                if held >= group_tokens:
                    yield packed()
                    ids, names, held = [], [], 0
        if ids:
            yield packed()

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("content"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInPandas(
        pack,
        f"doc {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    ).withColumnRenamed("doc", doc_id)
