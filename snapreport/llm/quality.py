"""Quality rules: counts that bound a text's form, and a log-likelihood ratio for its wording.

Words and pairs of adjacent words are hashed into buckets, as many as suit the number of different
ones. Two multinomials over these buckets are compared: one of trusted documents, one of the whole
corpus. A document's score is the mean log ratio of its n-grams, so long and short texts compare
alike. The threshold comes from the scores of all trusted documents, so it moves with the scale of
the scores, and every document is held against the same one. To set it, trusted documents are dealt
into parts, and each is scored by what the other parts tell, as its own words would flatter it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapreport.llm.text import (
    WHITE_SPACE,
    adjacent,
    bind,
    text_or_empty,
    without_white_space,
    words,
)
from snapreport.session import materialize

#: Bounds for the number of buckets; between them there is one for about 16 different n-grams.
LEAST_BUCKETS, MOST_BUCKETS, BUCKET_SHARE = 1 << 10, 1 << 17, 16
#: Number of parts of the trusted documents; each is scored by the counts of the others.
TRUSTED_PARTS = 4
#: Up to so many trusted ids are sent to every task; beyond, texts are shuffled to meet them.
BROADCAST_IDS = 500_000
#: The threshold lies so many times the distance from the median to the lowest tenth below the median.
SPREAD = 3.5
#: Ratios are kept as whole numbers of this part, so that their table stays small beside each text.
PARTS = 1000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: Up to so many different repeated windows are looked up directly; beyond, windows are sorted.
_FEW = 16
_PART_COUNTS = [f"t{i}" for i in range(TRUSTED_PARTS)]


def _hashes(w: Column) -> Column:
    return F.transform(w, lambda x: F.xxhash64(x))


def _pairs(hashes: Column) -> Column:
    """A hash for each word with its successor; the last word stands alone."""
    return adjacent(hashes, lambda a, b: F.xxhash64(a, b))


@dataclass
class Wording:
    """What a document's wording is held against."""

    ratios: DataFrame  # one row with the array ``ratios``: per bucket, log P(trusted) - log P(corpus), in PARTS
    buckets: int
    threshold: float


def _bucket_counts(docs: DataFrame, trusted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(bucket, seen, t0, t1, ...)``: n-grams of all documents, and of each part of the trusted ones."""
    return (
        docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("content"))
        .join(trusted, F.col("id") == F.col("trusted_id"), "left")
        .select(
            "part",
            F.explode(bind(_hashes(words(F.col("content"))), lambda h: F.concat(h, _pairs(h)))).alias("n_gram"),
        )
        .select("part", F.pmod("n_gram", F.lit(MOST_BUCKETS)).cast("int").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("seen"), *[F.count_if(F.col("part") == i).alias(c) for i, c in enumerate(_PART_COUNTS)])
    )


def _log_ratios(trusted: Column, all_trusted: Column, buckets: int) -> Column:
    """The ratio of each bucket of the array ``t``, given its ``trusted`` n-grams and their sum."""
    # The target starts with one n-gram for each bucket, dealt out as in the corpus: what it can't tell, it takes over.
    extra = F.lit(float(buckets)) / F.col("all_seen")
    share = (all_trusted + 1) / F.col("all_seen")
    return bind(
        F.struct(extra.alias("extra"), share.alias("share"), trusted.alias("trusted")),
        lambda s: F.zip_with(
            "seen",
            s["trusted"],
            lambda seen, n: F.round(PARTS * (F.log(n / (seen + 1) + s["extra"]) - F.log(s["share"] + s["extra"]))).cast("short"),
        ),
    )


def suitable_buckets(used: int) -> int:
    """Number of buckets, given how many of the most are used: that tells how many n-grams differ."""
    empty = max(MOST_BUCKETS - used, 1) / MOST_BUCKETS
    different = -MOST_BUCKETS * math.log(empty)
    return min(max(1 << round(math.log2(max(different / BUCKET_SHARE, 1))), LEAST_BUCKETS), MOST_BUCKETS)


def fit_wording(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Wording:
    """Ratios and threshold for ``docs``.

    The counts cover every document, and every document whose id is in the column ``doc_id`` of
    ``trusted_ids`` is a trusted one. Counts are smoothed, so an unseen bucket, an empty
    corpus or an empty target give finite ratios. Without trusted documents nothing is rejected for its wording.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), "trusted_id"), F.lit(TRUSTED_PARTS)).cast("int")
    trusted = materialize(trusted_ids.select(F.col(doc_id).alias("trusted_id")).distinct().withColumn("part", part))
    if trusted.count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    counts = materialize(_bucket_counts(docs, trusted, doc_id, text))
    buckets = suitable_buckets(counts.count())
    names = ["seen", *_PART_COUNTS]
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), *[F.lit(0).cast("long").alias(c) for c in names])
    folded = counts.withColumn("bucket", F.col("bucket") % buckets).unionByName(every)
    rows = folded.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in names])
    table = rows.agg(
        F.sort_array(F.collect_list(F.struct("bucket", *names))).alias("t"),
        (F.sum("seen") + 1).alias("all_seen"),
        *[F.sum(c).alias(f"all_{c}") for c in _PART_COUNTS],
    ).select("*", *[F.col(f"t.{c}").alias(c) for c in names])
    whole = F.transform("t", lambda x: sum((x[c] for c in _PART_COUNTS[1:]), x[_PART_COUNTS[0]]))
    all_trusted = sum((F.col(f"all_{c}") for c in _PART_COUNTS[1:]), F.col(f"all_{_PART_COUNTS[0]}"))
    table = materialize(table.select("*", whole.alias("whole"), all_trusted.alias("all_trusted")))
    ratios = materialize(table.select(_log_ratios(F.col("whole"), F.col("all_trusted"), buckets).alias("ratios")))
    others = [
        _log_ratios(F.zip_with("whole", c, lambda n, own: n - own), F.col("all_trusted") - F.col(f"all_{c}"), buckets)
        for c in _PART_COUNTS
    ]
    by_others = materialize(table.select(F.array(*others).alias("ratios")))
    known = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("content")).join(trusted, F.col("id") == F.col("trusted_id"))
    scored = known.select("content", "part", by_others.scalar().alias("by_others"))
    wording = bind(F.get("by_others", F.col("part")), lambda own: _wording(F.col("content"), own, buckets))
    passed = bind(wording, lambda w: F.when(~_base_failed(w), w["score"]))
    low, middle = scored.select(passed.alias("score")).agg(F.percentile("score", F.array(F.lit(0.1), F.lit(0.5))).alias("p")).first()["p"] or (-math.inf, 0.0)
    return Wording(ratios, buckets, middle - SPREAD * (middle - low))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows at ascending ``starts``."""
    first = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        starts,
        first,
        lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def _repeated_words(pairs: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text, given its pairs."""
    windows = F.slice(adjacent(pairs, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(pairs) - 2, F.lit(0)))

    def looked_up(h: Column) -> Column:
        twice = bind(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i - 1))))
        at = bind(twice, lambda t: F.transform(h, lambda x, i: F.when(F.array_contains(t, x), i).otherwise(-1)))
        return F.filter(at, lambda i: i >= 0)

    def sorted_out(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = bind(
            pairs,
            lambda s: F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])),
        )
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def count(h: Column) -> Column:
        extra = F.size(h) - F.size(F.array_distinct(h))
        return bind(
            extra,
            lambda n: F.when(n == 0, F.lit(0).cast("long"))
            .when(n <= _FEW, _covered(looked_up(h)))
            .otherwise(_covered(sorted_out(h))),
        )

    return bind(windows, count)


def _wording(text: Column, ratios: Column, buckets: int) -> Column:
    """Number of words, words in repeated windows, and score of one text."""

    def summed(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, x: a + F.get(ratios, F.pmod(x, F.lit(buckets)).cast("int")))

    def of_hashes(h: Column) -> Column:
        return bind(
            _pairs(h),
            lambda p: F.struct(
                F.size(h).cast("long").alias("n_words"),
                _repeated_words(p).alias("n_repeat_words"),
                ((summed(h) + summed(p)) / (PARTS * F.greatest(2 * F.size(h), F.lit(1)))).alias("score"),
            ),
        )

    return bind(_hashes(words(text)), of_hashes)


def _base_failed(w: Column) -> Column:
    return (w["n_words"] < MIN_WORDS) | (100 * w["n_repeat_words"] > MAX_REPEATED_PERCENT * w["n_words"])


def _symbols(text: Column) -> Column:
    plain = text
    for char in SYMBOLS:
        plain = F.replace(plain, F.lit(char), F.lit(""))
    return F.length(text) - F.length(plain)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def quality_measures(
    docs: DataFrame,
    trusted_ids: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its id, counts, score, ``base_failed`` and ``kept``.

    A null text counts as empty; a text without words scores 0 and fails the base rules.
    Repeated rows are judged alike, each on its own. Other columns play no part.
    """
    known = fit_wording(docs, trusted_ids, doc_id, text)
    content, w = F.col("content"), F.col("wording")
    return (
        docs.select(F.col(doc_id), text_or_empty(text).alias("content"), known.ratios.scalar().alias("ratios"))
        .select(doc_id, "content", _wording(content, F.col("ratios"), known.buckets).alias("wording"))
        .select(
            F.col(doc_id),
            w["n_words"].alias("n_words"),
            F.length(without_white_space(content)).cast("long").alias("word_chars"),
            _symbols(content).cast("long").alias("n_symbols"),
            _repeated_lines(content).cast("long").alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            w["score"].alias("score"),
            _base_failed(w).alias("base_failed"),
            (~_base_failed(w) & (w["score"] >= known.threshold)).alias("kept"),
        )
    )


def keep_good_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`quality_measures` keeps."""
    known = fit_wording(docs, trusted_ids, doc_id, text)
    # One expression: a filter on a column made before it would work out that column for each of its uses.
    keep = bind(
        _wording(F.col("content"), F.col("ratios"), known.buckets),
        lambda w: ~_base_failed(w) & (w["score"] >= known.threshold),
    )
    return (
        docs.select(F.struct("*").alias("doc"), text_or_empty(text).alias("content"), known.ratios.scalar().alias("ratios"))
        .where(keep)
        .select("doc.*")
    )
