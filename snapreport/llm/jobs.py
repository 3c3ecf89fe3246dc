"""Jobs over a folder of corpus tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreport.llm import (
    exact_dedup,
    html_text,
    jaccard,
    language_id,
    mixing,
    packing,
    quality,
    repeated_spans,
    simhash,
    toxicity,
    whitening,
)
from snapreport.session import materialize

#: Embeddings are rounded to steps of 1/64 and shifted, so that sums over them are exact.
STEPS, SHIFT = 64, 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that were judged good and not toxic."""
    return read(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that are labelled."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(language_id.labelled_passages(docs.where(~held_out), "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def grade_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read(spark, tables_dir, "documents")
    return toxicity.toxicity(docs, toxicity.train_severity(docs, read(spark, tables_dir, "labels")))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document should occur for the languages to be evened out."""
    docs = read(spark, tables_dir, "documents")
    return mixing.document_rates(docs, mixing.plan_mixing(docs, docs, "lang"))


def measure_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and wording of every document, and whether it is kept."""
    return quality.quality_measures(read(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal documents stays, for every document."""
    return exact_dedup.exact_duplicates(
        read(spark, tables_dir, "documents"), carry={"text_sha256": exact_dedup.full_hash("text")}
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too, with a checksum."""
    cut = repeated_spans.remove_repeated_spans(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on uncorrelated components of equal variance, one row per component.

    ``deviation`` is a vector's squared distance from the mean, in whole numbers: the sum over
    dimensions of (n * x - sum)^2, or null where that exceeds a long.
    """
    vectors = read(spark, tables_dir, "embeddings").where(whitening.is_complete(F.col("embedding")))
    rounded = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    rows = vectors.select("vec_id", rounded.alias("x"))
    fit = whitening.fit_whitening(rows, "x")
    n, sums, explained = (fit.n, fit.sums.tolist(), fit.explained.tolist()) if fit else (0, [], [])
    apart = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n).cast("long"), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = materialize(whitening.whiten(rows, fit, "x").select("vec_id", deviation.alias("deviation"), "whitened"))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(found)).alias("identity_error"),
    )


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document among those that share most of their four-word shingles."""
    return jaccard.similar_documents(read(spark, tables_dir, "documents"))
