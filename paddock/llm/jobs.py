"""Corpus jobs: each takes a session and the folder of the text tables
(``<data_dir>/<table>.parquet``) and returns the operator's whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as session_mod
from . import decontaminate, licenses, lines, mixing, repeats, search, shards, similar, toxicity, urls, vectors

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return session_mod.prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that occur earlier in the corpus."""
    return repeats.repeated_passages(_table(spark, data_dir, "documents"))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line, exactly or nearly."""
    return lines.repeated_lines(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a mix that gives small sources more than their share of the rows."""
    return mixing.mixed(_table(spark, data_dir, "documents"), tempering=mixing.TEMPERING)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector."""
    return search.nearest(_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in each document."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return urls.judged_urls(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar.similar_documents(_table(spark, data_dir, "documents"), shingle=3, percent=90)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, with its size and checksum. Row counts
    of shards differ by one at most; no shard is kept when their number grows."""
    text = F.coalesce("text", F.lit(""))
    slim = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shards.sharded(slim, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _held_out() -> F.Column:
    """A third of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from the labels that are not held out."""
    return toxicity.fit(documents, labels.where(~_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labels."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = toxicity.scored(documents.select("doc_id", "text"), toxicity_model(documents, labels))
    return scores.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted")
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label that are nearly the same, and the one to keep of each group."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))
