"""Turns raw documents into shuffled training shards.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
Stages are written to the shared checkpoint folder one by one, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import decontaminate, jobs, mixing, shards, similar, toxicity
from paddock.llm.store import written

# Slots of each shard within which the mix is shuffled.
STRETCH = 64


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.scored(docs, model).where(f"score < {toxicity.REJECT}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar.one_of_each(docs, similar.similar_documents(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.clean_documents(docs, decontaminate.contaminated(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each with its place in an order that keeps to the sources' target shares."""
    return mixing.with_mix_position(docs, tempering=mixing.TEMPERING)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each with its shard and slot. Every range of slots keeps to the mix."""
    return shards.sharded(docs, ["mix_position", "doc_id"], jobs.SHARDS, stretch=STRETCH).drop("mix_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
