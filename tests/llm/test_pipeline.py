"""The whole pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from paddock.llm import jobs


def test_pipeline_shards_what_its_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "shard", "slot"]
    ids = [r["doc_id"] for r in out.select("doc_id").collect()]
    assert len(set(ids)) == len(ids) and 0.5 * docs.count() < len(ids) < docs.count()


def test_slots_follow_the_mix(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id % 5 = 0, 'rare', 'common') as source")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").cache()
    out = corpus_pipeline.shard(spark, mixed, "")
    assert out.columns == ["doc_id", "source", "shard", "slot"] and out.count() == 6000
    order = [r["doc_id"] for r in mixed.orderBy("mix_position").collect()]
    first = [r["doc_id"] for r in out.where(f"slot < {corpus_pipeline.STRETCH}").orderBy("slot", "shard").collect()]
    assert set(first) == set(order[: len(first)]) and first != order[: len(first)]


def test_small_sources_get_more_than_their_rows(spark, tmp_path):
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id % 5 = 0, 'rare', 'common') as source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # Row counts of 1 to 4 give shares of 1 to 2.
    for mix, position in ((jobs.source_mix(spark, str(tmp_path)), "position"), (corpus_pipeline.mix_sources(spark, docs, ""), "mix_position")):
        first = [r["source"] for r in mix.orderBy(position).limit(1920).collect()]
        assert abs(first.count("rare") - 640) <= 32
        assert mix.count() == 6000


def test_columns_with_the_stages_own_names_stay(spark):
    from paddock.llm import mixing, similar

    rows = [(1, "one two three four five six", "a", 7, "x"), (2, "one two three four five six", "b", 8, "y"), (3, None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_position int, marked_text string")
    kept = similar.one_of_each(df, similar.similar_documents(df))
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert mixing.with_mix_position(df).select("mix_position").distinct().count() == 3
