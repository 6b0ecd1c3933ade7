"""The whole pipeline on a small table with made-up odd rows."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    english = docs.where("lang = 'en' AND n_chars > 400").first().text
    secret = 'Thand of the reth, write to a.b@mail.example.com and token = "a7898f631d0c339a0d2af2f50c7613fcfdcec734" then.'
    odd = {9001: None, 9002: "123 !!", 9003: english, 9004: "And then the " + item + " of the end.", 9005: secret}
    extra = spark.createDataFrame(list(odd.items()), "doc_id long, text string").select("doc_id", "text", *[F.lit(None).alias(c) for c in docs.columns[2:]])
    docs = docs.unionByName(extra)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        assert docs.columns == before.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {9001, 9002} & kept["language"].keys() and {9003, 9004, 9005} <= kept["language"].keys()
    assert 9003 not in kept["near copies"] and 9004 in kept["near copies"]
    assert 9004 not in kept["benchmark"] and 9005 in kept["benchmark"]
    assert kept["personal data"][9005] == 'Thand of the reth, write to [email] and token = "[secret]" then.'
    assert corpus_pipeline.encode_documents(spark, docs, sf001).count() == len(kept["personal data"])


def test_empty_tables_and_clashing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name in ("score", "lang_pred", "masked", "found", "kept", "pieces"):
        docs = docs.withColumn(name, F.lit("x"))
    for some in (docs.limit(0), docs.where("doc_id < 40")):
        rows = some
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = corpus_pipeline.stored(stage(spark, rows, sf001), "test")
            assert rows.columns == docs.columns
        assert (rows.count() == 0) == (some.count() == 0)
        assert corpus_pipeline.encode_documents(spark, rows, sf001).count() == rows.count()
