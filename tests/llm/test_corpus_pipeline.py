from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_filter_documents(spark, sf001):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = {r.doc_id: r for r in given.collect()}
    docs = given
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "stage")
        after = docs.collect()
        assert {r.doc_id for r in after} < before, name
        assert all(r == rows[r.doc_id] for r in after), name
        assert len(after) > 0.55 * len(before), name


def test_rows_that_share_an_id_or_have_none(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", "source").limit(60)
    passage = spark.read.parquet(f"{sf0001}/benchmark.parquet").filter("text IS NOT NULL").first().text
    text = " ".join(f"word{i} other{i * 7}" for i in range(80))  # made up for the test
    odd = spark.createDataFrame([(7, text, "en", "s"), (7, text, "en", "s"), (None, text, "en", "s"), (None, passage, "en", "s"),
                                 (None, None, None, None), (None, "", None, None)], given.schema)
    docs = corpus_pipeline.saved(given.unionByName(odd), "odd")
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near duplicates"](spark, docs, sf0001)
    assert single.filter(F.col("text") == text).count() == 1
    assert single.filter("coalesce(text, '') = ''").count() == 1
    clean = stages["decontamination"](spark, docs, sf0001)
    assert clean.filter(F.col("text") == passage).isEmpty() and clean.filter(F.col("text") == text).count() == 3
    for stage in stages.values():
        assert stage(spark, docs.limit(0), sf0001).collect() == []
