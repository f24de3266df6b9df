from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.common import checkpointed


def test_stages(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, sizes = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf001))
        assert docs.dtypes == documents.dtypes
        sizes.append(docs.count())
    assert sizes[1] >= 0.99 * sizes[0] and 0.5 * sizes[1] < sizes[2] < sizes[1] and sizes[3] <= sizes[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("sequence_id", "offset").distinct().count() == packed.count() > 0


def test_repeated_long_rows_come_out_once(spark):
    text, other = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    docs = spark.createDataFrame([(1, text), (1, text), (2, other), (None, other)], "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.own_passages):
        docs = checkpointed(stage(spark, docs, ""))
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(1, text), (2, other)]


def test_run_on_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
