"""Texts that no key names stay out of joins, so that they need no shuffle."""

from pyspark.sql import functions as F

from starmart.llm.common import split_by_key


def test_documents_split_by_key(spark):
    documents = spark.range(20_000).select("id", F.xxhash64("id").alias("text_key"))
    listed, others = split_by_key(documents, documents.where("id % 10 = 3").select("text_key"))
    first, second = {r.id for r in listed.collect()}, {r.id for r in others.collect()}
    assert first | second == set(range(20_000)) and not first & second
    assert set(range(3, 20_000, 10)) <= first and len(first) < 2_100
    assert listed.columns == others.columns == documents.columns


def test_no_keys(spark):
    documents = spark.range(5).select("id", F.xxhash64("id").alias("text_key"))
    listed, others = split_by_key(documents, documents.limit(0))
    assert listed.count() == 0 and others.count() == 5
