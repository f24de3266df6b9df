"""From raw documents to packed training sequences.

Each stage is (name, function); a function takes the session, the documents that the stage before it kept and the
folder of raw tables. Between stages the documents are written out, so a lost executor repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import jaccard, languages, mixing, packing, substrings
from starmart.llm.common import checkpointed

LEAST_CONFIDENCE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    found = languages.identify_languages(docs, languages.fit(docs))
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_CONFIDENCE)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80%."""
    return jaccard.drop_near_copies(docs, size=5, percent=80)


def own_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 35 words or more that occur elsewhere; a text that was nothing else goes."""
    found = substrings.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_texts(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_text())


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("repeated_passages", own_passages),
    ("source_mix", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
