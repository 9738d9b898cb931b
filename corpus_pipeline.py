"""From raw documents to token ids: the stages of a training-data pipeline, in order.

Each stage takes the documents that the one before it kept.  ``run`` chains them; a
scheduler can as well run them one by one, since every stage reads and returns a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import bpe, mixing, quality, simhash, toxicity
from tablelens.session import read_table, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, by a model learned from the table ``labels``."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score(F.col("text"), model) < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.ledger(rows).filter(quality.passes("v1")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the mix, repeated where it repeats them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, beside its id and source."""
    encoded = bpe.encode_documents(docs, bpe.read_ranks())
    return encoded.select("doc_id", "source", "n_tokens", "ids", "offsets")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's table is written to the shared folder before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{spark.sparkContext.applicationId}-{spark.range(1).select(F.uuid()).first()[0]}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
