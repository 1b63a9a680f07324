"""Prepare a corpus for training: clean, de-duplicate, decontaminate, mask and tokenize it.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet and read again for the next.  All but
the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontamination, ngram_join, secrets, toxicity
from strata.llm.storage import written
from strata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the labelled texts' dictionaries do not find toxic."""
    dictionaries = toxicity.train_on_labels(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity.toxicity(dictionaries)(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets masked and their lengths counted anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents with their packed token ids and the number of these."""
    coded = docs.withColumn("token_ids", bpe.encoder(spark, bpe.load())(F.col("text")))
    return coded.withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared corpus of a data folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
