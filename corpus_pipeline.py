"""From raw documents to token ids for training.

Each stage takes what its predecessor kept. ``run`` writes every stage's result as
Parquet in the shared scratch folder, so that a lost executor costs one stage at
most and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import bpe, credentials, mixing, quality, simhash
from loglens.llm.queries import quality_weights, table, tokenizer_file
from loglens.workspace import new_folder


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like those judged good."""
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first by id, of each group of near copies."""
    return simhash.keep_first_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return credentials.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, some not at all."""
    return mixing.take_mix(docs, quality_weights(table(spark, data_dir, "labels")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids."""
    return bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_junk),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
