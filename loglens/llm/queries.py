"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, centroids, contamination, credentials, mixing, ppm, quality, repeats, simhash, token_files, vector_dedup, vector_search
from loglens.workspace import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """A word-wise BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compact files and check them there: each
    document's place, length and checksum as read back."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_file(), end_id=1)
    return token_files.read_token_files(spark, folder)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return vector_dedup.near_duplicates(table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of both."""
    return bpe.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file())


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return vector_search.top_by_inner_product(table(spark, data_dir, "embeddings"), lambda i: i % 20 == 0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return credentials.span_report(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word sequences."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_weights(labels: DataFrame) -> DataFrame:
    """Documents judged good count double, those judged bad half."""
    return labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.when(F.max("quality") > 0, 2.0).otherwise(0.5).alias("_quality"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sized = table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    weighted = sized.join(quality_weights(table(spark, data_dir, "labels")), F.col("doc_id") == F.col("_labelled"), "left")
    mixed = mixing.mix(weighted, ["doc_id"], "_quality")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable a model of six sevenths of the documents finds each document."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return ppm.score(table(spark, data_dir, "documents"), fold == 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those judged good."""
    return quality.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that occurred before."""
    return repeats.remove_repeats(table(spark, data_dir, "documents")).drop("spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = contamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc.doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "leak.items"), 256).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of embeddings after ten rounds, with how tight they are. They
    start from the vectors whose ids have the smallest digests."""
    vectors = table(spark, data_dir, "embeddings")
    digest = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, ends = centroids.cluster(vectors, centroids.first_by(vectors, digest, 8, "embedding", 64), 10, "vec_id", "embedding")
    folder = new_folder(spark, "clusters")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    # One row for each cluster.
    spread = F.when(F.count_if(F.col("distance").isNull()) == 0, F.sum(F.col("distance").cast("decimal(38,0)")))
    tight = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(spread.alias("inertia")).collect()}
    total = None if None in tight.values() else sum(tight.values())
    digests = {c: hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for c, place in enumerate(ends)}
    sums = spark.createDataFrame([(c, inertia, total, digests[c]) for c, inertia in tight.items()], "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", *(F.col(c).try_cast("long").alias(c) for c in ("cluster_inertia", "inertia")), "centroid_sha256")
