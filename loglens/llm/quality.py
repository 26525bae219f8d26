"""Tell clean prose from junk by its perplexity.

An interpolated Kneser-Ney model of byte sequences, with three discounts for each
length of context, learns from documents judged good. There are two such models, one
for each half of the documents, and each judges the half that it hasn't seen. So all
good documents show how perplexing unseen clean text is, and each language's limit is
a high quantile of that. Documents above it go.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.bytegrams import SHORTEST, Stream, by_context, byte_codes, counts, lookup, per_text, summaries
from loglens.workspace import new_folder

ORDER = 4
#: Documents that a model learns from, at most: a few thousand settle it. Their ids are the only thing broadcast.
TRUSTED_DOCS = 20_000
QUANTILE = 0.995
#: With fewer good documents nobody can tell how much their perplexities vary; then everything stays.
FEWEST = 10


def features(texts: list[bytes]) -> list[Stream]:
    return [byte_codes(texts, ORDER)]


def discounts(model: DataFrame) -> dict[int, list[float]]:
    """What is taken off counts of 1, 2 and 3 or more, for each order, from how
    many codes have counts of 1 to 4."""
    found, level = {}, model
    for order in range(ORDER, SHORTEST - 1, -1):
        if order < ORDER:
            level = level.groupBy(F.col("code").bitwiseAND((1 << 8 * (order + 1)) - 1).alias("code")).agg(F.count("*").alias("n"))
        n = {r["n"]: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
        one, two, three, four = (max(1, n.get(i, 0)) for i in (1, 2, 3, 4))
        share = one / (one + 2 * two)
        found[order] = [0.0, *(min(i - 0.05, max(0.05, i - (i + 1) * share * b / a)) for i, a, b in ((1, one, two), (2, two, three), (3, three, four)))]
    return found


def log_probabilities(codes: np.ndarray, n: np.ndarray, wanted: np.ndarray, taken_off: dict[int, list[float]]) -> np.ndarray:
    """log2 of the probability of each wanted code's byte in its context."""
    levels = []
    for order in range(ORDER, SHORTEST - 1, -1):
        off = np.array(taken_off[order])[np.minimum(n, 3)]
        code = wanted & (1 << 8 * (order + 1)) - 1
        total = lookup(*by_context(codes, n), code >> 8)
        own, rest = lookup(codes, n - off, code), lookup(*by_context(codes, off), code >> 8)
        levels.append((total, own, rest))
        codes, at = np.unique(codes & (1 << 8 * order) - 1, return_inverse=True)
        n = np.bincount(at, minlength=len(codes))  # in how many longer contexts
    chance = np.full(len(wanted), 1 / 256)
    for total, own, rest in reversed(levels):
        chance = np.where(total > 0, (own + rest * chance) / np.maximum(total, 1), chance)
    return np.log2(chance)


def half_of(doc_id: str) -> Column:
    """0 or 1, the same for an id in any integer type."""
    return F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(2))


def perplexities(judged: DataFrame, docs: DataFrame, good: DataFrame, trusted_docs: int) -> DataFrame:
    """Rows (doc_id, lang, perplexity) for ``judged``, by a model of those ``docs``
    that ``good`` (_good) names."""
    spark = docs.sparkSession
    trusted = F.broadcast(good.orderBy(F.xxhash64("_good"), "_good").limit(trusted_docs))
    folder = new_folder(spark, "quality-model")
    counts(docs.join(trusted, F.col("doc_id") == F.col("_good"), "left_semi"), features).write.parquet(folder)
    model = spark.read.parquet(folder)
    taken_off = discounts(model)

    def value(codes: np.ndarray, n: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        return log_probabilities(codes, n, wanted, taken_off)

    def summary(streams: list[Stream]) -> dict[str, np.ndarray]:
        (chances, ends), = streams
        return {"perplexity": 2 ** (-per_text(chances, ends) / np.diff(ends, prepend=0))}

    return summaries(judged.select("doc_id", "lang", "text"), model, features, value, summary, "perplexity double")


def language_limits(good: DataFrame, quantile: float) -> DataFrame:
    """Rows (_lang, limit) from rows (lang, perplexity) of good documents.

    Where a language has too few of them for the quantile, the limit lies so many
    standard deviations above the mean logarithm that no distribution with one peak
    has more than the same share beyond it. The deviation is that within all
    languages, or the language's own if larger."""
    log = F.log("perplexity")
    each = good.groupBy(F.col("lang").alias("_lang")).agg(
        F.count("*").alias("n"), F.percentile_approx("perplexity", quantile, 10_000).alias("usual"), F.max("perplexity").alias("highest"),
        F.avg(log).alias("mean"), F.coalesce(F.var_samp(log), F.lit(0.0)).alias("own"))
    total, free, squares = each.agg(F.sum("n"), F.sum(F.col("n") - 1), F.sum(F.col("own") * (F.col("n") - 1))).first()
    if not free or total < FEWEST:
        return each.select("_lang", F.lit(None).cast("double").alias("limit"))
    # The one-sided inequality of Vysochanskij and Petunin; the mean of n documents is itself uncertain.
    deviations = (4 / (9 * (1 - quantile)) - 1) ** 0.5
    spread = F.sqrt(F.greatest("own", F.lit(squares / free)) * (1 + 1 / F.col("n")))
    widened = F.greatest("highest", F.exp(F.col("mean") + deviations * spread))
    return each.select("_lang", F.when(F.col("n") * (1 - quantile) >= 1 - 1e-9, F.col("usual")).otherwise(widened).alias("limit"))


def judge(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, trusted_docs: int = TRUSTED_DOCS) -> DataFrame:
    """Rows (doc_id, lang, perplexity, limit, keep) for documents (doc_id, text,
    lang).

    ``labels`` (doc_id, quality) marks good documents with 1. Each half of the
    documents, picked by a hash of their ids, is judged by a model of at most
    ``trusted_docs`` good documents of the other half; all good documents count
    towards the limits. Languages without good documents have no limit and stay
    whole. Null and empty texts are judged as texts that end at once. Perplexity is
    that of a byte.
    """
    spark = docs.sparkSession
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    one, other = (perplexities(docs.where(half_of("doc_id") == half), docs, good.where(half_of("_good") != half), trusted_docs) for half in (0, 1))
    folder = new_folder(spark, "perplexity")
    one.union(other).write.parquet(folder)
    scores = spark.read.parquet(folder)
    limits = language_limits(scores.join(good, F.col("doc_id") == F.col("_good"), "left_semi"), quantile)
    return (scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", "perplexity", "limit")
            .withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model keeps, whole and with all columns. If a doc_id
    repeats, one bad text rejects all its rows; rows without a doc_id stay."""
    folder = new_folder(docs.sparkSession, "rejected")
    # As a small table of known size, Spark can broadcast it if that is cheaper than moving the texts.
    judge(docs, labels).where("not keep").select(F.col("doc_id").alias("_rejected")).distinct().write.parquet(folder)
    rejected = docs.sparkSession.read.parquet(folder)
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")
