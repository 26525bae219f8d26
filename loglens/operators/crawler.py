"""Telling automated crawlers from people by how a client uses the site.

Per-client behaviour features are grouped aggregates over the raw log; a busy
proxy is combined where its lines are read. A gradient-boosted
tree model from Spark ML learns from hand-labelled clients and scores every
client. Training data is one row per labelled client, so it stays small
however large the log grows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import parsing as P
from loglens.workspace import checkpoint_root

# Agent text that marks automated clients: tool, bot and crawler names.
AUTOMATION_PATTERN = r"(?i)(bot|crawl|spider|fetch|scrape|curl|wget|python|java/|lib/|http://|https://)"
FEATURES = [
    "log_lines",
    "automation_share",
    "browser_share",
    "no_referrer_share",
    "content_share",
    "url_variety",
    "agents",
    "ok_share",
    "hour_spread",
    "night_share",
    "log_bytes",
]
# Clients with at least this many lines are scored even without a label.
BUSY_LINES = 20
# Lines whose clients one task describes, about; a client with more is spread over tasks.
LINES_PER_PART = 100_000


def share(cond) -> F.Column:
    """Fraction of a group's rows meeting ``cond``."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def busiest_clients(rows: DataFrame, lines: int, max_lines: int) -> list[str]:
    """The clients with more than ``max_lines`` of the ``lines`` in ``rows``, or more than a
    ten-thousandth of them, and maybe some others. A task keeps 10,000 counters
    at most for it, however many clients there are."""
    if lines <= max_lines:
        return []
    return rows.select("ip").freqItems(["ip"], max(max_lines / lines, 1e-4)).first()[0]


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("lines"),
        share(F.col("agent").rlike(AUTOMATION_PATTERN)).alias("automation_share"),
        share(F.col("agent").contains("Mozilla")).alias("browser_share"),
        share(F.col("referrer") == '"-"').alias("no_referrer_share"),
        share(P.contains_any(F.col("referrer"))).alias("content_share"),
        F.approx_count_distinct("referrer").alias("urls"),
        F.approx_count_distinct("agent").alias("agents"),
        share(F.col("status") == "200").alias("ok_share"),
        F.approx_count_distinct("arrival_hour").alias("hours"),
        share(F.col("hour") < 6).alias("night_share"),
        F.avg(F.coalesce(F.col("bytes"), F.lit(0))).alias("mean_bytes"),
    )


def client_features(raw: DataFrame, tz: str = P.DEFAULT_TZ, lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """One row per client address (token 0 of lines with at least 12
    tokens): line count and behaviour shares.

    Distinct counts take over a kilobyte per client while they are made. So
    clients are dealt to as many parts as the log needs, whatever their number.
    The few with more lines than a part holds are summed up where their lines are.
    """
    toks = P.split_tokens("line", " ")
    agent = F.concat_ws(" ", F.slice(toks, P.RAW_URL_TOKEN + 2, 1 << 20))
    referrer = P.token(toks, P.RAW_URL_TOKEN)
    time = P.normalize_log_time(F.concat_ws(" ", P.token(toks, 3), P.token(toks, 4)), tz)
    hour = F.substring(time, 12, 2).try_cast("int")
    rows = raw.where(F.size(toks) >= P.RAW_MIN_TOKENS).select(
        P.token(toks, P.RAW_IP_TOKEN).alias("ip"),
        agent.alias("agent"),
        referrer.alias("referrer"),
        P.token(toks, 8).alias("status"),
        P.signed_long(P.token(toks, P.RAW_BYTES_TOKEN)).alias("bytes"),
        F.date_format(F.col("received_at"), "yyyyMMddHH").alias("arrival_hour"),
        hour.alias("hour"),
    )
    lines = raw.count()
    heavy = F.col("ip").isin(busiest_clients(rows, lines, lines_per_part))
    light = rows.where(~heavy).repartition(1 + lines // lines_per_part, "ip")
    agg = _summed(light).unionByName(_summed(rows.where(heavy)))
    return agg.select(
        "ip",
        "lines",
        F.log1p("lines").alias("log_lines"),
        "automation_share",
        "browser_share",
        "no_referrer_share",
        "content_share",
        (F.col("urls") / F.col("lines")).alias("url_variety"),
        F.col("agents").cast("double").alias("agents"),
        "ok_share",
        (F.col("hours") / F.col("lines")).alias("hour_spread"),
        "night_share",
        F.log1p(F.greatest(F.col("mean_bytes"), F.lit(0.0))).alias("log_bytes"),
    )


def train_crawler_model(features: DataFrame, labels: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the classifier on labelled clients (``ip, is_crawler``)."""
    train = features.join(labels.select("ip", F.col("is_crawler").cast("double").alias("label")), "ip")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
        ]
    )
    return pipeline.fit(train)


def score_clients(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``ip, score, is_crawler`` with score the crawler probability."""
    scored = model.transform(features)
    score = vector_to_array("probability")[1]
    return scored.select(
        "ip", score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).cast("int").alias("is_crawler")
    )


def crawler_classifier(raw: DataFrame, labels: DataFrame, min_lines: int = BUSY_LINES) -> DataFrame:
    """Score every busy client (``min_lines`` or more lines) and every
    labelled client as crawler or person. The raw log is read once: its features
    are kept in the checkpoint folder for training and scoring."""
    checkpoint_root(raw.sparkSession)
    feats = client_features(raw).checkpoint()
    model = train_crawler_model(feats, labels)
    labelled = labels.select("ip", F.lit(True).alias("_lab"))
    chosen = feats.join(labelled, "ip", "left").where((F.col("lines") >= min_lines) | F.col("_lab").isNotNull())
    return score_clients(model, chosen.drop("_lab"))


def visits_without_crawlers(clean: DataFrame, scores: DataFrame) -> DataFrame:
    """Daily video visits with and without the clients scored as crawlers:
    ``day, cms_id, times, human_times``.

    The crawler list is joined by address; it has one row per scored client,
    so adaptive execution broadcasts it when small and otherwise splits the
    skewed addresses of the log side.
    """
    crawlers = scores.where(F.col("is_crawler") == 1).select("ip", F.lit(1).alias("_bot"))
    hits = clean.where(F.col("cms_type") == "video").select("day", "cms_id", "ip")
    tagged = hits.join(crawlers, "ip", "left")
    return tagged.groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("times"),
        F.count_if(F.col("_bot").isNull()).alias("human_times"),
    )
