"""The crawler model ranks held-out labelled clients well."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loglens.operators import crawler
from loglens.sources import tables as T


def test_held_out_auc(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    labels = T.client_flags(spark, d)
    feats = crawler.client_features(T.raw_log(spark, d)).cache()
    train, test = labels.randomSplit([0.8, 0.2], seed=11)
    model = crawler.train_crawler_model(feats, train)
    scored = crawler.score_clients(model, feats.join(test.select("ip"), "ip")).join(
        test.select("ip", F.col("is_crawler").cast("double").alias("label")), "ip"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.9
    out = crawler.crawler_classifier(T.raw_log(spark, d), labels)
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert out.count() == out.select("ip").distinct().count()


def test_clients_are_dealt_to_parts_and_busy_ones_spread(spark, small_dir):
    raw = T.raw_log(spark, small_dir)
    whole, dealt = (crawler.client_features(raw, lines_per_part=n) for n in (10**9, 20))
    assert whole.where("lines > 20").count() > 0
    assert dealt.rdd.getNumPartitions() >= raw.count() // 20
    assert dealt.exceptAll(whole).count() == whole.exceptAll(dealt).count() == 0


def test_busiest_clients_are_found_without_counting_every_client(spark):
    # Made-up addresses for the test: two busy clients among 50,000 with one line each.
    one, busy = spark.range(50_000).select(F.format_string("c%d", "id").alias("ip")), spark.range(20_000)
    rows = one.union(busy.select(F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("ip"))).repartition(8)
    found = crawler.busiest_clients(rows, 70_000, 4_000)
    assert {"a", "b"} <= set(found) and len(found) <= 70_000 // 4_000
    assert crawler.busiest_clients(rows, 70_000, 70_000) == []


def test_visits_without_crawlers_matches_brute_force(spark, small_dir):
    from collections import Counter

    # Made-up scores for the test: two real clients of the table flagged.
    clean = T.clean_log(spark, small_dir)
    ips = [r.ip for r in clean.select("ip").distinct().orderBy("ip").limit(2).collect()]
    scores = spark.createDataFrame([(ip, 0.9, 1) for ip in ips] + [("192.0.2.99", 0.1, 0)], "ip string, score double, is_crawler int")
    got = {(r.day, r.cms_id): (r.times, r.human_times) for r in crawler.visits_without_crawlers(clean, scores).collect()}
    rows = [r for r in clean.collect() if r.cms_type == "video"]
    times = Counter((r.day, r.cms_id) for r in rows)
    human = Counter((r.day, r.cms_id) for r in rows if r.ip not in ips)
    assert got == {k: (v, human.get(k, 0)) for k, v in times.items()}
