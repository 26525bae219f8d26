"""Runs of repeated words against brute force, on made-up texts."""

import random

from pyspark.sql import functions as F

from loglens.llm import periodic


def plain_runs(words):
    """All maximal stretches with a smallest period that they repeat often enough."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(n=300, seed=6):
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [draw.choice("aäbc"[:draw.randint(1, 4)]) for _ in range(draw.randint(0, 30))]
        part = [draw.choice("xyz") for _ in range(draw.randint(1, 7))]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words + part * draw.randint(0, 6) + part[:2] + words[::-1]))
    return [*texts, None, "", "  ", "a", "la la la la la la", "do re " * 5000]


def test_runs_found(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[4]])], "doc_id long, text string, found int").repartition(3)
    got = periodic.find_runs(docs, ["doc_id"]).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = ([*texts, texts[4]][row.doc.doc_id] or "").split()
        runs = [(0, 10000, 2)] if len(words) == 10000 else plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.found.n_words == len(words) and [tuple(r) for r in row.found.runs] == runs
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_collapsed(spark):
    docs = spark.createDataFrame([(1, "so  la la la la la la"), (2, "so  fine"), (3, None)], "doc_id long, text string").withColumn("found", F.lit(7))
    assert {r.doc_id: (r.text, r.found) for r in periodic.collapse_runs(docs).collect()} == {1: ("so la", 7), 2: ("so  fine", 7), 3: (None, 7)}
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
