"""Benchmark passages in texts against brute force, on made-up rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from loglens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for at in range(max(1, len(own) - window + 1)) if own else ():
            part = own[at:at + window]
            places = [i for i in range(len(words) - len(part) + 1) if words[i:i + len(part)] == part]
            ids |= {str(item_id)} if places and item_id is not None else set()
            hit |= {i + k for i in places for k in range(len(part))}
    return len(words), len(hit), sorted(ids)


@pytest.fixture(scope="module")
def made_up(spark):
    """Items and texts that quote them, with odd rows."""
    draw = random.Random(4)
    vocabulary = ["Ärger", "of", "the", "b2", "x", "日本", "Cat"]

    def prose(n):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", ".\n", "--"]) for _ in range(n))

    items = [(i, prose(draw.randint(1, 40))) for i in range(12)] + [(3, prose(15)), (None, prose(12)), (20, None), (21, "?!"), (22, "x x x x x x x x")]
    texts = [prose(draw.randint(0, 60)) + (items[i % 17][1] or "") + prose(5) for i in range(40)] + [None, "", "...", "The cat " * 3000]
    rows = [(i, t, i * 2, "kept") for i, t in enumerate([*texts, texts[0]])]
    return items, texts, spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(rows, "doc_id long, text string, leak long, spans string")


@pytest.mark.parametrize("window, block_words", [(10, 200_000), (4, 200_000), (10, 40)])
def test_passages_found(made_up, window, block_words):
    items, texts, item_rows, docs = made_up
    got = contamination.find_passages(docs, item_rows, ["doc_id", "leak"], window=window, block_words=block_words).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        assert row.doc.leak == 2 * row.doc.doc_id
        assert (row.leak.n_words, row.leak.n_hit, row.leak["items"]) == expected([*texts, texts[0]][row.doc.doc_id], items, window)


def test_passages_removed(spark, made_up):
    quote = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, quote)], "item_id long, text string")
    texts = [f"So: {quote.title()}! " + "and more text follows here " * 3, quote, "nothing of it", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in contamination.remove_passages(docs, items).collect()}
    assert got == {0: "So: ! " + "and more text follows here " * 3, 2: texts[2], 3: None, 4: ""}
    assert contamination.remove_passages(docs.limit(0), items).count() == 0
    assert contamination.remove_passages(docs, items.limit(0)).count() == len(texts)
    columns = docs.withColumn("leak", F.lit(1)).withColumn("doc", F.lit("x"))
    assert contamination.remove_passages(columns, items).columns == columns.columns
