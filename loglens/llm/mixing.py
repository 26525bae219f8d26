"""Mix documents of several sources to target weights.

The mix takes a share of words from each source. A source whose target exceeds its
size is taken whole as often as it fits, and a part of it once more. That part is
a weighted sample without replacement: each document gets an exponential key
divided by its quality weight, and the smallest keys are taken until their sizes
reach the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.workspace import new_folder

WEIGHTS = (5, 2, 1)
#: Documents of a source in one slice of the key range, about; one task sums up a slice.
SLICE_DOCS = 20_000


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Rows (source, source_size, source_docs, target) for documents with columns
    (source, size).

    Sources in code-point order, null last, have the weights in turn. Together
    they get ``share`` of all words by weight, but none more than ``most`` times
    its own; what is over goes to the others by weight. That is, each gets
    min(most * size, level * weight), and the level follows from running sums
    over the sources in the order in which they fill up. The windows here hold one
    row for each source.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(every) - 1, F.lit(len(weights))) + 1)
    sums = sums.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    # The level follows from the first source that isn't filled; later ones would give lower levels.
    sums = sums.withColumn("level", level).withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(whole))
    return sums.select("source", "source_size", "source_docs", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix(docs: DataFrame, keys: list[str], quality: str | None = None, seed: int = 7) -> DataFrame:
    """Add source_size, target and ``times`` (how often the mix takes it) to
    documents with columns (source, size).

    ``keys`` name each document: the same names, seed and quality weights give the
    same mix. Quality weights that are null or not positive count as 1. Documents
    without words are taken as often as their source is taken whole.
    """
    weight = F.when(F.col(quality) > 0, F.col(quality).cast("double")) if quality else F.lit(None).cast("double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 0.5) / float(1 << 53)
    docs = docs.withColumn("_key", -F.log(uniform) / F.coalesce(weight, F.lit(1.0)))
    targets = source_targets(docs.select("source", "size"))
    budget = targets.select(F.col("source").alias("_source"), "source_size", "target",
                            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("_epochs"),
                            F.ceil(F.col("source_docs") / SLICE_DOCS).alias("_slices"))
    docs = docs.join(budget, F.col("source").eqNullSafe(F.col("_source")))
    # Slices follow the order of the keys; most keys are far below 1 / weight.
    docs = docs.withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * F.col("_slices")))
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    slices = docs.groupBy(F.col("source").alias("_of"), F.col("_slice").alias("_at")).agg(F.sum("size").alias("_sum"))
    slices = slices.select("_of", "_at", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    docs = docs.join(slices, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")))
    within = Window.partitionBy("source", "_slice").orderBy("_key", *keys, "size").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("_before") + F.sum("size").over(within)
    # A document that crosses the budget is taken if more than half of it fits.
    fits = upto - F.col("size") / 2 < F.col("target") - F.col("_epochs") * F.col("source_size")
    times = F.col("_epochs") + (fits & (F.col("size") > 0)).cast("long")
    return docs.withColumn("times", times).drop("_key", "_source", "_epochs", "_slices", "_slice", "_of", "_at", "_before")


def take_mix(docs: DataFrame, quality: DataFrame) -> DataFrame:
    """The mix of documents (doc_id, text, source, ...) itself: each as often as it
    is taken, with all its columns. ``quality`` has (_labelled, _quality), a weight
    for some doc_ids. Rows equal in doc_id, source and text are taken equally often."""
    text = F.xxhash64("text")
    sized = docs.select("doc_id", "source", text.alias("_text"), word_count().alias("size"))
    weighted = sized.join(quality, F.col("doc_id") == F.col("_labelled"), "left")
    folder = new_folder(docs.sparkSession, "mix")
    # Texts don't go through the windows; they join the result once.
    (mix(weighted, ["doc_id", "_text"], "_quality").groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), "_text")
     .agg(F.max("times").alias("_times")).where("_times > 0").write.parquet(folder))
    taken = docs.sparkSession.read.parquet(folder)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source")) & (text == F.col("_text"))
    return docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; none in null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
