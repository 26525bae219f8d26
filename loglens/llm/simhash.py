"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each of 64 bits of the shingles' hashes, set if
most shingles set it. Documents link when their fingerprints differ in a few
bits. Fingerprints that differ in at most r bits agree closely in at least one
part of their bits: with parts that may differ in t_1, t_2, ... bits and the sum
of (t_i + 1) over r, no pair escapes. Which bits form a part and how much each
may differ is chosen from the bits' statistics over all fingerprints, so that
the expected number of candidates is smallest. Every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.grouping import components, into_cells, merge_labels, pair_slices, whole_cells
from loglens.workspace import checkpoint_root

BITS = 64
#: What it costs to deal one row to a bucket, in comparisons of two fingerprints.
ROW_COST = 50


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[shingle_words:] or starts[-1:]
    votes, seen = np.zeros(BITS, "i8"), 0
    for at in range(0, len(ends), 1 << 16):
        hashes = b"".join([xxhash.xxh64_digest(joined[s:e - 1], 42) for s, e in zip(starts[at:], ends[at:at + (1 << 16)])])
        bits = np.unpackbits(np.frombuffer(hashes, "u1").reshape(-1, 8), axis=1)
        votes += bits.sum(0, dtype="i8")
        seen += len(bits)
    return int(np.packbits(2 * votes > seen).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint: long). Words are runs of anything but ASCII white
    space, with A-Z in lower case; a shorter text is one shingle; a text without
    words, empty or null has fingerprint 0."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(each, "id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are set together."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            codes = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(codes.view("u1").reshape(-1, 8), axis=1)[:, ::-1].astype("f4")
            total, n = total + bits.T @ bits, n + len(bits)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), *(pa.array([total[i].tolist()]) for i in range(BITS))], ["n", *(f"b{i}" for i in range(BITS))])

    sums = prints.select("fingerprint").mapInArrow(each, "n long, " + ", ".join(f"b{i} array<double>" for i in range(BITS)))
    row = (sums.select("n", F.posexplode(F.flatten(F.array(*(f"b{i}" for i in range(BITS))))).alias("at", "both"))
           .groupBy("at").agg(F.sum("n").alias("n"), F.sum("both").alias("both")).collect())
    together = np.zeros(BITS * BITS)
    for r in row:
        together[r["at"]] = r["both"]
    return (int(row[0]["n"]) if row else 0), together.reshape(BITS, BITS)


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to ``parts`` parts of equal width, each grown from a bit by
    adding the one most correlated with those it has."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for width in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        part = [free.pop(0)]
        while len(part) < width:
            part.append(free.pop(int(np.argmax(correlation[np.ix_(part, free)].sum(0)))))
        found.append(part)
    return found


def plan_parts(n: int, together: np.ndarray, radius: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with the number of bits in which each may differ (-1: the
    part is not used), by the least expected cost over all allocations."""
    if n < 2:
        return [(list(range(BITS)), radius)] if radius <= 2 else [(p.tolist(), 0) for p in np.array_split(np.arange(BITS), radius + 1)]
    share = np.diag(together) / n
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for count in range(max(1, (radius + 3) // 3), radius + 2):
        parts = correlated_parts(n, together, count)
        # Cheapest way to have given out `spent` of the radius + 1 units so far.
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            at_distance = np.array([1.0])
            for bit in part:
                at_distance = np.convolve(at_distance, [1 - differ[bit], differ[bit]])
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, given) in table.items():
                for t in range(-1, 3):
                    rows = sum(comb(len(part), k) / 2**k for k in range(t + 1))
                    total = cost + n * rows * ROW_COST + n * n / 2 * at_distance[:t + 1].sum()
                    to = min(radius + 1, spent + t + 1)
                    if total < step.get(to, (np.inf,))[0]:
                        step[to] = (total, [*given, t])
            table = step
        if radius + 1 in table and table[radius + 1][0] < best[0]:
            best = (table[radius + 1][0], list(zip(parts, table[radius + 1][1])))
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_keys(part: int, bits: list[int], size: int) -> Column:
    """The buckets in which a fingerprint looks for others that agree with it in a
    part up to some bits: ``size`` of its own set bits are left out. Of two
    fingerprints, each leaves out the set bits that the other lacks."""
    code, mask = F.col("fingerprint"), _signed(sum(1 << b for b in bits))
    dropped = F.array(*(F.lit(_signed(sum(1 << b for b in some))) for some in combinations(bits, size)))
    own = F.filter(dropped, lambda d: code.bitwiseAND(d) == d)
    return F.transform(own, lambda d: F.struct(F.lit(part).alias("part"), code.bitwiseAND(F.lit(mask)).bitwiseXOR(d).alias("key"), F.lit(size).alias("dropped")))


def near_duplicates(docs: DataFrame, max_distance: int = 4, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint, component_id), one for each row of ``docs``.

    ``component_id`` is the smallest id that links reach; a link joins
    fingerprints that differ in ``max_distance`` bits or fewer. Rows with a null
    id keep a null component. Repeated rows are repeated in the result. An empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    codes = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).where("first is not null")
    parts = plan_parts(*bit_statistics(codes), max_distance)
    keys = [bucket_keys(number, bits, size) for number, (bits, allowed) in enumerate(parts) for size in range(allowed + 1)]
    rows = codes.withColumn("k", F.explode(F.concat(*keys))).select("k.*", "fingerprint", "first")
    allowed_in = np.array([t for _, t in parts])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cell, part, dropped, code, first = (table.column(c).to_numpy() for c in ("cell", "part", "dropped", "fingerprint", "first"))
            code, labels = code.view("u8"), np.arange(len(cell))
            for i, j in pair_slices(cell):
                near = (dropped[i] + dropped[j] <= allowed_in[part[i]]) & (np.bitwise_count(code[i] ^ code[j]) <= max_distance)
                merge_labels(labels, i[near], j[near])
            linked = np.flatnonzero(first != first[labels])
            yield pa.RecordBatch.from_arrays([pa.array(first[linked]), pa.array(first[labels[linked]])], ["a", "b"])

    links = into_cells(rows, ["part", "key"], "fingerprint").select("cell", "part", "dropped", "fingerprint", "first").mapInArrow(verified, "a long, b long")
    found = components(links).withColumnRenamed("id", "first")
    classes = codes.join(found, "first", "left").select(F.col("fingerprint").alias("code"), F.coalesce("component_id", "first").alias("component_id"))
    return (prints.join(classes, F.col("fingerprint") == F.col("code"), "left")
            .select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_first_of_each(docs: DataFrame, max_distance: int = 4, shingle_words: int = 4) -> DataFrame:
    """The documents that come first (by doc_id) in their group of near copies,
    whole and with all columns. Of repeated rows of one doc_id all stay or go;
    rows without a doc_id stay."""
    found = near_duplicates(docs, max_distance, shingle_words)
    copies = found.where("component_id <> id").select(F.col("id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")
