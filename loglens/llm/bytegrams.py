"""Byte-context language models over whole tables.

A context and the byte after it make one integer code, the byte lowest. A model is
a table of codes with their counts. Documents are dealt to parts; a part's distinct
codes go out to the model, which is dealt by context, and come back with what it
says about them. So no task holds a whole model, and no code travels more than once
for each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands before and after a text; it never occurs in UTF-8.
EDGE = 255
PART_BYTES = 32 << 20
SLICE_BYTES = 1 << 21
#: A model's codes are dealt by so many last bytes of their contexts, so that shorter contexts are spread over it.
SHORTEST = 2
#: Parts whose codes meet the same copy of the model.
PARTS_AT_ONCE = 32

Stream = tuple[np.ndarray, np.ndarray]
Features = Callable[[list[bytes]], list[Stream]]


def byte_codes(texts: list[bytes], order: int) -> Stream:
    """The codes of all bytes and of one edge after each text, and where each
    text's codes end."""
    edge = bytes([EDGE]) * order
    data = np.frombuffer(edge + b"".join([t + edge for t in texts]), "u1")
    n = len(data) - order
    found = np.zeros(n, "i8")
    for i in range(order + 1):
        found <<= 8
        found |= data[i:i + n]
    # Of the edges between two texts the first ends a text; the others only start the next context.
    sizes = np.array([len(t) for t in texts], "i8")
    starts = np.cumsum(sizes + order) - sizes - order
    own = np.zeros(n + order + 1, "i1")
    own[starts] += 1
    own[starts + sizes + 1] -= 1
    return found[np.cumsum(own[:n], dtype="i1") > 0], np.cumsum(sizes + 1)


def slices(texts: Iterable[bytes], most: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Runs of texts of bounded size; a longer text is a run of its own."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def summed(found: list[Stream]) -> Stream:
    """One list of (codes, counts) out of several."""
    if len(found) == 1:
        return found[0]
    code, n = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    if not len(code):
        return code, n
    order = np.argsort(code)
    code, n = code[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    return code[first], np.add.reduceat(n, first)


def lookup(codes: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values by sorted ``codes``, 0 for others."""
    if not len(codes):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return np.where(codes[at] == wanted, values[at], 0)


def by_context(codes: np.ndarray, values: np.ndarray) -> Stream:
    """Sums of ``values`` over the codes of each context. ``codes`` is sorted."""
    context, first = np.unique(codes >> 8, return_index=True)
    return context, np.add.reduceat(values, first) if len(codes) else values


def counts(docs: DataFrame, features: Features, text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Rows (code, n) over all texts. Tasks sum up before they send."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Stream] = []
        for batch in batches:
            for texts in slices((t.as_py() or b"" for t in batch.column(0)), slice_bytes):
                held += [np.unique(codes, return_counts=True) for codes, _ in features(texts)]
                # The sums so far come first; each merge at most doubles them.
                if sum(len(codes) for codes, _ in held[1:]) > max(1 << 20, len(held[0][0])):
                    held = [summed(held)]
        if held:
            code, n = summed(held)
            for at in range(0, len(code), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(code[at:at + (1 << 16)]), pa.array(n[at:at + (1 << 16)])], ["code", "n"])

    return docs.select(F.col(text).cast("binary")).mapInArrow(each, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def shard(code: Column) -> Column:
    """Byte codes by the last bytes of their context, others (below 0) evenly."""
    return F.when(code >= 0, F.shiftright(code, 8).bitwiseAND((1 << 8 * SHORTEST) - 1)).otherwise(-1 - code.bitwiseAND(1023)).cast("int")


def summaries(docs: DataFrame, model: DataFrame, features: Features, value: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
              summary: Callable[[list[tuple[np.ndarray, np.ndarray]]], dict[str, np.ndarray]], schema: str, text: str = "text", part_bytes: int = PART_BYTES, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """What ``model`` (code, n) says about each row of ``docs``: its columns but the
    text, and those of ``schema``.

    ``value`` gets a shard's codes and counts and the wanted codes. ``summary`` gets
    the values of all codes of some texts and where each text ends, for each stream
    of ``features``.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = total // part_bytes + 1
    copies = -(-parts // PARTS_AT_ONCE)
    others = [c for c in docs.columns if c != text]
    dealt = docs.select(F.pmod(F.xxhash64(*others), F.lit(parts)).cast("int").alias("part"), F.struct(*others).alias("doc"), F.col(text).cast("binary").alias("text"))

    def distinct(table: pa.Table) -> pa.Table:
        held: list[np.ndarray] = []
        for texts in slices((t.as_py() or b"" for t in table.column("text")), slice_bytes):
            held += [np.unique(codes) for codes, _ in features(texts)]
            if len(held) > 16:
                held = [np.unique(np.concatenate(held))]
        codes = np.unique(np.concatenate(held))
        return pa.table({"part": pa.array(np.full(len(codes), table.column("part")[0].as_py(), "i4")), "code": codes})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("code")
        codes, at = np.unique(asked.column("code").to_numpy(), return_inverse=True)
        if not len(codes):
            return pa.table({"part": pa.array([], pa.int32()), "code": pa.array([], pa.int64()), "value": pa.array([], pa.float32())})
        found = value(known.column("code").to_numpy(), known.column("n").to_numpy(), codes)
        return pa.table({"part": asked.column("part"), "code": asked.column("code"), "value": found[at].astype("f4")})

    def summed_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("code")
        codes, values = answers.column("code").to_numpy(), answers.column("value").to_numpy()
        found = [summary([(lookup(codes, values, c).astype("f8"), ends) for c, ends in features(texts)]) for texts in slices((t.as_py() or b"" for t in docs.column("text")), slice_bytes)]
        kinds = {f.name: f.type for f in (pa.field(n, {"double": pa.float64(), "long": pa.int64()}[k]) for n, k in (x.split() for x in schema.split(", ")))}
        return pa.table({"doc": docs.column("doc"), **{n: pa.array(np.concatenate([f[n] for f in found]) if found else [], k) for n, k in kinds.items()}})

    asked = dealt.groupBy("part").applyInArrow(distinct, "part int, code long")
    asked = asked.select(shard(F.col("code")).alias("shard"), F.pmod("part", F.lit(copies)).cast("int").alias("copy"), "part", "code")
    known = model.select(shard(F.col("code")).alias("shard"), F.explode(F.array(*map(F.lit, range(copies)))).alias("copy"), "code", "n")
    answers = asked.groupBy("shard", "copy").cogroup(known.groupBy("shard", "copy")).applyInArrow(answer, "part int, code long, value float")
    kind = dealt.schema["doc"].dataType.simpleString()
    scored = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(summed_up, f"doc {kind}, {schema}")
    return scored.select("doc.*", *(x.split()[0] for x in schema.split(", ")))


def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of values between ends; every text has at least one value."""
    return np.add.reduceat(values, np.concatenate([[0], ends[:-1]]))
