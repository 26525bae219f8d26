"""Remove passages that occurred before.

A byte goes if a string of LENGTH bytes that covers it also starts earlier, in a
document with a smaller id or further ahead in the same one.

Every string has an anchor: the shorter string inside it with the least hash. Equal
strings have equal anchors, so only documents' stretches around anchors that occur
more than once can hold repeats, and these meet by their anchor. Where the stretches
are alike as a whole, all but the first are repeats. The others' strings are sorted
like the suffixes of a suffix array, by deep-shallow sorting: by their first bytes,
eight at a time, and what is still equal then in blind tries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.bytegrams import PART_BYTES, slices
from loglens.llm.grouping import whole_cells
from loglens.workspace import new_folder

LENGTH = 100
#: Bytes of an anchor.
GRAM = 32
REACH = LENGTH - GRAM + 1
#: Depth of the shallow sort.
SHALLOW = 32
MULTIPLIER = 0x9E3779B97F4A7C15
#: Stands for a missing id.
LOWEST = -(1 << 63)
FOUND = "known boolean, cell long, around long, doc long, start long, n long"


def mixed(code: np.ndarray) -> np.ndarray:
    code = (code ^ code >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, built up by doubling."""
    n, found, have, offset = len(data) - size + 1, None, data.astype("u8") + np.uint64(1), 0
    power, width = MULTIPLIER, 1
    while True:
        if size & width:
            tail = have[offset:offset + n]
            found = tail.copy() if found is None else found * np.uint64(power) + tail
            offset += width
        if 2 * width > size:
            return mixed(found)
        have, power, width = have[:-width] * np.uint64(power) + have[width:], power * power % (1 << 64), 2 * width


def anchor_hashes(code: np.ndarray, n: int) -> np.ndarray:
    """The least of each REACH neighbouring hashes, for the first ``n`` positions."""
    least, width = code, 1
    while 2 * width <= REACH:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[:n], least[REACH - width:REACH - width + n])


def runs(marked: np.ndarray, same: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of marked positions (with the same value)."""
    starts = marked.copy()
    starts[1:] &= ~marked[:-1] if same is None else ~marked[:-1] | (same[1:] != same[:-1])
    stops = marked.copy()
    stops[:-1] &= ~marked[1:] if same is None else ~marked[1:] | (same[1:] != same[:-1])
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(stops) - first + 1


def stretches(docs: list[int], texts: list[bytes]) -> pa.Table | None:
    """What some texts have to tell the others: runs of strings with the same
    anchor, and (known) runs of strings that occurred earlier among these texts."""
    pairs = sorted((d, t) for d, t in zip(docs, texts) if len(t) >= LENGTH)
    if not pairs:
        return None
    ids, sizes = np.array([d for d, _ in pairs], "i8"), np.array([len(t) for _, t in pairs])
    data = np.frombuffer(b"".join([t for _, t in pairs]), "u1")
    n, begins = len(data) - LENGTH + 1, np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(ids)), sizes)
    whole = of[:n] == of[LENGTH - 1:]
    place = np.arange(n) - begins[of[:n]] + (np.unique(ids, return_inverse=True)[1][of[:n]] << 40)
    code = gram_hashes(data, LENGTH)
    at = np.flatnonzero(whole)
    order = at[np.argsort(code[at])]
    new = np.flatnonzero(np.concatenate([[True], code[order[1:]] != code[order[:-1]]]))
    earliest = np.repeat(np.minimum.reduceat(place[order], new), np.diff(new, append=len(order)))
    seen = np.zeros(n, bool)
    seen[order] = place[order] > earliest
    # A run ends with its document; the string that would cross into the next isn't whole.
    first, length = runs(seen)
    known = np.full(len(first), True)
    least = anchor_hashes(gram_hashes(data, GRAM), n)
    own, size = runs(whole & ~seen, least)
    upto = np.concatenate([np.zeros(1, "u8"), np.cumsum(mixed(code))])
    around = upto[own + size] - upto[own]
    starts = np.concatenate([first, own])
    return pa.table({"known": np.concatenate([known, np.full(len(own), False)]),
                     "cell": np.concatenate([mixed(first.astype("u8") + code[first]), least[own]]).view("i8"),
                     "around": np.concatenate([np.zeros(len(first), "u8"), around]).view("i8"),
                     "doc": ids[of[starts]], "start": starts - begins[of[starts]], "n": np.concatenate([length, size])})


def sort_out(table: pa.Table) -> pa.Table:
    """Of stretches with equal anchors: those that occurred earlier as a whole are
    known repeats; the first of each kind stays open if there are several kinds."""
    known, cell, around, doc, start = (table.column(c).to_numpy(zero_copy_only=False) for c in ("known", "cell", "around", "doc", "start"))
    order = np.lexsort((start, doc, around, cell, known))
    k, c, a, d, s = known[order], cell[order], around[order], doc[order], start[order]
    new_cell = np.concatenate([[True], (c[1:] != c[:-1]) | (k[1:] != k[:-1])])
    kind = new_cell | np.concatenate([[True], a[1:] != a[:-1]])
    first = np.flatnonzero(kind)[np.cumsum(kind) - 1]
    later = (d != d[first]) | (s != s[first])
    number = np.cumsum(new_cell) - 1
    open_ones = kind & (np.bincount(number, kind)[number] > 1)
    kept = k | later | open_ones
    found = table.take(pa.array(order[kept]))
    return found.set_column(0, "known", pa.array((k | later)[kept]))


class BlindTrie:
    """Strings of LENGTH bytes; inner nodes have a depth and a child for each byte
    there, and know nothing of the bytes between."""

    def __init__(self, string: bytes, place: tuple[int, int]) -> None:
        self.root: list = [string, place]

    def add(self, string: bytes, place: tuple[int, int]) -> bool:
        """Whether the string was there, from an earlier place."""
        node = self.root
        while isinstance(node[1], dict):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            return place > node[1]
        # The leaf shares the longest prefix; branch where it ends.
        depth = next(i for i, (a, b) in enumerate(zip(string, node[0])) if a != b)
        node = self.root
        while isinstance(node[1], dict) and node[0] < depth:
            node = node[1][string[node[0]]]
        if isinstance(node[1], dict) and node[0] == depth:
            node[1][string[depth]] = [string, place]
        else:
            below = node[0] if not isinstance(node[1], dict) else self.leaf(node)
            node[:] = [depth, {below[depth]: list(node), string[depth]: [string, place]}]
        return False

    @staticmethod
    def leaf(node: list) -> bytes:
        while isinstance(node[1], dict):
            node = next(iter(node[1].values()))
        return node[0]


def repeated(data: bytes, starts: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the strings at ``starts`` also begin at an earlier place (document,
    position). ``starts`` come in the order of their places."""
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, "u1"), 8)
    at, group = np.arange(len(starts)), np.zeros(len(starts), "i8")
    for depth in range(0, SHALLOW, 8):
        key = np.ascontiguousarray(eight[starts[at] + depth]).view(">u8").ravel().astype("u8")
        order = np.lexsort((key, group))
        at, key, group = at[order], key[order], group[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])[:len(at)]
        group = np.cumsum(new) - 1
        shared = np.bincount(group, minlength=1)[group] > 1
        at, group = at[shared], group[shared]
    found, last, trie = np.zeros(len(starts), bool), -1, None
    for i, g, s, d, p in zip(at.tolist(), group.tolist(), starts[at].tolist(), docs[at].tolist(), places[at].tolist()):
        if g != last:
            last, trie = g, BlindTrie(data[s:s + LENGTH], (d, p))
        elif trie.add(data[s:s + LENGTH], (d, p)):
            found[i] = True
    return found


def compare(table: pa.Table) -> pa.Table:
    """Find the repeats among the strings of open stretches (cell, doc, start, n,
    bytes)."""
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
    doc, start, n = (table.column(c).to_numpy() for c in ("doc", "start", "n"))
    texts = table.column("bytes").to_pylist()
    sizes = np.array([len(t) for t in texts])
    row = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    seen = repeated(b"".join(texts), (np.cumsum(sizes) - sizes)[row] + within, doc[row], start[row] + within)
    first, length = runs(seen, row)
    return pa.table({"doc": doc[row[first]], "start": start[row[first]] + within[first], "n": length})


def removed_spans(n_bytes: int, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Begin and end of the maximal runs of bytes that runs of strings cover."""
    order = np.argsort(start, kind="stable")
    begin, end = start[order], np.minimum(np.maximum.accumulate((start + n + LENGTH - 1)[order]), n_bytes)
    new = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
    return np.stack([begin[new], end[np.concatenate([new[1:], [len(end)]]) - 1]], 1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans), one for each
    row of ``docs``; ``spans`` are the removed byte ranges of the UTF-8 text.

    Null texts count as empty. Rows without an id come before all others. Rows that
    share an id are documents of their own, in the order of their texts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return remove_from_unique(docs)
    folder = new_folder(docs.sparkSession, "numbered")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").write.parquet(folder))
    numbered = docs.sparkSession.read.parquet(folder)
    found = remove_from_unique(numbered.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    return found.join(numbered.select("row", "doc_id"), "row").select("doc_id", *(c for c in found.columns if c != "row"))


def remove_from_unique(docs: DataFrame) -> DataFrame:
    """``remove_repeats`` for rows (doc_id, text) whose ids don't repeat."""
    spark = docs.sparkSession
    lowest = F.lit(LOWEST)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            done = 0
            for some in slices(texts):
                table = stretches(ids[done:done + len(some)], some)
                done += len(some)
                if table:
                    yield from table.to_batches(1 << 16)

    def sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            yield from sort_out(table).to_batches()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            yield from compare(table).to_batches()

    folder = new_folder(spark, "repeats")
    (docs.select(F.coalesce("doc_id", lowest).alias("doc"), "text").mapInArrow(told, FOUND).repartition("cell").sortWithinPartitions("cell")
     .mapInArrow(sorted_out, FOUND).write.parquet(folder))
    found = spark.read.parquet(folder)

    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def part(doc: str) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(doc, lowest)), F.lit(parts)).cast("int").alias("part")

    dealt = docs.select(part("doc_id"), "doc_id", "text")

    def cut(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        by_id = dict(zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist()))
        by_id[LOWEST] = by_id.get(None, b"")
        places = zip(*(wanted.column(c).to_pylist() for c in ("doc", "start", "n")))
        strings = [by_id[d][s:s + n + LENGTH - 1] for d, s, n in places]
        return pa.table({**{c: wanted.column(c) for c in ("cell", "doc", "start", "n")}, "bytes": pa.array(strings, pa.binary())})

    def finish(texts: pa.Table, runs_found: pa.Table) -> pa.Table:
        runs_found = runs_found.sort_by("doc")
        doc, start, n = (runs_found.column(c).to_numpy() for c in ("doc", "start", "n"))
        rows = []
        for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist()):
            a, b = (np.searchsorted(doc, LOWEST if doc_id is None else doc_id, side) for side in ("left", "right"))
            spans = removed_spans(len(text), start[a:b], n[a:b]).tolist() if b > a else []
            kept, at = hashlib.sha256(), 0
            for begin, end in spans:
                kept.update(text[at:begin])
                at = end
            kept.update(text[at:])
            rows.append((doc_id, len(text), sum(e - s for s, e in spans), len(spans), kept.hexdigest(), [{"start": s, "end": e} for s, e in spans]))
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    wanted = found.where("not known").select(part("doc"), "cell", "doc", "start", "n")
    open_ones = dealt.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(cut, "cell long, doc long, start long, n long, bytes binary")
    more = open_ones.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "doc long, start long, n long")
    every = found.where("known").select("doc", "start", "n").union(more).select(part("doc"), "doc", "start", "n")
    return dealt.groupBy("part").cogroup(every.groupBy("part")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>")
