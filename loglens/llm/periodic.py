"""Find stretches of text that repeat the same words over and over.

A run is a stretch of words with period q (words q apart are equal) that no neighbour
extends. A run's period begins, somewhere in the run, with a Lyndon word, and this is
the longest one that begins there, for the usual order of words or for the reverse. So
these longest Lyndon words are the candidates; each is extended in both directions by
as far as the text agrees with itself one period on.

How far two places agree (their longest common extension) comes from suffix trees of the
text and of its reversal: it is the depth of the lowest common ancestor of two leaves,
the least depth on the Euler tour between them, which a table of minima gives in
constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.bytegrams import slices

#: A run has so many words and repeats its period so many times, at least.
SHORTEST, TIMES = 6, 4
#: Words whose recurrence shows where runs can be.
GRAM = 3
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Ukkonen's suffix tree of symbols whose last one is unique: for each node its
    children by first symbol, and where the edge to it starts and ends. Node 0 is the
    root; edges of leaves end with the text."""
    n = len(symbols)
    children: list[dict[int, int]] = [{}]
    start, end, link = [0], [0], [0]
    node, edge, length, pending = 0, 0, 0, 0
    for at, symbol in enumerate(symbols):
        pending += 1
        last = 0
        while pending:
            if not length:
                edge = at
            below = children[node].get(symbols[edge])
            if below is None:
                children[node][symbols[edge]] = len(start)
                children.append({})
                start.append(at)
                end.append(n)
                link.append(0)
                if last:
                    link[last] = node
                last = node
            else:
                size = end[below] - start[below]
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                if symbols[start[below] + length] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                middle = len(start)
                children[node][symbols[edge]] = middle
                children += [{symbols[start[below] + length]: below, symbol: middle + 1}, {}]
                start += [start[below], at]
                end += [start[below] + length, n]
                link += [0, 0]
                start[below] += length
                if last:
                    link[last] = middle
                last = middle
            pending -= 1
            if not node and length:
                length -= 1
                edge = at - pending + 1
            elif node:
                node = link[node]
    return children, start, end


class Extensions:
    """How many symbols from two places on are equal, for any places."""

    def __init__(self, symbols: list[int]) -> None:
        children, start, end = suffix_tree(symbols)
        n, order, lows = len(symbols), [], []
        # The Euler tour visits leaves in order of their suffixes; between two of them only its least depth matters.
        low, waiting = 0, [(0, 0, 0)]
        while waiting:
            node, depth, turned = waiting.pop()
            low = min(low, turned)
            if children[node] or not node:
                below = children[node]
                waiting += [(below[s], depth + end[below[s]] - start[below[s]], depth) for s in sorted(below, reverse=True)]
            else:
                order.append(n - depth)
                lows.append(low)
                low = n
        self.rank = np.empty(n, "i8")
        self.rank[order] = np.arange(n)
        self.least = [np.array(lows, "i4")]
        while 2 << len(self.least) - 1 <= n:
            half, width = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(half[:-width], half[width:]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For places that differ."""
        a, b = self.rank[one], self.rank[other]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level, found = np.frexp((last - first + 1).astype("f8"))[1] - 1, np.zeros(len(one), "i8")
        for k in np.unique(level).tolist():
            of, least = level == k, self.least[k]
            found[of] = np.minimum(least[first[of]], least[last[of] + 1 - (1 << k)])
        return found


def next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or the end."""
    found, open_ones = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while open_ones and values[open_ones[-1]] > value:
            found[open_ones.pop()] = at
        open_ones.append(at)
    return np.array(found, "i8")


def all_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs of ``symbols`` that repeat their period
    often enough, by start, then period. The last symbol must be unique."""
    n = len(symbols)
    text = symbols.tolist()
    ahead, behind = Extensions(text), Extensions([*text[-2::-1], text[-1]])
    rank, places = ahead.rank, np.arange(n)
    found = []
    for ranks in (rank, -rank):
        after = next_smaller(ranks.tolist())
        one = places[after < n]
        other = after[one]
        # Reversed, place i is at n - 2 - i; the last symbol stays last.
        back = np.where(one > 0, behind.common(n - 1 - one, n - 1 - other), 0)
        begin, stop = one - back, other + ahead.common(one, other)
        found.append(np.stack([begin, stop - begin, other - one], 1))
    runs = np.concatenate(found)
    return np.unique(runs[runs[:, 1] >= np.maximum(SHORTEST, TIMES * runs[:, 2])], axis=0)


def zones(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside which there is no run, in which each run has a neighbour on
    either side, unless its text ends there. ``texts`` tells the words' texts apart.

    In a run of period q, from the second period on, every GRAM of words occurred q words
    before. So for periods up to each power of two, look for long enough stretches of
    words that recur within so many words."""
    n = len(words) - GRAM + 1
    if n <= 0:
        return []
    code = words[:n].astype("u8")
    for i in range(1, GRAM):
        code = (code ^ code >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + words[i:n + i].astype("u8")
    order = np.argsort(code, kind="stable")
    again = (code[order[1:]] == code[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    back = np.full(n, n + 1)
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    found, widest, longest = [], 1, int(np.bincount(texts).max())
    while widest // 2 < longest // TIMES:
        least = widest // 2 + 1 if widest > 1 else 1
        turns = np.flatnonzero(np.diff((back <= widest).astype("i1"), prepend=0, append=0))
        begins, ends = turns[::2], turns[1::2]
        long = ends - begins >= max(SHORTEST - least, (TIMES - 1) * least) - GRAM + 1
        found += zip((begins[long] - widest - 1).tolist(), (ends[long] + GRAM).tolist())
        widest *= 2
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(found):
        begin, end = max(0, begin), min(len(words), end)
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def runs_of_texts(texts: list[list[bytes]]) -> np.ndarray:
    """Rows (start, length, period) of the runs in all texts, one after the other."""
    ids: dict[bytes, int] = {}
    words = np.array([ids.setdefault(w, len(ids)) for text in texts for w in text], "i8")
    of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    parts = zones(words, of)
    if not parts:
        return np.zeros((0, 3), "i8")
    # Numbers that no word has stand between texts and after each zone.
    pieces, places, unique = [], [], len(ids)
    for begin, end in parts:
        cuts = [begin, *(begin + 1 + np.flatnonzero(np.diff(of[begin:end]))).tolist(), end]
        for a, b in zip(cuts, cuts[1:]):
            pieces += [words[a:b], [unique]]
            places += [np.arange(a, b), [-1]]
            unique += 1
    runs, place = all_runs(np.concatenate(pieces)), np.concatenate(places)
    runs[:, 0] = place[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: list[list[int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for begin, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:max(at, begin)]
            at = end
    return kept + words[at:]


def find_runs(docs: DataFrame, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Rows (doc, found), one for each row of ``docs``: a struct of the columns ``keep``
    (by default all), and what was found.

    ``found`` has ``n_words``, the ``runs`` by start and period, and the ``collapsed``
    text: words joined by one blank, without those that a run holds after its first
    period. Words are separated by ASCII white space and numbered from 0. Null and empty
    texts have no words.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col(f"`{text_col}`").cast("binary").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in slices([t or b"" for t in batch.column(1).to_pylist()]):
                texts = [t.split() for t in some]
                begins = np.cumsum([0, *map(len, texts)])
                runs = runs_of_texts(texts)
                of = np.searchsorted(runs[:, 0], begins)
                found = []
                for i, words in enumerate(texts):
                    own = (runs[of[i]:of[i + 1]] - [begins[i], 0, 0]).tolist()
                    found.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in own], b" ".join(without_repeats(words, own))))
                n, own, collapsed = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:at + len(some)], pa.StructArray.from_arrays(
                    [pa.array(n, pa.int64()), pa.array(own, RUNS), pa.array(collapsed, pa.binary()).view(pa.string())], ["n_words", "runs", "collapsed"])], ["doc", "found"])
                at += len(some)

    return rows.mapInArrow(each, f"doc {rows.schema['doc'].dataType.simpleString()}, found {FOUND}")


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each run cut down to its first period. Texts without runs, and all
    other columns, stay as they are."""
    found = find_runs(docs, text_col=text_col)
    own = {c: F.col("doc").getField(c) for c in docs.columns}
    return found.select(*(F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(own[c]).alias(c) if c == text_col else own[c].alias(c) for c in docs.columns))
