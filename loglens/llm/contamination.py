"""Find benchmark items in training text, and take them out.

Words are runs of letters a-z, digits and characters beyond ASCII, with A-Z in lower
case. The items' words make a suffix automaton, which reads each text word by word
and always knows the longest string of words up to there that occurs in an item. Where
that is WINDOW words long or more, or ends with a whole shorter item, these words are
hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.workspace import new_folder

WINDOW = 10
#: Item words that one automaton takes, at up to about a kilobyte each.
BLOCK_WORDS = 200_000
#: A text's words are held so many bytes at a time.
PIECE_BYTES = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Word bytes as they are, A-Z in lower case, blanks for all others.
PLAIN = bytes(b if b >= 128 or chr(b) in LOWER + "0123456789" else b + 32 if chr(b) in UPPER else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LEAK = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>"
LEAK_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                       ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

Item = tuple[str | None, str]


class ItemAutomaton:
    """Suffix automaton of items, given as (id, words joined by blanks).

    A state stands for strings of words that end at the same places in the items;
    ``longest`` is the length of its longest string, and ``link`` leads to the state of
    the longest ending that occurs elsewhere too. State 0 is the empty string.
    """

    def __init__(self, items: Iterable[Item], window: int) -> None:
        self.follow: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        ends: dict[int, set[str | None]] = {}
        short: dict[int, set[str | None]] = {}
        for item_id, text in items:
            state, words = 0, text.encode().split()
            for word in words:
                state = self.grow(state, word)
                ends.setdefault(state, set()).add(item_id)
            if 0 < len(words) < window:
                short.setdefault(state, set()).add(item_id)
        self.name_states(ends, short, window)

    def add(self, longest: int, link: int, follow: dict[bytes, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.follow.append(follow)
        return len(self.link) - 1

    def grow(self, state: int, word: bytes) -> int:
        """The state of the whole string so far with one more word."""
        known = self.follow[state].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[state] + 1 else self.split(state, word, known)
        new = self.add(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self.follow[state]:
            self.follow[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.follow[state][word]
            self.link[new] = known if self.longest[known] == self.longest[state] + 1 else self.split(state, word, known)
        return new

    def split(self, state: int, word: bytes, known: int) -> int:
        """Give the shorter strings of ``known``, which also end elsewhere, their own state."""
        own = self.add(self.longest[state] + 1, self.link[known], dict(self.follow[known]))
        self.link[known] = own
        while state >= 0 and self.follow[state].get(word) == known:
            self.follow[state][word] = own
            state = self.link[state]
        return own

    def name_states(self, ends: dict[int, set], short: dict[int, set], window: int) -> None:
        """For each state the nearest one, itself included, whose match is reported
        (``report``); for those the words of the match and the items (``size``, ``items``)."""
        self.report, self.size, self.items = [0] * len(self.link), {}, {}
        by_length = sorted(range(1, len(self.link)), key=self.longest.__getitem__)
        for state in reversed(by_length):
            above = self.link[state]
            if self.longest[above] >= window:
                ends.setdefault(above, set()).update(ends.pop(state, ()))
        for state in by_length:
            if self.longest[self.link[state]] < window <= self.longest[state]:
                self.size[state], self.items[state] = window, ends[state]
            elif state in short:
                self.size[state], self.items[state] = self.longest[state], short[state]
            self.report[state] = state if state in self.size else self.report[self.link[state]]

    def read(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, runs of hit words, and ids of the items found."""
        follow, link, longest, report = self.follow, self.link, self.longest, self.report
        state, length, at = 0, 0, 0
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for words in word_lists(text):
            for at, word in enumerate(words, at + 1):
                after = follow[state].get(word)
                if after is None:
                    while after is None and state:
                        state = link[state]
                        after = follow[state].get(word)
                    length = longest[state]
                    if after is None:
                        continue
                state = after
                length += 1
                match = report[state]
                while match:
                    if self.size[match] <= length:
                        found.add(match)
                        join_span(spans, at - self.size[match], at)
                    match = report[link[match]]
        return at, spans, set().union(*(self.items[s] for s in found)) - {None}


def join_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends last; those that it meets become part of it."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    plain, at = text.translate(PLAIN), 0
    while at < len(plain):
        stop = plain.find(b" ", at + PIECE_BYTES)
        stop = len(plain) if stop < 0 else stop
        yield plain[at:stop].split()
        at = stop


@lru_cache(maxsize=1)
def automaton(items: tuple[Item, ...], window: int) -> ItemAutomaton:
    return ItemAutomaton(items, window)


def item_words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[tuple[Item, ...]]:
    """All items in blocks that fit one automaton. Long items are cut into parts that
    overlap by all but one word of a window, so that no window is lost."""
    step = max(1, block_words // 16)
    words = items.select(F.col("item_id").cast("string").alias("id"), item_words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size("words") - window) / step)).cast("int"))
    parts = words.select("id", "words", F.explode(starts).alias("n")).select("id", "n", F.slice("words", F.col("n") * step + 1, step + window - 1).alias("words"))
    total = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = total // block_words + 1
    for block in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("id", "n", "words"), F.lit(blocks)) == block)
        yield tuple((r.id, r.words) for r in rows.select("id", F.concat_ws(" ", "words").alias("words")).collect())


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, text_col: str = "text",
                  window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Rows (doc, leak), one for each row of ``docs``: a struct of the columns ``keep``
    (by default all), and what was found of ``items`` (item_id, text).

    ``leak`` has ``n_words``, ``n_hit``, the ids of the ``items`` found, in order, and
    the ``spans`` of hit words, numbered from 0, the end exclusive. Null and empty texts
    have no words; items without words are found nowhere, and those without an id hit
    words but aren't named. Items that share an id count as one. Tables of any number of
    items are searched, in blocks; each further block reads the texts again.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.col(f"`{text_col}`").cast("binary").alias("text"), F.lit(None).cast(LEAK).alias("leak"))
    kind = rows.schema["doc"].dataType.simpleString()
    blocks = item_blocks(items, window, block_words)
    block = next(blocks)
    for following in blocks:
        folder = new_folder(docs.sparkSession, "passages")
        rows.mapInArrow(lambda batches, block=block: searched(batches, block, window, True), f"doc {kind}, text binary, leak {LEAK}").write.parquet(folder)
        rows, block = docs.sparkSession.read.parquet(folder), following
    return rows.mapInArrow(lambda batches: searched(batches, block, window, False), f"doc {kind}, leak {LEAK}")


def searched(batches: Iterator[pa.RecordBatch], items: tuple[Item, ...], window: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Add what a block of items hits to what earlier blocks have hit."""
    reader = automaton(items, window)
    for batch in batches:
        leaks = []
        for text, before in zip(batch.column(1), batch.column(2)):
            n, spans, found = reader.read(text.as_py() or b"")
            if before.is_valid:
                before = before.as_py()
                found |= set(before["items"])
                every, spans = sorted(spans + [(s["start"], s["end"]) for s in before["spans"]], key=lambda s: s[1]), []
                for span in every:
                    join_span(spans, *span)
            leaks.append({"n_words": n, "n_hit": sum(b - a for a, b in spans), "items": sorted(found), "spans": [{"start": a, "end": b} for a, b in spans]})
        leak = pa.array(leaks, LEAK_TYPE)
        columns = {"doc": batch.column(0), "text": batch.column(1), "leak": leak} if with_text else {"doc": batch.column(0), "leak": leak}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def without_spans(text: str, spans: list[dict]) -> str:
    """A text without the spans of words, each replaced by nothing."""
    kept, at, ends = [], 0, {s["start"]: s["end"] for s in spans}
    stop = None
    for number, word in enumerate(WORD.finditer(text)):
        if number in ends:
            kept.append(text[at:word.start()])
            stop = ends[number]
        if stop == number + 1:
            at, stop = word.end(), None
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", max_share: float = 0.5, window: int = WINDOW) -> DataFrame:
    """``docs`` without the benchmark's words: hit spans are cut out of the texts, and
    documents with a greater share of hit words than ``max_share`` go as a whole.
    Other rows and all columns stay as they are."""
    found = find_passages(docs, items, text_col=text_col, window=window).where(F.col("leak.n_hit") <= max_share * F.col("leak.n_words"))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and without_spans(text, leak["spans"]) for text, leak in zip(*(c.to_pylist() for c in batch.columns[:2]))]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(2)], ["text", "doc"])

    # Only texts with hits are cut; the others stay null here.
    hit = found.select(F.when(F.col("leak.n_hit") > 0, F.col("doc").getField(text_col)).alias("text"), "leak", "doc")
    cleaned = hit.mapInArrow(cut, f"text string, doc {hit.schema['doc'].dataType.simpleString()}")
    own = {c: F.col("doc").getField(c) for c in names}
    return cleaned.select(*(F.coalesce("text", own[c]).alias(c) if c == text_col else own[c].alias(c) for c in names))
