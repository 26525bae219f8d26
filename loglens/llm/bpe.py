"""Byte-pair encoding and decoding with a segment tree.

The tree's leaves are the ranks of neighbouring symbols, its root the leftmost of
the lowest. A merge changes three leaves and their ancestors, so a word of n
symbols takes n log n steps, however long it is. Short words are merged many at a
time, each with its own tree in a row of one array.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.words import LATIN, Words, pack_ids

#: How the tokenizer file splits words.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
NONE = 1 << 62
POSITION = (1 << 32) - 1
#: Pieces with fewer letters than this are merged many at a time, in arrays of about so many leaves.
SHORT = 64
LEAVES = 1 << 16


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1
    for itself, the rest in order from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class BytePairs:
    """The merges and vocabulary of one tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        model, vocab = stored["model"], stored["model"]["vocab"]
        self.vocab, self.end = vocab, model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank << 32 for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, number in {**vocab, **self.special}.items():
            self.tokens[number] = token
        library = Tokenizer.from_file(tokenizer_file)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.letters = byte_letters()
        self.endless = [vocab[c] for c in self.letters]
        self.final = [vocab[c + self.end] for c in self.letters]
        self.token_column = pa.array([t + " " for t in self.tokens])
        self.pairs = np.array(sorted(self.ranks), "i8")
        self.pair_ranks = np.array([*map(self.ranks.get, self.pairs.tolist()), NONE], "i8")
        self.results = np.array(self.merged, "i8")
        self.letter_ids = np.array([self.endless, self.final], "i8")
        self.words = Words(self.encode_words)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the lowest-ranked merge, the leftmost first, until none is left."""
        n, rank_of, merged = len(ids), self.ranks.get, self.merged
        if n < 2:
            return ids
        size = 1 << (n - 2).bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        leaves = [rank_of(a << 32 | b, NONE) | i for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        levels = [leaves + [NONE] * (size - len(leaves))]
        while len(levels[-1]) > 1:
            levels.append(list(map(min, levels[-1][::2], levels[-1][1::2])))
        root = levels[-1]
        while root[0] < NONE:
            i = root[0] & POSITION
            gone = after[i]
            ids[i] = merged[root[0] >> 32]
            following = after[i] = after[gone]
            changed = [(i, NONE)]
            if following < n:
                before[following] = i
                changed = [(gone, NONE), (i, rank_of(ids[i] << 32 | ids[following], NONE) | i)]
            if i:
                left = before[i]
                changed.append((left, rank_of(ids[left] << 32 | ids[i], NONE) | left))
            for leaf, rank in changed:
                for level in levels:
                    if leaf < len(level):
                        level[leaf] = rank
                    if len(level) > 1:
                        other = level[leaf ^ 1]
                        rank = other if other < rank else rank
                    leaf >>= 1
        kept, i = [], 0
        while i < n:
            kept.append(ids[i])
            i = after[i]
        return kept

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return self.pair_ranks[np.where(self.pairs[at] == wanted, at, -1)]

    def merge_many(self, pieces: list[bytes], size: int) -> list[bytes]:
        """The ids of pieces with less than ``size`` letters, a power of two, as
        ``merge`` gives them for each.

        Letters are at positions from 1, with no symbol (-1) before and after. The
        pair that starts at position p is leaf ``size`` + p of the piece's tree,
        node n has the children 2n and 2n + 1, and node 1 is the root.
        """
        n, lengths = len(pieces), np.array([len(p) for p in pieces])
        position = np.arange(size + 1)
        within = (position > 0) & (position <= lengths[:, None])
        ids = np.full((n, size + 1), -1, "i8")
        ids[within] = self.letter_ids[0, np.frombuffer(b"".join(pieces), "u1")]
        ids[np.arange(n), lengths] = self.letter_ids[1, [p[-1] for p in pieces]]
        after, before = np.tile(position + 1, (n, 1)), np.tile(position - 1, (n, 1))
        tree = np.full((n, 2 * size), NONE, "i8")
        row, at = np.nonzero(within[:, :-1] & within[:, 1:])
        tree[row, size + at] = self.ranks_of(ids[row, at], ids[row, at + 1]) | at
        width = size
        while width > 1:
            width //= 2
            tree[:, width:2 * width] = np.minimum(tree[:, 2 * width:4 * width:2], tree[:, 2 * width + 1:4 * width:2])
        row = np.arange(n)
        while len(row := row[tree[row, 1] < NONE]):
            lowest = tree[row, 1]
            at = lowest & POSITION
            gone, left = after[row, at], before[row, at]
            following = after[row, gone]
            ids[row, at], ids[row, gone] = self.results[lowest >> 32], -1
            after[row, at], before[row, following] = following, at
            symbol = ids[row, at]
            tree[row, size + gone] = NONE
            tree[row, size + at] = self.ranks_of(symbol, ids[row, following]) | at
            tree[row, size + left] = self.ranks_of(ids[row, left], symbol) | left
            node = size + np.stack([gone, at, left])
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        kept = ids >= 0
        found, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [found[a:b] for a, b in zip([0, *ends], ends)]

    def pieces(self, word: str) -> list[bytes | int]:
        """What a text without ASCII white space is split into before merging. A
        special token's string stands for the token, given as its id."""
        for string, number in self.special.items():
            if string in word:
                head, tail = word.split(string, 1)
                return [*self.pieces(head), number, *self.pieces(tail)]
        if LATIN.fullmatch(word):
            return [p.encode() for p in PIECES.findall(word.lower())]
        return [bytes(map(self.letters.index, p)) for p, _ in self.split(self.normalize(word))]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        split = [self.pieces(w.decode("utf-8", "replace")) for w in words]
        found, short = {}, {}
        for piece in set().union(*split):
            if isinstance(piece, int):
                found[piece] = pack_ids([piece])
            elif len(piece) < SHORT:
                short.setdefault(1 << len(piece).bit_length(), []).append(piece)
            else:
                found[piece] = pack_ids(self.merge([*(self.endless[b] for b in piece[:-1]), self.final[piece[-1]]]))
        for size, pieces in short.items():
            for at in range(0, len(pieces), LEAVES // size):
                some = pieces[at:at + LEAVES // size]
                found.update(zip(some, self.merge_many(some, size)))
        return [b"".join(map(found.__getitem__, parts)) for parts in split]

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        return (np.frombuffer(ids, "<u4") for ids in self.words.ids(texts))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, separated by spaces: the file names no decoder."""
        found = self.token_column.take(pa.array(ids))
        text = found.buffers()[2]
        return str(text, "utf-8")[:-1] if len(ids) else ""


@lru_cache(maxsize=4)
def byte_pairs(tokenizer_file: str) -> BytePairs:
    """Read once in each Python worker."""
    return BytePairs(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_tokens, ids), one for each row of ``docs``; null and empty
    texts have no ids."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer_file)
        for batch in batches:
            ids = [x.astype("i4") for x in pairs.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(each, "doc_id long, n_tokens long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's
    ids (little-endian 32-bit integers) and of what they decode to, to compare
    encoders without moving their output."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer_file)
        for batch in batches:
            sizes, coded, decoded = [], [], []
            for ids in pairs.encode(batch.column(1).to_pylist()):
                sizes.append(len(ids))
                coded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(each, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
