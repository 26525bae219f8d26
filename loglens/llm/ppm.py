"""How probable a language model finds each text.

The model is prediction by partial matching, trained on part of the documents: a
trie of byte contexts. A byte unseen after the longest context costs an escape to
the context one byte shorter, where the bytes seen after the longer one are ruled
out. Each distinct byte gives half a count to the escape. Bytes that no training text
has share what is left after the empty context.
A word model with add-one counts stands beside it for comparison.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.bytegrams import SHORTEST, Stream, by_context, byte_codes, counts, lookup, per_text, summaries
from loglens.workspace import new_folder

ORDER = 5
#: Words and byte contexts of a text take much more room than its bytes, so parts and slices are smaller than usual.
PART_BYTES, SLICE_BYTES = 16 << 20, 1 << 20
#: The code of the end that follows each text's words.
END = -1
MULTIPLIER = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of MULTIPLIER and of its inverse modulo 2^64, up to 2^bits."""
    both = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        row = np.full(1 << bits, base, "u8")
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def word_codes(texts: list[bytes]) -> Stream:
    """A 64-bit hash below 0 for each word (a run of anything but ASCII white
    space) and END after each text's words, and where each text's codes end."""
    data = np.frombuffer(b"".join([t + b" " for t in texts]), "u1")
    up, down = powers(max(21, int(len(data)).bit_length()))
    upto = np.concatenate([np.zeros(1, "u8"), np.cumsum((data.astype("u8") + np.uint64(1)) * up[:len(data)])])
    blank = np.concatenate([[True], SPACES[data]])
    turns = np.flatnonzero(blank[1:] != blank[:-1])
    starts, stops = turns[::2], turns[1::2]
    code = (upto[stops] - upto[starts]) * down[starts]
    code ^= code >> np.uint64(31)
    code = (code * np.uint64(MULTIPLIER) | np.uint64(1 << 63)).view("i8")
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.searchsorted(starts, text_ends)
    return np.insert(code, words, END), words + np.arange(1, len(texts) + 1)


def features(texts: list[bytes]) -> list[Stream]:
    texts = [t.lower() for t in texts]
    return [byte_codes(texts, ORDER), word_codes(texts)]


def short_contexts(model: DataFrame) -> dict[int, Stream]:
    """The counts of all bytes after each single byte (order 1) and of all bytes (order
    0): at most 65,536 and 256 codes."""
    rows = model.where("code >= 0").groupBy(F.col("code").bitwiseAND(0xFFFF).alias("code")).agg(F.sum("n").alias("n")).orderBy("code").collect()
    codes, n = (np.array([r[c] for r in rows], "i8") for c in ("code", "n"))
    totals = np.bincount(codes & 0xFF, n, 256).astype("i8")
    return {1: (codes, n), 0: (np.flatnonzero(totals), totals[totals > 0])}


def log_probabilities(codes: np.ndarray, n: np.ndarray, wanted: np.ndarray, short: dict[int, Stream]) -> np.ndarray:
    """log10 of the probability of each wanted code's byte in its context.
    ``codes`` (sorted) and ``n`` are the training counts of all contexts with the last
    SHORTEST bytes that the wanted ones have, ``short`` those of shorter contexts."""
    found, pending = np.zeros(len(wanted)), np.arange(len(wanted))
    ruled_out, out_kinds = np.zeros(len(wanted), "i8"), np.zeros(len(wanted), "i8")
    for order in range(ORDER, -1, -1):
        code = wanted[pending] & (1 << 8 * (order + 1)) - 1
        total, kinds = (lookup(*by_context(codes, x), code >> 8) for x in (n, np.ones_like(n)))
        seen = lookup(codes, n, code)
        left = total - ruled_out
        here = left > 0
        hit = here & (seen > 0)
        found[pending[here]] += np.log10(np.where(hit, seen - 0.5, (kinds - out_kinds) / 2)[here] / left[here])
        out_kinds, still = kinds[~hit], ~hit
        pending = pending[still]
        if not len(pending) or not order:
            break
        # The bytes seen here are ruled out in the next context: by their counts there.
        shorter = codes & (1 << 8 * order) - 1
        if order > SHORTEST:
            below, at = np.unique(shorter, return_inverse=True)
            below_n = np.bincount(at, n, len(below)).astype("i8")
            there = below_n[at]
        else:
            below, below_n = short[order - 1]
            if order == SHORTEST:
                own = slice(*np.searchsorted(below, [wanted[0] & 0xFF00, (wanted[0] & 0xFF00) + 256]))
                below, below_n = below[own], below_n[own]
            there = lookup(below, below_n, shorter)
        ruled_out = lookup(*by_context(codes, there), code[still] >> 8)
        codes, n = below, below_n
    found[pending] -= np.log10(np.maximum(1, 256 - out_kinds))
    return found


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    The models learn from all documents for which ``held_out`` is false, and score
    every document, with A-Z in lower case; scores are log10 probabilities. Null
    texts count as empty: one end. Repeated rows are each counted and scored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = new_folder(spark, "language-model")
    counts(docs.where(~F.col("held_out")), features, slice_bytes=SLICE_BYTES).write.parquet(folder)
    model = spark.read.parquet(folder)
    words = model.where("code < 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds, short = int(words[0]), int(words[1]), short_contexts(model)

    def value(codes: np.ndarray, n: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Counts of words, log probabilities of bytes; a shard has one kind."""
        return lookup(codes, n, wanted).astype("f8") if wanted[0] < 0 else log_probabilities(codes, n, wanted, short)

    def summary(streams: list[Stream]) -> dict[str, np.ndarray]:
        (chances, byte_ends), (seen, ends) = streams
        return {"n_tokens": np.diff(ends, prepend=0), "n_known": per_text((seen > 0).astype("i8"), ends),
                "base_score": per_text(np.log10((seen + 1) / (tokens + kinds + 1)), ends), "score": per_text(chances, byte_ends)}

    found = summaries(docs, model, features, value, summary, "n_tokens long, n_known long, base_score double, score double", part_bytes=PART_BYTES, slice_bytes=SLICE_BYTES)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
