"""Word-wise reuse of tokenizer results.

The tokenizers here never merge across white space, so a text's ids are those of
its words in a row. Each Python worker keeps what it has found for recent words.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Letters whose lower case and composed form don't depend on their neighbours.
LATIN = regex.compile("[!-~\u00c0-\u012f\u0131-\u0148\u014a-\u017e]+")

#: Stands between the ids of words: an id below 2**24 has a zero byte, so none of their bytes look like it.
WORD_END = b"\xff" * 4
#: Words a worker keeps, at about 200 bytes each; when full, it starts anew.
KEPT_WORDS = 500_000
#: Texts whose new words are encoded together have about this many bytes, or are one text.
TOGETHER = 1 << 22


def folded(text: bytes | None) -> bytes:
    """A text with A-Z in lower case, as the tokenizers would make them, unless it has
    combining marks, which compose otherwise with capitals, or special tokens."""
    if not text or b"\xcc" in text or b"\xcd" in text or b"<|" in text:
        return text or b""
    return text.lower()


class Known:
    """Encodes strings and keeps the results. ``encode`` gives the ids of each of
    many; an id takes four bytes, little-endian."""

    def __init__(self, encode: Callable[[list], Iterable[bytes]]) -> None:
        self.encode, self.found = encode, {}

    def ids_of(self, strings: Collection) -> Iterator[bytes]:
        """The ids of each of these strings, which differ from each other."""
        new = [s for s in strings if s not in self.found]
        if len(self.found) + len(new) > KEPT_WORDS:
            self.found, new = {}, list(strings)
        self.found.update(zip(new, self.encode(new)))
        return map(self.found.__getitem__, strings)


class Words:
    """Encodes texts word by word, split at ASCII white space, which every tokenizer
    here drops."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self.known = Known(encode)

    def ids(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each whole text, in order; none for null or empty texts."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(folded(text))
            size += len(waiting[-1])
            if size >= TOGETHER:
                yield from self.look_up(waiting)
                waiting, size = [], 0
        yield from self.look_up(waiting)

    def look_up(self, texts: list[bytes]) -> Iterator[bytes]:
        _, offsets, data = pa.array(texts, pa.binary()).buffers()
        split = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, data))
        words = split.flatten().view(pa.binary()).dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        distinct = pc.binary_join(distinct, b" ")[0].as_py().split(b" ") if len(words) else []
        ids = pa.array(self.known.ids_of(distinct), pa.large_binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, "i8")[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        found = memoryview(data or b"")
        return (bytes(found[a:b]) for a, b in zip(ends, ends[1:]))


def pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=4)
def library_words(tokenizer_file: str) -> Words:
    """Ids as the tokenizers library gives them, without special tokens added, for a
    file that lower-cases, splits by a pattern and marks the ends of words.

    Words of plain Latin letters are split here, which leaves the library's merges
    as the only cost; it does all steps for the others.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
    whole = Tokenizer.from_file(tokenizer_file)
    whole.no_truncation()
    whole.no_padding()
    stored = json.loads(whole.to_str())
    # A space isn't part of any piece; here it stands for the end of a word.
    split = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ").findall
    special = regex.compile("|".join(regex.escape(x["content"]) for x in stored["added_tokens"]) or "(?!)").search
    suffix, vocab = stored["model"]["end_of_word_suffix"], whole.get_vocab()
    ends_piece = np.zeros(1 + max(vocab.values()), bool)
    ends_piece[[number for token, number in vocab.items() if token.endswith(suffix)]] = True
    merges = Tokenizer(whole.model)
    merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])

    def encode_pieces(pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), 2000):
            ids = np.array(merges.encode_batch_fast([" ".join(pieces[at:at + 2000])], add_special_tokens=False)[0].ids, "<u4")
            stops, coded = (4 * (np.flatnonzero(ends_piece[ids]) + 1)).tolist(), ids.tobytes()
            yield from (coded[a:b] for a, b in zip([0, *stops], stops))

    pieces = Known(encode_pieces)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        some = b" ".join(words).decode("utf-8", "replace").split(" ")
        found = {}
        latin = [w for w in some if LATIN.fullmatch(w)]
        if special(" ".join(latin)):
            latin = [w for w in latin if not special(w)]
        if latin:
            parts = split(" ".join([*latin, ""]).lower())
            distinct = set(parts) - {" "}
            ids_of = {" ": WORD_END, **dict(zip(distinct, pieces.ids_of(distinct)))}
            found = dict(zip(latin, b"".join(map(ids_of.__getitem__, parts)).split(WORD_END)))
        others = [w for w in some if w not in found] if len(latin) < len(some) else []
        for at in range(0, len(others), 10_000):
            batch = others[at:at + 10_000]
            found.update((w, pack_ids(e.ids)) for w, e in zip(batch, whole.encode_batch_fast(batch, add_special_tokens=False)))
        return map(found.__getitem__, some)

    return Words(encode)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as tuples, a batch at a time in memory."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
