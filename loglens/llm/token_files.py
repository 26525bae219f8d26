"""Token ids of documents in compact files.

A file is a Parquet part whose rows are blocks. A block holds the ids of whole
documents, coded by Simple-8b: a 64-bit word has a 4-bit selector and as many ids
of equal width as fit in 60 bits. Ids of more than 60 bits are escapes: selector
0 marks their place and their values stand in front of the words. Each block also
has its documents' ids and lengths and the offset of its first id in the file, so
that blocks can be decoded on their own, with array operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.words import library_words, rows_of

#: Ids in a word by selector, from 1; each has 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BLOCK_IDS = 1 << 16
BLOCK_SCHEMA = "file_no int, block_no int, file_offset long, n_ids long, doc_ids array<long>, n_tokens array<long>, words binary"


def pack(ids: np.ndarray) -> bytes:
    """Code unsigned 64-bit ids."""
    ids, n = ids.astype("u8"), len(ids)
    escaped = ids >> np.uint64(60) > 0
    selector = np.where(escaped, 0, len(COUNTS)).astype("u1")
    at = np.arange(n)  # positions from which the last tried number of ids fits
    for number, size in reversed(list(enumerate(COUNTS, 1))):
        wide = ids >> np.uint64(60 // size) > 0
        if wide.any():
            upto = np.concatenate([[0], np.cumsum(wide)])
            at = at[upto[np.minimum(at + size, n)] == upto[at]]
        selector[at] = number
        if not len(at):
            break
    count = np.array([1, *COUNTS])[selector]
    starts, at, steps = [], 0, count.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, "i8")
    words, chosen, padded = np.zeros(len(first), "u8"), selector[first], np.concatenate([ids, np.zeros(COUNTS[0], "u8")])
    for number, size in enumerate(COUNTS, 1):
        of = np.flatnonzero(chosen == number)
        shifts = (np.arange(size) * (60 // size)).astype("u8")
        words[of] = np.bitwise_or.reduce(padded[first[of, None] + np.arange(size)] << shifts, axis=1) | np.uint64(number << 60)
    return np.concatenate([[np.uint64(escaped.sum())], ids[escaped], words]).astype("<u8").tobytes()


def unpack(coded: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` has coded."""
    data = np.frombuffer(coded, "<u8")
    escapes, words = data[1:1 + int(data[0])], data[1 + int(data[0]):]
    chosen = (words >> np.uint64(60)).astype("i8")
    count = np.array([1, *COUNTS])[chosen]
    first = np.cumsum(count) - count
    ids = np.zeros(n + COUNTS[0], "u8")
    ids[first[chosen == 0]] = escapes
    for number, size in enumerate(COUNTS, 1):
        of = np.flatnonzero(chosen == number)
        bits = 60 // size
        shifts = (np.arange(size) * bits).astype("u8")
        ids[first[of, None] + np.arange(size)] = words[of, None] >> shifts & np.uint64((1 << bits) - 1)
    return ids[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids to a
    new folder ``path`` in ascending order of the document id (rows without one
    first). Null and empty texts have the end id alone. Repeated rows are all
    written. An empty table gives a folder without blocks."""
    end = int(end_id).to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = library_words(tokenizer_file)
        number, offset, n, docs, sizes, parts, file_no = 0, 0, 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [[file_no], [number], [offset], [n], [docs], [sizes], [pack(ids)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

        read, texts = tee(rows_of(batches))
        # The copies of the rows are never further apart than the texts that are encoded together.
        for (file_no, doc_id, _), ids in zip(read, words.ids(text for _, _, text in texts)):
            ids += end
            docs.append(doc_id)
            sizes.append(len(ids) // 4)
            parts.append(ids)
            n += sizes[-1]
            if n >= BLOCK_IDS:
                yield block()
                number, offset, n, docs, sizes, parts = number + 1, offset + n, 0, [], [], []
        if docs:
            yield block()

    names = [x.split()[0] for x in BLOCK_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("file_no"), "doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) from the files in ``path``:
    ``start`` is the number of ids of all documents before it."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, n, docs, sizes, words in rows_of(batches):
            ids, ends = unpack(words, n).astype("<u4"), np.cumsum(sizes)
            starts = ends - sizes
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(start + starts), pa.array(sizes, pa.int64()), pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each file, not for each document.
    files = blocks.groupBy("file_no").agg(F.sum("n_ids").alias("file_ids"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("before"))
    return (blocks.join(files, "file_no").select((F.col("before") + F.col("file_offset")).alias("start"), "n_ids", "doc_ids", "n_tokens", "words")
            .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long"))
