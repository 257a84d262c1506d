"""Packing tokenized documents into training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.distinct_words import numbered
from tillhouse.llm.pretokens import SPLIT_PATTERN, pretokens, read_ranks


def balance(lengths: np.ndarray, capacity: int, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill every sequence.

    Whole sequences are cut off long documents first. What remains goes in descending length to
    the sequence of the lowest cost that has room, where n tokens cost ``n + quadratic * n * n``;
    a piece too long for it is cut and goes on. The sequences hold ``capacity`` tokens, except for
    a few last ones whose sizes are the powers of two that make up the remainder, so none needs
    padding.
    """
    n = 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield doc, start, capacity, n, 0
            n += 1
    rest = lengths % capacity
    total = int(rest.sum())
    rooms = [capacity] * (total // capacity)
    rooms += [1 << bit for bit in range(capacity.bit_length()) if total % capacity >> bit & 1]
    used = [0] * len(rooms)
    open_ = [(0.0, -room, i) for i, room in enumerate(rooms)]
    heapq.heapify(open_)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(lengths[doc] - rest[doc]), int(rest[doc])
        while left:
            cost, room, i = heapq.heappop(open_)
            part = min(left, rooms[i] - used[i])
            yield int(doc), start, part, n + i, used[i]
            used[i] += part
            start, left = start + part, left - part
            if used[i] < rooms[i]:
                heapq.heappush(open_, (cost + part + quadratic * part * part, room, i))


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 0,
                   quadratic: float = 1 / 1024) -> DataFrame:
    """Every token of every document, placed in sequences of at most ``capacity`` tokens.

    A document's tokens are those of its whole text by the byte-level BPE file, then ``end_id``;
    a null or empty text has only the latter. Returns one row per piece: doc_id, start, length,
    ids (binary: little-endian unsigned 32-bit), ids_crc32, doc_tokens, sequence_id and offset.
    Each block of documents is packed where it is read, so nothing is shuffled; a sequence never
    spans blocks. Repeated rows and rows without a doc_id are packed like any other.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    ranks, specials = read_ranks(vocabulary_path)

    def pack(batches):
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=specials)
        end, first = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for keys, counts, codes, words in numbered(batch):
                values = [np.array(encoding.encode(w, allowed_special="all"), "<u4").tobytes() for w in words.to_pylist()]
                stops = np.cumsum(counts)
                ids = [b"".join([values[c] for c in codes[s - n:s].tolist()]) + end for n, s in zip(counts, stops)]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*balance(lengths, capacity, quadratic)))
                parts = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                for at in range(0, len(parts), 10_000):
                    cut = slice(at, at + 10_000)
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(doc[cut])), pa.array(start[cut]), pa.array(length[cut]),
                         pa.array(parts[cut], pa.binary()), pa.array([zlib.crc32(x) for x in parts[cut]], pa.int64()),
                         pa.array(lengths[doc[cut]]), pa.array(first + sequence[cut]), pa.array(offset[cut])],
                        ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
                first += int(sequence.max()) + 1

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       pretokens(F.col("text"), tuple(specials)).alias("words")).mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
