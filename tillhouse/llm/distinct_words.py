"""Working out a value once for each distinct word of a corpus and handing it back by position.

Documents are taken in blocks of one Arrow batch. A block becomes a list of its distinct words
and, for each document, the numbers of its words in that list. Only the distinct words are
shuffled by word; the values come back to their block, where each document is put together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 4_000_000


def numbered(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """(keys, words per document, word numbers, distinct words) of up to BLOCK_WORDS words each.

    ``batch`` holds a key and an array of words. The commonest words get the lowest numbers. A
    document is never split, so a longer one makes a block by itself.
    """
    keys, words = batch.column(0), batch.column(1)
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(counts), 0
    while start < len(counts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_WORDS, "right")))
        flat = words.slice(start, stop - start).flatten().dictionary_encode()
        codes = flat.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(-np.bincount(codes, minlength=len(flat.dictionary)), kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        yield keys.slice(start, stop - start), counts[start:stop], place[codes], flat.dictionary.take(pa.array(order))
        start = stop


def _planes(codes: np.ndarray) -> bytes:
    """Numbers as compressed byte planes: the high bytes are nearly all zero."""
    return pa.compress(np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _from_planes(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.empty(0, np.uint32)
    raw = pa.decompress(data, 4 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, n).T).view("<u4").reshape(-1)


def _pack(numbers: np.ndarray, values: list[bytes]) -> tuple[int, bytes]:
    """Numbered values in one compressed piece, with its full size."""
    raw = b"".join([np.array([len(values)], "<u4").tobytes(), numbers.astype("<u4").tobytes(),
                    np.array([len(v) for v in values], "<u4").tobytes(), *values])
    return len(raw), pa.compress(raw, "zstd", asbytes=True)


def _unpack(size: int, packed: bytes) -> Iterator[tuple[int, bytes]]:
    raw = pa.decompress(packed, size, "zstd", asbytes=True)
    n = int(np.frombuffer(raw, "<u4", 1)[0])
    numbers, sizes = np.frombuffer(raw, "<u4", 2 * n, 4).reshape(2, n)
    ends = 4 + 8 * n + np.cumsum(sizes, dtype=np.int64)
    return zip(numbers.tolist(), [raw[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """As ``numbered``, each with a number that a repeated run of the task gives again.

    The number holds the task, the block's place in it and, as a guard against changed input, its size.
    """
    task, n = TaskContext.get().partitionId(), 0
    for batch in batches:
        for keys, counts, codes, words in numbered(batch):
            yield task << 38 | n << 18 | (len(codes) + len(words)) % (1 << 18), keys, counts, codes, words
            n += 1


def map_words(docs: DataFrame, encode: Callable[[list[str]], list[bytes]],
              assemble: Callable[[np.ndarray, dict[int, bytes]], tuple], fields: str, types: pa.Schema) -> DataFrame:
    """Per document, ``assemble(word numbers, values)`` over values worked out once per distinct word.

    ``docs`` has the columns doc_id and words (array of strings). ``encode`` gives each word's
    value as bytes. ``fields`` and ``types`` describe what ``assemble`` returns, as DDL and as an
    Arrow schema. Blocks are made twice, once for their words and once for the documents, which
    costs time but no storage; numbers that disagree stop the job.
    """
    docs = docs.select("doc_id", "words")

    def words_of(batches):
        for block, _, _, _, words in _blocks(batches):
            for at in range(0, len(words), 50_000):
                part = words.slice(at, 50_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block, np.int64)),
                     pa.array(np.arange(at, at + len(part), dtype=np.int32)), part], ["block", "n", "word"])

    def codes_of(batches):
        for block, keys, counts, codes, _ in _blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([keys.to_pylist()], pa.list_(pa.int64())),
                 pa.array([counts], pa.list_(pa.int64())), pa.array([_planes(codes)], pa.binary())],
                ["block", "ids", "counts", "codes"])

    def values_of(batches):
        for batch in batches:
            found = batch.column(2).dictionary_encode()
            values, codes = encode(found.dictionary.to_pylist()), found.indices.to_numpy()
            blocks, numbers = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.argsort(blocks, kind="stable")
            own, starts = np.unique(blocks[order], return_index=True)
            packed = [_pack(numbers[rows], [values[c] for c in codes[rows].tolist()]) for rows in np.split(order, starts[1:]) if len(rows)]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([p[0] for p in packed], pa.int64()),
                                              pa.array([p[1] for p in packed], pa.binary())], ["block", "size", "packed"])

    def documents_of(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows != 1:
            raise RuntimeError("the input's rows changed between two reads")
        ids, counts, codes = (left.column(c)[0] for c in ("ids", "counts", "codes"))
        counts = np.array(counts.as_py(), np.int64)
        values: dict[int, bytes] = {}
        for size, packed in zip(right.column("size").to_pylist(), right.column("packed").to_pylist()):
            values.update(_unpack(size, packed))
        ends = np.cumsum(counts)
        codes = _from_planes(codes.as_py(), int(counts.sum()))
        rows = [assemble(codes[e - c:e], values) for c, e in zip(counts, ends)]
        cols = list(zip(*rows)) if rows else [[] for _ in types]
        return pa.table([pa.array(ids.as_py(), pa.int64()), *(pa.array(c, f.type) for c, f in zip(cols, types))],
                        schema=pa.schema([pa.field("doc_id", pa.int64()), *types]))

    # Sorted, a partition's equal words stand together, so each is encoded once.
    values = (docs.mapInArrow(words_of, "block bigint, n int, word string").repartition("word")
              .sortWithinPartitions("word").mapInArrow(values_of, "block bigint, size bigint, packed binary"))
    codes = docs.mapInArrow(codes_of, "block bigint, ids array<bigint>, counts array<bigint>, codes binary")
    return codes.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        documents_of, f"doc_id bigint, {fields}")
