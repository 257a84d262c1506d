"""Removing lines that many documents share, told by small bitmaps instead of copied texts.

Line hashes are dealt by range and sorted by document, so each task reads a line's documents one
after the other. The range also covers the document: a line that a third of all documents hold
is spread over many tasks, and only the lines at the edges of a task's range are settled
afterwards, from a summary of at most two rows for each task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.session import stored

SPACES = b"\x20\t\n\x0b\x0c\r"
NO_ID = -(1 << 63)
LINE = ["high", "low", "doc", "copy", "lines", "at"]
TYPES = (pa.int64(),) * 4 + (pa.int32(),) * 2
DROPPED, OPEN, SUMMARY = 0, 1, 2


def line_keys(text: str, least: int) -> tuple[int, list[int], bytes]:
    """The number of lines, and the places and joined 128-bit hashes of those with at least ``least`` code points.

    Lines are compared without white space around them and with A-Z in lower case.
    """
    lines, places, hashes = text.encode("utf-8", "replace").split(b"\n"), [], []
    for i, line in enumerate(lines):
        key = line.strip(SPACES).lower()
        if len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least):
            places.append(i)
            hashes.append(xxhash.xxh3_128_digest(key))
    return len(lines), places, b"".join(hashes)


def _keyed_lines(docs: DataFrame, least: int) -> DataFrame:
    """One row for each line that is long enough, with its document (doc, copy) and the document's number of lines."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [line_keys(t, least) for t in part.column(2).to_pylist()]
                sizes = [len(places) for _, places, _ in found]
                of = pa.array(np.repeat(np.arange(len(found)), sizes))
                hashes = np.frombuffer(b"".join(h for _, _, h in found), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), part.column(0).take(of), part.column(1).take(of),
                     pa.array(np.repeat([n for n, _, _ in found], sizes), pa.int32()),
                     pa.array([i for _, places, _ in found for i in places], pa.int32())], LINE)

    return docs.select("doc", "copy", "text").mapInArrow(run, "high bigint, low bigint, doc bigint, copy bigint, lines int, at int")


class _Line:
    """The line that is being read, from its last document down."""

    def __init__(self, key: tuple, last: int, opening: bool, least: int):
        self.key, self.last, self.opening, self.least = key, last, opening, least
        self.doc, self.documents, self.waiting = None, 0, []

    def read(self, cols: list[np.ndarray]):
        """(rows, state) for what is known after some more of the line's rows."""
        if not len(docs := cols[2]):
            return
        place = self.documents + np.cumsum(np.concatenate([[self.doc is None or docs[0] != self.doc], docs[1:] != docs[:-1]]))
        self.doc, self.documents = docs[-1], int(place[-1])
        if self.opening:
            yield cols, OPEN
            return
        self.waiting.append([c[place > 1] for c in cols])
        if self.documents >= self.least:
            yield from ((rows, DROPPED) for rows in self.waiting)
            self.waiting = []

    def summary(self):
        return [np.array([x]) for x in (*self.key, self.last, 0, self.documents, 0)], SUMMARY


def judge_sorted(batches, least: int):
    """Which lines go, read from one task's share of all lines, sorted by hash, then from the last document down.

    The first document of a line keeps it. Rows of the next ones wait until there are ``least``
    documents. The first and the last line of a share may go on in another task's: their rows are
    OPEN, and one SUMMARY row for each holds the number of its documents in ``lines`` and the last in ``doc``.
    """
    def complete(cols, starts):
        """Rows to drop of lines that are whole; ``starts`` marks where each begins."""
        docs, line = cols[2], np.cumsum(starts) - 1
        count = np.cumsum(starts | np.concatenate([[True], docs[1:] != docs[:-1]]))
        place = count - (count[starts] - 1)[line]
        gone = (place > 1) & (np.maximum.reduceat(place, np.flatnonzero(starts))[line] >= least)
        return [c[gone] for c in cols], DROPPED

    def judged():
        line = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            high, low, docs = cols[:3]
            line = line or _Line((high[0], low[0]), docs[0], True, least)
            starts = np.concatenate([[(high[0], low[0]) != line.key], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
            at = np.flatnonzero(starts)
            yield from line.read([c[:at[0]] if len(at) else c for c in cols])
            if len(at):
                if line.opening:
                    yield line.summary()
                if at[-1] > at[0]:
                    yield complete([c[at[0]:at[-1]] for c in cols], starts[at[0]:at[-1]])
                line = _Line((high[at[-1]], low[at[-1]]), docs[at[-1]], False, least)
                yield from line.read([c[at[-1]:] for c in cols])
        if line:
            yield from ((rows, OPEN) for rows in line.waiting)
            yield line.summary()

    for cols, state in judged():
        if len(cols[0]):
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(cols, TYPES)), pa.array(np.full(len(cols[0]), state, np.int8))], [*LINE, "state"])


def keep_bitmaps(docs: DataFrame, least_chars: int = 20, least_documents: int = 3) -> DataFrame:
    """For each document that loses lines: doc, copy, n_dropped and keep, a compressed bitmap with one bit for each line.

    ``docs`` has doc and copy, which identify a row, and text. A line of at least ``least_chars`` code
    points found in at least ``least_documents`` documents stays only in the one with the largest ``doc``.
    """
    order = ["high", "low", F.desc("doc")]
    dealt = _keyed_lines(docs, least_chars).repartitionByRange(*order).sortWithinPartitions(*order, "copy", "at")
    judged = stored(dealt.mapInArrow(lambda batches: judge_sorted(batches, least_documents),
                                     "high bigint, low bigint, doc bigint, copy bigint, lines int, at int, state tinyint"))
    # At most two summary rows for each task, so this side is small however large the corpus.
    edges = judged.where(F.col("state") == SUMMARY).groupBy("high", "low").agg(
        F.sum("lines").alias("documents"), F.max("doc").alias("last")).where(F.col("documents") >= least_documents)
    settled = judged.where(F.col("state") == OPEN).join(F.broadcast(edges), ["high", "low"]).where(F.col("doc") < F.col("last"))
    names = ["doc", "copy", "lines", "at"]
    gone = judged.where(F.col("state") == DROPPED).select(names).union(settled.select(names))

    @F.pandas_udf("binary")
    def bitmap(lines: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for n, at in zip(lines, places):
            keep = np.ones(n, bool)
            keep[at] = False
            out.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        return pd.Series(out, dtype=object)

    return gone.groupBy("doc", "copy").agg(F.max("lines").alias("lines"), F.collect_set("at").alias("at")).select(
        "doc", "copy", F.size("at").cast("bigint").alias("n_dropped"), bitmap("lines", "at").alias("keep"))


@F.pandas_udf(StringType())
def _kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    out = []
    for text, packed in zip(texts, bitmaps):
        if packed is not None:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines), bitorder="little")
            text = "\n".join([line for line, k in zip(lines, keep.tolist()) if k])
        out.append(text)
    return pd.Series(out, dtype=object)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; without a bitmap, all of them."""
    return F.when(keep.isNull(), text).otherwise(_kept_lines(F.when(keep.isNotNull(), text), keep))


def drop_shared_lines(docs: DataFrame, least_chars: int = 20, least_documents: int = 3) -> DataFrame:
    """Every document without the lines that it shares with later ones: doc_id, text, n_lines, n_dropped and keep.

    n_lines counts the lines before dropping; ``keep`` is the bitmap, null where nothing was dropped.
    Null texts count as empty, which is one empty line. Rows that share a doc_id count as one document,
    and rows without one as one with the smallest id; each row has a bitmap of its own. Other columns are ignored.
    """
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", doc.alias("doc"), F.xxhash64("text").alias("copy"))
    found = docs.join(keep_bitmaps(docs, least_chars, least_documents), ["doc", "copy"], "left")
    return found.select("doc_id", kept_text(F.col("text"), F.col("keep")).alias("text"),
                        F.size(F.split("text", "\n", -1)).cast("bigint").alias("n_lines"),
                        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"), "keep")
