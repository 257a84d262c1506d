"""Product quantisation in whole numbers: short codes for vectors, with codebooks learned from all of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillhouse.session import stored

SCALE = 4096
LARGEST = 1 << 20  # of a scaled component, so that squared distances stay exact in 64 bits
STEP = 2  # coefficients looked at before entries are given up again


def to_sequency(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, padded with zeros to a power of two, slowest patterns first.

    Only adds and subtracts. Squared distances grow by exactly the padded length.
    """
    width = 1 << max(0, parts.shape[-1] - 1).bit_length()
    out = np.zeros((*parts.shape[:-1], width), np.int64)
    out[..., :parts.shape[-1]] = parts
    signs, half = np.eye(width, dtype=np.int64), 1
    while half < width:
        for table in (out, signs):
            pairs = table.reshape(*table.shape[:-1], -1, 2, half)
            low, high = pairs[..., 0, :].copy(), pairs[..., 1, :].copy()
            pairs[..., 0, :], pairs[..., 1, :] = low + high, low - high
        half *= 2
    changes = (np.diff(signs, axis=0) != 0).sum(axis=0)  # sign changes of each coefficient's pattern
    return np.ascontiguousarray(out[..., np.argsort(changes, kind="stable")])


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the lower of equals, and their squared distance; both sides are transformed.

    Squared differences add up over the coefficients in order. The entry that leads after the first
    of them gives an upper bound, and entries whose sum so far exceeds it are dropped at once.
    """
    sums = np.square(rows[:, None, :STEP] - entries[None, :, :STEP]).sum(axis=2)
    bound = np.square(rows - entries[sums.argmin(axis=1)]).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    left = sums[row, entry]
    for at in range(STEP, rows.shape[1], STEP):
        left = left + np.square(rows[row, at:at + STEP] - entries[entry, at:at + STEP]).sum(axis=1)
        open_ = left <= bound[row]
        row, entry, left = row[open_], entry[open_], left[open_]
    full = np.full(sums.shape, np.iinfo(np.int64).max)
    full[row, entry] = left
    best = full.argmin(axis=1)
    return best, full[np.arange(len(full)), best] // rows.shape[1]


def scaled(vectors: DataFrame) -> DataFrame:
    """Adds ``scaled``, the components times 4096 rounded down; null vectors and those with null or non-finite components go."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).withColumn(
        "scaled", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Rows of ``parts`` equal parts; shorter vectors are extended by zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) and max(-int(flat.min()), int(flat.max())) > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    out = np.zeros((len(sizes), parts * width), np.int64)
    out[np.arange(parts * width) < sizes[:, None]] = flat
    return out.reshape(len(sizes), parts, width)


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, component) for the vectors of ``scaled``, by k-means over every vector.

    They start as the parts of the vectors with the smallest vec_id. Each round is one pass in which
    every task sums its own rows, so only parts x entries rows per batch leave it and the driver gets
    the codebooks alone. An entry becomes the rounded-down mean of its parts, or stays if it has none.
    """
    length = vectors.agg(F.max(F.size("scaled"))).first()[0] or 0
    width = -(-length // parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "scaled").limit(entries).select("scaled").collect()
    books = _matrix(pa.array([r.scaled for r in first], pa.list_(pa.int64())), parts, width).transpose(1, 0, 2).copy()
    if not width:
        return books
    for _ in range(rounds):
        def summed(batches, books=books):
            own = to_sequency(books)
            for batch in batches:
                rows = _matrix(batch.column(0), parts, width)
                turned = to_sequency(rows)
                for part in range(parts):
                    best, _ = nearest(turned[:, part], own[part])
                    order = np.argsort(best, kind="stable")
                    used, starts, counts = np.unique(best[order], return_index=True, return_counts=True)
                    sums = np.add.reduceat(rows[order, part], starts, axis=0) if len(order) else np.empty((0, width), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
                        ["part", "entry", "n", "sums"])

        sums = vectors.select("scaled").mapInArrow(summed, "part int, entry int, n bigint, sums array<bigint>")
        means = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
        books = books.copy()
        for part, entry, n, *totals in means.collect():
            books[part, entry] = [total // n for total in totals]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Adds ``code`` (two hex digits for each part's entry) and ``error`` (squared distance) to the rows of ``scaled``."""
    parts, _, width = books.shape
    names = [c for c in vectors.columns if c not in ("embedding", "scaled")]

    def encode(batches):
        own = to_sequency(books)
        for batch in batches:
            turned = to_sequency(_matrix(batch.column(len(names)), parts, width))
            found = [nearest(turned[:, p], own[p]) for p in range(parts)] if width else [(np.zeros(len(turned), int),) * 2] * parts
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(far for _, far in found))],
                [*names, "code", "error"])

    schema = vectors.select(*names).schema.add("code", StringType()).add("error", LongType())
    return vectors.select(*names, "scaled").mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for every usable vector, and the codebooks to decode them with.

    ``vectors`` has vec_id, embedding and label. Null vectors and those with null or non-finite
    components are left out. Vectors are cut into ``parts`` equal parts; where lengths differ,
    shorter ones count as extended by zeros. Repeated rows and rows without a vec_id (last in the
    order) each give a row, an empty table gives none, and other columns are ignored.
    """
    if entries > 256:
        raise ValueError("an entry's number must fit into two hex digits")
    kept = stored(scaled(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding")).select("vec_id", "label", "scaled"))
    books = learn_codebooks(kept, parts, entries, rounds)
    return encode_vectors(kept, books), books
