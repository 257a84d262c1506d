"""SimHash near-duplicates, found by multi-index hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.session import stored

CHUNK = 1 << 18


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Lower-cases A-Z, splits at ASCII white space and hashes each run of ``shingle`` words, joined
    by a space, with XXH64; a shorter text is one shingle and a text without words gives 0. A bit
    is set if more than half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    k = min(shingle, len(words))
    starts, stops = starts[:len(words) - k + 1].tolist(), stops[k - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[at:at + CHUNK], stops[at:at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The whole-number columns ``keys`` and the fingerprint of every document's whole text."""
    def run(batches):
        for batch in batches:
            found = [fingerprint(t, shingle, seed) for t in batch.column(len(keys)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], [*keys, "fingerprint"])

    return docs.select(*[F.col(k).cast("bigint").alias(k) for k in keys], F.col("text").cast("string").alias("text")).mapInArrow(
        run, ", ".join(f"{k} bigint" for k in (*keys, "fingerprint")))


def _halves(fp: Column) -> Column:
    low = F.lit(0xFFFFFFFF)
    return F.array(fp.bitwiseAND(low), F.shiftrightunsigned(fp, 32).bitwiseAND(low))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``fingerprint`` values that differ in 1 to 3 bits.

    Of two such fingerprints at least one 32-bit half differs in at most one bit. So each half is
    looked up, as it is and with each of its zero bits set, among the same halves of all
    fingerprints, and the whole distance is checked on what is found. Of two halves that differ in
    one bit, one has the zero, so setting bits finds every pair. Nothing is capped.
    """
    table = prints.select(F.col("fingerprint").alias("b"), F.posexplode(_halves(F.col("fingerprint"))).alias("part", "key"))
    ball = F.array(*[F.lit(m).cast("bigint") for m in (0, *(1 << i for i in range(32)))])
    probes = (prints.select(F.col("fingerprint").alias("a"), F.posexplode(_halves(F.col("fingerprint"))).alias("part", "half"))
              .select("a", "part", "half", F.explode(F.filter(ball, lambda bit: F.col("half").bitwiseAND(bit) == 0)).alias("bit"))
              .select("a", "part", F.col("half").bitwiseOR(F.col("bit")).alias("key"), (F.col("bit") == 0).alias("same")))
    near = (~F.col("same") | (F.col("a") < F.col("b"))) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, 3))
    return probes.join(table, (probes.part == table.part) & (probes.key == table.key) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _linked(distinct: DataFrame) -> DataFrame:
    """Adds ``root``, the same for all fingerprints of a group, to rows with distinct ``fingerprint`` values."""
    distinct = stored(distinct)
    roots = connected_components(close_pairs(distinct))
    return stored(distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        *distinct.columns, F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most 3 bits are linked; component_id is the smallest
    doc_id reachable, the document's own included. Equal fingerprints are one node of the graph, so
    a group of copies of any size costs no pairs. Null, empty and wordless texts all have
    fingerprint 0 and are linked. A row without a doc_id gets its component's id. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, seed))
    linked = _linked(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    ids = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = linked.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """Exactly one row of each group of near-duplicates, as it is in ``docs``.

    That is the row with the smallest doc_id; rows without one come last, and rows that share one
    are ordered by a hash of all their columns. The hash also tells the rows apart, so it does not
    matter whether ids are missing or repeated; of rows equal in every column one stays.
    """
    keyed = docs.withColumns({"_row": F.xxhash64(*docs.columns), "_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))})
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    prints = fingerprints(keyed, keys=("doc_id", "_row"))
    linked = _linked(prints.groupBy("fingerprint").agg(F.min(order).alias("least")))
    first = linked.groupBy("root").agg(F.min("least").alias("least")).select(
        F.col("least._row").alias("_row"), F.coalesce("least.doc_id", F.lit(0)).alias("_id"))
    # Both steps need rows with one _row and _id together, so the texts are shuffled once.
    return keyed.dropDuplicates(["_row", "_id"]).join(first, ["_row", "_id"], "left_semi").select(docs.columns)
