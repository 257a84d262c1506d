"""Byte-level BPE: encoding a corpus with one encoding per distinct word, and decoding it again."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.distinct_words import map_words
from tillhouse.llm.pretokens import SPLIT_PATTERN, pretokens, read_ranks


def encode_documents(docs: DataFrame, ranks_path: str, digests: bool = False) -> DataFrame:
    """Token ids of every document's whole text, by the rank file at ``ranks_path``.

    Returns doc_id and ids (binary: little-endian unsigned 32-bit ids); with ``digests``, instead
    n_tokens, ids_sha256 and decoded_sha256, where the ids are decoded again through the
    vocabulary's token-byte table. A null or empty text has no ids. Repeated rows and rows
    without a doc_id each give a row; other columns are ignored.
    """
    ranks, _ = read_ranks(ranks_path)

    def encode(words: list[str]) -> list[bytes]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return [np.array(encoding.encode_ordinary(w), "<u4").tobytes() for w in words]

    def ids(codes, values):
        return (b"".join([values[c] for c in codes.tolist()]),)

    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    def digest(codes, values):
        found = b"".join([values[c] for c in codes.tolist()])
        decoded = b"".join([table[i] for i in np.frombuffer(found, "<u4").tolist()])
        return len(found) // 4, hashlib.sha256(found).hexdigest(), hashlib.sha256(decoded).hexdigest()

    words = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), pretokens(F.col("text")).alias("words"))
    if digests:
        types = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
        return map_words(words, encode, digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", types)
    return map_words(words, encode, ids, "ids binary", pa.schema([("ids", pa.binary())]))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The text of each row of ``encode_documents``: doc_id and text, invalid UTF-8 replaced."""
    ranks, _ = read_ranks(ranks_path)
    table = {rank: token for token, rank in ranks.items()}

    def decode(batches):
        for batch in batches:
            texts = [b"".join([table[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode("utf-8", "replace")
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")
