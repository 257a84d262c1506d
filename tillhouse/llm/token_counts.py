"""Counting a corpus's tokens without making them."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.distinct_words import map_words
from tillhouse.llm.pretokens import SPLIT_PATTERN, pretokens, read_ranks


def count_merged(word: bytes, ranks: dict[bytes, int]) -> int:
    """How many tokens a pre-token has: its bytes less the merges.

    A heap holds adjacent pairs by rank, leftmost first; a linked list holds the symbols left.
    Entries whose symbols have merged since are skipped.
    """
    n = len(word)
    if n < 2:
        return n
    end = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not j or j >= n or end[j] != stop:
            continue
        end[i], end[j] = stop, 0
        left -= 1
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (k := before[i]) >= 0 and (rank := ranks.get(word[k:stop])) is not None:
            heapq.heappush(heap, (rank, k, stop))
    return left


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokens of every document's whole text: doc_id, n_bytes (UTF-8) and n_tokens.

    The vocabulary is a byte-level BPE file. Its special tokens count as one token where a text
    holds them. A null or empty text counts 0. Repeated rows and rows without a doc_id each give
    a row; other columns are ignored.
    """
    ranks, specials = read_ranks(vocabulary_path)

    def encode(words: list[str]) -> list[bytes]:
        split = regex.compile(SPLIT_PATTERN).findall
        whole = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")").split if specials else lambda w: [w]
        out = []
        for word in words:
            raw = word.encode()
            if word.removeprefix(" ").isalpha():
                n = count_merged(raw, ranks)
            else:  # also a text that came in one piece
                n = sum(1 if p in specials else sum(count_merged(w.encode(), ranks) for w in split(p)) for p in whole(word))
            out.append(np.array([len(raw), n], "<u4").tobytes())
        return out

    def total(codes, values):
        found = np.frombuffer(b"".join([values[c] for c in codes.tolist()]), "<u4").reshape(-1, 2).sum(axis=0, dtype=np.int64)
        return int(found[0]), int(found[1])

    words = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        pretokens(F.col("text"), tuple(specials)).alias("words"))
    return map_words(words, encode, total, "n_bytes bigint, n_tokens bigint",
                     pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64())]))
