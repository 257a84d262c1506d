"""Small documents with the odd rows that every operator must bear."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, repeated, very long and non-Latin texts, a missing id and columns with clashing names (all made up)."""
    rows = [(1, "The quick brown fox jumps over the lazy dog."), (2, None), (3, ""), (4, "The quick brown fox jumps over the lazy dog."),
            (4, "The quick brown fox jumps over the lazy dog."), (5, "word " * 30_000), (6, "Straße 😀 naïve café\n\n  x"),
            (None, "no id here"), (7, "   \t\n"), (8, "<|endoftext|> said <|endoftext|>"), (9, "it's 12.5% of 3,000 — they'll see ok")]
    return spark.createDataFrame([(i, t, "key", 0, "spans") for i, t in rows],
                                 "doc_id long, text string, base string, start int, fingerprint string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
