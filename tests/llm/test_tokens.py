"""Encoding, counting and packing agree with the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm import bpe, packing, token_counts
from tillhouse.llm.pretokens import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _by_id(rows, value):
    return sorted(((r.doc_id is None, r.doc_id or 0), value(r)) for r in rows)


def test_ids_equal_the_library_and_decode_to_the_text(odd_documents, folder):
    path = f"{folder}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path)[0], special_tokens={})
    encoded = bpe.encode_documents(odd_documents, path)
    rows = odd_documents.collect()
    assert _by_id(encoded.collect(), lambda r: np.frombuffer(r.ids, "<u4").tolist()) == _by_id(rows, lambda r: library.encode_ordinary(r.text or ""))
    assert _by_id(bpe.decode_documents(encoded, path).collect(), lambda r: r.text) == _by_id(rows, lambda r: r.text or "")


def test_counts_equal_the_library(odd_documents, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    want = _by_id(odd_documents.collect(), lambda r: (len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)))
    assert _by_id(token_counts.count_tokens(odd_documents, path).collect(), lambda r: (r.n_bytes, r.n_tokens)) == want


def test_packing_places_every_token_once_without_padding(odd_documents, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_documents.where("doc_id <> 4"), path, capacity=64).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.where("doc_id <> 4").collect()}
    for doc, text in texts.items():
        own = sorted((p.start, p.length, p.ids) for p in pieces if p.doc_id == doc)
        assert np.frombuffer(b"".join(ids for _, _, ids in own), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0]
        assert [s for s, _, _ in own] == np.cumsum([0, *(n for _, n, _ in own[:-1])]).tolist()
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())


def test_empty_tables(no_documents, folder):
    assert bpe.encode_documents(no_documents, f"{folder}/byte_bpe_50k.tiktoken").count() == 0
    assert token_counts.count_tokens(no_documents, f"{folder}/byte_bpe_50k.json").count() == 0
    assert packing.pack_documents(no_documents, f"{folder}/byte_bpe_50k.json").count() == 0
