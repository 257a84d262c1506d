"""Shared lines, fill-in-the-middle examples and vector codes against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import fill_in_middle, line_dedup, vector_codes

SPACES = " \t\n\x0b\x0c\r"


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _without_shared_lines(rows):
    """The same rule, with every document's lines in one dictionary."""
    keys = lambda text: [_lower(line.strip(SPACES)) for line in (text or "").split("\n")]
    holders = {}
    for doc, text in rows:
        for key in keys(text):
            holders.setdefault(key, set()).add(-(1 << 63) if doc is None else doc)
    out = []
    for doc, text in rows:
        lines, own = (text or "").split("\n"), -(1 << 63) if doc is None else doc
        kept = [line for line, key in zip(lines, keys(text)) if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == own]
        out.append((doc is None, doc or 0, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_shared_lines_equal_brute_force(spark, odd_documents, partitions):
    """The lines are made up; one stands in most documents, so that it fills the ranges of several tasks."""
    rng = random.Random(partitions)
    lines = [f"{'Ä' * (i % 3)}line number {i} of some made up text"[:18 + i % 30] for i in range(60)]
    rows = [(i, "\n".join(rng.choice((lambda: " A line that Most documents share\t", lambda: rng.choice(lines), lambda: rng.choice(lines).upper(), lambda: ""))()
                          for _ in range(rng.randint(1, 12)))) for i in rng.sample(range(-500, 500), 300)]
    rows += [(r.doc_id, r.text) for r in odd_documents.collect()] + [(7, "A line that most documents share\nand one of its own"), rows[0], (None, lines[40])]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        table = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, doc int, keep string")
        found = line_dedup.drop_shared_lines(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in found) == _without_shared_lines(rows)
    for r in found:
        assert (r.keep is None) == (r.n_dropped == 0)
        if r.keep:
            assert np.unpackbits(np.frombuffer(zlib.decompress(r.keep), np.uint8), count=r.n_lines, bitorder="little").sum() == r.n_lines - r.n_dropped


def test_wavelet_ranks_equal_counting():
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 8, size).astype(np.uint8)
        matrix, at = fill_in_middle.WaveletMatrix(symbols, 3), np.arange(size + 1)
        for symbol in range(8):
            assert matrix.rank(symbol, at).tolist() == np.concatenate([[0], np.cumsum(symbols == symbol)]).tolist()


def _example(doc, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_list_of_tokens_and_restore_the_text(spark, odd_documents, no_documents, monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choice(("a", "Zq", "é", "<", "P", ">", " ", "\n", "😀", "[", "`", "@", "{", "9")) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    rows = [(r.doc_id, r.text, 0, "x") for r in odd_documents.collect()] + [(100 + i, t, 0, "x") for i, t in enumerate(texts + ["has a <S> mark", "<<S", "P>M>"])]
    examples = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n int, form string"))
    found = examples.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    own = lambda values: sorted(map(repr, values))
    assert own((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found) == own(
        (d, *_example(d, t or ""), t or "") for d, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(no_documents).count() == 0


def test_cuts_do_not_depend_on_how_texts_are_taken_together():
    texts, draws = ["ab cd", "", "x", "é f", "ghi jkl mno"] * 4, np.arange(20) * 7
    whole = fill_in_middle.cut_texts(texts, draws, draws[::-1])
    alone = [fill_in_middle.cut_texts([t], a[None], b[None]) for t, a, b in zip(texts, draws, draws[::-1])]
    assert np.array_equal(np.stack(whole), np.concatenate([np.stack(x) for x in alone], axis=1))


def _plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same codes, comparing every part with every entry in Python's whole numbers."""
    kept = [(i, label, [int(np.floor(4096 * np.float64(x))) for x in v]) for i, label, v in rows]
    width = len(kept[0][2]) // parts
    part = lambda v, p: v[p * width:(p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, p) for _, _, v in sorted(kept)[:entries]] for p in range(parts)]
    near = lambda v, p: min((far(part(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        chosen = [[near(v, p)[1] for _, _, v in kept] for p in range(parts)]
        for p in range(parts):
            for e, n in Counter(chosen[p]).items():
                own = [part(v, p) for (_, _, v), c in zip(kept, chosen[p]) if c == e]
                books[p][e] = [sum(column) // n for column in zip(*own)]
    codes = {i: ("".join(f"{near(v, p)[1]:02x}" for p in range(parts)), sum(near(v, p)[0] for p in range(parts))) for i, _, v in kept}
    return codes, books


@pytest.mark.parametrize("width", [1, 3, 8])
def test_codes_equal_brute_force(spark, width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(200, 8 * width)).round(1)  # rounding makes ties
    vectors[150:] = vectors[:50]
    rows = [(i, i % 3 if i % 4 else None, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-5, 1, None), (-6, 1, [float("nan")] * 8 * width), (-7, 1, [1.0] * (8 * width - 1) + [None]), (-8, 1, [float("inf")] * 8 * width)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, code string")
    codes, books = vector_codes.compress_vectors(table)
    want, want_books = _plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_codes_of_few_uneven_and_no_vectors(spark):
    rows = [(1, 0, [1.0] * 8), (None, 0, [0.5] * 3), (1, 0, [1.0] * 8), (2, None, []), (3, 0, None)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    codes, books = vector_codes.compress_vectors(table)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert books.shape == (8, 4, 1)
    codes, books = vector_codes.compress_vectors(table.where("false"))
    assert codes.count() == books.size == 0
    with pytest.raises(Exception, match="within 256 of zero"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, 0, [1e6] * 8)], table.schema))


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(1)
    rows = rng.integers(-9, 9, (50, 6))
    turned = vector_codes.to_sequency(rows)
    assert np.array_equal(np.square(turned[1:] - turned[:-1]).sum(1), 8 * np.square(rows[1:] - rows[:-1]).sum(1))
    patterns = vector_codes.to_sequency(np.eye(8, dtype=int))
    assert (np.diff(patterns, axis=0) != 0).sum(0).tolist() == list(range(8))
