"""Near-duplicates, vector search and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillhouse.llm import imatch, simhash, vector_search


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(62), rng.randint(0, 4))) for c in centres for _ in range(12)})
    got = {tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).distinct().collect()}
    assert got == {(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 3}


def test_copies_and_wordless_texts_are_linked(odd_documents, no_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    component = {r.doc_id: r.component_id for r in found}
    assert len(found) == odd_documents.count()
    assert component[4] == component[1] == 1 and component[2] == component[3] == component[7] == 2
    assert simhash.near_duplicates(no_documents).count() == 0


def test_one_document_of_each_group_stays(spark, odd_documents, no_documents):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "birch", "cedar", "dogwood", "elm"))
    rows = [(5, a), (3, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, e), (7, e)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id int, fingerprint string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(a, 3), (b, None), (c, None), (d, 7), (e, 7)]
    texts = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, odd_documents, "").collect()]
    assert len(texts) == len(set(texts)) == 7 and "no id here" in texts
    assert corpus_pipeline.drop_near_duplicates(spark, no_documents, "").count() == 0


@pytest.mark.parametrize("partitions", [1, 8])
def test_top_k_equals_brute_force(spark, partitions):
    """Some vectors are shorter, some rows repeated, and some ids shared by different vectors."""
    rng = np.random.default_rng(5)
    vectors = [v[:8 if i % 9 else 5].tolist() for i, v in enumerate(rng.normal(size=(300, 8)).round(1))]  # rounding makes ties
    rows = [*enumerate(vectors), (7, vectors[7]), (7, vectors[8]), (100, vectors[200]), (100, vectors[3]), (-(1 << 63), vectors[9]), ((1 << 63) - 1, [])]
    odd = [(1000, None), (1001, [float("nan")] * 8), (1002, [1.0, None] * 4), (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string").repartition(partitions)
    got = {}
    for r in vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0, k=10, pivots=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = sorted({(i, tuple(np.floor(1024 * np.array(v + [0.0] * (8 - len(v)))).astype(int).tolist())) for i, v in rows})
    own = {i: v for i, v in reversed(whole) if i % 50 == 0}
    dot = lambda v, w: sum(a * b for a, b in zip(v, w))
    assert got == {q: [(i, -s) for s, i in sorted((-dot(v, w), i) for i, w in whole if (i, w) != (q, v))[:10]] for q, v in own.items()}
    assert vector_search.top_inner_products(table.where("false"), F.col("vec_id") > 0).count() == 0


def test_fingerprints_of_texts_and_edits(odd_documents, no_documents):
    docs = odd_documents.where("doc_id <> 4").orderBy("doc_id")
    found = {r.doc_id: r for r in imatch.compare_with_edits(docs.union(odd_documents.where("doc_id = 4").limit(1))).collect()}
    texts = {r.doc_id: r.text or "" for r in odd_documents.where("doc_id is not null").collect()}
    order = sorted(texts)
    assert sorted(found) == order
    for i, after in zip(order, order[1:] + order[:1]):
        text, cut = texts[i], len(texts[i]) // 4
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + texts[after][:cut]).encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1
    assert found[1].fingerprint == found[4].fingerprint != found[6].fingerprint
    assert imatch.compare_with_edits(no_documents).count() == 0


@pytest.mark.parametrize("partitions", [1, 8])
def test_successors_for_any_spread_of_ids(spark, partitions):
    """Dense ids beside the ends of the 64-bit range, and ids shared by different texts; all made up."""
    ids = [*range(40), *range(0, 4000, 97), -(1 << 63), -8 * 10**18, 8 * 10**18, 9 * 10**18, (1 << 63) - 1]
    rows = [(i, f"text {n} of {i}") for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = imatch.with_successor(docs).where("not extra").withColumn("hash", F.xxhash64("text")).orderBy("doc_id", "hash").collect()
    assert len(found) == len(rows) and [r.following for r in found] == [r.text for r in found[1:] + found[:1]]
    edits = imatch.compare_with_edits(docs.where("doc_id not in (0, 97)")).collect()
    assert len(edits) == len([i for i in ids if i not in (0, 97)]) and all(r.edited_sha256 and r.near_next is not None for r in edits)
    alone = docs.where("doc_id = 39")
    assert imatch.with_successor(alone).where("not extra").first().following == alone.first().text
