"""Toxicity, quality, personal data and page text on small made-up rows, and on held-out labels."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from tillhouse.llm import main_text, page_tree, personal_data, quality, toxicity


def _accuracy(scored, labels, label):
    rows = scored.join(labels, "doc_id").select("predicted", label).collect()
    return sum(a == b for a, b in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, data_dir, odd_documents, no_documents):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    assert _accuracy(toxicity.score_documents(docs, labels).where("held_out"), labels, "toxic") > 0.93
    assert toxicity.score_documents(odd_documents, labels).where("predicted = 0").count() == odd_documents.count()
    assert toxicity.score_documents(no_documents, labels.where("false")).count() == 0


def test_negation_and_reports_weaken_an_insult():
    score = lambda text: toxicity.features(text, toxicity.build_automaton({}))[0]
    assert score("you are an idiot") > score("an idiot") > score("not an idiot") > 0
    assert score("she said he is an idiot") < score("he is an idiot")
    assert score("they will hurt you") > 0 == score("does it hurt")


def test_a_clause_is_read_whatever_its_length():
    score = lambda text: toxicity.features(text, toxicity.build_automaton({}))[0]
    long = "a" * 500
    assert score(f"you {long} are an idiot") == score("you really are an idiot") > score(f"you. {long} are an idiot")
    assert score(f"never {long} idiot") == score("never an idiot") < score("idiot") == score("never. idiot")
    assert score(f"hurt {long} you") == score("hurt and you") > 0 == score(f"hurt {long} and then the you")
    assert score("words " * 50_000 + "idiot " * 50_000) > 0


def test_quality_without_labels(spark, data_dir, odd_documents, no_documents):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    assert _accuracy(quality.score_documents(docs), labels, "quality") > 0.95
    assert quality.score_documents(odd_documents).where("score between 0 and 1").count() == odd_documents.count()
    assert quality.score_documents(no_documents).count() == 0


def test_quality_learns_from_a_bounded_sample_with_every_copy_in_its_share(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit", lambda x, y: seen.append(x) or np.zeros(x.shape[1] + 1))
    docs = spark.range(6000).select(F.when(F.col("id") % 2 == 0, F.concat(F.lit("plain words of row "), F.col("id"))).alias("text"))
    quality.quality_score(docs, sample=600)
    assert 450 < len(seen[0]) <= 600
    assert 0.4 < (seen[0].sum(1) == 0).mean() < 0.6  # null texts are half of all rows


def test_votes_are_weighed_by_agreement():
    rng = np.random.default_rng(1)
    poor = rng.random(4000) < 0.2
    votes = np.column_stack([np.where(poor, rng.random(4000) < p, rng.random(4000) < q) for p, q in ((0.8, 0.02), (0.7, 0.03), (0.6, 0.01))]).astype(float)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = quality.weigh_votes(patterns, counts.astype(float))[place.ravel()]
    assert ((found > 0.5) == poor).mean() > 0.95


def test_fixed_formats_and_contexts(spark, odd_documents, no_documents):
    """The numbers and addresses are made up."""
    rows = [(i, f"please call me at +1 604 555 {1000 + i} now") for i in range(8)] + [
        (50, "please call me at (604) 555-0199 now"), (51, "parts (604) 555-0100 in stock"), (52, "x@y.org 4111 1111 1111 1111 and 1.2.3.999 1.2.3.4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[0].spans == "phone:18:33" and found[0].n_phone == 1
    assert found[50].spans == "phone:18:32" and found[50].n_phone == 0
    assert found[51].spans == ""
    assert found[52].spans == "email:0:7,card:8:27,ip:42:49"
    text = personal_data.masked(F.col("text"), personal_data.base_spans(F.col("text")))
    assert docs.where("doc_id = 52").select(text).first()[0] == "<email> <card> and 1.2.3.999 <ip>"
    assert personal_data.find_personal_data(odd_documents).count() == odd_documents.count()
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_texts_with_very_many_numbers(spark):
    """Made-up numbers: every third is an address, some of which overlap an email; the others only look like one."""
    words = ["10.0.0.1", "10.0.0.999", "a@1.2.3.4", "300.1.1.1"] * 25_000
    own = {"10.0.0.1": [("ip", 0, 8)], "a@1.2.3.4": [("email", 0, 9), ("ip", 2, 9)]}
    text, at, want = " ".join(words), 0, []
    for word in words:
        want += [(kind, at + a, at + b) for kind, a, b in own.get(word, [])]
        at += len(word) + 1
    docs, began = spark.createDataFrame([(text,)], "text string"), time.monotonic()
    row = docs.withColumn("found", personal_data.base_spans(F.col("text"))).select(
        personal_data.as_list(F.col("found")).alias("spans"), personal_data.masked(F.col("text"), F.col("found")).alias("masked")).first()
    assert row.spans == ",".join(f"{kind}:{a}:{b}" for kind, a, b in want)
    assert row.masked == text.replace("a@1.2.3.4", "<email>").replace("10.0.0.1 ", "<ip> ")
    assert time.monotonic() - began < 60


def _spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.spans for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]


def test_unknown_values_do_not_count_against_their_context(spark):
    """The numbers are made up."""
    known = [f"please call me at +1 604 555 {1000 + i} now" for i in range(20)]
    unknown = [f"please call me at (604) 555-{2000 + i} now" for i in range(10)]
    # Behind "order number" numbers that are too short for a phone outweigh those that are one.
    mixed = [f"order number +1 604 555 {3000 + i}" for i in range(6)] + [f"order number +{100 + i}" for i in range(6)] + ["order number (604) 555-4000"]
    found = _spans(spark, known + unknown + mixed)
    assert found[20:30] == ["phone:18:32"] * 10
    assert found[-1] == ""


def test_contexts_are_followed_until_no_value_is_new(spark):
    """Each context shares its numbers with the next one only; the numbers are made up."""
    number = lambda link, i: f"(604) 555-{link}{100 + i}"
    texts = [f"context zero +1 604 555 {1000 + i}" for i in range(5)] + [f"context zero {number(1, i)}" for i in range(5)]
    for link, name in enumerate(("one", "two", "three", "four", "five"), 1):
        texts += [f"context {name} {number(at, i)}" for at in (link, link + 1) for i in range(5)]
    assert all(_spans(spark, texts))


def test_loose_formats_behind_trusted_contexts(spark):
    """The numbers and addresses are made up."""
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "3400 0000 0000 009", "6011 0000 0000 0004"]
    known = [f"please call +1 604 555 {1000 + i}" for i in range(5)] + [f"server address 10.0.0.{i}" for i in range(5)] + [
        f"card number {c}" for c in cards]
    loose = {"please call 6045550199 now": "phone:12:22", "please call 030 1234567 now": "phone:12:23", "please call 1-604-555-0199": "phone:12:26",
             "server address 10[.]0[.]0[.]77 is down": "ip:15:30", "server address 10 dot 0 dot 0 dot 78": "ip:15:36", "server address 10,0,0,79": "ip:15:24",
             "card number 4222.2222.2222.2220 ok": "card:12:31", "card number 4222  2222  2222  2220": "card:12:34",
             "card number 4222.2222.2222.2221 ok": "", "in stock 6045550188 or 10,0,0,80 or 4000.0000.0000.0002": ""}
    assert dict(zip(loose, _spans(spark, known + list(loose))[len(known):])) == loose


def test_elements_left_open_do_not_swallow_the_page():
    texts = lambda page: [n.text for n in main_text.parse(page) if n.text]
    article = "<article><h1>Head</h1><p>Text</p></article>"
    for before in ("<html><head><title>no</title><meta charset=utf-8><base href='/'><body>", "<head><title>no</title><style>no</style>",
                   "<head><title>no</title></head><body>", "<svg class='a' />", "<svg><path d='M0'/></svg>", "<svg><path d='M0'/>", "<svg><title>no</title><text>no</text>",
                   "<svg><foreignObject><div>no</div></foreignObject></svg>", "<button>", "<select>", "<button><div>no</div></button>", "<select><option>no</select>"):
        for after in ("", "<svg><g></g></svg><button>no</button>"):
            assert texts(before + article + after) == ["Head", "Text"], before
    assert [(n.tag, n.depth) for n in main_text.parse("<html><head><title>no</title><body><p>Text")] == [("#root", 0), ("html", 1), ("body", 2), ("p", 3), ("#text", 4)]


def test_place_among_any_number_of_siblings():
    for n in (10, 1000):
        rows = page_tree.describe(page_tree.parse("<p>x" * n))
        assert [row[17] for row in rows[1::2]] == [i / n for i in range(n)]


def test_main_text_of_unseen_pages(spark):
    rng = random.Random(2024)
    pages = [main_text.compose_page(rng) for _ in range(150)]
    want = {i: "\n\n".join(n.text[1:] for n in main_text.parse(p) if n.text.startswith(main_text.MARK)) for i, p in enumerate(pages)}
    rows = [(i, "u", p.replace(main_text.MARK, ""), "x") for i, p in enumerate(pages)]
    odd = [(900, None, None, "x"), (901, "u", "", "x"), (None, "u", "<p>unclosed <b>&amp; <div", "x"), (902, "u", "<div>" * 3000, "x")]
    table = spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert len(found) == 154 and found[900] == found[901] == found[902] == ""
    assert sum(found[i] == t for i, t in want.items()) > 0.85 * len(want)
