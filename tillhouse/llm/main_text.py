"""Main text of web pages: boosted trees judge the page's nodes, and one consistent choice is read off its tree."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.page_tree import DROP_GROUPS, LAYOUT_WORDS, Node, describe, parse

MARK = "␞"  # opens each article text of a training page


def compose_page(rng: random.Random, plain: bool | None = None) -> str:
    """A made-up page to learn from: an article, whose texts begin with MARK, among other parts of pages.

    Both may lack a telling tag or name, and an article's name may hold a word that is common for
    other parts, so the texts themselves have to count as well. ``plain`` pages have no telling names
    at all; without a choice, three in ten are plain.
    """
    word = lambda: "".join(rng.choice(("ba", "re", "to", "li", "sun", "mar", "ed", "ing", "o")) for _ in range(rng.randint(1, 4)))
    title = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize()
    prose = lambda low, high: title(low, high) + rng.choice((".", ".", ".", "?", "!", ""))
    links = lambda n: "".join(f"<li><a href='/{word()}'>{title(1, 3)}{rng.choice(ends)}</a></li>" for _ in range(n))
    layout, ends = sorted(LAYOUT_WORDS), ("", "", "", "", ".")
    plain = rng.random() < 0.3 if plain is None else plain

    def block(tags, names, inner, telling=False):
        """A part of the page; only one that its texts give away may go without a name."""
        tag, names = rng.choice(tags), [*names, *(f"{n} {rng.choice(layout)}" for n in names), *(f"{rng.choice(layout)}-{n}" for n in names)]
        if telling and (plain or rng.random() < 0.15):
            return f"<div>{inner}</div>"
        return f'<{tag} {rng.choice(("class", "id"))}="{rng.choice(names)}">{inner}</{tag}>' if tag == "div" or rng.random() < 0.8 else f"<{tag}>{inner}</{tag}>"

    def other():
        named = (
            lambda: block(("div", "aside"), ("ad", "ads banner", "advert", "sponsored", "promo"), prose(3, 60)),
            lambda: block(("aside", "div"), ("sidebar", "related", "widget", "trending"), f"<h3>{title(1, 4)}</h3><p>{prose(3, 40)}</p><ul>{links(3)}</ul>"),
            lambda: block(("div", "section"), ("cookie-notice", "consent", "newsletter", "notice", "alert"), f"<p>{prose(4, 40)}</p>"),
            lambda: block(("div", "section"), ("comments", "comment-list", "replies"), "".join(
                f'<div class="comment"><p>{prose(3, 60)}</p></div>' for _ in range(rng.randint(1, 5)))))
        telling = (  # by their texts
            lambda: block(("nav", "div"), ("nav", "main-menu", "breadcrumbs", "navbar"), f"<ul>{links(rng.randint(2, 9))}</ul>", True),
            lambda: f"<form><label>{title(1, 2)}</label><input><p>{title(2, 12)}</p></form>",
            lambda: block(("div", "aside"), ("related", "more", "trending"), f"<h3>{title(1, 4)}</h3><ul>{links(rng.randint(1, 5))}</ul>", True),
            lambda: block(("div",), ("share", "social", "tags"), f"<ul>{links(3)}</ul>", True))
        return rng.choice(telling if plain else named + telling)()

    def article():
        text, head = (lambda low, high: MARK + prose(low, high)), (lambda low, high: MARK + title(low, high))
        parts = [rng.choice((f"<h1>{head(2, 10)}</h1>", f"<h1>{head(2, 10)}</h1>", f"<h2>{head(2, 10)}</h2>", f"<header><h1>{head(2, 10)}</h1></header>",
                             f"<center><font size=5>{head(2, 10)}</font></center>", ""))]
        bare = plain and rng.random() < 0.5 or rng.random() < 0.1
        for _ in range(rng.randint(2 if bare else 1, 12)):
            parts.append(rng.choices((
                f"<p>{text(5, 90)}</p>", f"<p>{text(1, 30)}</p>", f"<p>{text(9, 90)}", f"<p><b>{text(1, 90)}<br>{prose(1, 30)}<p>{text(1, 30)}</p>", f"<h2>{head(1, 6)}</h2>",
                f"<blockquote>{text(3, 30)}</blockquote>", f"<ul><li>{text(1, 12)}</li><li>{text(1, 12)}</li></ul>",
                f"<p><a href='/x'>{head(2, 8)}</a> {prose(1, 20)}</p>", f"<div>{text(3, 60)}</div>",
                f"<table><tr><td>{text(1, 4)}</td><td>{text(1, 4)}</td></tr></table>", "" if bare else other()), (12, 3, 2, 3, 2, 1, 2, 1, 1, 1, 2))[0])
        inner = "".join(parts)
        if bare:
            return inner
        if rng.random() < 0.2:  # named for what it is about, which may be anything
            about = rng.choice(sorted(set().union(*DROP_GROUPS)))
            return rng.choice((f'<article class="{about}-{word()}">{inner}</article>', f'<div class="post {about}-{word()}">{inner}</div>',
                               f'<article id="{word()}-of-{about}">{inner}</article>', f'<main class="{word()} {about}-{word()}">{inner}</main>'))
        return block(("article", "main", "div", "section"), ("article", "post-content", "entry", "story-body", "main", "content", "text"), inner, True)

    top = f"<header class='{rng.choice(('header', 'top', 'masthead'))}'><p>{title(1, 6)}</p></header>" if rng.random() < 0.5 and not plain else ""
    before, after = ([other() for _ in range(rng.randint(0, 3))] for _ in range(2))
    if rng.random() < 0.1:
        inner = f"<table><tr><td>{''.join(before)}</td><td>{article()}</td></tr></table>"
    else:
        inner = "".join(before + [article()] + after)
    for _ in range(rng.randint(0, 2)):
        inner = f"<div class='{rng.choice(('wrapper', 'page', 'container', 'row'))}'>{inner}</div>" if rng.random() < 0.5 else f"<div>{inner}</div>"
    rights = f"&copy; {title(2, 25)}"
    foot = rng.choice((f"<div>{rights}</div>", f"<p>{rights}</p>", "")) if plain else block(
        ("footer", "div"), ("footer", "copyright", "site-footer"), rng.choice((rights, f"<p>{rights}</p>", f"<p>{prose(2, 25)}</p>")))
    return f"<html><body>{top}{inner}{foot if rng.random() < 0.9 else ''}</body></html>"


def _holds_article(nodes: list[Node]) -> list[float]:
    found = [float(n.text.startswith(MARK)) for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        found[nodes[i].parent] = max(found[nodes[i].parent], found[i])
    return found


def _read_tree(lines: list[str]) -> tuple:
    """A tree from Spark's description: (feature, bound, at most, above) or (value,)."""
    line = lines.pop(0)
    if value := re.match(r"\s*Predict: (\S+)", line):
        return (float(value[1]),)
    feature, bound = re.search(r"\(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    lines.pop(0)
    return int(feature), float(bound), low, _read_tree(lines)


def _value(tree: tuple, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    out, low = np.empty(len(x)), x[:, tree[0]] <= tree[1]
    out[low], out[~low] = _value(tree[2], x[low]), _value(tree[3], x[~low])
    return out


def learn_nodes(spark: SparkSession, pages: int = 800, trees: int = 20, seed: int = 7) -> list[tuple[float, tuple]]:
    """Boosted trees, with their weights, that tell nodes holding article text from others, learned from made-up pages."""
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        page = compose_page(rng)
        # The marks tell the truth but must not show in what is learned from.
        rows += zip(describe(parse(page.replace(MARK, ""))), _holds_article(parse(page)), strict=True)
    data = spark.createDataFrame(rows, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").coalesce(1)
    model = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.3, seed=seed).fit(data)
    return [(weight, _read_tree(tree.toDebugString.splitlines()[1:])) for weight, tree in zip(model.treeWeights, model.trees)]


def choose(nodes: list[Node], score: np.ndarray) -> list[str]:
    """Texts of the best choice in which a node is kept only with all nodes above it.

    A kept node counts its score, a dropped one the opposite; a node is dropped together with
    everything below it whenever that is worth more.
    """
    keep, drop = score.astype(float), -score.astype(float)
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = [False] * len(nodes)
    for i, node in enumerate(nodes):
        kept[i] = bool(keep[i] > drop[i]) and (i == 0 or kept[node.parent])
    return [node.text for node, k in zip(nodes, kept) if k and node.text]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    White space within a block becomes one space; blocks are joined by an empty line. A page
    without an article, an empty or a null one has an empty text. Repeated rows and rows without
    a page_id each give a row; other columns are ignored.
    """
    trees = learn_nodes(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(htmls: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(htmls), 200):
            parsed = [parse(h) for h in htmls.iloc[at:at + 200]]
            x = np.array([row for nodes in parsed for row in describe(nodes)])
            score = sum(weight * _value(tree, x) for weight, tree in trees)
            ends = np.cumsum([len(nodes) for nodes in parsed])
            out += ["\n\n".join(choose(nodes, score[e - len(nodes):e])) for nodes, e in zip(parsed, ends)]
        return pd.Series(out, dtype=object)

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", main_text(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
