"""Document quality without labels: heuristic votes weighed by expectation-maximisation teach a linear scorer."""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.logistic import fit, predict

# Each labeller calls a text poor when its measure, a share, exceeds this bound, and else abstains.
LABELLERS = {"symbols": 0.08, "capitals": 0.5, "repeats": 0.12, "marked_words": 0.25, "separators": 0.15, "variety": 0.9}
FEATURES = 512

# The class of each byte: 1 for lower-case letters (and every byte beyond ASCII), 2 for capitals,
# 3 for digits, 4 for white space, 5 for the marks of plain sentences; other symbols stand for themselves.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[128:] = 1
for _code, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t\n\r\x0b\x0c", b".,;:'()-\"?"), 1):
    _CLASS[list(_members)] = _code
CLASSES = _CLASS.tobytes()


def read_text(text: str | None) -> tuple[np.ndarray, float, float, float]:
    """Byte classes, words that repeat the word before, single symbols as words, and words seen before, as shares."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = max(1, len(words))
    bars = sum(raw.count(b" " + mark + b" ") for mark in (b"|", b">", b"*", b"#"))
    return (np.frombuffer(raw.translate(CLASSES), np.uint8), sum(map(eq, words, words[1:])) / n, bars / n,
            1 - len(set(words)) / n)


def votes(text: str | None) -> int:
    """The labellers' votes as bits, the first labeller's lowest."""
    kinds, repeats, separators, variety = read_text(text)
    counts = np.bincount(kinds, minlength=256)
    symbol = kinds > 5
    marked = np.count_nonzero(symbol[1:] & symbol[:-1]) / 2 if len(kinds) > 1 else 0
    found = {"symbols": counts[6:].sum() / max(1, len(kinds)), "capitals": counts[2] / max(1, counts[1] + counts[2]),
             "repeats": repeats, "marked_words": marked / max(1, counts[4]), "separators": separators, "variety": variety}
    return sum(1 << i for i, (name, bound) in enumerate(LABELLERS.items()) if found[name] > bound)


def hashed(text: str | None) -> np.ndarray:
    """Shares of the text's class triples, hashed to FEATURES places, and of its repeated words."""
    kinds, repeats, separators, _ = read_text(text)
    k = kinds.astype(np.uint32)
    triples = (k[:-2] * 961 + k[1:-1] * 31 + k[2:]) * np.uint32(2654435761) >> np.uint32(23)
    out = 10 * np.bincount(triples, minlength=FEATURES) / max(1, len(triples))
    return np.append(out, (10 * repeats, 10 * separators))


def weigh_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of "poor" for each row of votes (1 poor, 0 abstained), without any labels.

    Expectation-maximisation of a model in which labellers vote independently, given the truth: it
    estimates how common poor texts are and how often each labeller fires on poor and on good
    ones. It starts by trusting each vote a little.
    """
    poor = 1 - 0.99 * 0.1 ** patterns.sum(1)
    for _ in range(rounds):
        log = []
        for weight in (poor, 1 - poor):
            mass = counts * weight
            fires = (mass @ patterns + 0.5) / (mass.sum() + 1)
            log.append(np.log((mass.sum() + 1) / (counts.sum() + 2)) + patterns @ np.log(fires) + (1 - patterns) @ np.log(1 - fires))
        poor = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return poor


def quality_score(docs: DataFrame, sample: int = 5_000) -> Callable[[Column], Column]:
    """A column function text -> quality from 0 (poor) to 1 (good).

    The labellers vote on all of ``docs``, and the votes are weighed by how they agree. A linear
    model over hashed byte-class triples then learns the resulting probabilities from at most
    ``sample`` rows, which bounds what the driver holds. Each row is drawn by itself, so copies of
    a text keep their share. Null and empty texts are scored as texts without words.
    """
    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(votes).astype("int32")

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(hashed)

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(vote(text).alias("votes")).groupBy("votes").count().toPandas()  # one row for each combination
    if counted.empty:
        return lambda text: F.lit(1.0)
    bits = (counted["votes"].to_numpy()[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    poor = dict(zip(counted["votes"], weigh_votes(bits, counted["count"].to_numpy(float))))
    drawn = docs.select(text.alias("text"), F.rand(7).alias("turn")).where(F.col("turn") <= sample / counted["count"].sum())
    taught = drawn.select("turn", vote(F.col("text")).alias("votes"), measure(F.col("text")).alias("x")).orderBy("turn").limit(sample).toPandas()
    if taught.empty:
        return lambda text: F.lit(1.0)
    weights = fit(np.stack(taught["x"].to_numpy()), 1 - taught["votes"].map(poor).to_numpy(float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(predict(hashed(t), weights)) for t in texts], dtype=float)

    return lambda text: score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Quality of every document's whole text: doc_id, score (1: good) and predicted (1 from ``threshold``).

    No labels are used. Repeated rows and rows without a doc_id each give a row; other columns are ignored.
    """
    score = quality_score(docs)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
