"""Toxicity scores from a weighted finite-state grammar over clauses.

The insult and threat transducers, kept as one automaton, find their words in a text. Each clause
with a match is read by the composed target, negation and reported-speech transducers, whose
state raises or lowers the match's weight. A logistic curve turns a document's matched clauses
into a score. The insult lexicon and the curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.logistic import fit, predict
from tillhouse.session import stored

# Words known without any labels, with the weight of a plain match.
INSULTS = ["idiot", "moron", "stupid", "imbecile", "worthless", "pathetic", "scum", "disgusting", "loser", "dumbass"]
THREATS = ["kill", "murder", "strangle", "stab", "shoot", "beat", "hurt", "destroy"]
TARGETS = {"you", "your", "he", "she", "they", "him", "her", "them", "people", "du", "dich", "ihr", "vous", "toi", "tu", "tú", "usted"}
NEGATIONS = {"not", "no", "never", "isn't", "aren't", "don't", "nicht", "kein", "nie", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "wrote", "called", "calls", "quoted", "claimed", "sagte", "dit", "dijo"}
PRIOR_WEIGHT = 4.0
CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_][\w']*")


@dataclass(frozen=True)
class Transducer:
    """Weighs what stands within ``reach`` words behind one of its own words. Its state is how many words are left."""
    words: frozenset[str]
    reach: int
    weight: float


class Composed:
    """Several transducers that read the same words, as one: a state holds the states of all of them.

    Transitions are worked out when they are first taken; words that no transducer knows are one symbol.
    """
    def __init__(self, *parts: Transducer):
        self.parts, self.known = parts, frozenset().union(*(p.words for p in parts))
        self.start, self.next = (0,) * len(parts), {}

    def states(self, words: list[str]) -> list[tuple[int, ...]]:
        """The state before each word, and the one behind the last."""
        out = [self.start]
        for word in words:
            step = (out[-1], word if word in self.known else "")
            if step not in self.next:
                self.next[step] = tuple(p.reach if word in p.words else max(0, left - 1) for p, left in zip(self.parts, step[0]))
            out.append(self.next[step])
        return out

    def weight(self, state: tuple[int, ...]) -> float:
        return math.prod(p.weight for p, left in zip(self.parts, state) if left)


CONTEXT = Composed(Transducer(frozenset(NEGATIONS), 2, 0.5), Transducer(frozenset(REPORTS), 6, 0.5))
AIMED_BEFORE, AIMED_AFTER = (Composed(Transducer(frozenset(TARGETS), reach, 1.25)) for reach in (4, 3))


def clause_weights(clause: str, matches: list[tuple[int, int, str, float]]) -> list[float]:
    """Weights of a clause's matches (start, end, kind, weight), after one reading in each direction.

    An insult counts more if it is aimed at somebody, and a threat counts only then.
    """
    found = list(WORD.finditer(clause))
    words, starts = [m[0] for m in found], [m.start() for m in found]
    context, before, after = CONTEXT.states(words), AIMED_BEFORE.states(words), AIMED_AFTER.states(words[::-1])[::-1]
    out = []
    for start, end, kind, weight in matches:
        left, right = bisect_left(starts, start), bisect_left(starts, end)
        aimed = max(AIMED_BEFORE.weight(before[left]), AIMED_AFTER.weight(after[right]))
        out.append(0.0 if kind == "threat" and aimed == 1 else weight * aimed * CONTEXT.weight(context[left]))
    return out


def build_automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    """Automaton over word beginnings; each carries its kind, weight and length."""
    found = {w: ("threat", PRIOR_WEIGHT) for w in THREATS} | {w: ("insult", PRIOR_WEIGHT) for w in INSULTS}
    found |= {w: ("insult", x) for w, x in weights.items()}
    automaton = ahocorasick.Automaton()
    for word, (kind, weight) in found.items():
        automaton.add_word(word, (kind, weight, len(word)))
    automaton.make_automaton()
    return automaton


def features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float, float, float]:
    """Strongest clause, log of all clauses' weight, log of the words, and weight per hundred words."""
    text = (text or "").lower()
    best: dict[int, tuple[str, float, int]] = {}
    for end, (kind, weight, size) in automaton.iter(text):
        start = end + 1 - size
        if start and text[start - 1].isalnum():
            continue
        if kind == "threat" and text[end + 1:end + 2].isalnum():
            continue
        if start not in best or best[start][1] < weight:
            best[start] = (kind, weight, end + 1)
    by_clause: dict[int, list[tuple[int, int, str, float]]] = {}
    stops = [m.start() for m in CLAUSE_END.finditer(text)] if best else []
    for start, (kind, weight, end) in best.items():
        n = bisect_left(stops, start)
        begin = stops[n - 1] + 1 if n else 0
        by_clause.setdefault(n, []).append((start - begin, end - begin, kind, weight))
    clauses = [w for n, matches in by_clause.items()
               for w in clause_weights(text[stops[n - 1] + 1 if n else 0:stops[n] if n < len(stops) else None], matches)]
    total, words = sum(clauses), text.count(" ") + text.count("\n") + 1
    return max(clauses, default=0.0), math.log1p(total), math.log1p(words), min(10.0, 100 * total / words)


def _stems(word: Column) -> Column:
    return F.filter(F.array(*[F.when(F.char_length(word) >= n, F.left(word, F.lit(n))) for n in range(4, 9)]), lambda s: s.isNotNull())


def learn_insults(labelled: DataFrame, least_documents: int = 3, least_weight: float = 2.5) -> dict[str, float]:
    """Word beginnings of 4 to 8 letters that mark toxic documents, with their weights.

    ``labelled`` has doc_id, text and toxic. A weight is the log ratio of the beginning's
    frequencies in toxic and other texts, less its uncertainty. Of near-copies, which share their
    least hashed word triple, only one is used.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.char_length(w) >= 4)
    triples = F.transform(F.filter(F.sequence(F.lit(1), F.size("words") - 2), lambda i: i > 0),
                          lambda i: F.xxhash64(F.slice("words", i, 3)))
    own = labelled.select("doc_id", "toxic", words.alias("words")).withColumn(
        "group", F.when(F.size("words") > 2, F.array_min(triples)).otherwise(F.xxhash64("words"))).dropDuplicates(["group", "toxic"])
    seen = own.select("doc_id", "toxic", F.explode(F.array_distinct("words")).alias("word"))
    by_word = seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    totals = by_word.agg(F.sum("t"), F.sum("c")).first()
    if not totals[0] or not totals[1]:
        return {}
    ratio = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5) * (totals[1] / totals[0]))
    by_stem = by_word.select("t", "c", F.explode(_stems(F.col("word"))).alias("stem")).groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    strong = by_stem.select("stem", (ratio - 1.64 * F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 1))).alias("weight")).where(F.col("weight") >= least_weight)
    spread = seen.where("toxic = 1").select("doc_id", F.explode(_stems(F.col("word"))).alias("stem")).groupBy("stem").agg(F.countDistinct("doc_id").alias("documents"))
    kept = strong.join(spread, "stem").where(F.col("documents") >= least_documents)
    return {r.stem: r.weight for r in kept.select("stem", "weight").collect()}


def _drawn(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(doc_id, text, toxic) of about ``sample`` labelled documents, or of all if there are fewer.

    They are drawn among ids and labels alone; only then are their texts looked up, so no other
    text is moved. Of rows that share a doc_id the first text in order counts.
    """
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    known = labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic")).join(
        docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id")), "doc_id", "left_semi")
    known = stored(known)
    share = min(1.0, sample / max(1, known.count()))
    few = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(few), "doc_id")
    return stored(texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic")).dropna())


def toxicity_score(docs: DataFrame, labels: DataFrame, sample: int = 10_000):
    """A column function text -> score from 0 to 1, higher for texts that are likelier toxic.

    Learns from about ``sample`` of the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    toxic 0 or 1) covers, which bounds the lexicon and what the driver holds; rows with nulls are
    skipped. Half of them teach the lexicon and the other half the curve. Without labels of both
    kinds only the built-in words count. Null and empty texts get the score of a text without matches.
    """
    labelled = _drawn(docs, labels, sample)
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    weights = learn_insults(labelled.where(turn % 2 == 0))

    def measured(texts: pd.Series) -> np.ndarray:
        automaton = build_automaton(weights)
        return np.array([features(t, automaton) for t in texts], float).reshape(-1, 4)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(measured(texts)))

    taught = labelled.where(turn % 2 == 1).select(measure("text").alias("x"), "toxic").toPandas()
    if taught["toxic"].nunique() == 2:
        curve = fit(np.stack(taught["x"].to_numpy()), taught["toxic"].to_numpy(float))
    else:
        curve = np.array([1.0, 0.0, 0.0, 0.0, -PRIOR_WEIGHT / 2])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(predict(measured(texts), curve))

    return lambda text: score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document's whole text: doc_id, held_out, score and predicted (1 from ``threshold``).

    Labels are learned only from documents that are not held out: those whose crc32 of the doc_id,
    as text, leaves no remainder of 1 when divided by 3. Only texts enter a score. Repeated rows
    and rows without a doc_id (not held out) each give a row; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    score = toxicity_score(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
