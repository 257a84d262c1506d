"""I-Match document fingerprints over randomised lexicons, in DataFrame expressions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS, GROUPS = 12, 8


def term_hashes(text: Column) -> Column:
    """Array of 64-bit hashes of a text's distinct terms: runs of letters and digits, in lower case."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1))
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, rarest: float = 1 / 5000, commonest: float = 0.1) -> DataFrame:
    """Hashes of the terms whose share of documents lies between ``rarest`` and ``commonest``.

    The shares are counted over all documents. A term of the lexicon occurs in at least
    ``rarest`` of them, so there are at most (distinct terms per document) / ``rarest`` terms,
    however large the corpus: the result may be broadcast.
    """
    n = docs.count()
    counts = docs.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
    return counts.where((F.col("count") >= n * rarest) & (F.col("count") <= max(1, n * commonest))).select("term")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def signature(terms: Column, text_hash: Column) -> Column:
    """Array of LEVELS * GROUPS 16-bit hashes, one for each random sub-lexicon; 0 where it has no term.

    ``terms`` are the text's terms within the lexicon, sorted. Level n keeps one term in 2**n, so
    that some level leaves about one term to a sub-lexicon for short and long texts alike; the
    groups of a level share no term. A text without lexicon terms is known by ``text_hash`` alone.
    """
    short = lambda h: (F.pmod(h, F.lit(65535)) + 1).cast("int")
    nothing = F.xxhash64(F.array().cast("array<bigint>"))
    group = lambda t: F.shiftrightunsigned(t, 40).bitwiseAND(F.lit(GROUPS - 1))
    hashes = lambda kept: F.transform(
        F.transform(F.array(*map(F.lit, range(GROUPS))), lambda g: F.xxhash64(F.filter(kept, lambda t: group(t) == g))),
        lambda h: F.when(h != nothing, short(h)).otherwise(F.lit(0)))
    found = F.aggregate(
        F.array(*[F.lit(1 << n).cast("bigint") for n in range(LEVELS)]),
        F.struct(terms.alias("kept"), F.array().cast("array<int>").alias("out")),
        lambda so_far, bit: F.struct(F.filter(so_far["kept"], lambda t: t.bitwiseAND(bit) == 0).alias("kept"),
                                     F.concat(so_far["out"], hashes(so_far["kept"])).alias("out")),
        lambda end: end["out"])
    alone = F.concat(F.array(short(text_hash)), F.array_repeat(F.lit(0), LEVELS * GROUPS - 1))
    return F.when(F.size(terms) > 0, found).otherwise(alone)


def as_text(sig: Column) -> Column:
    """A signature as hex digits, four for each sub-lexicon."""
    return F.array_join(F.transform(sig, lambda h: F.lower(F.lpad(F.hex(h), 4, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: of the sub-lexicons of one level that either text has terms in, the share with equal hashes.

    The level with the highest share counts; fewer than three filled sub-lexicons count as three.
    """
    same = F.zip_with(a, b, lambda x, y: F.when((x != 0) | (y != 0), (x == y).cast("int")))

    def share(level: Column) -> Column:
        return _let(F.array_compact(level), lambda filled: F.size(F.array_remove(filled, 0)) / F.greatest(F.size(filled), F.lit(3)))

    best = _let(same, lambda pairs: F.array_max(F.transform(
        F.array(*[F.lit(n * GROUPS + 1) for n in range(LEVELS)]), lambda start: share(F.slice(pairs, start, GROUPS)))))
    return F.when(a == b, F.lit(1.0)).otherwise(best).cast("double")


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds lie at or below the value, by bisection."""
    if not bounds:
        return F.lit(0)
    table = F.array(*map(F.lit, bounds)) if len(bounds) < 100 else F.from_json(F.lit(str(bounds)), "array<bigint>")

    def halve(so_far: Column, _: Column) -> Column:
        low, high = so_far["low"], so_far["high"]
        middle = F.shiftright(low + high + 1, 1)
        inside = F.coalesce(F.get(so_far["table"], middle - 1) <= value, F.lit(False))
        return F.struct(F.when((low < high) & inside, middle).otherwise(low).alias("low"),
                        F.when((low < high) & ~inside, middle - 1).otherwise(high).alias("high"), so_far["table"].alias("table"))

    steps = F.sequence(F.lit(1), F.lit(len(bounds).bit_length()))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"), table.alias("table")), halve, lambda end: end["low"])


def with_successor(docs: DataFrame) -> DataFrame:
    """Each row of (doc_id, text) beside the next row's text, in ascending doc_id; the last is followed by the first.

    Documents are dealt by ranges of doc_id that hold about equally many rows, however the ids are
    spread; there are some times as many ranges as the root of the number of documents. The first
    row of a range is also sent to the range before it, marked ``extra``. Only that short list of
    first rows is ever sorted as a whole. Rows that share a doc_id are ordered by their texts' hashes.
    Adds the columns part, place and following.
    """
    ranges = max(1, 4 * math.isqrt(docs.count()))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] if shares else []
    docs = docs.withColumn("part", _range_of(F.col("doc_id"), sorted(set(bounds or []))))
    firsts = docs.groupBy("part").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("part")
    last = F.max("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("first", F.coalesce(F.lag("part").over(order), last).alias("earlier"))
    dealt = docs.join(F.broadcast(firsts), F.col("doc_id") == F.col("first"), "left").select(
        "doc_id", "text", F.explode(F.array_compact(F.array(F.struct("part", F.lit(False).alias("extra")),
                                                            F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("part"), F.lit(True).alias("extra")))))).alias("to")
    ).select("doc_id", "text", "to.*")
    within = Window.partitionBy("part").orderBy("extra", "doc_id", F.xxhash64("text"))
    return dealt.withColumns({"place": F.row_number().over(within), "following": F.lead("text").over(within)})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, and how alike they are.

    The edited copy has the text's last quarter (rounded down, in code points) replaced by as many
    from the start of the next document, or all of it if that is shorter. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to the edited copy) and
    near_next (to the next document). A null text counts as empty. Rows that share a doc_id
    follow each other, ordered by a hash of their texts; rows without a doc_id have no place in the order and are left out; other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    kept = lexicon(docs).union(docs.sparkSession.range(0, 1).select(F.col("id")))  # 0 lets each document's own row pass
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.when(F.col("following").isNotNull(), F.concat(F.substring("text", F.lit(1), size - cut), F.substring("following", F.lit(1), cut)))
    rows = with_successor(docs).select("part", "place", "doc_id", "extra", "text", size.alias("n_chars"), edited.alias("edited"))
    about = F.struct("doc_id", "extra", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                     F.xxhash64("text").alias("own_hash"), F.xxhash64("edited").alias("edited_hash"))
    entry = lambda side, term, info: F.struct(F.lit(side).alias("side"), term.alias("term"), info.alias("about"))
    nothing = F.when(F.lit(False), about)
    terms = rows.select("part", "place", F.explode(F.concat(
        F.array(entry(0, F.lit(0).cast("bigint"), about)),
        F.transform(term_hashes(F.col("text")), lambda t: entry(1, t, nothing)),
        F.coalesce(F.transform(term_hashes(F.col("edited")), lambda t: entry(2, t, nothing)), F.array()))).alias("e")).select("part", "place", "e.*")
    of = lambda side: F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("term"))))
    found = terms.join(F.broadcast(kept), "term").groupBy("part", "place").agg(
        F.max("about").alias("about"), of(1).alias("own"), of(2).alias("other")).select(
        "part", "place", "about.*", signature(F.col("own"), F.col("about.own_hash")).alias("a"),
        signature(F.col("other"), F.col("about.edited_hash")).alias("b"))
    found = found.withColumn("next", F.lead("a").over(Window.partitionBy("part").orderBy("place"))).where(~F.col("extra"))
    return found.select("doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "edited_sha256",
                        as_text(F.col("a")).alias("fingerprint"), as_text(F.col("b")).alias("edited_fingerprint"),
                        likeness(F.col("a"), F.col("b")).alias("near_edited"), likeness(F.col("a"), F.col("next")).alias("near_next"))
