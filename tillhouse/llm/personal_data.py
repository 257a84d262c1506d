"""Personal data in texts: fixed formats, and identifiers found by the contexts that they share.

Emails, IP addresses, card and phone numbers in their usual formats are the seeds. The two words
before a seed are a pattern; patterns whose known values are mostly of one kind then reveal
identifiers of that kind in looser formats, which support further patterns, until none is new.
A word of over 30 characters right before an identifier makes no pattern; fixed formats are found
regardless. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import stored

KINDS = ("email", "ip", "card", "phone")
# The formats, written so that long texts cost no backtracking: \G lets a match begin where the last one ended.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of these has none of the format either.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
DOT = r"(?:\x20?[\(\[](?:\.|dot)[\)\]]\x20?|\x20dot\x20|\x20?[.,]\x20?|-)"
# Looser formats of the same kinds, accepted only behind a trusted pattern.
LOOSE = {
    "email": r"(?<!\S)[A-Za-z0-9._%+-]{1,64}+ ?[\(\[]at[\)\]] ?[A-Za-z0-9-]{1,64}+(?: ?(?:[\(\[]dot[\)\]]|\.) ?[A-Za-z0-9-]{1,64}+){1,5}+",
    # The dots in brackets, as words or beside gaps, or other marks in their place.
    "ip": rf"(?<![0-9A-Za-z.,-])[0-9]{{1,3}}+(?:{DOT}[0-9]{{1,3}}+){{3}}(?![0-9A-Za-z])",
    # Groups as printed on cards, with the same mark or gap between all of them.
    "card": r"(?<![0-9A-Za-z.+-])[0-9]{4}([\s\u00a0._/*-]{1,3})[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}(?:\1[0-9]{3})?(?![0-9A-Za-z])",
    # 7 to 15 digits, unbroken or in groups; only the first group may be a single digit.
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9](?:(?:[)(\x20./-]{1,3}(?=[0-9]{2}))?[0-9]){6,14}(?![0-9A-Za-z])",
}
LOOSE_HINTS = {"email": r"[\(\[]at[\)\]]", "ip": rf"[0-9](?:{DOT}[0-9]{{1,3}}){{3}}", "card": r"[0-9]{4}[\s\u00a0._/*-]{1,3}[0-9]{4}",
               "phone": r"[0-9](?:[)(\x20./-]{0,3}[0-9]){6}"}
SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _in_blocks(items: Column, measure: Callable[[Column], Column], join: Callable[[Column, Column], Column],
               body: Callable[[Column, Column], Column]) -> Column:
    """Array of ``body(block, before)`` for the items in blocks of BLOCK; ``before`` joins the measures of all blocks before.

    Adding to an array or a text copies it. In blocks the copies stay short, so a text with very many matches is read in
    nearly linear time.
    """
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int")),
                      lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("out"))
    running = lambda measures: F.aggregate(measures, start, lambda so_far, m: F.struct(
        join(so_far["at"], m).cast("bigint").alias("at"), F.concat(so_far["out"], F.array(so_far["at"])).alias("out")), lambda end: end["out"])
    return _let(cut, lambda blocks: F.zip_with(blocks, running(F.transform(blocks, measure)), body))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    marks = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(marks, F.lit(0), lambda total, d: total + d) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                             & (F.right(part, F.lit(3)).cast("int") <= 255)),
    "card": lambda v: F.length(_digits(v)).between(12, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}
# What has a kind's format but is none of that kind. Any number has the format of a card, so only those of a card's length count.
REJECTED: dict[str, Callable[[Column], Column]] = {
    "ip": lambda v: ~VALID["ip"](v),
    "card": lambda v: F.length(_digits(v)).between(12, 19) & ~_luhn(_digits(v)),
    "phone": lambda v: ~VALID["phone"](v),
}


def matches(text: Column, pattern: str, hint: str, kind: int, valid: Callable[[Column], Column]) -> Column:
    """The pattern's matches that are ``valid``, with their places in code points (end exclusive).

    A match begins after all gaps and matches before it, so the places come from the text split at
    the pattern beside the matches themselves.
    """
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(
        F.char_length(gap).cast("bigint").alias("gap"), F.char_length(value).cast("bigint").alias("size"), value.alias("value")))
    empty = F.array().cast(SPAN)

    def step(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + m["size"]).alias("end"), m["value"].alias("value"))
        return F.struct((start + m["size"]).alias("at"), F.concat(so_far["out"], F.array(span)).cast(SPAN).alias("out"))

    size = lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda total, m: total + m["gap"] + m["size"])
    walk = lambda block, before: F.aggregate(block, F.struct(before.alias("at"), empty.alias("out")), step, lambda end: end["out"])
    # The gap after the last match has none.
    walked = _let(F.filter(found, lambda m: m["value"].isNotNull()), lambda items: F.flatten(_in_blocks(items, size, lambda a, b: a + b, walk)))
    return F.when(text.rlike(hint), F.filter(walked, lambda s: valid(s["value"]))).otherwise(empty)


def base_spans(text: Column) -> Column:
    """All identifiers in the fixed formats, by start and then kind."""
    return F.array_sort(F.concat(*[matches(text, FORMATS[k], HINTS[k], i, VALID[k]) for i, k in enumerate(KINDS)]))


def loose_spans(text: Column) -> Column:
    """All strings that could be identifiers in looser formats."""
    valid = VALID | {"ip": lambda v: VALID["ip"](F.regexp_replace(v, "[^0-9]+", ".")), "phone": lambda v: F.length(_digits(v)).between(7, 15)}
    return F.concat(*[matches(text, LOOSE[k], LOOSE_HINTS[k], KINDS.index(k), valid[k]) for k in LOOSE])


def rejected_spans(text: Column) -> Column:
    """All strings in a fixed format that fail its check."""
    return F.concat(*[matches(text, FORMATS[k], HINTS[k], KINDS.index(k), REJECTED[k]) for k in REJECTED])


def discovered(mentions: DataFrame, least_support: int = 5, least_trust: float = 0.8) -> DataFrame:
    """The unknown mentions that patterns reveal.

    ``mentions`` has kind, value, context and state: known, unknown or rejected (not of that kind).
    A pattern (context and kind) is trusted if at least ``least_support`` distinct known values
    follow it and these make up ``least_trust`` of the values behind that context that are known,
    of any kind, or rejected for this one. Unknown values do not count against it: they are what it
    is to reveal. The values behind trusted patterns are known from then on, wherever they stand,
    and all patterns are judged again until no value is new.
    """
    found = stored(mentions.where("state = 'known'").select("kind", "value").distinct())
    behind = stored(mentions.where("context <> ''").select("context", "kind", "value", "state").distinct())
    edges = behind.where("state <> 'rejected'").select("context", "kind", "value").distinct()
    against = behind.where("state = 'rejected'").groupBy("context", "kind").agg(F.count("*").alias("rejected"))
    size, before = found.count(), -1
    while size > before:
        support = edges.join(found, ["kind", "value"]).groupBy("context", "kind").count()
        judged = support.join(support.groupBy("context").agg(F.sum("count").alias("known")), "context").join(against, ["context", "kind"], "left")
        trusted = judged.where((F.col("count") >= least_support) & (
            F.col("count") >= least_trust * (F.col("known") + F.coalesce("rejected", F.lit(0))))).select("context", "kind")
        found = stored(found.union(edges.join(trusted, ["context", "kind"]).select("kind", "value")).distinct())
        size, before = found.count(), size
    return mentions.where("state = 'unknown'").join(found, ["kind", "value"], "left_semi")


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``base`` and ``spans`` to rows with a ``text``: identifiers in fixed formats, and all.

    Each is an array of (start, kind, end, value), ordered by start, then kind; kind is the place
    in KINDS and places are code points. A loose match that overlaps a fixed one is not looked at.
    Null texts have none. Copies of a text share their results, so repeated rows and missing ids do no harm.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hint = text.rlike("|".join(LOOSE_HINTS.values()))
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    apart = lambda s: ~F.exists("_base", lambda b: meet(s, b))
    # A string that holds a possible identifier of the same kind says nothing against that kind.
    refuted = lambda s: apart(s) & ~F.exists("_loose", lambda m: (m["kind"] == s["kind"]) & meet(s, m))
    in_state = lambda spans, state: F.transform(spans, lambda s: F.struct(s.alias("s"), F.lit(state).alias("state")))
    own = docs.select("text").where(F.col("text").rlike("|".join((*HINTS.values(), *LOOSE_HINTS.values())))).withColumns(
        {"_base": base_spans(text), "_loose": loose_spans(text), "_rejected": rejected_spans(text)})
    spans = own.select("text", F.xxhash64("text").alias("key"), F.explode(F.concat(
        in_state("_base", "known"), in_state(F.filter("_loose", apart), "unknown"), in_state(F.filter("_rejected", refuted), "rejected"))).alias("m"))
    before = F.substring("text", F.greatest(F.col("m.s.start") - 79, F.lit(1)).cast("int"), F.least(F.col("m.s.start"), F.lit(80)).cast("int"))
    context = F.lower(F.regexp_replace(F.regexp_extract(before, r"(\S{1,30}\s{1,3}\S{1,30})\s{0,3}$", 1), "[0-9]", "0"))
    mentions = stored(spans.select("key", "m.state", "m.s.*", context.alias("context")))
    added = discovered(mentions).groupBy("key").agg(F.collect_set(F.struct("start", "kind", "end", "value")).cast(SPAN).alias("_added"))
    based = docs.withColumn("_base", base_spans(text))
    # Only texts with a loose match can gain spans, so only they meet the table of new ones.
    gaining = based.where(hint).withColumn("key", F.xxhash64("text")).join(added, "key", "left")
    every = F.array_sort(F.concat("_base", F.coalesce("_added", F.array().cast(SPAN))))
    names = docs.columns
    return gaining.select(*names, F.col("_base").alias("base"), every.alias("spans")).union(
        based.where(~hint).select(*names, F.col("_base").alias("base"), F.col("_base").alias("spans")))


def as_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id, counts by kind, base_sha256 and spans.

    The counts and the digest cover the fixed formats; ``spans`` lists all identifiers.
    """
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("bigint")
    return with_personal_data(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")).select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(as_list(F.col("base")), 256).alias("base_sha256"), as_list(F.col("spans")).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    last = lambda block: F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), F.lit(0))
    piece = lambda value, start, stop: F.substring(value, (start + 1).cast("int"), (stop - start).cast("int"))

    def fill(block: Column, before: Column) -> Column:
        """The part of the text from ``before``, where the blocks before end, to the end of this block."""
        def step(so_far: Column, s: Column) -> Column:
            at, out = so_far["at"], so_far["out"]
            inside = F.struct(F.greatest(at, s["end"]).alias("at"), out.alias("out"), so_far["part"].alias("part"))
            return F.when(s["start"] < at, inside).otherwise(F.struct(
                s["end"].alias("at"), F.concat(out, piece(so_far["part"], at - before, s["start"] - before), F.element_at(names, s["kind"] + 1)).alias("out"),
                so_far["part"].alias("part")))

        start = F.struct(before.alias("at"), F.lit("").alias("out"), piece(text, before, F.greatest(before, last(block))).alias("part"))
        return F.aggregate(block, start, step, lambda end: end["out"])

    done = F.concat(F.array_join(_in_blocks(spans, last, F.greatest, fill), ""), piece(text, last(spans), F.char_length(text)))
    return F.when(F.size(spans) > 0, done).otherwise(text)
