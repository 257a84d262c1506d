"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix at token boundaries.

A token is a run of ASCII letters or any other single character. A wavelet matrix over
character classes counts the tokens that begin before any place of a text, so a cut after a
given number of tokens is found by bisection, without a list of tokens.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

MARKS = ("<P>", "<S>", "<M>")
CHUNK = 4_000_000  # code points taken at a time; a longer text is taken alone

# A character's class: whether it is a letter (high bit), and whether a letter stands before it (low bit).
CONTINUES = 0b11  # only a letter behind a letter begins no token


class BitRanks:
    """Bits with the number of ones before each place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes().ljust(8 * (len(bits) // 64 + 1), b"\0"), "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, one level of bits for each of their binary digits."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit & 1).astype(bool)
            self.levels.append((digit, BitRanks(bits), len(bits) - int(np.count_nonzero(bits))))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often the symbol occurs before each place in ``at``."""
        start = np.zeros_like(at)
        for digit, bits, zeros in self.levels:
            if symbol >> digit & 1:
                start, at = zeros + bits.ones(start), zeros + bits.ones(at)
            else:
                start, at = start - bits.ones(start), at - bits.ones(at)
        return at - start


def cut_texts(texts: list[str], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, and the places (code points) of its two cuts.

    A text of n tokens is cut after ``first % (n + 1)`` and ``second % (n + 1)`` of them, the lesser first.
    """
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = ((points | 32) - 97 < 26)  # unsigned, so anything below "a" wraps round
    behind = np.concatenate([[False], letter])[:-1] if len(points) else letter
    behind[starts[starts < len(points)]] = False
    matrix = WaveletMatrix(letter.astype(np.uint8) << 1 | behind, 2)

    begun = lambda at: at - matrix.rank(CONTINUES, at)  # tokens that begin before a place
    base = begun(starts)
    n = begun(ends) - base
    cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)

    def place(tokens: np.ndarray) -> np.ndarray:
        """The last place before which exactly so many tokens of the text have begun: where the next one begins, or the end."""
        low, high = starts.copy(), ends.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            inside = begun(middle) - base <= tokens
            low, high = np.where(open_ & inside, middle, low), np.where(open_ & ~inside, middle - 1, high)
        return low - starts

    return n, place(cuts[0]), place(cuts[1])


def _in_chunks(texts: pd.Series):
    """Slices of about CHUNK code points."""
    sizes, start = np.cumsum(texts.str.len().to_numpy(np.int64)), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK, "right")))
        yield slice(start, stop)
        start = stop


@F.pandas_udf(StructType([StructField("n", LongType()), StructField("first", IntegerType()), StructField("second", IntegerType())]))
def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    parts = [np.stack(cut_texts(texts.iloc[s].tolist(), first.to_numpy()[s], second.to_numpy()[s])) for s in _in_chunks(texts)]
    found = np.concatenate(parts, axis=1) if parts else np.empty((3, 0), np.int64)
    return pd.DataFrame({"n": found[0], "first": found[1].astype(np.int32), "second": found[2].astype(np.int32)})


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    prefix, suffix, middle = (F.locate(mark, output) for mark in MARKS)
    between = lambda start, stop: F.substring(output, start + 3, stop - start - 3)
    rest = F.substring(output, middle + 3, F.char_length(output))
    return (F.when(form == "psm", F.concat(between(prefix, suffix), rest, between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), rest, between(suffix, prefix))).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One training example for every document: doc_id, n (tokens), form, prefix_chars, middle_chars and output.

    The digits of the SHA-256 of ``seed:doc_id`` decide where a text is cut and which form it takes:
    plain (the text itself), psm (prefix, suffix, middle) or spm (suffix, prefix, middle), where each
    part follows its mark. Texts that are empty or hold a mark stay plain, so ``restored`` gives every
    text back exactly. prefix_chars and middle_chars are null for plain texts.

    Null texts count as empty. Rows without a doc_id are drawn by an empty id, and rows that share
    one are cut at like token counts. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("bigint").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    text, prefix, middle = F.col("text"), F.col("cut.first"), F.col("cut.second") - F.col("cut.first")
    drawn = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
                        *[draw(i).alias(f"h{i}") for i in range(4)])
    whole = (text == "") | (F.col("h2") % 100 >= 100 - plain_percent)
    for mark in MARKS:
        whole = whole | text.contains(mark)
    cut = drawn.select("doc_id", "text", _cuts("text", "h0", "h1").alias("cut"),
                       F.when(whole, "plain").when(F.col("h3") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    p, m, s = F.substring(text, F.lit(1), prefix), F.substring(text, prefix + 1, middle), F.substring(text, F.col("cut.second") + 1, F.char_length(text))
    mark_p, mark_s, mark_m = map(F.lit, MARKS)
    cut_only = lambda value: F.when(F.col("form") != "plain", value.cast("bigint"))
    return cut.select(
        "doc_id", F.col("cut.n").alias("n"), "form", cut_only(prefix).alias("prefix_chars"), cut_only(middle).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(mark_p, p, mark_s, s, mark_m, m))
        .when(F.col("form") == "spm", F.concat(mark_s, s, mark_p, p, mark_m, m)).otherwise(text).alias("output"))
