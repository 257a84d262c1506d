"""Splitting texts into pre-tokens and reading byte-pair vocabularies.

Byte-pair encoding never merges across pre-tokens, so a text's tokens are its pre-tokens'
tokens in order. The splitting is a Spark expression; encoders only ever see single words.
"""

from __future__ import annotations

import base64
import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabularies, as their documentation gives it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def pretokens(text: Column, specials: tuple[str, ...] = ()) -> Column:
    """Array of the text's pre-tokens in order; null and empty texts give an empty array.

    Each string in ``specials`` found in the text is a pre-token of its own. A text holding a
    character that the JVM's Unicode tables don't know stays in one piece, to be split by the
    encoder, whose tables may be newer.
    """
    text = F.coalesce(text, F.lit(""))
    # (?U) gives \s the Unicode meaning that the tokenizer libraries use.
    words = lambda part: F.regexp_extract_all(part, F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))
    out = F.when(text.rlike(r"\p{Cn}"), F.array(text))
    if specials:
        # Each special string starts a part of its own, and so does the text after it.
        edge = "(?=" + "|".join(map(re.escape, specials)) + ")|(?<=" + "|".join(map(re.escape, specials)) + ")"
        parts = F.split(text, edge, -1)
        out = out.when(text.rlike("|".join(map(re.escape, specials))), F.flatten(F.transform(
            parts, lambda part: F.when(part.isin(*specials), F.array(part)).otherwise(words(part)))))
    return out.otherwise(words(text))


def _byte_of_printable() -> dict[str, int]:
    """The byte that each character of a JSON byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 up.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ranks, and special tokens with their ids, of a vocabulary file.

    Reads rank files (``.tiktoken``) and byte-level BPE files of the tokenizers library (``.json``).
    """
    if not path.endswith(".json"):
        with open(path, "rb") as f:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}, {}
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = _byte_of_printable()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in specials}
    return ranks, specials
