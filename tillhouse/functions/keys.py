"""Deterministic surrogate keys.

A key is the lowercase hex MD5 of '<platform>|<entity>|<id>', or of
'<platform>|site=<site>|<entity>|<id>' for ids that are unique only within a site. Ids are
written as plain integers, and a NULL part makes the key NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def source_key(platform: str, entity: str, source_id: Column | str, scope: Column | str | None = None) -> Column:
    """MD5 key of one source record, scoped by site when scope is given."""
    if scope is None:
        return F.md5(F.concat(F.lit(f"{platform}|{entity}|"), _text(source_id)))
    return F.md5(F.concat(F.lit(f"{platform}|site="), _text(scope), F.lit(f"|{entity}|"), _text(source_id)))


def packed(key: Column | str) -> Column:
    """A key in half its bytes, for a shuffle; different keys stay different, whatever their text.

    An MD5 key becomes its 16 bytes. Any other text is kept behind so many spaces that it is always longer.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.rlike("^[0-9a-f]{32}$"), F.unhex(k)).otherwise(F.encode(F.concat(F.lit(" " * 17), k), "UTF-8"))


def unpacked(key: Column | str) -> Column:
    """The key that ``packed`` was given."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.length(k) == 16, F.lower(F.hex(k))).otherwise(F.substring(F.decode(k, "UTF-8"), 18, 2**31 - 1))


def scoped_id(scope: Column | str, source_id: Column | str) -> Column:
    """'<site>-<id>' text for tracing a site-scoped id; NULL when a part is NULL."""
    return F.concat(_text(scope), F.lit("-"), _text(source_id))


def person_key(email: Column | str, customer_key: Column | str) -> Column:
    """Same cleaned email, same person; a record with no usable email is its own person."""
    e, k = _text(email), _text(customer_key)
    return F.when(e.isNotNull(), F.md5(F.concat(F.lit("email|"), e))).otherwise(
        F.md5(F.concat(F.lit("unmatched|"), k)))
