"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.settings import PLACEHOLDER_EMAILS

# Leading or trailing characters of the Unicode space-separator class (space, U+00A0, ...).
# Tabs and line breaks are not space separators and stay.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators; keep case and tabs."""
    return F.regexp_replace(_col(c), _EDGE_SPACES, "")


def clean_email(c: Column | str, placeholders: tuple[str, ...] = PLACEHOLDER_EMAILS) -> Column:
    """Trim and lowercase an email; empty text and placeholder addresses become NULL.

    No syntax validation happens: anything else that survives trimming is kept.
    """
    e = F.lower(strip_spaces(c))
    return F.when((e == "") | e.isin(*[p.lower() for p in placeholders]), F.lit(None).cast("string")).otherwise(e)


def fold_name(c: Column | str) -> Column:
    """Name as compared across records: trimmed of space separators and lowercased."""
    return F.lower(strip_spaces(c))
