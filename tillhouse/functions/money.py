"""Money expressions: units, signs and exact rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of currencies that do not use two (ISO 4217); every other currency uses two.
CURRENCY_DECIMALS = {"JPY": 0, "KRW": 0, "BHD": 3, "KWD": 3, "OMR": 3}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minor_to_major(c: Column | str) -> Column:
    """Minor units (cents) to major units, exactly: 1999 gives 19.99."""
    return (_col(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(12,2)")


def currency_places(currency: Column | str) -> Column:
    """Number of decimals a currency uses."""
    expr = F.lit(2)
    for code, places in CURRENCY_DECIMALS.items():
        expr = F.when(_col(currency) == code, F.lit(places)).otherwise(expr)
    return expr


def minor_to_major_by_currency(c: Column | str, currency: Column | str) -> Column:
    """Minor units to major units with each currency's own number of decimals, exactly."""
    places = currency_places(currency)
    factor = (F.when(places == 0, F.lit(Decimal("1.000")))
              .when(places == 3, F.lit(Decimal("0.001")))
              .otherwise(F.lit(Decimal("0.010"))))
    return (_col(c).cast("decimal(20,0)") * factor).cast("decimal(15,3)")


def signed_by_direction(direction: Column | str, value: Column | str) -> tuple[Column, Column]:
    """(payment_type, amount) of a positive value plus a direction.

    'IN' is a collection of +value and 'OUT' a refund of -value. Any other direction,
    including NULL or another case, is -value with a NULL type.
    """
    d, v = _col(direction), _col(value)
    ptype = F.when(d == "IN", F.lit("collection")).when(d == "OUT", F.lit("refund"))
    amount = F.when(d == "IN", v).otherwise(-v)
    return ptype, amount


def type_by_sign(amount: Column | str) -> Column:
    """A negative amount is a refund; anything else, zero and NULL included, a collection."""
    return F.when(_col(amount) < 0, F.lit("refund")).otherwise(F.lit("collection"))


def percent_half_up(part: Column | str, whole: Column | str, decimals: int = 1) -> Column:
    """100 * part / whole rounded half up to some decimals, in integer arithmetic, as a double."""
    scale = 10 ** decimals
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    num, den = 2 * 100 * scale * p + w, 2 * w
    # floor(num / den) for non-negative integers, kept exact: (num - num % den) / den.
    steps = ((num - num % den) / den).cast("long")
    return (steps / F.lit(float(scale))).cast("double")
