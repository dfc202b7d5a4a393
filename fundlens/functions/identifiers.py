"""Structure and check-digit tests for ISIN and SEDOL codes, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISIN: two letters, nine letters or digits, one check digit.
ISIN_SHAPE = "^[A-Z]{2}[0-9A-Z]{9}[0-9]$"

# SEDOL: six digits or consonants, one check digit.
SEDOL_SHAPE = "^[0-9BCDFGHJKLMNPQRSTVWXYZ]{6}[0-9]$"

# Weights of the first six SEDOL characters.
SEDOL_WEIGHTS = [1, 3, 1, 7, 3, 9]


def _char_value(c: Column) -> Column:
    """A digit's own value; a letter's alphabet position plus 9 (A=10 ... Z=35)."""
    return F.when(c.rlike("^[0-9]$"), c.try_cast("int")).otherwise(F.ascii(c) - 55)


def isin_is_valid(code: Column) -> Column:
    """True when the (already normalised) code has ISIN structure and a correct check digit.

    Letters become 10..35; over the resulting digit string, from the right,
    every other digit starting with the rightmost is doubled and the digits of
    the products are summed; check = (10 - sum mod 10) mod 10.
    """
    payload = F.split(F.substring(code, 1, 11), "", -1)
    digit_string = F.array_join(F.transform(payload, lambda c: _char_value(c).cast("string")), "")
    reversed_digits = F.split(F.reverse(digit_string), "", -1)
    contributions = F.transform(
        reversed_digits,
        lambda d, i: F.when(
            i % 2 == 0, F.floor(d.try_cast("int") * 2 / 10) + (d.try_cast("int") * 2) % 10
        ).otherwise(d.try_cast("int")),
    )
    total = F.aggregate(contributions, F.lit(0).cast("long"), lambda acc, x: acc + x)
    check = (10 - total % 10) % 10
    return F.coalesce(
        code.rlike(ISIN_SHAPE) & (check == F.substring(code, 12, 1).try_cast("int")), F.lit(False)
    )


def sedol_is_valid(code: Column) -> Column:
    """True when the (already normalised) code is a 7-character SEDOL with a correct check digit."""
    total = None
    for position, weight in enumerate(SEDOL_WEIGHTS, start=1):
        term = _char_value(F.substring(code, position, 1)) * weight
        total = term if total is None else total + term
    check = (10 - total % 10) % 10
    shaped = code.rlike(SEDOL_SHAPE)
    return F.coalesce(
        shaped & F.when(shaped, check == F.substring(code, 7, 1).try_cast("int")), F.lit(False)
    )
