"""Company tax id (CNPJ) cleaning and check-digit validation as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_id_punctuation

# Check-digit weights: digit 13 over digits 1-12, digit 14 over digits 1-13.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def digits_only(c: Column) -> Column:
    """Keep only the digits; null stays null."""
    return F.regexp_replace(c, "[^0-9]", "")


def loader_form(c: Column) -> Column:
    """Remove '.', '/' and '-', then surrounding spaces; null stays null."""
    return F.trim(strip_id_punctuation(c))


def _digit(c: Column, position: int) -> Column:
    # Code point arithmetic keeps the expression free of casts that could fail.
    return F.ascii(F.substring(c, position, 1)) - F.lit(48)


def _check_digit(c: Column, weights: tuple[int, ...]) -> Column:
    total = sum((_digit(c, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    d = F.lit(11) - F.pmod(total, F.lit(11))
    return F.when(d > 9, F.lit(0)).otherwise(d)


def is_valid_tax_id(c: Column) -> Column:
    """14 digits after removing non-digits, not all equal, both check digits right; never null."""
    d = digits_only(c)
    shaped = (F.length(d) == 14) & ~d.rlike(r"^(\d)\1{13}$")
    checks = (_check_digit(d, FIRST_CHECK_WEIGHTS) == _digit(d, 13)) & (
        _check_digit(d, SECOND_CHECK_WEIGHTS) == _digit(d, 14)
    )
    return F.coalesce(F.when(shaped, checks).otherwise(F.lit(False)), F.lit(False))
