"""Parsing amount text with a decimal comma into money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"

# Characters deleted before parsing: the letter R, the dollar sign and white space, Unicode's included.
CURRENCY_NOISE = r"[R$\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# An optionally signed decimal number with at most one dot.
READABLE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A pt-BR number with thousands dots and a decimal comma, such as 1.234.567,89.
GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]*)?$"


def _number_text(raw: Column, grouping: bool) -> Column:
    text = F.regexp_replace(raw, CURRENCY_NOISE, "")
    if grouping:
        text = F.when(text.rlike(GROUPED_NUMBER), F.translate(text, ".", "")).otherwise(text)
    return F.translate(text, ",", ".")


def _parsed(raw: Column, grouping: bool) -> Column:
    text = _number_text(raw, grouping)
    # The cast rounds half-up to cents; it is null when the number does not fit.
    return F.when(text.rlike(READABLE_NUMBER), text.try_cast(MONEY))


def parse_amount(raw: Column, grouping: bool = False) -> Column:
    """Money (decimal(15,2), rounded half-up) from amount text; unreadable text gives 0.

    With ``grouping`` a pt-BR number with thousands dots is read too.
    """
    return F.coalesce(_parsed(raw, grouping), F.lit(0).cast(MONEY))


def amount_unparsed(raw: Column, grouping: bool = False) -> Column:
    """True for non-empty amount text that ``parse_amount`` could not read."""
    non_empty = raw.isNotNull() & (F.trim(raw) != "")
    return F.coalesce(non_empty & _parsed(raw, grouping).isNull(), F.lit(False))
