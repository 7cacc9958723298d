"""Text folding and search matching as Column expressions."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode combining diacritical marks, left behind by decomposed accents.
COMBINING_MARKS = "[̀-ͯ]"

# Lower-case letters that decompose into one letter and such marks, and that letter, position by position.
_LETTERS = [(chr(code), unicodedata.normalize("NFD", chr(code))) for code in range(0xC0, 0x2000) if chr(code).lower() == chr(code)]
_LETTERS = [(letter, parts[0]) for letter, parts in _LETTERS if re.fullmatch(f".{COMBINING_MARKS}+", parts)]
ACCENTED = "".join(letter for letter, _ in _LETTERS)
PLAIN = "".join(plain for _, plain in _LETTERS)

# An escape character no search term uses, so '\' in a term stays literal.
LIKE_ESCAPE = "\u0001"


def blank_to_null(c: Column) -> Column:
    """Trim spaces; empty text becomes null."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def fold(c: Column) -> Column:
    """Lower case without accents; composed and decomposed forms fold alike."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, PLAIN), COMBINING_MARKS, "")


def contains_pattern(text: Column, term: Column) -> Column:
    """Folded ``text`` contains folded ``term``; '%' in the term is any run, '_' any one character.

    Null text never matches.
    """
    pattern = F.concat(F.lit("%"), fold(term), F.lit("%"))
    return F.coalesce(F.like(fold(text), pattern, F.lit(LIKE_ESCAPE)), F.lit(False))


def strip_id_punctuation(c: Column) -> Column:
    """Remove '.', '/' and '-' (the tax-id mask characters)."""
    return F.translate(c, "./-", "")
