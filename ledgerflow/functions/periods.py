"""Periods (year, quarter) from archive file names, and quarter labels.

Archive names follow four naming habits, tried in order; the first that
matches decides, and a quarter outside 1-4 then rejects the name:

1. ends in digit, ``T``, four digits, ``.zip`` (any case): ``20130416_1T2012.zip``
2. is exactly digit, optional ``-``, ``trimestre.zip`` (any case): ``3-Trimestre.zip``;
   the year is the folder's
3. ends in four digits, ``_`` or ``-``, digit, optional ``_`` or ``-``,
   ``trimestre.zip`` (any case): ``2010_2_trimestre.zip``
4. ends in lower-case ``.zip`` and has a digit directly followed by ``T`` or ``t``
   (the first such): ``dados_2t_v2.zip``; the year is the folder's
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_YEAR_QUARTER_T = r"(?i)([0-9])T([0-9]{4})\.zip$"
RULE_QUARTER_TRIMESTRE = r"(?i)^([0-9])-?trimestre\.zip$"
RULE_YEAR_QUARTER_TRIMESTRE = r"(?i)([0-9]{4})[_-]([0-9])[_-]?trimestre\.zip$"
RULE_LOWER_ZIP = r"\.zip$"
RULE_DIGIT_T = r"([0-9])[Tt]"

# A folder whose last segment is a four-digit year.
FOLDER_YEAR = r"(^|/)([0-9]{4})/?$"


def _int(text: Column) -> Column:
    return F.when(text != "", text.try_cast("int"))


def folder_year(folder: Column) -> Column:
    """The year of a folder (path or URL) whose last segment is four digits, else null."""
    return _int(F.regexp_extract(folder, FOLDER_YEAR, 2))


def period_from_name(name: Column, year_of_folder: Column) -> Column:
    """struct(year, quarter) of an archive name by the four rules; null when none applies."""
    rule1 = name.rlike(RULE_YEAR_QUARTER_T)
    rule2 = name.rlike(RULE_QUARTER_TRIMESTRE)
    rule3 = name.rlike(RULE_YEAR_QUARTER_TRIMESTRE)
    rule4 = name.rlike(RULE_LOWER_ZIP) & name.rlike(RULE_DIGIT_T)
    quarter = (
        F.when(rule1, _int(F.regexp_extract(name, RULE_YEAR_QUARTER_T, 1)))
        .when(rule2, _int(F.regexp_extract(name, RULE_QUARTER_TRIMESTRE, 1)))
        .when(rule3, _int(F.regexp_extract(name, RULE_YEAR_QUARTER_TRIMESTRE, 2)))
        .when(rule4, _int(F.regexp_extract(name, RULE_DIGIT_T, 1)))
    )
    year = (
        F.when(rule1, _int(F.regexp_extract(name, RULE_YEAR_QUARTER_T, 2)))
        .when(rule2, year_of_folder)
        .when(rule3, _int(F.regexp_extract(name, RULE_YEAR_QUARTER_TRIMESTRE, 1)))
        .when(rule4, year_of_folder)
    )
    ok = quarter.between(1, 4) & year.isNotNull()
    return F.when(ok, F.struct(year.alias("year"), quarter.alias("quarter")))


def file_name_of(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Text before the last '/', empty when there is none."""
    return F.when(
        F.instr(path, "/") > 0, F.left(path, F.length(path) - F.length(file_name_of(path)) - 1)
    ).otherwise(F.lit(""))


def period_from_path(path: Column) -> Column:
    """struct(year, quarter) of an archive path ``folder/name.zip``; null when no rule gives one."""
    return period_from_name(file_name_of(path), folder_year(folder_of(path)))


def period_label(year: Column, quarter: Column) -> Column:
    """``YYYY-Qn``; null when either part is null."""
    return F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string"))


def quarter_label(raw: Column) -> Column:
    """``nT`` for the first digit 1-4 anywhere in the text; without one, the upper-cased text."""
    first = F.regexp_extract(raw, "[1-4]", 0)
    return F.when(first != "", F.concat(first, F.lit("T"))).otherwise(F.upper(raw))


def quarter_of_label(label: Column) -> Column:
    """The quarter number of an ``nT`` label (n in 1-4), else null."""
    return F.when(label.rlike("^[1-4]T$"), F.ascii(label) - F.lit(48))
