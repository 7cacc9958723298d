"""Column-cleaning jobs over whole tables: amounts, tax ids, quarter labels, expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import MONEY, amount_unparsed, parse_amount
from ledgerflow.functions.display import brl_currency, compact_amount, mask_tax_id
from ledgerflow.functions.periods import (
    period_label,
    quarter_label,
    quarter_of_label,
)
from ledgerflow.functions.tax_ids import digits_only, loader_form
from ledgerflow.functions.text import blank_to_null
from ledgerflow.operators.normalize import with_archive_period

# Name stored when an operator's legal name is missing.
UNKNOWN_NAME = "NÃO INFORMADO"

FOURTEEN_DIGITS = r"^[0-9]{14}$"


def clean_amounts(lines: DataFrame, column: str = "vl_saldo_final", grouping: bool = False) -> DataFrame:
    """Parse an amount column into money; unreadable text gives 0 and sets ``unparsed``.

    ``grouping=True`` also reads pt-BR thousands dots (``1.234,56``), which the
    default rule leaves unreadable.
    """
    raw = F.col(column)
    return lines.select(
        "archive_path",
        "member_name",
        "line_no",
        raw.alias("raw"),
        parse_amount(raw, grouping).alias("amount"),
        amount_unparsed(raw, grouping).alias("unparsed"),
    )


def clean_tax_ids(registry: DataFrame, column: str = "cnpj") -> DataFrame:
    """Both tax-id cleaning rules side by side: digits only, and the loader's punctuation removal."""
    c = F.col(column)
    return registry.select(
        "line_no",
        c.alias("cnpj"),
        digits_only(c).alias("digits_only"),
        loader_form(c).alias("loader_form"),
    )


def clean_periods(lines: DataFrame) -> DataFrame:
    """Quarter labels of member folders (``1T2021/...``) as ``nT``, the quarter number and ``YYYY-Qn``."""
    raw = F.substring_index(F.col("member_name"), "/", 1)
    per_path = lines.select("archive_path", raw.alias("raw")).distinct()
    labels = with_archive_period(per_path, how="left").select("raw", "year").distinct()
    label = quarter_label(F.col("raw"))
    quarter = quarter_of_label(label)
    return labels.select(
        "raw",
        "year",
        label.alias("label"),
        quarter.alias("quarter"),
        period_label(F.col("year"), quarter).alias("period"),
    )


def clean_expenses(consolidated: DataFrame) -> DataFrame:
    """Expenses for the published table: 14-digit loader-form ids only, default names, typed columns.

    Unresolved registry ids are dropped here; zero and negative amounts stay.
    """
    tax_id = loader_form(F.col("tax_id"))
    return consolidated.select(
        tax_id.alias("tax_id"),
        F.coalesce(blank_to_null(F.col("name")), F.lit(UNKNOWN_NAME)).alias("name"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("amount").try_cast(MONEY).alias("amount"),
    ).filter(F.col("tax_id").rlike(FOURTEEN_DIGITS))


def format_report(expenses: DataFrame) -> DataFrame:
    """Display columns for exported expenses: masked tax id, pt-BR currency and compact amount."""
    return expenses.select(
        "tax_id",
        "year",
        "quarter",
        "amount",
        mask_tax_id(F.col("tax_id")).alias("tax_id_display"),
        brl_currency(F.col("amount")).alias("amount_display"),
        compact_amount(F.col("amount")).alias("compact"),
    )
