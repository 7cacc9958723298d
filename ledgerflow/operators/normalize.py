"""Reducing raw rows to expense lines, and projecting the registry for enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.functions.periods import period_from_path
from ledgerflow.functions.tax_ids import digits_only
from ledgerflow.functions.text import blank_to_null

# Expense accounts: every account code under these prefixes, parents and children alike.
EXPENSE_ACCOUNT_PREFIXES = ("41", "42")

# Paths and periods of so many archives take some ten megabytes.
BROADCAST_ARCHIVES = 100_000

PLACEHOLDER_NAME_PREFIX = "Operadora "


def account_matches(account: Column, prefixes: Sequence[str]) -> Column:
    trimmed = F.trim(account)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | trimmed.startswith(p)
    return F.coalesce(cond, F.lit(False))


def placeholder_name(entity_id: Column) -> Column:
    return F.concat(F.lit(PLACEHOLDER_NAME_PREFIX), entity_id)


def with_archive_period(
    rows: DataFrame, path_column: str = "archive_path", how: str = "inner", large: bool = False
) -> DataFrame:
    """Add ``year`` and ``quarter`` from the archive path by the naming rules.

    The rules run once per distinct path (one per archive, a tiny table next
    to the lines) and are joined back. ``how='inner'`` drops rows whose path
    gives no period. For ``large`` rows the paths are counted first, and up to
    ``BROADCAST_ARCHIVES`` of them are broadcast, so the rows aren't shuffled.
    """
    # The rules are evaluated as an aggregate over the distinct paths, and the
    # join key is derived from the path: so filters on the period - written
    # here or inferred from later joins on year and quarter - stop at this
    # table instead of being copied onto every row of the scan.
    distinct_paths = rows.select(path_column).distinct()
    periods = distinct_paths.groupBy(path_column).agg(
        F.first(period_from_path(F.col(path_column))).alias("_period")
    ).select(
        F.concat(F.col(path_column), F.lit("/")).alias("_path_key"),
        F.col("_period.year").alias("year"),
        F.col("_period.quarter").alias("quarter"),
    )
    if how == "inner":
        periods = periods.filter(F.col("year").isNotNull())
    if large and distinct_paths.limit(BROADCAST_ARCHIVES + 1).count() <= BROADCAST_ARCHIVES:
        periods = F.broadcast(periods)
    key = F.concat(F.col(path_column), F.lit("/"))
    joined = rows.join(periods, key == F.col("_path_key"), how)
    return joined.drop("_path_key")


def _expense_lines(lines: DataFrame, prefixes: Sequence[str], value_column: str, account_length: int | None) -> DataFrame:
    keep = account_matches(F.col("cd_conta_contabil"), prefixes)
    if account_length is not None:
        keep = keep & (F.length(F.trim(F.col("cd_conta_contabil"))) == account_length)
    entity_id = F.trim(F.col("reg_ans"))
    return lines.filter(keep).withColumns({"entity_id": entity_id, "amount": parse_amount(F.col(value_column))})


def ledger_archive_totals(
    lines: DataFrame,
    prefixes: Sequence[str] = EXPENSE_ACCOUNT_PREFIXES,
    value_column: str = "vl_saldo_final",
    account_length: int | None = None,
) -> DataFrame:
    """Staged ledger lines -> one total per registry id and archive, with the archive's period.

    Lines are summed where they are read; the naming rules then run on a few rows per operator. The
    period is a generated row, which keeps filters on it off the scan.
    """
    kept = _expense_lines(lines, prefixes, value_column, account_length)
    totals = kept.groupBy("entity_id", "archive_path").agg(F.sum("amount").alias("amount"))
    period = F.inline(F.array(period_from_path(F.col("archive_path"))))
    return totals.select("entity_id", "amount", period).filter(F.col("year").isNotNull()).select(
        "entity_id", placeholder_name(F.col("entity_id")).alias("name"), "year", "quarter", "amount"
    )


def normalize_ledger(
    lines: DataFrame,
    prefixes: Sequence[str] = EXPENSE_ACCOUNT_PREFIXES,
    value_column: str = "vl_saldo_final",
    account_length: int | None = None,
) -> DataFrame:
    """Staged ledger lines -> expense lines (registry id, placeholder name, period, amount).

    Keeps lines on the expense accounts whose archive path yields a period.
    ``account_length`` optionally keeps a single account depth, so parent and
    child balances are not both summed.
    """
    kept = _expense_lines(lines, prefixes, value_column, account_length)
    return with_archive_period(kept, large=True).select(
        "archive_path",
        "member_name",
        "line_no",
        "entity_id",
        placeholder_name(F.col("entity_id")).alias("name"),
        "year",
        "quarter",
        "amount",
    )


def normalize_registry(registry: DataFrame) -> DataFrame:
    """Registry projection for enrichment: digits-only tax id, registry id, category, state, file order."""
    tax_id = digits_only(F.col("cnpj"))
    return registry.select(
        F.col("line_no").alias("seq"),
        tax_id.alias("tax_id"),
        blank_to_null(F.col("registro_operadora")).alias("registry_id"),
        blank_to_null(F.col("modalidade")).alias("category"),
        blank_to_null(F.col("uf")).alias("state"),
    ).filter(F.col("tax_id").isNotNull() & (F.col("tax_id") != ""))
