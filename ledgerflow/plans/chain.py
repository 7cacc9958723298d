"""The shared derivations from a folder of input tables, as lazy DataFrames.

Stage one turns staged ledger lines into consolidated expense per operator
and quarter; stage two validates, enriches and summarises them; stage three
builds the published operators, expenses and summaries tables. The report
jobs in ``plans.jobs`` start from these frames; nothing here writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import clean_expenses
from ledgerflow.operators.consolidate import consolidate_by_entity
from ledgerflow.operators.normalize import ledger_archive_totals, normalize_registry
from ledgerflow.operators.quality import name_conflicts, with_record_flags
from ledgerflow.operators.registry import (
    add_missing_operators,
    attach_tax_ids,
    clean_operators,
    dedupe_registry,
    registry_lookup,
    upsert_operators,
)
from ledgerflow.operators.summaries import enrich, summarize_cumulative
from ledgerflow.tables import read_table

# Registry columns the jobs read; the scan prunes the rest (address, contacts).
REGISTRY_COLUMNS = ("registro_operadora", "cnpj", "razao_social", "modalidade", "uf", "line_no")
LEDGER_COLUMNS = ("archive_path", "member_name", "line_no", "reg_ans", "cd_conta_contabil", "vl_saldo_final")


def ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_lines").select(*LEDGER_COLUMNS)


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "operator_registry").select(*REGISTRY_COLUMNS)


def consolidate_staged_lines(lines: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Staged ledger lines -> expense per registry id and quarter, resolved to tax id and legal name."""
    return consolidate_by_entity(ledger_archive_totals(lines), registry_lookup(registry_rows))


def consolidated(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate_staged_lines(ledger_lines(spark, folder), registry(spark, folder))


def expenses(spark: SparkSession, folder: str) -> DataFrame:
    """The expenses table's rows."""
    return clean_expenses(consolidated(spark, folder))


def operators(spark: SparkSession, folder: str) -> DataFrame:
    """The operators table built from the registry alone (first load)."""
    return upsert_operators(None, clean_operators(registry(spark, folder)))


def operators_with_stubs(spark: SparkSession, folder: str) -> DataFrame:
    """The operators table after stubs for expense ids the registry lacks."""
    return add_missing_operators(operators(spark, folder), expenses(spark, folder))


def flagged(consolidated_rows: DataFrame) -> DataFrame:
    """Consolidated rows with record flags and the name-conflict flag."""
    conflicts = name_conflicts(consolidated_rows)
    rows = with_record_flags(consolidated_rows).join(conflicts, "tax_id", "left")
    return rows.withColumn("name_conflict", F.coalesce(F.col("name_conflict"), F.lit(False)))


def enriched(consolidated_rows: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Validated rows enriched from the first-row-per-tax-id registry."""
    return enrich(with_record_flags(consolidated_rows), dedupe_registry(normalize_registry(registry_rows)))


def aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two's summaries per exact name and state."""
    return summarize_cumulative(enriched(consolidated(spark, folder), registry(spark, folder)))


def summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries table's rows: aggregates with a recovered tax id and ``n_quarters``."""
    attached = attach_tax_ids(aggregates(spark, folder), operators(spark, folder))
    return attached.withColumn("n_quarters", F.col("n_rows"))
