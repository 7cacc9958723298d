"""From landed ZIP archives to consolidated expense per operator and quarter.

Archives are expanded once into a staged members table; profiling, field
splitting, header resolution and normalisation read that table. Ledger-layout
members carry registry ids, resolved through the registry lookup; generic
members carry tax ids (masked or plain) and legal names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import period_from_path
from ledgerflow.functions.tax_ids import digits_only
from ledgerflow.operators.consolidate import TOTAL, consolidate_by_entity
from ledgerflow.operators.layouts import layout_places, normalize_generic, normalize_landed_ledger, picked_fields, resolve_columns
from ledgerflow.operators.normalize import normalize_ledger
from ledgerflow.operators.registry import registry_lookup
from ledgerflow.plans import chain
from ledgerflow.session import run_folder
from ledgerflow.sources.archives import (
    delimited_members,
    expand_archives,
    profile_files,
    scan_archives,
    split_records,
    stage_members,
    unquote,
)
from ledgerflow.sources.listing import archive_catalog, latest_periods, listing_links, require_periods
from ledgerflow.sources.workbooks import SHEET_SCHEMA, read_workbooks, sheet_records, workbook_profiles
from ledgerflow.tables import read_table


def distinct_archives(archives: DataFrame) -> DataFrame:
    """One archive per quarter and content (the smallest id), so a file landed twice is read once.

    Equal bytes under two quarters are two filings. Archives whose name gives no period are left out.
    """
    period = period_from_path(F.col("archive_path"))
    keys = archives.select("archive_id", period.alias("_period"), F.sha2(F.col("content"), 256).alias("_digest"))
    keys = keys.filter(F.col("_period.year").isNotNull())
    first = keys.groupBy("_period", "_digest").agg(F.min("archive_id").alias("archive_id"))
    return archives.join(first.select("archive_id"), "archive_id", "left_semi")


@dataclass
class Landed:
    """What a staged members table holds; ``records`` have the texts of an expense line and the archive's period."""

    members: DataFrame
    workbooks: DataFrame
    manifest: DataFrame
    layouts: DataFrame
    records: DataFrame


def landed(members: DataFrame, work: str) -> Landed:
    """All derived frames of a staged members table. Workbooks are parsed once, into ``work``."""
    read_workbooks(members).write.mode("overwrite").parquet(f"{work}/workbooks")
    workbooks = members.sparkSession.read.schema(SHEET_SCHEMA).parquet(f"{work}/workbooks")
    headers = profile_files(delimited_members(members)).select("archive_id", "member", "columns")
    # Layout and period are worked out once per piece, not per line.
    kept = ("archive_id", "archive_path", "member", "member_no", "period", "at")
    known = {"period": period_from_path(F.col("archive_path")), "at": layout_places(F.col("columns"))}
    lines = split_records(delimited_members(members).withColumns(known), *kept)
    texts = picked_fields(lines.filter(F.col("n_fields") <= F.size("columns")), unquote)
    records = texts.unionByName(picked_fields(sheet_records(workbooks.withColumns(known), *kept)))
    return Landed(
        members,
        workbooks,
        scan_archives(members),
        resolve_columns(headers.unionByName(workbook_profiles(workbooks))),
        records.withColumns({"year": F.col("period.year"), "quarter": F.col("period.quarter")}).drop("period"),
    )


def problems(parts: Landed) -> DataFrame:
    """``archive_id, archive_path, member, problem, detail``: what of the landed archives gives no lines, and why."""
    def rows(frame: DataFrame, problem: str, detail: str) -> DataFrame:
        return frame.select("archive_id", "archive_path", "member", F.lit(problem).alias("problem"), F.col(detail).alias("detail"))

    unread = parts.manifest.filter("error is not null")
    paths = parts.manifest.select("archive_id", "archive_path").distinct()
    headers = F.concat_ws(", ", "id_col", "name_col", "value_col")
    unplaced = parts.layouts.filter("layout = 'none'").join(paths, "archive_id").withColumn("found", headers)
    undated = parts.manifest.filter("error is null and year is null").withColumn("found", F.lit(None).cast("string"))
    return (
        rows(unread.filter("member is null"), "unreadable archive", "error")
        .unionByName(rows(unread.filter("member is not null"), "unreadable member", "error"))
        .unionByName(rows(parts.workbooks.filter("error is not null"), "unreadable workbook", "error"))
        .unionByName(rows(unplaced, "no usable layout", "found"))
        .unionByName(rows(undated, "no period", "found"))
    )


def staged_members(spark: SparkSession, folder: str, dedupe: bool = False, work: str | None = None) -> DataFrame:
    """Expand the landed archives of ``folder`` into a staged members table (written once per run)."""
    archives = read_table(spark, folder, "ledger_archives")
    if dedupe:
        archives = distinct_archives(archives)
    return stage_members(expand_archives(archives), f"{work or run_folder(spark, 'members')}/members")


def landed_expense_lines(parts: Landed) -> tuple[DataFrame, DataFrame]:
    """(ledger-layout lines, generic-layout lines) of the landed members."""
    return normalize_landed_ledger(parts.records), normalize_generic(parts.records)


def consolidate_landed(ledger_lines: DataFrame, generic_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Expense per entity and quarter: registry ids resolved by the lookup, tax ids kept as digits."""
    by_registry = consolidate_by_entity(ledger_lines, registry_lookup(registry))
    generic = generic_lines.filter(F.col("entity_id").isNotNull() & (F.col("entity_id") != ""))
    by_tax_id = generic.groupBy("entity_id", "name", "year", "quarter").agg(
        F.sum("amount").cast(TOTAL).alias("amount")
    ).select("entity_id", digits_only(F.col("entity_id")).alias("tax_id"), "name", "year", "quarter", "amount")
    return by_registry.unionByName(by_tax_id)


def ingest_landed_archives(spark: SparkSession, folder: str, n_periods: int | None = None) -> DataFrame:
    """All landed archives, consolidated per operator and quarter.

    With ``n_periods``, only those of the newest listed quarters; stops with
    ``ShortfallError`` when the listing has fewer.
    """
    work = run_folder(spark, "ingest")
    parts = landed(staged_members(spark, folder, dedupe=True, work=work), work)
    if n_periods is not None:
        catalog = archive_catalog(listing_links(read_table(spark, folder, "listing_pages")))
        wanted = require_periods(latest_periods(catalog, n_periods), n_periods).select("year", "quarter")
        parts.records = parts.records.join(wanted, ["year", "quarter"], "left_semi")
    ledger_lines, generic_lines = landed_expense_lines(parts)
    return consolidate_landed(ledger_lines, generic_lines, chain.registry(spark, folder))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised expense lines of the staged ledger lines and of every landed member, duplicates kept."""
    staged = normalize_ledger(chain.ledger_lines(spark, folder)).select(
        F.lit("staged").alias("source"),
        F.lit(None).cast("bigint").alias("archive_id"),
        "archive_path",
        F.col("member_name").alias("member"),
        F.col("line_no").cast("bigint").alias("line_no"),
        "entity_id",
        "name",
        "year",
        "quarter",
        "amount",
    )
    work = run_folder(spark, "union")
    parts = landed(staged_members(spark, folder, work=work), work)
    ledger_lines, generic_lines = landed_expense_lines(parts)
    landed_rows = ledger_lines.withColumn("source", F.lit("landed_ledger")).unionByName(
        generic_lines.withColumn("source", F.lit("landed_generic"))
    )
    return staged.unionByName(
        landed_rows.select(
            "source",
            "archive_id",
            "archive_path",
            "member",
            F.col("line_no").cast("bigint").alias("line_no"),
            "entity_id",
            "name",
            "year",
            "quarter",
            "amount",
        )
    )
