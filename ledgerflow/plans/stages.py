"""The three batch stages as runnable jobs that leave their outputs behind.

Stage one consolidates staged ledger lines and exports them; stage two
validates, enriches and summarises and exports the aggregates; stage three
publishes the operators, expenses and summaries tables. Each stage writes its
result as a table and reads it back, which also cuts the lineage for the next
stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import clean_expenses
from ledgerflow.operators.merges import as_summary_rows, merge_summaries
from ledgerflow.operators.normalize import account_matches, normalize_registry, with_archive_period
from ledgerflow.operators.quality import (
    enforce_contract,
    enrichment_coverage,
    expense_rules,
    load_report,
    operator_rules,
    quality_report,
    summary_rules,
)
from ledgerflow.operators.registry import add_missing_operators, attach_tax_ids, clean_operators, upsert_operators
from ledgerflow.operators.summaries import summarize_cumulative
from ledgerflow.plans import chain
from ledgerflow.sinks.export import export_csv
from ledgerflow.sinks.publish import PUBLISH_ORDER, publish_tables
from ledgerflow.sources.stage import scan_summaries_file

log = logging.getLogger(__name__)


@dataclass
class StageOne:
    consolidated: DataFrame
    export_path: str
    dropped: dict[str, int]


def dropped_line_counts(lines: DataFrame) -> DataFrame:
    """Expense-account lines left out: no period from the archive path, or no registry id."""
    on_accounts = lines.filter(account_matches(F.col("cd_conta_contabil"), ("41", "42")))
    rid = F.trim(F.col("reg_ans"))
    per_archive = on_accounts.groupBy("archive_path").agg(
        F.count("*").alias("lines"), F.count_if(rid.isNull() | (rid == "")).alias("without_id")
    )
    periods = with_archive_period(per_archive, how="left")
    return periods.agg(
        F.coalesce(F.sum(F.when(F.col("year").isNull(), F.col("lines"))), F.lit(0)).alias("no_period"),
        F.coalesce(F.sum(F.when(F.col("year").isNotNull(), F.col("without_id"))), F.lit(0)).alias("no_id"),
    )


def run_stage_one(spark: SparkSession, lines: DataFrame, registry: DataFrame, out: str) -> StageOne:
    """Consolidate, store as a table, export as compressed CSV, and count dropped lines."""
    table = f"{out}/consolidated"
    chain.consolidate_staged_lines(lines, registry).write.mode("overwrite").parquet(table)
    consolidated = spark.read.parquet(table)
    export_path = export_csv(consolidated, f"{out}/consolidated_csv")
    counts = dropped_line_counts(lines).first()
    dropped = {"no_period": counts["no_period"], "no_id": counts["no_id"]}
    log.info("stage one: dropped %s", dropped)
    return StageOne(consolidated, export_path, dropped)


@dataclass
class StageTwo:
    aggregates: DataFrame
    export_path: str
    quality: dict
    coverage: dict


def run_stage_two(spark: SparkSession, consolidated: DataFrame, registry: DataFrame, out: str) -> StageTwo:
    """Validate (flags only), enrich from the registry, summarise per name and state, export."""
    table = f"{out}/aggregates"
    enriched = chain.enriched(consolidated, registry)
    summarize_cumulative(enriched).write.mode("overwrite").parquet(table)
    aggregates = spark.read.parquet(table)
    export_path = export_csv(aggregates, f"{out}/aggregates_csv")
    quality = quality_report(chain.flagged(consolidated)).first().asDict()
    coverage = enrichment_coverage(enriched, normalize_registry(registry)).first().asDict()
    log.info("stage two: quality %s coverage %s", quality, coverage)
    return StageTwo(aggregates, export_path, quality, coverage)


@dataclass
class StageThree:
    tables: dict[str, DataFrame]
    report: DataFrame
    summary: DataFrame


def written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written under ``path`` and read back, so that later steps don't compute them again."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def check_tables(
    registry: DataFrame, consolidated: DataFrame, target: str, names: tuple[str, ...] = PUBLISH_ORDER
) -> dict[str, DataFrame]:
    """Rows of the tables ``names`` with ``accepted`` and ``reasons``, each written once under ``target``.

    An expense needs an accepted operator: a rejected one won't be in the published table.
    """
    upserted = upsert_operators(None, clean_operators(registry))
    expenses = clean_expenses(consolidated)
    operators = enforce_contract(add_missing_operators(upserted, expenses).drop("is_stub"), operator_rules())
    checked = {"operators": written(operators, f"{target}/checked/operators")}
    if "expenses" in names:
        flagged = enforce_contract(expenses, expense_rules(), parents=checked["operators"].filter("accepted"))
        checked["expenses"] = written(flagged, f"{target}/checked/expenses")
    if "summaries" in names:
        aggregates = summarize_cumulative(chain.enriched(consolidated, registry))
        summaries = merge_summaries(None, as_summary_rows(attach_tax_ids(aggregates, upserted)))
        checked["summaries"] = written(enforce_contract(summaries, summary_rules()), f"{target}/checked/summaries")
    return checked


def _accepted(checked: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: rows.filter("accepted").drop("accepted", "reasons") for name, rows in checked.items()}


def run_stage_three(registry: DataFrame, consolidated: DataFrame, target: str) -> StageThree:
    """Publish the accepted rows of the three tables by full refresh; report rejects with reasons.

    A second run with the same ``target`` replaces all that the first left there.
    """
    checked = check_tables(registry, consolidated, target)
    published = publish_tables(_accepted(checked), f"{target}/tables")
    rejects = {name: rows.filter(~F.col("accepted")) for name, rows in checked.items()}
    report = load_report({name: (published[name], rejects[name]) for name in checked})
    parts = []
    for name in checked:
        accepted = published[name].agg(F.count(F.lit(1)).alias("accepted"))
        rejected = rejects[name].agg(F.count(F.lit(1)).alias("rejected"))
        parts.append(accepted.crossJoin(rejected).select(F.lit(name).alias("table_name"), "accepted", "rejected"))
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return StageThree(published, report, summary)


def publish_from_lines(
    lines: DataFrame, registry: DataFrame, target: str, names: tuple[str, ...] = PUBLISH_ORDER
) -> dict[str, DataFrame]:
    """Consolidate once, then publish the accepted rows of the tables ``names`` (operators always)."""
    consolidated = written(chain.consolidate_staged_lines(lines, registry), f"{target}/consolidated")
    return publish_tables(_accepted(check_tables(registry, consolidated, target, names)), f"{target}/tables")


def load_summaries_file(spark: SparkSession, path: str, operators: DataFrame, target: str) -> DataFrame:
    """Load an aggregates hand-off file as the summaries table under ``target``, in place of the earlier one.

    Each group's tax id is recovered from ``operators``. Rejected lines are kept under ``target`` with their reasons.
    """
    lines = written(scan_summaries_file(spark, path), f"{target}/summary_lines")
    rejected = written(lines.filter(F.size("reasons") > 0), f"{target}/rejected_summaries")
    accepted = lines.filter(F.size("reasons") == 0).drop("reasons", "line")
    log.info("summaries file: rejected %s lines", rejected.count())
    return written(as_summary_rows(attach_tax_ids(accepted, operators)), f"{target}/summaries")
