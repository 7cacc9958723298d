"""The whole expense history: staged quarters plus every archive taken in so far, consolidated and published.

``take_in`` reads archives into a store folder that outlives the run, and reads no filing twice. A filing is an
archive's content under its quarter: a file landed again is the same filing, equal bytes for another quarter are
another. Each call adds one batch:

    totals/batch=...     sums per filing, entity and quarter
    problems/batch=...   archives and members that gave no lines, and why
    filings/batch=...    the filings of the batch, written last

A batch counts once its filings are there, so a run that was stopped leaves nothing behind that is read. Where
two runs took in one filing at the same time, the batch with the smaller name counts for it. The history is thus
the same in whatever order, and however often, archives come in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import period_from_path
from ledgerflow.operators.consolidate import TOTAL, consolidate, resolve_entities
from ledgerflow.operators.normalize import BROADCAST_ARCHIVES, ledger_archive_totals
from ledgerflow.operators.registry import registry_lookup
from ledgerflow.plans.landed import landed, landed_expense_lines, problems
from ledgerflow.plans.stages import StageThree, run_stage_three, written
from ledgerflow.sources.archives import expand_archives, stage_members
from ledgerflow.sources.stage import read_if_there

FILINGS = "filing string, archive_id long, archive_path string, batch string"
TOTALS = f"filing string, entity_id string, name string, year int, quarter int, amount {TOTAL}, batch string"
PROBLEMS = "archive_id long, archive_path string, member string, problem string, detail string, batch string"


def _filings(archives: DataFrame) -> DataFrame:
    """``filing, archive_id, archive_path``: one archive per content and quarter, the one with the smallest id."""
    period = period_from_path(F.col("archive_path"))
    keys = archives.select("archive_id", "archive_path", F.sha2("content", 256).alias("digest"), period.alias("p"))
    filing = F.concat_ws(":", "digest", "p.year", "p.quarter").alias("filing")
    return keys.select(filing, "archive_id", "archive_path").groupBy("filing").agg(
        F.min(F.struct("archive_id", "archive_path")).alias("first")
    ).select("filing", "first.*")


def take_in(archives: DataFrame, store: str) -> int:
    """Add the archives that ``store`` doesn't hold yet; returns how many these were."""
    spark = archives.sparkSession
    batch, known = uuid.uuid4().hex, read_if_there(spark, f"{store}/filings", FILINGS)
    new = written(_filings(archives).join(known.select("filing"), "filing", "left_anti"), f"{store}/work/{batch}/filings")
    n = new.count()
    if not n:
        return 0
    ids = new.select("archive_id", "filing")
    ids = F.broadcast(ids) if n <= BROADCAST_ARCHIVES else ids
    chosen = archives.join(ids.select("archive_id"), "archive_id", "left_semi")
    work = f"{store}/work/{batch}"
    parts = landed(stage_members(expand_archives(chosen), f"{work}/members"), work)
    ledger, generic = landed_expense_lines(parts)
    sums = ledger.unionByName(generic).groupBy("archive_id", "entity_id", "name", "year", "quarter").agg(
        F.sum("amount").cast(TOTAL).alias("amount")
    )
    sums.join(ids, "archive_id").drop("archive_id").write.parquet(f"{store}/totals/batch={batch}")
    problems(parts).write.parquet(f"{store}/problems/batch={batch}")
    new.write.parquet(f"{store}/filings/batch={batch}")
    return n


def taken_in(spark: SparkSession, store: str) -> DataFrame:
    """Totals of all filings in ``store``, each filing once."""
    filings = read_if_there(spark, f"{store}/filings", FILINGS).groupBy("filing").agg(F.min("batch").alias("batch"))
    return read_if_there(spark, f"{store}/totals", TOTALS).join(filings, ["filing", "batch"], "left_semi")


def reported_problems(spark: SparkSession, store: str) -> DataFrame:
    """Archives and members in ``store`` that gave no lines, with the reason."""
    batches = read_if_there(spark, f"{store}/filings", FILINGS).select("batch").distinct()
    return read_if_there(spark, f"{store}/problems", PROBLEMS).join(batches, "batch", "left_semi").drop("batch")


def expense_history(lines: DataFrame, taken: DataFrame, registry: DataFrame) -> DataFrame:
    """Year-to-date expense per exact entity, name and quarter over staged lines and taken-in totals.

    Repeated and restated lines count. Registry ids and placeholder names are then replaced by the registry's,
    without summing again: one row per sum. Lines without an id or a period are left out.
    """
    columns = ["entity_id", "name", "year", "quarter", "amount"]
    staged = ledger_archive_totals(lines).select(*columns)
    rows = staged.unionByName(taken.select(*columns)).filter(F.trim("entity_id") != "")
    resolved = resolve_entities(consolidate(rows), registry_lookup(registry))
    return resolved.select("entity_id", "tax_id", "name", "year", "quarter", "amount")


def refresh(lines: DataFrame, archives: list[DataFrame], registry: DataFrame, store: str) -> tuple[DataFrame, StageThree]:
    """Take in new archives, consolidate everything, and publish the three tables in place of the earlier ones."""
    for table in archives:
        take_in(table, store)
    rows = expense_history(lines, taken_in(lines.sparkSession, store), registry)
    rows = written(rows, f"{store}/history")
    return rows, run_stage_three(registry, rows, f"{store}/published")
