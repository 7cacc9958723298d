"""One job per report: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds ``ledger_lines``, ``operator_registry``, ``api_requests``,
``listing_pages``, ``landed_files`` and ``ledger_archives`` as Parquet. Jobs
that must leave files behind (exports, published tables) write under a fresh
folder inside the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import analytics, cleaning, growth, quality, registry, reports, requests, restatements, summaries
from ledgerflow.operators.consolidate import consolidate as sum_lines
from ledgerflow.operators.consolidate import resolve_entities as resolve
from ledgerflow.operators.normalize import ledger_archive_totals
from ledgerflow.operators.normalize import normalize_ledger as ledger_expense_lines
from ledgerflow.operators.normalize import normalize_registry as registry_projection
from ledgerflow.operators.normalize import with_archive_period
from ledgerflow.plans import chain, history, landed, releases, stages
from ledgerflow.sources import archives, listing, workbooks
from ledgerflow.sources import registry as registry_source
from ledgerflow.session import run_folder
from ledgerflow.sinks.export import export_csv as csv_export
from ledgerflow.sinks.export import read_exported
from ledgerflow.sinks.publish import published_counts
from ledgerflow.sources.stage import scan_stage as stage_file
from ledgerflow.tables import read_table

SEARCH_TERM = reports.DEFAULT_TERM
# Lines staged before this time make up the release that later ones are compared with.
RELEASED_AT = datetime(2024, 7, 1, tzinfo=timezone.utc)


# Stage one: staged ledger lines to consolidated expense.


def normalize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_expense_lines(chain.ledger_lines(spark, folder))


def consolidate(spark: SparkSession, folder: str) -> DataFrame:
    return sum_lines(ledger_archive_totals(chain.ledger_lines(spark, folder)))


def registry_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_lookup(chain.registry(spark, folder))


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    totals = sum_lines(ledger_archive_totals(chain.ledger_lines(spark, folder)))
    return resolve(totals, registry.registry_lookup(chain.registry(spark, folder)))


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_amounts(read_table(spark, folder, "ledger_lines"))


def clean_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tax_ids(chain.registry(spark, folder))


def clean_periods(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_periods(chain.ledger_lines(spark, folder))


def validate_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_tax_ids(chain.registry(spark, folder))


def scan_registry(spark: SparkSession, folder: str) -> DataFrame:
    return registry_source.scan_registry(chain.registry(spark, folder))


# Stage two: validation, enrichment, summaries.


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flag_anomalies(chain.consolidated(spark, folder))


def flag_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flag_name_conflicts(chain.consolidated(spark, folder))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_records(chain.consolidated(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(chain.flagged(chain.consolidated(spark, folder)))


def normalize_registry(spark: SparkSession, folder: str) -> DataFrame:
    return registry_projection(chain.registry(spark, folder))


def dedupe_registry(spark: SparkSession, folder: str) -> DataFrame:
    return registry.dedupe_registry(registry_projection(chain.registry(spark, folder)))


def enrich(spark: SparkSession, folder: str) -> DataFrame:
    return chain.enriched(chain.consolidated(spark, folder), chain.registry(spark, folder))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    reg = chain.registry(spark, folder)
    return quality.enrichment_coverage(chain.enriched(chain.consolidated(spark, folder), reg), registry_projection(reg))


def summarize_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return chain.aggregates(spark, folder)


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.summary_totals(chain.aggregates(spark, folder))


def top_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_summaries(chain.aggregates(spark, folder))


def top_states_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_states_by_total(chain.aggregates(spark, folder))


# Stage three: the published tables.


def clean_operators(spark: SparkSession, folder: str) -> DataFrame:
    return registry.clean_operators(chain.registry(spark, folder))


def clean_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return chain.expenses(spark, folder)


def upsert_operators(spark: SparkSession, folder: str) -> DataFrame:
    return chain.operators(spark, folder)


def _file_records(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Records of all fetched registry files in the shape of the stored registry, written with the skipped files."""
    staged = stages.written(registry_source.read_registry_files(read_table(spark, folder, "registry_files")), f"{out}/pieces")
    stages.written(registry_source.skipped_files(staged), f"{out}/skipped")
    return stages.written(registry_source.registry_records(staged), f"{out}/records")


def refresh_operators_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The operators table from all fetched registry files.

    The records and the skipped files are written beside it: lookups and enrichment can read the former in place of
    the registry.
    """
    out = run_folder(spark, "registry-files")
    records = _file_records(spark, folder, out)
    return stages.written(registry.upsert_operators(None, registry.clean_operators(records)), f"{out}/operators")


def operator_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every operator's registry entry over all fetched files."""
    return registry.operator_versions(registry.clean_operators(_file_records(spark, folder, run_folder(spark, "registry-files"))))


def add_missing_operators(spark: SparkSession, folder: str) -> DataFrame:
    return chain.operators_with_stubs(spark, folder)


def attach_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return registry.attach_tax_ids(chain.aggregates(spark, folder), chain.operators(spark, folder))


def enforce_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Expense rows flagged by the expenses table's constraints; rejects are written apart."""
    flagged_rows = quality.enforce_contract(
        chain.expenses(spark, folder), quality.expense_rules(), parents=chain.operators(spark, folder)
    )
    out = run_folder(spark, "contract")
    flagged_rows.write.mode("overwrite").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejected")
    stored.filter("accepted").drop("reasons").write.mode("overwrite").parquet(f"{out}/accepted")
    return stored


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.format_report(chain.expenses(spark, folder))


# Analytic reports over the published tables.


def deaccumulate(spark: SparkSession, folder: str) -> DataFrame:
    return growth.deaccumulate(chain.expenses(spark, folder))


def period_growth(spark: SparkSession, folder: str) -> DataFrame:
    return growth.period_growth(growth.deaccumulate(chain.expenses(spark, folder)))


def top_growth(spark: SparkSession, folder: str) -> DataFrame:
    return growth.top_growth(growth.deaccumulate(chain.expenses(spark, folder)), k=5)


def growth_report_from_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw staged lines through consolidation and cleaning to the five largest growth rates."""
    return top_growth(spark, folder)


def state_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_distribution(chain.expenses(spark, folder), chain.operators_with_stubs(spark, folder))


def top_states_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_states_by_rows(chain.expenses(spark, folder), chain.operators_with_stubs(spark, folder))


def above_period_mean(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.above_period_mean(chain.expenses(spark, folder))


def above_period_mean_count(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.above_period_mean_count(analytics.above_period_mean(chain.expenses(spark, folder)))


def expense_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return growth.expense_volatility(chain.expenses(spark, folder), chain.operators(spark, folder))


def market_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.market_shares(chain.expenses(spark, folder), chain.operators(spark, folder))


def restated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.restated_lines(read_table(spark, folder, "ledger_lines"))


def double_counted_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.double_counted_expenses(chain.ledger_lines(spark, folder), restated_lines(spark, folder))


def cost_structure(spark: SparkSession, folder: str) -> DataFrame:
    """What health expense is spent on, per operator category, year and ledger account."""
    lines = read_table(spark, folder, "ledger_lines").select(*chain.LEDGER_COLUMNS, "descricao")
    known = chain.enriched(chain.consolidated(spark, folder), chain.registry(spark, folder))
    return restatements.cost_structure(lines, restated_lines(spark, folder), known.select("entity_id", "category").distinct())


# Search-service views.


def search_operators(spark: SparkSession, folder: str) -> DataFrame:
    return reports.search_operators(chain.operators(spark, folder), SEARCH_TERM)


def operator_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.operator_details(
        chain.operators_with_stubs(spark, folder), chain.summaries(spark, folder), chain.expenses(spark, folder)
    )


def expense_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expense_history(chain.expenses(spark, folder), chain.operators_with_stubs(spark, folder))


def summary_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_view(chain.summaries(spark, folder), chain.operators_with_stubs(spark, folder), SEARCH_TERM)


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_totals(
        chain.operators_with_stubs(spark, folder), chain.summaries(spark, folder), SEARCH_TERM
    )


def dashboard_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_by_state(summary_view(spark, folder))


def dashboard_top(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_top(summary_view(spark, folder), k=5)


def dashboard_document(spark: SparkSession, folder: str) -> DataFrame:
    view = summary_view(spark, folder)
    return reports.dashboard_document(
        dashboard_totals(spark, folder), reports.dashboard_top(view, k=5), reports.dashboard_by_state(view)
    )


def page_operators(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_operators(chain.operators_with_stubs(spark, folder), page=2, limit=10, term=SEARCH_TERM)


# The request log, answered in batch.


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def _published(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """The published tables that an answer reads, written once for this run."""
    return stages.publish_from_lines(
        chain.ledger_lines(spark, folder), chain.registry(spark, folder), run_folder(spark, "published"), names
    )


def answer_detail_requests(spark: SparkSession, folder: str) -> DataFrame:
    tables = _published(spark, folder, "operators", "expenses", "summaries")
    summaries_table = tables["summaries"].withColumn("n_quarters", F.col("n_quarters").cast("bigint"))
    return requests.answer_detail_requests(_requests(spark, folder), tables["operators"], summaries_table, tables["expenses"])


def answer_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    tables = _published(spark, folder, "operators", "expenses")
    return requests.answer_history_requests(_requests(spark, folder), tables["operators"], tables["expenses"])


def answer_list_requests(spark: SparkSession, folder: str) -> DataFrame:
    operators = _published(spark, folder, "operators")["operators"]
    return requests.answer_list_requests(_requests(spark, folder), operators, run_folder(spark, "pages"))


def answer_statistics_requests(spark: SparkSession, folder: str) -> DataFrame:
    tables = _published(spark, folder, "operators", "summaries")
    return requests.answer_statistics_requests(_requests(spark, folder), tables["operators"], tables["summaries"])


# Stage jobs that write their outputs under a fresh folder in the checkpoint folder.


def consolidate_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one: consolidated expense per registry id and quarter, exported as compressed CSV."""
    out = run_folder(spark, "stage-one")
    return stages.run_stage_one(spark, chain.ledger_lines(spark, folder), chain.registry(spark, folder), out).consolidated


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated rows written as compressed headed CSV and read back as text."""
    out = run_folder(spark, "export")
    path = csv_export(chain.consolidated(spark, folder), f"{out}/consolidated_csv")
    return read_exported(spark, path).select("entity_id", "tax_id", "name", "year", "quarter", "amount")


def scan_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated hand-off file read back with typed columns."""
    out = run_folder(spark, "hand-off")
    path = csv_export(chain.consolidated(spark, folder), f"{out}/consolidated_csv")
    return stage_file(spark, path)


def validate_enrich_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two: aggregates per exact name and state, exported as compressed CSV."""
    out = run_folder(spark, "stage-two")
    reg = chain.registry(spark, folder)
    consolidated_rows = stages.written(chain.consolidated(spark, folder), f"{out}/consolidated")
    return stages.run_stage_two(spark, consolidated_rows, reg, out).aggregates


def load_summaries_file(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two's aggregates file loaded back as the summaries table, with each group's tax id."""
    out = run_folder(spark, "summaries-file")
    path = csv_export(chain.aggregates(spark, folder), f"{out}/aggregates_csv")
    return stages.load_summaries_file(spark, path, chain.operators(spark, folder), out)


def _stage_three(spark: SparkSession, folder: str) -> stages.StageThree:
    out = run_folder(spark, "stage-three")
    consolidated_rows = stages.written(chain.consolidated(spark, folder), f"{out}/consolidated")
    return stages.run_stage_three(chain.registry(spark, folder), consolidated_rows, out)


def load_published_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage three: accepted and rejected rows per published table."""
    return _stage_three(spark, folder).summary


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written per published table and rejected rows per table and reason."""
    return _stage_three(spark, folder).report


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The three published tables' row counts, read back after a full-refresh write."""
    return published_counts(_stage_three(spark, folder).tables)


def release_changes(spark: SparkSession, folder: str, as_of: datetime = RELEASED_AT) -> DataFrame:
    """Publish the tables as of ``as_of`` and then of all lines, and list the expenses that the second release changed."""
    root, registry_rows = run_folder(spark, "releases"), chain.registry(spark, folder)
    lines = read_table(spark, folder, "ledger_lines").select(*chain.LEDGER_COLUMNS, "ingested_at")
    before = releases.publish_release(lines.filter(F.col("ingested_at") < F.lit(as_of)), registry_rows, root)
    return releases.release_changes(before, releases.publish_release(lines, registry_rows, root))


# Index pages and the archive catalog.


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return listing.listing_links(read_table(spark, folder, "listing_pages"))


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    return _links(spark, folder)


def archive_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return listing.archive_catalog(_links(spark, folder))


def pending_archives(spark: SparkSession, folder: str) -> DataFrame:
    return listing.pending_archives(listing.archive_catalog(_links(spark, folder)), read_table(spark, folder, "landed_files"))


def latest_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The newest three listed quarters; stops with ``ShortfallError`` when fewer are listed."""
    periods = listing.latest_periods(listing.archive_catalog(_links(spark, folder)), n=3).select("year", "quarter", "url")
    return listing.require_periods(periods, 3)


# Landed archives.


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The member manifest of every landed archive; member bytes are staged under generated names."""
    return archives.scan_archives(landed.staged_members(spark, folder))


def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    return archives.profile_files(landed.staged_members(spark, folder))


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text fields of every delimited member; dropped long lines are counted per member."""
    work = run_folder(spark, "delimited")
    members = landed.staged_members(spark, folder, work=work)
    records = archives.delimited_records(members)
    records.write.mode("overwrite").parquet(f"{work}/records")
    stored = spark.read.parquet(f"{work}/records")
    archives.dropped_long_lines(stored).write.mode("overwrite").parquet(f"{work}/dropped_long_lines")
    return archives.scan_delimited(stored)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text fields of every workbook member among the landed and the back-filled archives."""
    tables = [read_table(spark, folder, name) for name in ("ledger_archives", "workbook_archives")]
    work = run_folder(spark, "workbooks")
    members = archives.stage_members(archives.expand_archives(tables[0].unionByName(tables[1])), f"{work}/members")
    return workbooks.scan_workbooks(stages.written(workbooks.read_workbooks(members), f"{work}/sheets"))


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "layouts")
    return landed.landed(landed.staged_members(spark, folder, work=work), work).layouts


def normalize_generic(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "generic")
    parts = landed.landed(landed.staged_members(spark, folder, work=work), work)
    return landed.landed_expense_lines(parts)[1].drop("archive_path")


def ingest_landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    return landed.ingest_landed_archives(spark, folder)


def _history(spark: SparkSession, folder: str, store: str) -> DataFrame:
    tables = [read_table(spark, folder, name) for name in ("ledger_archives", "workbook_archives")]
    return history.refresh(chain.ledger_lines(spark, folder), tables, chain.registry(spark, folder), store)[0]


def refresh_expense_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole expense history from staged lines and all landed and back-filled archives, also published as tables.

    A standing store makes later runs read new archives only (``history.refresh``); this report starts a fresh one.
    """
    return _history(spark, folder, run_folder(spark, "history"))


def missing_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters missing from operators' expense histories, and whether a damaged archive may be the cause."""
    store = run_folder(spark, "history")
    rows = _history(spark, folder, store)
    return quality.missing_filings(rows, history.reported_problems(spark, store), chain.operators(spark, folder))


def lost_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expense without a usable tax id, with the operator that fetched registry files suggest."""
    known = refresh_operators_from_files(spark, folder)
    return quality.lost_expenses(chain.consolidated(spark, folder), chain.expenses(spark, folder), known)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    return landed.union_sources(spark, folder)


# Reports added beyond the stage outputs.


def dropped_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive, expense-account lines without a period, without an id, or with unreadable amounts."""
    lines = read_table(spark, folder, "ledger_lines").select(
        "archive_path", "reg_ans", "cd_conta_contabil", "vl_saldo_final"
    )
    return quality.dropped_lines_by_archive(with_archive_period(lines, how="left", large=True))


def operator_growth_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every operator-quarter's delta and growth rate, for charts per operator."""
    return growth.growth_history(growth.deaccumulate(chain.expenses(spark, folder)))
