"""Plan shape: pruned scans, no Python in the ledger chain, top-k without a full sort."""

from __future__ import annotations

import re

from ledgerflow.operators.matching import match_terms
from ledgerflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


def test_top_growth_is_a_top_k(spark, tables):
    plan = plan_of(spark, jobs.top_growth(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_ledger_scan_reads_only_needed_columns(spark, tables):
    plan = plan_of(spark, jobs.consolidate(spark, tables))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    ledger = [s for s in schemas if "archive_path" in s]
    assert ledger and all("descricao" not in s and "ingested_at" not in s for s in ledger)


def test_period_rules_run_only_on_the_per_path_table(spark, tables):
    plan = plan_of(spark, jobs.above_period_mean(spark, tables))
    filters = re.findall(r"\(\d+\) Filter\s*\nInput[^\n]*\nCondition : ([^\n]*)", plan)
    scan_filters = [f for f in filters if "cd_conta_contabil" in f]
    assert scan_filters and not any("trimestre" in f for f in scan_filters)


def test_windows_are_partitioned(spark, tables):
    for job in (jobs.deaccumulate, jobs.expense_history, jobs.flag_name_conflicts):
        plan = plan_of(spark, job(spark, tables))
        for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
            assert not spec.startswith(("specifiedwindowframe", "row_number", "lag")), spec


def test_term_matching_broadcasts_no_index(spark):
    terms = spark.sql("SELECT 'a' AS term_key, 'saude' AS pattern")
    texts = spark.sql("SELECT '1' AS key, 'SAUDE TOTAL' AS text")
    joins = re.findall(r"\) (\w+Join) ?(?:\w+)?\nLeft keys \[1\]: \[gram#\d+\][^\n]*\n[^\n]*\nJoin type: Inner", plan_of(spark, match_terms(terms, texts)))
    assert set(joins) == {"SortMergeJoin"}
