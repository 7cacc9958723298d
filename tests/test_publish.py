"""Publication of the operators, expenses and summaries tables from made-up rows."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from ledgerflow.plans.stages import run_stage_three

REGISTRY = "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, line_no long"
CONSOLIDATED = "entity_id string, tax_id string, name string, year int, quarter int, amount decimal(25,2)"
GOOD, BAD = "11222333000181", "11444777000161"


@pytest.fixture()
def registry(spark):
    too_long = "B" * 256
    return spark.createDataFrame([("300001", GOOD, "ALFA", "Medicina", "SP", 1), ("300002", BAD, too_long, "Medicina", "RJ", 2)], REGISTRY)


def test_expenses_of_a_rejected_operator_are_orphans(spark, registry):
    rows = [("300001", GOOD, "ALFA", 2024, 1, Decimal("5.00")), ("300002", BAD, "BETA", 2024, 1, Decimal("7.00"))]
    target = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    for _ in range(2):  # the second run replaces what the first one left
        result = run_stage_three(registry, spark.createDataFrame(rows, CONSOLIDATED), target)
        counts = {r.table_name: (r.accepted, r.rejected) for r in result.summary.collect()}
        assert counts["operators"] == (1, 1) and counts["expenses"] == (1, 1)
    reasons = {(r.table_name, r.reason): r.n for r in result.report.collect()}
    assert reasons["operators", "name_length"] == 1 and reasons["expenses", "orphan"] == 1
    assert [r.tax_id for r in result.tables["expenses"].collect()] == [GOOD]
