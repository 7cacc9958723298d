"""A small worked scenario run through the real jobs, with results computed by hand.

Registry (made up for the test): ALFA 300001 (SP), BETA 300002 (SP), GAMA
300003 (RJ, wrong check digit, still loaded), DELTA 300004 (MG, files nothing).
Cumulative 2025 amounts on account 411: ALFA 100/250/400 (its Q1 split as
60 on 411 and 40 on 421, plus 999 on 311 that is not an expense account),
BETA 50/100/300, GAMA 300/400/450, and 10 for an id no registry row knows.
"""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from ledgerflow.plans import jobs

ARCHIVES = {1: "2025/1T2025.zip", 2: "2025/2T2025.zip", 3: "2025/3T2025.zip"}
LEDGER = [
    ("300001", "411", {1: "60,00", 2: "250,00", 3: "400,00"}),
    ("300001", "421", {1: "40,00"}),
    ("300001", "311", {1: "999,00"}),
    ("300002", "411", {1: "50,00", 2: "100,00", 3: "300,00"}),
    ("300003", "411", {1: "300,00", 2: "400,00", 3: "450,00"}),
    ("399999", "411", {1: "10,00"}),
]
REGISTRY = [
    ("300001", "11.222.333/0001-81", "ALFA SAÚDE S.A.", "Medicina de Grupo", "SP"),
    ("300002", "11444777000161", "BETA ODONTO", "Odontologia de Grupo", "SP"),
    ("300003", "12345678000190", "GAMA VIDA", "Cooperativa Médica", "RJ"),
    ("300004", "12345678000195", "DELTA MED", "Autogestão", "MG"),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stamp = datetime(2025, 12, 1, tzinfo=timezone.utc)
    lines = []
    for q, archive in ARCHIVES.items():
        n = 0
        for reg, account, amounts in LEDGER:
            if q in amounts:
                n += 1
                lines.append((archive, f"{q}T2025/{q}T2025.csv", n, "", reg, account, "DESPESAS", "0,00", amounts[q], stamp))
    spark.createDataFrame(
        lines,
        "archive_path string, member_name string, line_no long, data string, reg_ans string, cd_conta_contabil string, "
        "descricao string, vl_saldo_inicial string, vl_saldo_final string, ingested_at timestamp",
    ).write.parquet(f"{path}/ledger_lines.parquet")
    spark.createDataFrame(
        [(r, c, n, m, u, i + 1) for i, (r, c, n, m, u) in enumerate(REGISTRY)],
        "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, line_no long",
    ).write.parquet(f"{path}/operator_registry.parquet")
    return path


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_consolidation_resolves_and_keeps_the_unknown_id(spark, folder):
    out = jobs.consolidate_staged_lines(spark, folder)
    got = rows(out, "entity_id", "tax_id", "name", "quarter", "amount")
    assert len(got) == 10
    assert ("399999", "399999", "Operadora 399999", 1, Decimal("10.00")) in got
    assert ("300001", "11222333000181", "ALFA SAÚDE S.A.", 1, Decimal("100.00")) in got


def test_top_growth(spark, folder):
    got = [tuple(r) for r in jobs.top_growth(spark, folder).collect()]
    assert [(r[1], r[2], r[3], r[4]) for r in got] == [
        ("BETA ODONTO", "2025-Q3", Decimal("200.00"), Decimal("300.00")),
        ("ALFA SAÚDE S.A.", "2025-Q2", Decimal("150.00"), Decimal("50.00")),
        ("ALFA SAÚDE S.A.", "2025-Q3", Decimal("150.00"), Decimal("0.00")),
        ("BETA ODONTO", "2025-Q2", Decimal("50.00"), Decimal("0.00")),
        ("GAMA VIDA", "2025-Q3", Decimal("50.00"), Decimal("-50.00")),
    ]


def test_state_distribution(spark, folder):
    got = [tuple(r) for r in jobs.state_distribution(spark, folder).collect()]
    assert got == [
        ("SP", 2, Decimal("1200.00"), Decimal("200.00"), Decimal("600.00")),
        ("RJ", 1, Decimal("1150.00"), Decimal("383.33"), Decimal("1150.00")),
    ]
    assert [tuple(r) for r in jobs.top_states_by_rows(spark, folder).collect()] == [("SP", 6), ("RJ", 3)]


def test_above_period_mean(spark, folder):
    got = [tuple(r) for r in jobs.above_period_mean(spark, folder).collect()]
    assert got == [("12345678000190", "GAMA VIDA", 3, 3, Decimal("383.33"))]
    assert jobs.above_period_mean_count(spark, folder).first()["n_operators"] == 1


def test_summaries_and_totals(spark, folder):
    got = rows(jobs.summarize_cumulative(spark, folder), "name", "total", "n_rows", "min_amount", "mean")
    assert got == [
        ("ALFA SAÚDE S.A.", Decimal("400.00"), 3, Decimal("100.00"), Decimal("133.33")),
        ("BETA ODONTO", Decimal("300.00"), 3, Decimal("50.00"), Decimal("100.00")),
        ("GAMA VIDA", Decimal("450.00"), 3, Decimal("300.00"), Decimal("150.00")),
    ]
    assert tuple(jobs.summary_totals(spark, folder).first()) == (3, Decimal("1150.00"), Decimal("383.33"), 2)


def test_quality_and_coverage(spark, folder):
    q = jobs.quality_report(spark, folder).first()
    assert (q["n_rows"], q["n_valid_id"], q["n_invalid_id"], q["n_record_valid"]) == (10, 6, 4, 6)
    c = jobs.enrichment_coverage(spark, folder).first()
    assert (c["matched"], c["unmatched"], c["matched_pct"], c["unmatched_pct"]) == (9, 1, Decimal("90.0"), Decimal("10.0"))


def test_published_tables(spark, folder):
    got = {r["table_name"]: (r["accepted"], r["rejected"]) for r in jobs.load_published_tables(spark, folder).collect()}
    assert got == {"operators": (4, 0), "expenses": (9, 0), "summaries": (3, 0)}
    again = {r["table_name"]: r["n_rows"] for r in jobs.publish_tables(spark, folder).collect()}
    assert again == {"operators": 4, "expenses": 9, "summaries": 3}


def test_dashboard_and_details(spark, folder):
    assert tuple(jobs.dashboard_totals(spark, folder).first()) == (1, Decimal("400.00"), 400.0)
    details = {r["tax_id"]: r for r in jobs.operator_details(spark, folder).collect()}
    delta = details["12345678000195"]
    assert (delta["total"], delta["mean"], delta["n_quarters"]) == (Decimal("0.00"), Decimal("0.00"), 0)
    history = jobs.expense_history(spark, folder)
    assert history.filter("tax_id = '12345678000195'").count() == 0
    assert [r["period"] for r in history.filter("tax_id = '11222333000181'").orderBy("rank").collect()] == [
        "2025-Q3", "2025-Q2", "2025-Q1",
    ]
