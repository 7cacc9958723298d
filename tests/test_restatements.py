"""Corrections, double counting, volatility and the summaries file, worked out by hand on made-up filings."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from ledgerflow.operators.growth import expense_volatility
from ledgerflow.operators.restatements import cost_structure, double_counted_expenses, restated_lines
from ledgerflow.plans.stages import load_summaries_file

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
LINE = (
    "ingested_at timestamp, archive_path string, member_name string, line_no long, reg_ans string, cd_conta_contabil string, "
    "vl_saldo_final string"
)
PLAIN, FIX = "2024/1T2024.zip", "2024/Retificacao_1T2024.zip"


def ledger(spark, rows):
    return spark.createDataFrame([(START + timedelta(day), *row) for day, *row in rows], LINE)


def money(*values):
    return tuple(None if v is None else Decimal(v) for v in values)


def test_the_latest_correction_meets_the_latest_line_before_it(spark):
    lines = ledger(spark, [
        (1, PLAIN, "m", 1, "1", "411", "10,00"),
        (1, PLAIN, "m", 2, " 1 ", "411", "11,00"),
        (1, PLAIN, "m", 2, " 1 ", "411", "11,00"),
        (5, FIX, "m", 1, "1", "411", "20,00"),
        (6, FIX, "m", 1, "1", "411 ", "21,00"),
        (7, PLAIN, "n", 1, "1", "411", "99,00"),
        # A correction that comes first, or at the same time, has nothing to correct.
        (1, FIX, "m", 9, "2", "411", "1,00"),
        (2, PLAIN, "m", 9, "2", "411", "2,00"),
        (3, FIX, "m", 9, "3", "411", "1,00"),
        (3, PLAIN, "m", 9, "3", "411", "2,00"),
        (1, PLAIN, "m", 3, "4", "5", "n/d"),
        (2, FIX, "m", 3, "4", "5", "3,00"),
        (1, PLAIN, "m", 4, "004", "5", None),
        (2, FIX, "m", 4, "004", "5", "3,00"),
        (1, PLAIN, "m", 5, "", "5", "1,00"),
        (2, FIX, "m", 5, "", "5", "3,00"),
        (1, "2024/x.zip", "m", 5, "6", "5", "1,00"),
        (2, FIX, "m", 5, "6", "5", "3,00"),
    ])
    assert sorted(tuple(r) for r in restated_lines(lines).collect()) == [
        ("004", "5", 2024, 1, None, Decimal(0), "3,00", Decimal(3), None),
        ("1", "411", 2024, 1, "11,00", Decimal(11), "21,00", Decimal(21), Decimal(10)),
        ("4", "5", 2024, 1, "n/d", Decimal(0), "3,00", Decimal(3), None),
    ]
    assert restated_lines(lines.limit(0)).count() == 0


def test_four_parts_add_up_to_the_consolidated_amount(spark):
    lines = ledger(spark, [
        (1, PLAIN, "m", 1, "1", "41", "100,00"),
        (1, PLAIN, "m", 1, "1", "41", "100,00"),
        (1, PLAIN, "m", 1, "1", "41", "100,00"),
        (1, PLAIN, "m", 2, "1", "4111", "30,00"),
        (2, FIX, "m", 2, "1", "4111", "20,00"),
        (1, PLAIN, "m", 3, "1", "42", "-5,00"),
        (1, PLAIN, "m", 4, "2", "4111", "7,00"),
        (1, PLAIN, "m", 5, "1", "4", "1000,00"),
        (1, "2024/2T2024.zip", "m", 5, "1", "41112", "6,00"),
        (1, PLAIN, "m", 6, " ", "41", "8,00"),
    ])
    found = sorted(tuple(r) for r in double_counted_expenses(lines, restated_lines(lines)).collect())
    assert found == [
        ("1", 2024, 1, *money("345", "200", "30", "20", "95")),
        ("1", 2024, 2, *money("6", "0", "0", "0", "6")),
        ("2", 2024, 1, *money("7", "0", "0", "0", "7")),
    ]
    assert all(r[3] == sum(r[4:]) for r in found)


def test_nested_accounts_are_found_in_one_pass(spark, capsys):
    """Against a comparison of all pairs of codes; a code is not copied for each of its beginnings."""
    draw = random.Random(4)
    codes = {(e, q, "41" + "".join(draw.choices("12é", k=draw.randint(0, 5)))) for e in "12" for q in (1, 2) for _ in range(40)}
    lines = ledger(spark, [(1, f"2024/{q}T2024.zip", "m", n, e, code, f"{n + 1},00") for n, (e, q, code) in enumerate(sorted(codes))])
    nested: dict = {}
    for n, (e, q, code) in enumerate(sorted(codes)):
        held = any((e, q, code[:k]) in codes for k in range(1, len(code)))
        nested[e, q] = nested.get((e, q), 0) + (n + 1) * held
    found = double_counted_expenses(lines, restated_lines(lines))
    assert {(r.entity_id, r.quarter): r.nested for r in found.collect()} == nested
    found.explain()
    assert "Generate" not in capsys.readouterr().out


def test_volatility_skips_quarters_after_a_gap(spark):
    expenses = [
        ("a", 2023, 1, "10"), ("a", 2023, 2, "20"), ("a", 2023, 3, "30"), ("a", 2023, 4, "40"), ("a", 2024, 1, "10"),
        ("b", 2023, 1, "10"), ("b", 2023, 3, "90"), ("b", 2023, 4, "120"),
        ("c", 2023, 1, "5"),
        ("d", 2023, 2, "5"),
        ("e", 2023, 1, "4"), ("e", 2023, 1, "1"), ("e", 2023, 2, "0"),
    ]
    rows = [(k, "n", year, quarter, Decimal(amount)) for k, year, quarter, amount in expenses]
    frame = spark.createDataFrame(rows, "tax_id string, name string, year int, quarter int, amount decimal(15,2)")
    operators = spark.createDataFrame([("a", "ALFA", "SP")], "tax_id string, name string, state string")
    found = {r.tax_id: tuple(r)[1:] for r in expense_volatility(frame, operators).collect()}
    assert found == {
        "a": ("ALFA", "SP", 5, 10.0, 0.0, 0.0),
        "b": (None, None, 2, 20.0, 200**0.5, 200**0.5 / 20 * 100),
        "c": (None, None, 1, 5.0, None, None),
        "e": (None, None, 2, 0.0, 50**0.5, 0.0),
    }


def test_costs_count_each_balance_once_under_every_code(spark):
    """Operator 1 filed 411 above its parts; operator 2 filed parts only, and a quarter that a later one replaces."""
    later = "2024/2T2024.zip"
    lines = ledger(spark, [
        (1, later, "m", 1, "1", "41", "100,00"),
        (1, later, "m", 2, "1", "411", "60,00"),
        (1, later, "m", 3, "1", "4111", "25,00"),
        (1, later, "m", 3, "1", "4111", "25,00"),
        (1, PLAIN, "m", 4, "2", "4111", "999,00"),
        (1, later, "m", 5, "2", "4111", "7,00"),
        (1, later, "m", 6, "2", "4112", "0"),
        (1, later, "m", 7, "3", "4112", "5,00"),
    ]).selectExpr("*", "if(cd_conta_contabil = '411', 'Care', ' ') descricao")
    categories = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", None)], "entity_id string, category string")
    found = {tuple(r) for r in cost_structure(lines, restated_lines(lines), categories).collect()}
    assert found == {
        ("A", 2024, "41", None, 2, Decimal(107)),
        ("A", 2024, "411", "Care", 2, Decimal(67)),
        ("A", 2024, "4111", None, 2, Decimal(32)),
        ("A", 2024, "4112", None, 1, Decimal(0)),
        (None, 2024, "4112", None, 1, Decimal(5)),
    }


def test_costs_are_summed_from_stored_balances(spark, capsys):
    """The report reads balances several times; only their table is read again, not the lines."""
    lines = ledger(spark, [(1, PLAIN, "m", 1, "1", "41", "100,00")]).selectExpr("*", "'Care' descricao")
    categories = spark.createDataFrame([("1", "A")], "entity_id string, category string")
    cost_structure(lines, restated_lines(lines), categories).explain()
    assert "FileScan parquet" in capsys.readouterr().out
