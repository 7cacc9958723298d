"""Lost expense and missing filings, worked out by hand on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from ledgerflow.operators.quality import lost_expenses, missing_filings

FIVE, SEVEN = Decimal(5), Decimal(7)


def test_lost_rows_meet_the_operator_with_their_registry_id(spark):
    tax = "1122233300018{}".format
    consolidated = [("0012", "0012", 1, FIVE), ("12", "12", 2, FIVE), ("77", None, 1, -FIVE), ("300001", tax(3), 1, SEVEN)]
    consolidated = spark.createDataFrame([(e, t, 2024, q, a) for e, t, q, a in consolidated], "entity_id string, tax_id string, year int, quarter int, amount decimal(25,2)")
    expenses = spark.createDataFrame([(tax(1), 2024, 1, SEVEN), (tax(1), 2024, 1, SEVEN)], "tax_id string, year int, quarter int, amount decimal(15,2)")
    operators = spark.createDataFrame([(tax(1), "12", "A"), (tax(0), "012", "B"), (tax(2), None, "C")], "tax_id string, registry_id string, name string")
    found = sorted((tuple(r) for r in lost_expenses(consolidated, expenses, operators).collect()), key=str)
    assert found == [
        ("0012", 2024, 1, FIVE, tax(0), "B", None),
        ("12", 2024, 2, FIVE, tax(1), "A", None),
        ("77", 2024, 1, -FIVE, None, None, None),
    ]


def test_runs_of_missing_quarters(spark):
    filed = [("a", 2023, 3), ("a", 2024, 2), ("a", 2024, 2), ("a", 2024, 4), ("b", 2024, 1), ("c", 2024, 4), ("", 2020, 1), (None, 2020, 1)]
    history = spark.createDataFrame(filed, "tax_id string, year int, quarter int")
    problems = [("2024/1T2024.zip", "unreadable member"), ("2024/3T2024.zip", "no usable layout"), ("x.zip", "unreadable archive")]
    problems = spark.createDataFrame(problems, "archive_path string, problem string")
    operators = spark.createDataFrame([("a", "ALFA")], "tax_id string, name string")
    found = sorted(tuple(r) for r in missing_filings(history, problems, operators).collect())
    assert found == [
        ("a", "ALFA", "2023-Q4", "2024-Q1", 2, True, True),
        ("a", "ALFA", "2024-Q3", "2024-Q3", 1, True, False),
        ("b", None, "2024-Q2", "2024-Q4", 3, False, False),
    ]
    assert missing_filings(history, problems.limit(0), operators).filter("damaged_source").count() == 0
