"""Operator rules on hand-built rows: duplicate rules, lags across year ends, merges, paging, matching.

Company names, tax ids and requests below are made up for the test.
"""

from __future__ import annotations

import fnmatch
import tempfile
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.growth import deaccumulate, period_growth
from ledgerflow.operators.matching import match_terms
from ledgerflow.operators.normalize import normalize_registry
from ledgerflow.operators.registry import clean_operators, dedupe_registry, registry_lookup, upsert_operators
from ledgerflow.operators.requests import answer_list_requests

REGISTRY_SCHEMA = "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, line_no long"
EXPENSES_SCHEMA = "tax_id string, name string, year int, quarter int, amount decimal(15,2)"


def test_three_duplicate_rules(spark):
    reg = spark.createDataFrame(
        [("300001", "11222333000181", "A", "X", "SP", 1), ("300001", "11222333000181", "B", None, None, 2)], REGISTRY_SCHEMA
    )
    assert [tuple(r) for r in registry_lookup(reg).collect()] == [("300001", "11222333000181", "B")]
    first = dedupe_registry(normalize_registry(reg)).first()
    assert (first["seq"], first["state"]) == (1, "SP")
    last = upsert_operators(None, clean_operators(reg)).first()
    assert (last["name"], last["state"], last["category"]) == ("B", "SP", "X")
    again = upsert_operators(upsert_operators(None, clean_operators(reg)), clean_operators(reg))
    assert [tuple(r) for r in again.collect()] == [tuple(last)]


def test_states_are_cleaned(spark):
    reg = spark.createDataFrame(
        [("1", "11222333000181", None, None, " sp ", 1), ("2", "11444777000161", "  ", None, "XX", 2), ("3", "0191", "Z", None, "RJ", 3)],
        REGISTRY_SCHEMA,
    )
    got = sorted(tuple(r) for r in clean_operators(reg).select("tax_id", "name", "state").collect())
    assert got == [("11222333000181", "NÃO INFORMADO", "SP"), ("11444777000161", "NÃO INFORMADO", None)]


def test_lags_cross_year_ends(spark):
    rows = [("1", "A", 2024, 3, Decimal(300)), ("1", "A", 2024, 4, Decimal(400)), ("1", "A", 2025, 1, Decimal(120))]
    exp = spark.createDataFrame(rows, EXPENSES_SCHEMA)
    last = period_growth(deaccumulate(exp)).orderBy("seq").collect()[-1]
    assert (last["current_delta"], last["previous_delta"], round(last["growth_pct"], 2)) == (Decimal("-280.00"), Decimal("100.00"), -380.0)
    yearly = period_growth(deaccumulate(exp, reset_yearly=True)).orderBy("seq").collect()[-1]
    assert (yearly["current_delta"], round(yearly["growth_pct"], 2)) == (Decimal("120.00"), 20.0)


def test_deltas_sum_to_the_last_amount(spark):
    rows = [("1", "A", 2021 + i // 4, i % 4 + 1, Decimal(10 * (i + 1) ** 2)) for i in range(9)]
    d = deaccumulate(spark.createDataFrame(rows, EXPENSES_SCHEMA)).collect()
    assert sum(r["current_delta"] for r in d) == Decimal(810)


def fold(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s.lower()) if not unicodedata.combining(c))


def like(text: str, term: str) -> bool:
    pattern = "*" + fold(term).replace("[", "[[]").replace("%", "*").replace("_", "?") + "*"
    return fnmatch.fnmatchcase(fold(text), pattern)


NAMES = ["ALFA SAÚDE S.A.", "BETA ODONTO", "GAMA VIDA SAUDE", "DELTA MED", "SAÚDE TOTAL", "ODONTO SUL", "VIDA+"]
TERMS = st.sampled_from(["saude", "SAÚDE", "s_ude", "%", "de", "a", "odonto", "vida", "xyz", "ta m", "o%o", "ud"])


@settings(max_examples=10, deadline=None)
@given(st.lists(TERMS, min_size=1, max_size=5, unique=True))
def test_term_matching_equals_brute_force(spark, terms):
    t = spark.createDataFrame([(x, x) for x in terms], "term_key string, pattern string")
    texts = spark.createDataFrame([(str(i), n) for i, n in enumerate(NAMES)], "key string, text string")
    got = sorted((r["term_key"], r["key"]) for r in match_terms(t, texts).collect())
    want = sorted((x, str(i)) for x in terms for i, n in enumerate(NAMES) if like(n, x))
    assert got == want


def test_a_term_matches_a_key_once_whichever_of_its_texts_match(spark):
    t = spark.createDataFrame([(x, x) for x in ("saude", "vida", "_", "xyz")], "term_key string, pattern string")
    rows = [("1", "ALFA SAÚDE"), ("1", "SAÚDE ALFA"), ("1", None), ("2", "VIDA"), ("2", "SAUDE VIDA"), ("3", None)]
    matches = match_terms(t, spark.createDataFrame(rows, "key string, text string"))
    assert sorted(map(tuple, matches.collect())) == [("_", "1"), ("_", "2"), ("saude", "1"), ("saude", "2"), ("vida", "2")]


@pytest.fixture
def operators(spark):
    rows = [(f"{i:014d}", None, n, None, "SP") for i, n in enumerate(NAMES)]
    return spark.createDataFrame(rows, "tax_id string, registry_id string, name string, category string, state string")


def test_list_requests(spark, operators):
    reqs = spark.createDataFrame(
        [
            (1, "/api/operadoras", "saude", "1", "2"),
            (2, "/api/operadoras", None, None, None),
            (3, "/api/operadoras", "x", "abc", None),
            (4, "/api/operadoras", "saude", "9", "10"),
            (5, "/api/operadoras", "", "0", "10"),
        ],
        "request_id long, endpoint string, busca string, page string, limit string",
    )
    got = {}
    for r in answer_list_requests(reqs, operators, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect():
        got.setdefault(r["request_id"], []).append(r)
    assert [x["name"] for x in sorted(got[1], key=lambda x: x["position"])] == ["ALFA SAÚDE S.A.", "GAMA VIDA SAUDE"]
    assert got[1][0]["total_items"] == 3 and got[1][0]["total_pages"] == 2
    assert len(got[2]) == len(NAMES)
    assert [x["valid"] for x in got[3]] == [False]
    assert [(x["valid"], x["position"], x["total_items"]) for x in got[4]] == [(True, None, 3)]
    assert [x["valid"] for x in got[5]] == [False]
