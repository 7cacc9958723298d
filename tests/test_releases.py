"""Releases that readers switch to as a whole, and ranks over ranges of all matches (made-up operators)."""

from __future__ import annotations

import tempfile

import pytest

from ledgerflow.operators.requests import answer_list_requests, ranked_matches

LINE = "archive_path string, member_name string, line_no long, reg_ans string, cd_conta_contabil string, vl_saldo_final string"
REGISTRY = "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, line_no long"


def test_ranks_go_on_across_ranges(spark):
    rows = [(term, f"{k:014d}", f"{'Á' if k % 3 else 'a'}{k % 7}") for term in ("", "x") for k in range(400)]
    found = ranked_matches(spark.createDataFrame(rows, "term_key string, tax_id string, name string"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    order = sorted(rows, key=lambda r: (r[0], r[2].lower().replace("á", "a"), r[1]))
    wanted = {(term, tax_id): k % 400 + 1 for k, (term, tax_id, _) in enumerate(order)}
    assert {(r.term_key, r.tax_id): r._rank for r in found.collect()} == wanted


def test_wildcards_alone_match_every_operator(spark):
    operators = spark.createDataFrame([("11222333000181", "BETA", "SP"), ("11444777000161", "ALFA", None)], "tax_id string, name string, state string")
    requests = spark.createDataFrame([(k, "/api/operadoras", term, None, None) for k, term in enumerate([None, "", "%", "_", "%__%", "_" * 15])], "request_id long, endpoint string, busca string, page string, limit string")
    found = answer_list_requests(requests, operators, tempfile.mkdtemp(prefix="run-", dir="/tmp")).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.name) for r in found] == [(k, name) for k in range(5) for name in ("ALFA", "BETA")] + [(5, None)]
