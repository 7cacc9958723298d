"""Ingesting landed archives, worked out by hand (all filings here are made up for the test)."""

from __future__ import annotations

import io
import re
import tempfile
import zipfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount_unparsed, parse_amount
from ledgerflow.operators.requests import _int_param
from ledgerflow.plans import jobs

HEADER = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n"


def zipped(content: bytes, name: str = "dados.csv") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        file.writestr(name, content)
    return out.getvalue()


def damaged() -> bytes:
    whole = bytearray(zipped(bytes(range(256)) * 400))
    whole[60:90] = b"\xff" * 30
    return bytes(whole)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    same = zipped(f"{HEADER}300001;411;X;100,00\n".encode())
    late = HEADER.encode() + b"300002;311;X;0,00\n" * 8000 + b"300002;411;X;5,00\n300002;311;\xe9;0\n300002;41;X;7,00\n"
    archives = {
        "2025/upload.zip": same,
        "2025/1T2025.zip": same,
        "2025/2T2025.zip": same,
        "2025/copia_2T2025.zip": same,
        "2024/4T2024.zip": zipped(f"{HEADER}300001;411;X;40,00\n".encode()),
        "2024/3T2024.zip": zipped(late),
        "2024/2T2024.zip": damaged(),
    }
    stamp = datetime(2025, 12, 1, tzinfo=timezone.utc)
    rows = [(k, name, stamp, bytearray(content)) for k, (name, content) in enumerate(archives.items())]
    spark.createDataFrame(rows, "archive_id long, archive_path string, landed_at timestamp, content binary").write.parquet(f"{path}/ledger_archives.parquet")
    registry = [("300001", "11222333000181", "ALFA", "Medicina", "SP", 1)]
    names = "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, line_no long"
    spark.createDataFrame(registry, names).write.parquet(f"{path}/operator_registry.parquet")
    return path


def test_every_quarter_is_ingested_once(spark, folder):
    found = {(r.entity_id, r.year, r.quarter): (r.tax_id, r.amount) for r in jobs.ingest_landed_archives(spark, folder).collect()}
    alfa = "11222333000181"
    assert found == {
        ("300001", 2025, 1): (alfa, Decimal("100.00")),
        ("300001", 2025, 2): (alfa, Decimal("100.00")),
        ("300001", 2024, 4): (alfa, Decimal("40.00")),
        ("300002", 2024, 3): ("300002", Decimal("12.00")),
    }


def test_amounts_with_any_white_space(spark):
    texts = ["R$ 1234,56", "1 234,5", "R$ 7", "　", "x"]
    raw = F.col("raw")
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select(parse_amount(raw).alias("a"), amount_unparsed(raw).alias("u")).collect()
    assert [r.a for r in rows] == [Decimal("1234.56"), Decimal("1234.50"), Decimal("7.00"), 0, 0]
    assert [r.u for r in rows][:3] == [False] * 3 and rows[4].u


def test_long_numbers_are_numbers(spark):
    value, ok = _int_param(F.col("raw"), 1)
    rows = spark.createDataFrame([("0000000001",), ("9" * 60,), ("dez",), (None,)], "raw string").select(value.alias("v"), ok.alias("ok")).collect()
    assert [(r.v, r.ok) for r in rows] == [(1, True), (2**31 - 1, True), (None, False), (1, True)]


def test_consolidation_sums_before_any_exchange(spark, tables):
    """With broadcasts off, the ledger is read once and lines are summed where they are read."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.consolidate(spark, tables).createOrReplaceTempView("plan_under_test")
        plan = spark.sql("EXPLAIN SELECT * FROM plan_under_test").first()[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = re.findall(r"(Exchange|HashAggregate|FileScan)", plan)
    assert steps.count("FileScan") == 1 and steps[-2:] == ["HashAggregate", "FileScan"]
