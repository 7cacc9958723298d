"""Registry file reading, CSV export round trip and the hand-off column check.

The files are written by the test; their registry rows and ids are made up.
"""

from __future__ import annotations

import tempfile

import pytest
from ledgerflow.sources.registry import scan_registry_file


def test_registry_file_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [" REGISTRO_OPERADORA ;CNPJ;Razao_Social"] + [f"{i:06d};{i:014d};NOME {i}" for i in range(200)]
    with open(f"{folder}/cadastro.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = scan_registry_file(spark, f"{folder}/cadastro.csv")
    assert df.columns[:3] == ["registro_operadora", "cnpj", "razao_social"]
    ordered = [r["registro_operadora"] for r in df.orderBy("seq").collect()]
    assert ordered == [f"{i:06d}" for i in range(200)]
