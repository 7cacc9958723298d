"""Column rules on small hand-built rows: tax ids, amounts, periods, labels, display, matching."""

from __future__ import annotations

import random
import unicodedata
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount_unparsed, parse_amount
from ledgerflow.functions.periods import period_from_name, period_from_path, quarter_label, quarter_of_label
from ledgerflow.functions.tax_ids import FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS, is_valid_tax_id
from ledgerflow.functions.text import contains_pattern, fold


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def check_digits(first12: str) -> str:
    def dv(digits: str, weights) -> str:
        d = 11 - sum(int(c) * w for c, w in zip(digits, weights)) % 11
        return str(0 if d > 9 else d)

    d13 = dv(first12, FIRST_CHECK_WEIGHTS)
    return first12 + d13 + dv(first12 + d13, SECOND_CHECK_WEIGHTS)


def test_tax_id_cases(spark):
    values = ["00000000000191", "11.222.333/0001-81", "12345678000190", "11111111111111", "191", "", None, " 11222333000181"]
    assert one_column(spark, values, is_valid_tax_id) == [True, True, False, False, False, False, False, True]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="0123456789", min_size=12, max_size=12))
def test_generated_tax_ids_validate(spark, first12):
    good = check_digits(first12)
    bad = good[:13] + str((int(good[13]) + 1) % 10)
    all_same = len(set(good)) == 1
    got = one_column(spark, [good, bad], is_valid_tax_id)
    assert got == [not all_same, False]


def test_amounts(spark):
    values = ["R$ 1234,56", "-10,5", None, "abc", "1.234,56", " 0,00 ", "1.005", "nan", "", "1234.5", "inf", "R$"]
    amounts = one_column(spark, values, parse_amount)
    flags = one_column(spark, values, amount_unparsed)
    assert amounts == [Decimal(x) for x in ("1234.56", "-10.50", "0", "0", "0", "0", "1.01", "0", "0", "1234.50", "0", "0")]
    assert flags == [False, False, False, True, True, False, False, True, False, False, True, True]
    grouped = one_column(spark, ["1.234,56", "1.234.567,89"], lambda c: parse_amount(c, grouping=True))
    assert grouped == [Decimal("1234.56"), Decimal("1234567.89")]


def test_archive_name_rules(spark):
    names = ["20130416_1T2012.zip", "3-Trimestre.zip", "2010_2_trimestre.zip", "dados_2t_v2.zip", "5T2013.zip", "leia.pdf", "DADOS_2T.ZIP"]
    got = one_column(spark, names, lambda c: period_from_name(c, F.lit(2013)))
    assert [None if r is None else (r["year"], r["quarter"]) for r in got] == [
        (2012, 1), (2013, 3), (2010, 2), (2013, 2), None, None, None,
    ]


def test_archive_paths_take_the_folder_year(spark):
    paths = ["2022/1-Trimestre.zip", "2022/retificacao_1T2021.zip", "2024/dados_1t_2024.zip", "x/dados_1t.zip", "1-Trimestre.zip"]
    got = one_column(spark, paths, period_from_path)
    assert [None if r is None else (r["year"], r["quarter"]) for r in got] == [(2022, 1), (2021, 1), (2024, 1), None, None]


def test_quarter_labels(spark):
    labels = one_column(spark, ["3t", "Q3", "x", "1T2021", "5T", "2024-Q3"], quarter_label)
    assert labels == ["3T", "3T", "X", "1T", "5T", "2T"]
    assert one_column(spark, labels, quarter_of_label) == [3, 3, None, 1, None, 2]


def test_matching_folds_case_and_accents(spark):
    decomposed = "SAU" + "́" + "DE TOTAL"
    texts = ["ALFA SAÚDE S.A.", decomposed, "BETA ODONTO", None]
    assert one_column(spark, texts, lambda c: contains_pattern(c, F.lit("saude"))) == [True, True, False, False]
    assert one_column(spark, texts, lambda c: contains_pattern(c, F.lit("s_ude"))) == [True, True, False, False]
    assert one_column(spark, texts, lambda c: contains_pattern(c, F.lit("%"))) == [True, True, True, False]
    assert one_column(spark, ["a\\b"], lambda c: contains_pattern(c, F.lit("a\\b"))) == [True]


def test_all_accents_fold_in_both_forms(spark):
    words = ["Škoda", "ẽ", "ŐŰ", "ế", "Ação", "ø"]
    both = words + [unicodedata.normalize("NFD", word) for word in words]
    assert one_column(spark, both, fold) == 2 * ["skoda", "e", "ou", "e", "acao", "ø"]
