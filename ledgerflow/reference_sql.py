"""Reference SQL for DuckDB, an independent statement of what each report returns.

Each ``<report>.sql`` file beside the report's code holds one SELECT over the
input tables (ledger_lines, operator_registry, api_requests, listing_pages,
landed_files) and over other reports by name. A first line
``-- uses: a, b`` names the reports it reads; ``reference_sql(name)`` turns
them into common table expressions in dependency order.

A few expressions are written once as macros, spelled ``@NAME(arg; arg)@``:
amount parsing, tax-id validation, exact half-up division to cents, folding,
and the archive naming rules.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

PACKAGE = Path(__file__).resolve().parent

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# R, $ and white space; beyond ASCII every space separator, line separator and next line.
NOISE = r"[R$\s\x0B\x1C-\x1F\x{85}\p{Z}]"
RULE_1 = r"(?i)([0-9])T([0-9]{4})\.zip$"
RULE_2 = r"(?i)^([0-9])-?trimestre\.zip$"
RULE_3 = r"(?i)([0-9]{4})[_-]([0-9])[_-]?trimestre\.zip$"
RULE_4_ZIP = r"\.zip$"
RULE_4_DIGIT = r"([0-9])[Tt]"
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _number_text(x: str) -> str:
    return f"replace(regexp_replace({x}, '{NOISE}', '', 'g'), ',', '.')"


def _parsed(x: str) -> str:
    t = _number_text(x)
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER}') THEN TRY_CAST({t} AS DECIMAL(15,2)) END)"


def amount(x: str) -> str:
    return f"coalesce({_parsed(x)}, CAST(0 AS DECIMAL(15,2)))"


def unparsed(x: str) -> str:
    return f"coalesce(({x}) IS NOT NULL AND trim({x}) <> '' AND {_parsed(x)} IS NULL, false)"


def fold(x: str) -> str:
    return f"strip_accents(lower({x}))"


def match(text: str, term: str) -> str:
    return f"coalesce({fold(text)} LIKE '%' || {fold(term)} || '%', false)"


def round2div(a: str, b: str) -> str:
    big_a = f"CAST(({a}) * 100 AS HUGEINT)"
    big_b = f"CAST(({b}) * 100 AS HUGEINT)"
    sign = f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END)"
    cents = f"{sign} * ((200 * abs({big_a}) + abs({big_b})) // (2 * abs({big_b})))"
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(25,2))"


def valid_tax_id(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"

    def digit(i: int) -> str:
        return f"CAST(substr({d}, {i}, 1) AS INTEGER)"

    def check(weights: tuple[int, ...]) -> str:
        total = " + ".join(f"{w} * {digit(i + 1)}" for i, w in enumerate(weights))
        return f"(CASE WHEN 11 - (({total}) % 11) > 9 THEN 0 ELSE 11 - (({total}) % 11) END)"

    body = (
        f"(CASE WHEN length({d}) = 14 AND {d} <> repeat(left({d}, 1), 14) "
        f"THEN {check(FIRST_WEIGHTS)} = {digit(13)} AND {check(SECOND_WEIGHTS)} = {digit(14)} ELSE false END)"
    )
    return f"coalesce({body}, false)"


def quarter_of_name() -> str:
    return (
        f"(CASE WHEN regexp_matches(name, '{RULE_1}') THEN TRY_CAST(regexp_extract(name, '{RULE_1}', 1) AS INTEGER) "
        f"WHEN regexp_matches(name, '{RULE_2}') THEN TRY_CAST(regexp_extract(name, '{RULE_2}', 1) AS INTEGER) "
        f"WHEN regexp_matches(name, '{RULE_3}') THEN TRY_CAST(regexp_extract(name, '{RULE_3}', 2) AS INTEGER) "
        f"WHEN regexp_matches(name, '{RULE_4_ZIP}') AND regexp_matches(name, '{RULE_4_DIGIT}') "
        f"THEN TRY_CAST(regexp_extract(name, '{RULE_4_DIGIT}', 1) AS INTEGER) END)"
    )


def year_of_name() -> str:
    return (
        f"(CASE WHEN regexp_matches(name, '{RULE_1}') THEN TRY_CAST(regexp_extract(name, '{RULE_1}', 2) AS INTEGER) "
        f"WHEN regexp_matches(name, '{RULE_2}') THEN folder_year "
        f"WHEN regexp_matches(name, '{RULE_3}') THEN TRY_CAST(regexp_extract(name, '{RULE_3}', 1) AS INTEGER) "
        f"WHEN regexp_matches(name, '{RULE_4_ZIP}') AND regexp_matches(name, '{RULE_4_DIGIT}') THEN folder_year END)"
    )


MACROS = {
    "AMOUNT": amount,
    "UNPARSED": unparsed,
    "FOLD": fold,
    "MATCH": match,
    "ROUND2DIV": round2div,
    "VALID_TAX_ID": valid_tax_id,
    "QUARTER_OF_NAME": quarter_of_name,
    "YEAR_OF_NAME": year_of_name,
}

MACRO = re.compile(r"@([A-Z0-9_]+)(?:\(([^@]*)\))?@")
USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def expand(sql: str) -> str:
    def one(m: re.Match) -> str:
        args = [a.strip() for a in m.group(2).split(";")] if m.group(2) is not None else []
        return MACROS[m.group(1)](*args)

    return MACRO.sub(one, sql)


@cache
def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in PACKAGE.rglob("*.sql")}


def _body(name: str) -> tuple[str, list[str]]:
    text = sql_files()[name].read_text()
    m = USES.search(text)
    uses = [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return expand(body.rstrip(";")), uses


def reference_sql(name: str) -> str:
    """The complete statement for ``name``, with its upstream reports as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _body(n)[1]:
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)[0]}\n)" for n in order[:-1]]
    final = _body(name)[0]
    if not ctes:
        return final
    if re.match(r"(?is)^with\s", final):
        return f"WITH {', '.join(ctes)},\n{final[4:].lstrip()}"
    return f"WITH {', '.join(ctes)}\n{final}"


HELPERS = ("ledger_line_periods", "published_rows")


def all_reference_sql() -> dict[str, str]:
    """Reference SQL for every report that has a ``.sql`` file."""
    return {n: reference_sql(n) for n in sorted(sql_files()) if n not in HELPERS}
