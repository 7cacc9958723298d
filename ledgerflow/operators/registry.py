"""Registry lookups, de-duplication and the merges that build the operators table.

The registry has three duplicate rules, each kept where it is used: the
registry-id lookup takes the last row, the enrichment table the first row,
and the operators table the last non-null value per column. File order is the
``seq`` (line number) column. All of them are aggregations, so a repeated id
costs a partial aggregate, not a window sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.tax_ids import loader_form
from ledgerflow.functions.text import blank_to_null, fold
from ledgerflow.operators.cleaning import FOURTEEN_DIGITS, UNKNOWN_NAME

# The 27 Brazilian state codes.
STATE_CODES = (
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
)

OPERATOR_COLUMNS = ("tax_id", "registry_id", "name", "category", "state")


def registry_lookup(registry: DataFrame) -> DataFrame:
    """Registry id -> (tax id, legal name), all trimmed and non-empty; the last row wins."""
    rid, tax, name = (F.trim(F.col(c)) for c in ("registro_operadora", "cnpj", "razao_social"))
    usable = registry.filter(
        F.coalesce((rid != "") & (tax != "") & (name != ""), F.lit(False))
    ).select(rid.alias("registry_id"), tax.alias("tax_id"), name.alias("name"), F.col("line_no"))
    return usable.groupBy("registry_id").agg(
        F.max_by(F.struct("tax_id", "name"), F.col("line_no")).alias("_last")
    ).select("registry_id", "_last.tax_id", "_last.name")


def dedupe_registry(normalized: DataFrame) -> DataFrame:
    """One registry row per tax id: the first in file order (smallest ``seq``)."""
    first = normalized.groupBy("tax_id").agg(
        F.min(F.struct("seq", "registry_id", "category", "state")).alias("_first")
    )
    return first.select("tax_id", "_first.seq", "_first.registry_id", "_first.category", "_first.state")


def clean_operators(registry: DataFrame) -> DataFrame:
    """Registry rows for the operators table: 14-digit loader-form ids, default names, valid states."""
    state = F.upper(F.trim(F.col("uf")))
    return registry.select(
        F.col("line_no").alias("seq"),
        loader_form(F.col("cnpj")).alias("tax_id"),
        blank_to_null(F.col("registro_operadora")).alias("registry_id"),
        F.coalesce(blank_to_null(F.col("razao_social")), F.lit(UNKNOWN_NAME)).alias("name"),
        blank_to_null(F.col("modalidade")).alias("category"),
        F.when(state.isin(*STATE_CODES), state).alias("state"),
    ).filter(F.col("tax_id").rlike(FOURTEEN_DIGITS))


def upsert_operators(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Apply cleaned registry rows to the operators table by tax id.

    ``current`` (or None on a first load) comes first, then ``incoming`` in
    ``seq`` order: the name comes from the last row; registry id, category and
    state each from the last row where that column is not null.
    """
    inc = incoming.select(F.struct(F.lit(1).alias("source"), F.col("seq")).alias("_order"), *OPERATOR_COLUMNS)
    rows = inc
    if current is not None:
        first = F.lit(None).cast(incoming.schema["seq"].dataType)
        cur = current.select(F.struct(F.lit(0).alias("source"), first.alias("seq")).alias("_order"), *OPERATOR_COLUMNS)
        rows = cur.unionByName(inc)

    def last_non_null(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c)

    return rows.groupBy("tax_id").agg(
        last_non_null("registry_id"),
        F.max_by(F.col("name"), F.col("_order")).alias("name"),
        last_non_null("category"),
        last_non_null("state"),
    ).select(*OPERATOR_COLUMNS)


def operator_versions(incoming: DataFrame) -> DataFrame:
    """Every operator's entry over time, as ``upsert_operators`` would have it after each fetching time.

    ``incoming`` are cleaned records whose ``seq`` begins with ``fetched_at``. A version lasts while all four values
    stay the same; the newest has no ``valid_to``.
    """
    values = [c for c in OPERATOR_COLUMNS if c != "tax_id"]
    last = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in values]
    fetched = incoming.groupBy("tax_id", F.col("seq.fetched_at").alias("valid_from")).agg(*last)
    time = Window.partitionBy("tax_id").orderBy("valid_from")
    entries = fetched.select("tax_id", "valid_from", F.struct(*[F.last(c, ignorenulls=True).over(time).alias(c) for c in values]).alias("entry"))
    entries = entries.withColumn("before", F.lag("entry").over(time)).filter(~F.col("entry").eqNullSafe(F.col("before")))
    return entries.select(
        "tax_id", F.row_number().over(time).alias("version"), "entry.*", "valid_from", F.lead("valid_from").over(time).alias("valid_to")
    )


def add_missing_operators(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Add a stub for each expense tax id the operators table lacks; existing rows never change.

    A stub's name is that of its expense row with the smallest (year, quarter, name).
    """
    firsts = expenses.groupBy("tax_id").agg(F.min(F.struct("year", "quarter", "name")).alias("_first"))
    stubs = firsts.join(operators.select("tax_id"), "tax_id", "left_anti").select(
        "tax_id",
        F.lit(None).cast("string").alias("registry_id"),
        F.col("_first.name").alias("name"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("state"),
        F.lit(True).alias("is_stub"),
    )
    return operators.select(*OPERATOR_COLUMNS, F.lit(False).alias("is_stub")).unionByName(stubs)


def attach_tax_ids(aggregates: DataFrame, operators: DataFrame) -> DataFrame:
    """Recover each name-state group's tax id: smallest operator tax id with the same name and state.

    Names compare trimmed and ignoring case and accents; the group's state is
    upper-cased. Groups without a match keep a null tax id.
    """
    candidates = operators.groupBy(
        fold(F.trim(F.col("name"))).alias("_name_key"), F.col("state").alias("_state_key")
    ).agg(F.min("tax_id").alias("tax_id"))
    keyed = aggregates.withColumns(
        {"_name_key": fold(F.trim(F.col("name"))), "_state_key": F.upper(F.col("state"))}
    )
    joined = keyed.join(candidates, ["_name_key", "_state_key"], "left")
    return joined.select("name", "state", "tax_id", "total", "mean", "stddev", "n_rows")
