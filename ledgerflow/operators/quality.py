"""Validation flags, table contracts and data-quality counts.

Flags never drop rows: invalid ids and non-positive amounts are marked and
carried on, and the counts report them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount_unparsed
from ledgerflow.functions.periods import period_from_path, period_label
from ledgerflow.functions.tax_ids import digits_only, is_valid_tax_id, loader_form
from ledgerflow.operators.cleaning import FOURTEEN_DIGITS
from ledgerflow.operators.normalize import EXPENSE_ACCOUNT_PREFIXES, account_matches

PCT = "decimal(5,1)"


def validate_tax_ids(registry: DataFrame, column: str = "cnpj") -> DataFrame:
    """Flag every registry tax id: 14 digits after cleaning, not all equal, both check digits right."""
    return registry.select("line_no", F.col(column).alias("cnpj"), is_valid_tax_id(F.col(column)).alias("valid"))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def flag_anomalies(consolidated: DataFrame) -> DataFrame:
    """Mark invalid ids, zero and negative amounts and empty names; never drops a row."""
    amount = F.col("amount")
    return consolidated.select(
        "entity_id",
        "year",
        "quarter",
        "tax_id",
        (~is_valid_tax_id(F.col("tax_id"))).alias("invalid_id"),
        F.coalesce(amount == 0, F.lit(False)).alias("zero_amount"),
        F.coalesce(amount < 0, F.lit(False)).alias("negative_amount"),
        _blank(F.col("name")).alias("empty_name"),
    )


def name_conflicts(consolidated: DataFrame) -> DataFrame:
    """Tax ids seen with two or more distinct non-null names (exact comparison)."""
    return (
        consolidated.filter(F.col("name").isNotNull() & F.col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg((F.min("name") != F.max("name")).alias("name_conflict"))
        .filter("name_conflict")
    )


def flag_name_conflicts(consolidated: DataFrame) -> DataFrame:
    """Mark rows whose tax id appears with more than one distinct name anywhere in the input.

    A per-id aggregate joined back, so an id's rows are never gathered in one task.
    """
    conflicts = name_conflicts(consolidated)
    joined = consolidated.join(conflicts, "tax_id", "left")
    return joined.select(
        "entity_id", "year", "quarter", "tax_id", F.coalesce(F.col("name_conflict"), F.lit(False)).alias("name_conflict")
    )


def with_record_flags(consolidated: DataFrame) -> DataFrame:
    """Add the clean id and the record flags to every row, keeping all input columns."""
    amount = F.col("amount")
    positive = F.coalesce(amount > 0, F.lit(False))
    id_valid = is_valid_tax_id(F.col("tax_id"))
    name_ok = ~_blank(F.col("name"))
    return consolidated.withColumns(
        {
            "clean_id": digits_only(F.col("tax_id")),
            "id_valid": id_valid,
            "positive": positive,
            "zero": F.coalesce(amount == 0, F.lit(False)),
            "negative": F.coalesce(amount < 0, F.lit(False)),
            "name_ok": name_ok,
            "record_valid": id_valid & positive & name_ok,
        }
    )


RECORD_FLAG_COLUMNS = ("clean_id", "id_valid", "positive", "zero", "negative", "name_ok", "record_valid")


def validate_records(consolidated: DataFrame) -> DataFrame:
    """Clean id and quality flags; a record is valid when id, amount and name all pass."""
    return with_record_flags(consolidated).select("entity_id", "year", "quarter", *RECORD_FLAG_COLUMNS)


def quality_report(flagged: DataFrame) -> DataFrame:
    """One row of counts over rows carrying the record flags and ``name_conflict``."""
    return flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id_valid")).alias("n_valid_id"),
        F.count_if(~F.col("id_valid")).alias("n_invalid_id"),
        F.count_if(F.col("negative")).alias("n_negative"),
        F.count_if(F.col("zero")).alias("n_zero"),
        F.count_if(~F.col("name_ok")).alias("n_blank_name"),
        F.count_if(F.col("record_valid")).alias("n_record_valid"),
        F.count_distinct(F.when(F.col("name_conflict"), F.col("tax_id"))).alias("n_conflicting_ids"),
    )


def _pct(part: Column, whole: Column) -> Column:
    share = part.cast("decimal(20,0)") * F.lit(100) / whole.cast("decimal(20,0)")
    return F.when(whole > 0, F.round(share, 1)).otherwise(F.lit(0)).cast(PCT)


def enrichment_coverage(enriched: DataFrame, normalized_registry: DataFrame) -> DataFrame:
    """Matched and unmatched rows with their shares, and surplus duplicate registry rows."""
    counts = enriched.agg(
        F.count_if(F.col("has_registry")).alias("matched"),
        F.count_if(~F.col("has_registry")).alias("unmatched"),
    )
    registry = normalized_registry.agg(
        (F.count(F.lit(1)) - F.count_distinct("tax_id")).alias("surplus_registry_rows")
    )
    total = F.col("matched") + F.col("unmatched")
    return counts.crossJoin(registry).select(
        "matched",
        "unmatched",
        _pct(F.col("matched"), total).alias("matched_pct"),
        _pct(F.col("unmatched"), total).alias("unmatched_pct"),
        "surplus_registry_rows",
    )


@dataclass(frozen=True)
class Rule:
    """One constraint of a stored table: its reason text and the failing condition."""

    reason: str
    fails: Column


def _too_long(c: str, n: int) -> Column:
    return F.coalesce(F.length(F.col(c)) > n, F.lit(False))


def _not_money(c: str, precision: int = 15, scale: int = 2) -> Column:
    return F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({precision},{scale})").isNull()


def expense_rules(year_bounds: tuple[int, int] | None = None) -> list[Rule]:
    """The expenses table's constraints, in report order."""
    rules = [
        Rule("tax_id_null", F.col("tax_id").isNull()),
        Rule("tax_id_length", _too_long("tax_id", 14)),
        Rule("name_null", F.col("name").isNull()),
        Rule("name_length", _too_long("name", 255)),
        Rule("year_null", F.col("year").isNull()),
    ]
    if year_bounds is not None:
        lo, hi = year_bounds
        rules.append(Rule("year_range", F.coalesce(~F.col("year").between(lo, hi), F.lit(False))))
    rules += [
        Rule("quarter_null", F.col("quarter").isNull()),
        Rule("quarter_range", F.coalesce(~F.col("quarter").between(1, 4), F.lit(False))),
        Rule("amount_null", F.col("amount").isNull()),
        Rule("amount_range", _not_money("amount")),
    ]
    return rules


def operator_rules() -> list[Rule]:
    """The operators table's constraints, in report order."""
    return [
        Rule("tax_id_null", F.col("tax_id").isNull()),
        Rule("tax_id_length", _too_long("tax_id", 14)),
        Rule("registry_id_length", _too_long("registry_id", 6)),
        Rule("name_null", F.col("name").isNull()),
        Rule("name_length", _too_long("name", 255)),
        Rule("category_length", _too_long("category", 100)),
        Rule("state_length", _too_long("state", 2)),
    ]


def summary_rules() -> list[Rule]:
    """The summaries table's constraints, in report order."""
    return [
        Rule("tax_id_length", _too_long("tax_id", 14)),
        Rule("name_null", F.col("name").isNull()),
        Rule("name_length", _too_long("name", 255)),
        Rule("state_null", F.col("state").isNull()),
        Rule("state_length", _too_long("state", 2)),
        Rule("total_null", F.col("total").isNull()),
        Rule("total_range", _not_money("total")),
        Rule("mean_null", F.col("mean").isNull()),
        Rule("mean_range", _not_money("mean")),
        Rule("stddev_range", _not_money("stddev")),
        Rule("n_quarters_null", F.col("n_quarters").isNull()),
        Rule("n_quarters_range", F.col("n_quarters").isNotNull() & F.col("n_quarters").try_cast("int").isNull()),
    ]


def enforce_contract(
    rows: DataFrame,
    rules: list[Rule],
    parents: DataFrame | None = None,
    key: str = "tax_id",
) -> DataFrame:
    """Add ``accepted`` and every failing reason, in rule order; a bad row never fails the load.

    With ``parents``, a row whose ``key`` is not among the parents' keys is an
    ``orphan`` (the foreign key). The parent keys are de-duplicated first, so
    the left join keeps the row count.
    """
    checks = [F.when(r.fails, F.lit(r.reason)) for r in rules]
    frame = rows
    if parents is not None:
        keys = parents.select(F.col(key).alias("_parent_key")).distinct().withColumn("_has_parent", F.lit(True))
        frame = rows.join(keys, rows[key] == keys["_parent_key"], "left").drop("_parent_key")
        checks.append(F.when(F.col("_has_parent").isNull(), F.lit("orphan")))
    reasons = F.array_compact(F.array(*checks))
    out = frame.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    return out.select(*rows.columns, "accepted", "reasons")


def load_report(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows written per table (``reason`` null) and rejected rows per table and reason.

    ``tables`` maps a table name to (written rows, rejected rows with ``reasons``).
    A row with two reasons counts under both.
    """
    parts = []
    for name, (written, rejected) in tables.items():
        parts.append(
            written.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("reason"), "n"
            )
        )
        parts.append(
            rejected.select(F.explode("reasons").alias("reason"))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("table_name"), "reason", "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dropped_lines_by_archive(lines: DataFrame, prefixes=EXPENSE_ACCOUNT_PREFIXES) -> DataFrame:
    """Per archive path, expense-account lines that consolidation leaves out or reads as 0.

    ``lines`` carries ``year`` (null when the archive path gives no period).
    Counts: lines without a period, lines without a registry id, and lines
    whose final balance text was not readable.
    """
    rid = F.trim(F.col("reg_ans"))
    on_accounts = lines.filter(account_matches(F.col("cd_conta_contabil"), prefixes))
    return on_accounts.groupBy("archive_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("year").isNull()).alias("no_period"),
        F.count_if(F.col("year").isNotNull() & (rid.isNull() | (rid == ""))).alias("no_id"),
        F.count_if(amount_unparsed(F.col("vl_saldo_final"))).alias("unparsed_amount"),
    )


def lost_expenses(consolidated: DataFrame, expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Consolidated rows that loading drops for want of a usable tax id, each with the operator it probably belongs to.

    That is the operator whose registry id is the row's entity id up to leading zeros: one that equals it as it is,
    else the one with the smallest tax id. ``loaded_amount`` is what was loaded for it in the same quarter.
    ``expenses`` are the rows that were loaded; nothing is reassigned.
    """
    usable = F.coalesce(loader_form(F.col("tax_id")).rlike(FOURTEEN_DIGITS), F.lit(False))
    lost = consolidated.filter(~usable).select("entity_id", "year", "quarter", "amount")

    def key(column: str) -> Column:
        return F.regexp_replace(column, "^0+", "").alias("_key")

    known = operators.select("registry_id", F.col("tax_id").alias("suggested_tax_id"), F.col("name").alias("suggested_name"), key("registry_id"))
    fits = lost.select("entity_id", key("entity_id")).distinct().join(known, "_key")
    best = F.min(F.struct(F.col("registry_id") != F.col("entity_id"), "suggested_tax_id", "suggested_name")).alias("_best")
    best = fits.groupBy("entity_id").agg(best).select("entity_id", "_best.suggested_tax_id", "_best.suggested_name")
    loaded = expenses.groupBy(F.col("tax_id").alias("suggested_tax_id"), "year", "quarter").agg(
        F.sum("amount").cast("decimal(25,2)").alias("loaded_amount")
    )
    found = lost.join(best, "entity_id", "left").join(loaded, ["suggested_tax_id", "year", "quarter"], "left")
    return found.select("entity_id", "year", "quarter", "amount", "suggested_tax_id", "suggested_name", "loaded_amount")


def missing_filings(history: DataFrame, problems: DataFrame, operators: DataFrame) -> DataFrame:
    """Runs of quarters that an operator didn't file, from its first filed quarter to the newest that anyone filed.

    ``problems`` are what could not be read, with the archive's path: a run is marked when one of its quarters had
    such an archive. Any row of ``history`` counts as filed, whatever its amount.
    """
    number = F.col("year") * 4 + F.col("quarter") - 1
    filed = history.filter("tax_id <> ''").select("tax_id", number.alias("q")).distinct()
    newest = filed.agg(F.max("q").alias("newest"))
    period = F.inline(F.array(period_from_path(F.col("archive_path"))))
    damaged = problems.filter(F.col("problem").startswith("unreadable")).select("archive_path").distinct().select(period)
    # One row: there are few quarters.
    damaged = damaged.filter("year is not null").agg(F.collect_set(number).alias("damaged"))
    following = F.lead("q").over(Window.partitionBy("tax_id").orderBy("q"))
    runs = filed.withColumn("again", following).crossJoin(F.broadcast(newest.crossJoin(damaged)))
    runs = runs.select("tax_id", (F.col("q") + 1).alias("low"), (F.coalesce("again", F.col("newest") + 1) - 1).alias("high"), "again", "damaged")

    def label(q: str) -> Column:
        return period_label(F.floor(F.col(q) / 4), F.col(q) % 4 + 1)

    return runs.filter("low <= high").join(operators.select("tax_id", "name"), "tax_id", "left").select(
        "tax_id",
        "name",
        label("low").alias("first_missing"),
        label("high").alias("last_missing"),
        (F.col("high") - F.col("low") + 1).cast("int").alias("n_quarters"),
        F.col("again").isNotNull().alias("resumed"),
        F.exists("damaged", lambda q: q.between(F.col("low"), F.col("high"))).alias("damaged_source"),
    )
