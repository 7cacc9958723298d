"""Consolidating expense lines per operator and quarter, and resolving registry ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.tax_ids import digits_only
from ledgerflow.operators.normalize import placeholder_name

TOTAL = "decimal(25,2)"


def consolidate(lines: DataFrame) -> DataFrame:
    """Sum expense lines per (entity_id, name, year, quarter); repeated lines each count.

    A hot operator costs nothing extra: partial aggregation collapses its
    lines to one row per quarter on the map side before the shuffle.
    """
    return lines.groupBy("entity_id", "name", "year", "quarter").agg(
        F.sum("amount").cast(TOTAL).alias("amount")
    )


def resolve_entities(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace registry ids and placeholder names by the registry's tax id and legal name.

    Left match on ``entity_id = registry_id``; no regrouping, so two registry
    ids sharing a tax id stay two rows. The lookup is one row per registry id;
    the join runs after consolidation, over one row per operator and quarter.
    """
    lk = lookup.select(
        F.col("registry_id").alias("_rid"), F.col("tax_id").alias("_tax"), F.col("name").alias("_name")
    )
    joined = totals.join(lk, totals["entity_id"] == lk["_rid"], "left")
    matched = F.col("_rid").isNotNull()
    return joined.select(
        "entity_id",
        "year",
        "quarter",
        matched.alias("matched"),
        F.when(matched, digits_only(F.col("_tax"))).otherwise(digits_only(F.col("entity_id"))).alias("tax_id"),
        F.when(matched, F.col("_name")).otherwise(F.col("name")).alias("name"),
        "amount",
    )


def consolidate_by_entity(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Expense per registry id and quarter, resolved to tax id and legal name.

    Lines without a registry id are left out. Unmatched ids keep themselves as
    tax id and a placeholder name.
    """
    kept = lines.filter(F.col("entity_id").isNotNull() & (F.col("entity_id") != ""))
    totals = kept.groupBy("entity_id", "year", "quarter").agg(F.sum("amount").cast(TOTAL).alias("amount"))
    lk = lookup.select(
        F.col("registry_id").alias("_rid"), F.col("tax_id").alias("_tax"), F.col("name").alias("_name")
    )
    joined = totals.join(lk, totals["entity_id"] == lk["_rid"], "left")
    matched = F.col("_rid").isNotNull()
    return joined.select(
        "entity_id",
        F.when(matched, digits_only(F.col("_tax"))).otherwise(F.col("entity_id")).alias("tax_id"),
        F.when(matched, F.col("_name")).otherwise(placeholder_name(F.col("entity_id"))).alias("name"),
        "year",
        "quarter",
        "amount",
    )
