"""Enrichment from the registry and the per-name, per-state summaries of cumulative expenses.

Amounts are year-to-date, so a group's total is its largest cumulative value,
not the sum of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(25,2)"


def rounded_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded half-up to cents as decimal(25,2); null when ``n`` is 0."""
    return F.round(F.try_divide(total.cast(TOTAL), n.cast("decimal(20,0)")), 2).cast(TOTAL)


def plain_mean(money: Column) -> Column:
    """The mean of decimals as a double; ``avg`` would round it to a few decimal places."""
    return F.try_divide(F.sum(money).cast("double"), F.count(money))


def enrich(validated: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach registry id, category and state by ``clean_id = tax_id``; the row count is unchanged.

    ``registry`` is one row per tax id (``dedupe_registry``), so the left join
    cannot multiply rows.
    """
    reg = registry.select(
        F.col("tax_id").alias("_reg_tax_id"),
        "registry_id",
        "category",
        "state",
        F.lit(True).alias("_found"),
    )
    joined = validated.join(reg, validated["clean_id"] == reg["_reg_tax_id"], "left")
    return joined.select(
        "entity_id",
        "year",
        "quarter",
        "clean_id",
        "name",
        F.col("amount").cast(TOTAL).alias("amount"),
        "registry_id",
        "category",
        "state",
        F.col("_found").isNotNull().alias("has_registry"),
    )


def summarize_cumulative(enriched: DataFrame, dispersion: bool = False) -> DataFrame:
    """Per exact name and state (state not null): total = largest amount, row count, min, max, mean.

    The mean is total / rows; ``stddev`` and ``variation`` are 0. With
    ``dispersion=True`` they measure the quarter-on-quarter deltas instead:
    sample deviation of each row's change from the group's previous row.
    """
    rows = enriched.filter(F.col("state").isNotNull())
    if dispersion:
        w = Window.partitionBy("name", "state").orderBy("year", "quarter", "amount")
        rows = rows.withColumn("_delta", F.col("amount") - F.coalesce(F.lag("amount").over(w), F.lit(0)))
        spread = F.round(F.stddev_samp("_delta"), 2).cast(TOTAL)
    else:
        spread = F.lit(0).cast(TOTAL)
    grouped = rows.groupBy("name", "state").agg(
        F.max("amount").cast(TOTAL).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("amount").cast(TOTAL).alias("min_amount"),
        F.max("amount").cast(TOTAL).alias("max_amount"),
        F.coalesce(spread, F.lit(0).cast(TOTAL)).alias("stddev"),
    )
    mean = rounded_mean(F.col("total"), F.col("n_rows"))
    variation = F.when(
        mean > 0, F.round(F.col("stddev") / mean * F.lit(100), 2)
    ).otherwise(F.lit(0)).cast(TOTAL)
    return grouped.select(
        "name",
        "state",
        "total",
        "n_rows",
        "min_amount",
        "max_amount",
        mean.alias("mean"),
        "stddev",
        variation.alias("variation"),
    )


def summary_totals(summaries: DataFrame) -> DataFrame:
    """Group count, sum and mean of totals, and distinct states, in one row."""
    agg = summaries.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("total").cast(TOTAL).alias("sum_total"),
        F.count_distinct("state").alias("n_states"),
    )
    return agg.select(
        "n_groups",
        "sum_total",
        F.when(F.col("n_groups") > 0, rounded_mean(F.col("sum_total"), F.col("n_groups"))).alias("mean_total"),
        "n_states",
    )


def top_summaries(summaries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest name-state groups by total (ties by name, then state)."""
    return (
        summaries.orderBy(F.desc("total"), F.asc("name"), F.asc("state"))
        .limit(k)
        .select("name", "state", "total", "n_rows", "mean")
    )


def top_states_by_total(summaries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the largest sum of group totals (ties by state)."""
    return (
        summaries.groupBy("state")
        .agg(F.sum("total").cast(TOTAL).alias("total"))
        .orderBy(F.desc("total"), F.asc("state"))
        .limit(k)
    )
