"""Quarter deltas of year-to-date amounts and quarter-on-quarter growth.

The default rule is the analytic one the published queries use: lags run per
operator across year ends and over missing quarters, after dropping
non-positive amounts, and the first row counts as one whole quarter.
``reset_yearly=True`` takes deltas within each year instead (Q1 is its own
delta) and lags the deltas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.periods import period_label

DELTA = "decimal(25,2)"


def deaccumulate(expenses: DataFrame, reset_yearly: bool = False) -> DataFrame:
    """Per tax id in (year, quarter, amount) order: ``seq``, ``current_delta``, ``previous_delta``.

    The window is partitioned by tax id over one row per operator and quarter,
    so even the largest operator's partition holds only its quarters.
    """
    rows = expenses.filter(F.col("amount") > 0)
    w = Window.partitionBy("tax_id").orderBy("year", "quarter", "amount", "name")
    amount = F.col("amount")
    if reset_yearly:
        wy = Window.partitionBy("tax_id", "year").orderBy("quarter", "amount", "name")
        rows = rows.withColumn("_delta", amount - F.coalesce(F.lag(amount).over(wy), F.lit(0)))
        current = F.col("_delta")
        previous = F.coalesce(F.lag("_delta").over(w), F.lit(0))
    else:
        lag1 = F.coalesce(F.lag(amount, 1).over(w), F.lit(0))
        lag2 = F.coalesce(F.lag(amount, 2).over(w), F.lit(0))
        current = amount - lag1
        previous = lag1 - lag2
    return rows.select(
        "tax_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "name",
        "year",
        "quarter",
        "amount",
        current.cast(DELTA).alias("current_delta"),
        previous.cast(DELTA).alias("previous_delta"),
    )


def _growth():
    c, p = F.col("current_delta"), F.col("previous_delta")
    # Deltas of decimal(15,2) amounts fit these narrower types; narrow operands
    # leave room for 18 decimal places in the quotient instead of 6-8.
    change = ((c - p) * F.lit(100)).try_cast("decimal(20,2)")
    return F.when(p > 0, F.try_divide(change, p.try_cast("decimal(18,2)")))


def period_growth(deltas: DataFrame) -> DataFrame:
    """From each operator's second row on: (current - previous) / previous x 100 when previous > 0."""
    return deltas.filter(F.col("seq") >= 2).select(
        "tax_id",
        "seq",
        "year",
        "quarter",
        "current_delta",
        "previous_delta",
        _growth().cast("double").alias("growth_pct"),
    )


def top_growth(deltas: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` operator-quarters with the largest unrounded growth; an operator may repeat.

    Takes ``deaccumulate`` output (it carries the name). Growth is ranked as an
    exact decimal, ties by tax id, year and quarter; a top-k, not a full sort.
    """
    growth = _growth()
    rows = deltas.filter((F.col("seq") >= 2) & (F.col("previous_delta") > 0)).withColumn("_growth", growth)
    top = rows.filter(F.col("_growth").isNotNull()).orderBy(
        F.desc("_growth"), F.asc("tax_id"), F.asc("year"), F.asc("quarter")
    ).limit(k)
    return top.select(
        "tax_id",
        "name",
        period_label(F.col("year"), F.col("quarter")).alias("period"),
        F.round(F.col("current_delta"), 2).cast(DELTA).alias("quarter_expense"),
        F.round(F.col("_growth"), 2).cast(DELTA).alias("growth_pct"),
    )


def growth_history(deltas: DataFrame) -> DataFrame:
    """Every operator-quarter's delta and growth (not only the top k), with name and period label."""
    return deltas.select(
        "tax_id",
        "seq",
        "name",
        period_label(F.col("year"), F.col("quarter")).alias("period"),
        "amount",
        "current_delta",
        "previous_delta",
        F.round(_growth(), 2).cast(DELTA).alias("growth_pct"),
    )


def expense_volatility(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per operator the mean, standard deviation and variation of its quarterly expense.

    A quarter's expense is its year-to-date total less that of the quarter before in the same year; where that one
    is missing, the quarter has none. Zero and negative expenses count. A single quarter has no deviation.
    """
    def total(quarter: int) -> Column:
        return F.sum(F.when(F.col("quarter") == quarter, F.col("amount"))).alias(f"q{quarter}")

    years = expenses.groupBy("tax_id", "year").agg(*map(total, (1, 2, 3, 4)))
    spent = F.array("q1", *[F.col(f"q{k}") - F.col(f"q{k - 1}") for k in (2, 3, 4)])
    quarters = years.select("tax_id", F.explode(F.array_compact(spent).cast(f"array<{DELTA}>")).alias("expense"))
    found = quarters.groupBy("tax_id").agg(
        F.count("*").alias("n_quarters"),
        F.sum("expense").cast("double").alias("total"),
        F.when(F.count("*") > 1, F.stddev_samp(F.col("expense").cast("double"))).alias("stddev"),
    )
    mean = F.col("total") / F.col("n_quarters")
    variation = F.when(F.col("n_quarters") > 1, F.when(F.col("total") > 0, F.col("stddev") / mean * 100).otherwise(0.0))
    return found.join(operators.select("tax_id", "name", "state"), "tax_id", "left").select(
        "tax_id", "name", "state", "n_quarters", mean.alias("mean"), "stddev", variation.alias("variation")
    )
