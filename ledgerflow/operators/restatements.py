"""What later corrections did to ledger balances, and how much expense is counted more than once.

Both read staged ledger lines, whose amounts are year-to-date balances per operator and account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import MONEY, amount_unparsed, parse_amount
from ledgerflow.functions.periods import file_name_of
from ledgerflow.operators.consolidate import TOTAL
from ledgerflow.operators.normalize import EXPENSE_ACCOUNT_PREFIXES, account_matches, with_archive_period
from ledgerflow.session import run_folder

CORRECTION_PREFIX = "retificacao_"
KEYS = ["registry_id", "account", "year", "quarter"]
# Lines staged at one time are ordered by where they stand; a later one replaces an earlier one.
ORDER = ("ingested_at", "archive_path", "member_name", "line_no")
# No expense account has a shorter code.
SHORTEST_CODE = min(map(len, EXPENSE_ACCOUNT_PREFIXES))


def _readable(text: Column) -> Column:
    return text.isNotNull() & (F.trim(text) != "") & ~amount_unparsed(text)


def restated_lines(lines: DataFrame) -> DataFrame:
    """Balances that a correction archive restated: per operator, account and quarter the latest correction, and
    the latest ordinary line staged before it.

    Lines without an id, an account or a period are left out. Corrections are few: they are reduced to one per
    balance first, and only ordinary lines of those balances are compared with them. ``change`` is null where
    either text is no amount; equal balances still give a row.
    """
    rid, account = F.trim("reg_ans"), F.trim("cd_conta_contabil")
    columns = [*ORDER, "reg_ans", "cd_conta_contabil", "vl_saldo_final"]
    known = lines.select(*columns).filter((rid != "") & (account != ""))
    correction = F.lower(file_name_of(F.col("archive_path"))).startswith(CORRECTION_PREFIX)

    def staged(rows: DataFrame) -> DataFrame:
        line = F.struct(F.struct(*ORDER).alias("at"), F.col("vl_saldo_final").alias("text")).alias("line")
        return with_archive_period(rows, large=True).select(rid.alias("registry_id"), account.alias("account"), "year", "quarter", line)

    def latest(column: str) -> Column:
        return F.max_by(F.col(column), F.col(f"{column}.at")).alias(column)

    corrections = staged(known.filter(correction)).withColumnRenamed("line", "restated").groupBy(*KEYS).agg(latest("restated"))
    before = staged(known.filter(~correction)).withColumnRenamed("line", "original").join(corrections, KEYS)
    before = before.filter("original.at.ingested_at < restated.at.ingested_at")
    pairs = before.groupBy(*KEYS).agg(latest("original"), F.first("restated").alias("restated"))
    texts = {"original_text": F.col("original.text"), "restated_text": F.col("restated.text")}
    pairs = pairs.withColumns(texts).withColumns(
        {"original_amount": parse_amount(F.col("original_text")), "restated_amount": parse_amount(F.col("restated_text"))}
    )
    both = _readable(F.col("original_text")) & _readable(F.col("restated_text"))
    change = F.when(both, F.col("restated_amount") - F.col("original_amount")).cast("decimal(16,2)").alias("change")
    return pairs.select(*KEYS, "original_text", "original_amount", "restated_text", "restated_amount", change)


def _with_parents(accounts: DataFrame) -> DataFrame:
    """Add ``has_parent``: whether the entity filed, for the same quarter, an account that this one's code begins with.

    In order of codes, an account's own range ends where its code goes on with the largest byte. A code has a parent
    if it comes before the end of an earlier range.
    """
    earlier = Window.partitionBy("entity_id", "year", "quarter").orderBy("account").rowsBetween(Window.unboundedPreceding, -1)
    code = F.col("account").cast("binary")
    end = F.max(F.concat(code, F.expr("X'FF'"))).over(earlier)
    return accounts.withColumn("has_parent", F.coalesce(end > code, F.lit(False)))


def _balances(lines: DataFrame, restated: DataFrame) -> DataFrame:
    """Per entity, expense account and quarter: the ``amount`` of all lines, of each line ``one`` time, and what is
    ``left`` once corrections have replaced the balances they restate.

    Reports read the balances several times, so they are written once, into the checkpoint folder.
    """
    keys = ["entity_id", "account", "year", "quarter"]
    entity, account = F.trim("reg_ans").alias("entity_id"), F.trim("cd_conta_contabil").alias("account")
    kept = with_archive_period(lines, large=True).filter(
        account_matches(F.col("cd_conta_contabil"), EXPENSE_ACCOUNT_PREFIXES) & (F.trim("reg_ans") != "")
    )
    place = ("archive_path", "member_name", "line_no")
    kept = kept.select(entity, account, "year", "quarter", *place, parse_amount(F.col("vl_saldo_final")).alias("amount"))
    # Dealt by balance, copies of a line meet where their balance is summed: lines are shuffled once.
    places = kept.repartition(*keys).groupBy(*keys, *place).agg(F.sum("amount").alias("all"), F.min("amount").alias("one"))
    accounts = places.groupBy(*keys).agg(F.sum("all").cast(TOTAL).alias("amount"), F.sum("one").cast(TOTAL).alias("one"))
    corrected = restated.select(F.col("registry_id").alias("entity_id"), "account", "year", "quarter", "restated_amount")
    left = F.coalesce(F.col("restated_amount").cast(TOTAL), F.col("one")).alias("left")
    balances = accounts.join(corrected, keys, "left").select(*keys, "amount", "one", left)
    path = run_folder(lines.sparkSession, "balances")
    balances.write.parquet(path)
    return lines.sparkSession.read.schema(balances.schema).parquet(path)


def double_counted_expenses(lines: DataFrame, restated: DataFrame) -> DataFrame:
    """An entity's consolidated expense per quarter in four parts that add up to it.

    ``repeated``: lines staged again; ``superseded``: what corrections took back, by ``restated`` lines;
    ``nested``: what an account's parent holds as well; ``net``: the rest. Nothing is removed from any table.
    """
    parts = _with_parents(_balances(lines, restated)).withColumn("repeated", F.col("amount") - F.col("one"))
    nested, net = (F.when(F.col("has_parent") == has, F.col("left")).otherwise(F.lit(0).cast(MONEY)) for has in (True, False))
    parts = parts.withColumns({"superseded": F.col("one") - F.col("left"), "nested": nested, "net": net})
    names = ("amount", "repeated", "superseded", "nested", "net")
    return parts.groupBy("entity_id", "year", "quarter").agg(*[F.sum(name).cast(TOTAL).alias(name) for name in names])


def cost_structure(lines: DataFrame, restated: DataFrame, categories: DataFrame) -> DataFrame:
    """Each year's expense per operator category and ledger account, sub-accounts rolled up and nothing counted twice.

    Balances are year-to-date, so an entity's newest quarter of a year counts. A balance belongs to its own account
    and to each shorter code down to the nearest account that the entity filed above it, whose balance holds it
    already. ``categories`` has one row per ``entity_id``; entities without a category form a group of their own.
    """
    balances = _balances(lines, restated)
    newest = balances.groupBy("entity_id", "year").agg(F.max("quarter").alias("quarter"))
    counted = balances.join(newest, ["entity_id", "year", "quarter"]).select("entity_id", "year", "account", "left")
    # Every code that an account begins with, itself included, meets the entity's filed accounts by equality.
    code = F.explode(F.transform(F.sequence(F.lit(SHORTEST_CODE), F.length("account")), lambda n: F.substring("account", F.lit(1), n)))
    codes = counted.select("*", code.alias("code"))
    own = counted.select("entity_id", "year", F.col("account").alias("code"))
    above = codes.filter("code <> account").join(own, ["entity_id", "year", "code"], "left_semi")
    above = above.groupBy("entity_id", "year", "account").agg(F.max(F.length("code")).alias("held"))
    codes = codes.join(above, ["entity_id", "year", "account"], "left")
    part = F.when(F.length("code") > F.coalesce("held", F.lit(0)), F.col("left")).otherwise(F.lit(0).cast(MONEY))
    per_entity = codes.groupBy("entity_id", "year", "code").agg(F.sum(part).alias("amount"), F.max(F.col("code") == F.col("account")).alias("filed"))
    found = per_entity.join(categories, "entity_id", "left").groupBy("category", "year", F.col("code").alias("account")).agg(
        F.count("*").alias("n_operators"), F.sum("amount").cast(TOTAL).alias("amount"), F.max("filed").alias("filed")
    )
    named = lines.filter(account_matches(F.col("cd_conta_contabil"), EXPENSE_ACCOUNT_PREFIXES) & (F.trim("descricao") != ""))
    named = named.groupBy(F.trim("cd_conta_contabil").alias("account")).agg(F.max("descricao").alias("description"))
    return found.filter("filed").join(named, "account", "left").select("category", "year", "account", "description", "n_operators", "amount")
