"""Answering a log of search-service requests in batch, one job per endpoint.

Each job answers every logged request of its endpoint from the published
tables. Work that depends only on a search term is done once per distinct
term and joined back, so a popular term costs one computation, and pages are
fetched by (term, rank) equi-joins rather than by scanning all matches per
request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerflow.functions.tax_ids import loader_form
from ledgerflow.functions.text import fold, strip_id_punctuation
from ledgerflow.operators.matching import match_terms
from ledgerflow.operators.reports import MAX_PAGE_SIZE, operator_details
from ledgerflow.functions.periods import period_label
from ledgerflow.operators.summaries import TOTAL, plain_mean

LIST_ENDPOINT = "/api/operadoras"
DETAIL_ENDPOINT = "/api/operadoras/{cnpj}"
HISTORY_ENDPOINT = "/api/operadoras/{cnpj}/despesas"
STATISTICS_ENDPOINT = "/api/estatisticas"

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 10

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _of_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(F.col("endpoint") == endpoint)


def request_key(cnpj: Column) -> Column:
    """The tax id a detail or history request names: '.', '/', '-' removed, then trimmed."""
    return loader_form(cnpj)


def answer_detail_requests(requests: DataFrame, operators: DataFrame, summaries: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each detail request with its operator, summary total and mean, and quarter count.

    The details are one row per operator, so the left join keeps one row per request.
    """
    details = operator_details(operators, summaries, expenses)
    reqs = _of_endpoint(requests, DETAIL_ENDPOINT).select("request_id", request_key(F.col("cnpj")).alias("_key"))
    joined = reqs.join(details, reqs["_key"] == details["tax_id"], "left")
    return joined.select(
        "request_id",
        F.col("tax_id").isNotNull().alias("found"),
        "tax_id",
        "registry_id",
        "name",
        "category",
        "state",
        "total",
        "mean",
        "n_quarters",
    )


def answer_history_requests(requests: DataFrame, operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each history request with every quarterly fact of its operator; rank 1 is the newest."""
    ops = operators.select("tax_id", F.col("name").alias("_op_name"))
    facts = expenses.join(ops, "tax_id", "inner")
    w = Window.partitionBy("tax_id").orderBy(F.desc("year"), F.desc("quarter"), F.desc("amount"))
    history = facts.select(
        "tax_id",
        F.col("_op_name").alias("name"),
        "year",
        "quarter",
        period_label(F.col("year"), F.col("quarter")).alias("period"),
        "amount",
        F.row_number().over(w).cast("int").alias("rank"),
    )
    reqs = _of_endpoint(requests, HISTORY_ENDPOINT).select("request_id", request_key(F.col("cnpj")).alias("tax_id"))
    return reqs.join(history, "tax_id", "inner").select(
        "request_id", "tax_id", "name", "year", "quarter", "period", "amount", "rank"
    )


def _int_param(raw: Column, default: int) -> tuple[Column, Column]:
    """(value, ok): null gives the default; non-integer text is not ok. Larger numbers than an int are its limits."""
    ok = raw.isNull() | raw.rlike(INTEGER_TEXT)
    within = F.greatest(F.least(F.trim(raw).try_cast("double"), F.lit(2.0**31 - 1)), F.lit(-(2.0**31)))
    value = F.when(raw.isNull(), F.lit(default)).when(ok, within.cast("int"))
    return value, ok


def _term_key(busca: Column) -> Column:
    return F.coalesce(busca, F.lit(""))


def _list_term_key(busca: Column) -> Column:
    """The search term; one that only asks for up to fourteen characters lists every operator, as the empty term does."""
    return F.when(F.translate(busca, "%", "").rlike("^_{0,14}$"), "").otherwise(_term_key(busca))


def ranked_matches(matches: DataFrame, work: str) -> DataFrame:
    """Add ``_rank``, each match's place among its term's by folded name, then tax id.

    Matches are dealt over tasks by ranges of that order, and written under ``work`` with the number of their range.
    A rank is the place within the range plus the matches of earlier ranges, so a term that matches every operator
    is no single task's work.
    """
    order = ["term_key", "_folded", "tax_id"]
    dealt = matches.withColumn("_folded", fold(F.col("name"))).repartitionByRange(*order)
    dealt.withColumn("_range", F.spark_partition_id()).write.parquet(f"{work}/ranges")
    ranges = matches.sparkSession.read.parquet(f"{work}/ranges")
    counts = ranges.groupBy("term_key", "_range").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("term_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("term_key", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range", "term_key").orderBy("_folded", "tax_id"))
    ranked = ranges.withColumn("_place", place).join(starts, ["term_key", "_range"])
    return ranked.withColumn("_rank", F.col("_before") + F.col("_place")).drop("_folded", "_range", "_before", "_place")


def operator_term_matches(terms: DataFrame, operators: DataFrame) -> DataFrame:
    """(term_key, tax_id) for operators whose name contains the term, or whose tax id contains
    the term with '.', '/', '-' removed (when something remains). The empty term matches all."""
    named = terms.filter(F.col("term_key") != "")
    by_name = match_terms(
        named.select("term_key", F.col("term_key").alias("pattern")),
        operators.select(F.col("tax_id").alias("key"), F.col("name").alias("text")),
    )
    stripped = named.select("term_key", strip_id_punctuation(F.col("term_key")).alias("pattern")).filter(
        F.col("pattern") != ""
    )
    by_id = match_terms(stripped, operators.select(F.col("tax_id").alias("key"), F.col("tax_id").alias("text")))
    everything = terms.filter(F.col("term_key") == "").crossJoin(operators.select(F.col("tax_id").alias("key")))
    return by_name.unionByName(by_id).unionByName(everything.select("term_key", "key")).distinct().withColumnRenamed(
        "key", "tax_id"
    )


def answer_list_requests(requests: DataFrame, operators: DataFrame, work: str) -> DataFrame:
    """Each list request with its page of matching operators (ordered by folded name, then tax id).

    Invalid paging gives one row with ``valid`` false; a valid request whose
    page is empty gives one row with null operator columns. Ranks are worked out under ``work``.
    """
    reqs = _of_endpoint(requests, LIST_ENDPOINT)
    page, page_ok = _int_param(F.col("page"), DEFAULT_PAGE)
    limit, limit_ok = _int_param(F.col("limit"), DEFAULT_LIMIT)
    reqs = reqs.select(
        "request_id",
        _list_term_key(F.col("busca")).alias("term_key"),
        page.alias("_page"),
        limit.alias("_limit"),
        (page_ok & limit_ok & (page >= 1) & limit.between(1, MAX_PAGE_SIZE)).alias("valid"),
    )
    reqs = reqs.withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))
    valid = reqs.filter("valid")

    terms = valid.select("term_key").distinct()
    matches = operator_term_matches(terms, operators).join(
        operators.select("tax_id", "name", "state"), "tax_id", "inner"
    )
    ranked = ranked_matches(matches, work)
    counts = ranked.groupBy("term_key").agg(F.count(F.lit(1)).alias("total_items"))

    paged = valid.join(counts, "term_key", "left").withColumn(
        "total_items", F.coalesce(F.col("total_items"), F.lit(0).cast("bigint"))
    )
    offset = (F.col("_page").cast("bigint") - 1) * F.col("_limit")
    paged = paged.withColumns(
        {
            "total_pages": F.floor((F.col("total_items") + F.col("_limit") - 1) / F.col("_limit")).cast("bigint"),
            "_first": offset + 1,
            "_last": F.least(offset + F.col("_limit"), F.col("total_items")),
        }
    )
    filled = paged.filter(F.col("_first") <= F.col("_last"))
    # At most ``limit`` (<= 100) positions per request.
    positions = filled.select(
        "request_id", "term_key", "total_items", "total_pages", "_first",
        F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("_rank"),
    )
    rows = positions.join(ranked, ["term_key", "_rank"], "inner").select(
        "request_id",
        F.lit(True).alias("valid"),
        (F.col("_rank") - F.col("_first") + 1).cast("int").alias("position"),
        "tax_id",
        "name",
        "state",
        "total_items",
        "total_pages",
    )
    empty = paged.filter(F.col("_first") > F.col("_last")).select(
        "request_id",
        F.lit(True).alias("valid"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("tax_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("state"),
        "total_items",
        "total_pages",
    )
    invalid = reqs.filter(~F.col("valid")).select(
        "request_id",
        F.lit(False).alias("valid"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("tax_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("bigint").alias("total_items"),
        F.lit(None).cast("bigint").alias("total_pages"),
    )
    return rows.unionByName(empty).unionByName(invalid)


def answer_statistics_requests(requests: DataFrame, operators: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each statistics request with the dashboard totals and leading state for its search term.

    Totals are computed once per distinct term and joined back, so equal terms
    get equal values.
    """
    reqs = _of_endpoint(requests, STATISTICS_ENDPOINT).select(
        "request_id", _term_key(F.col("busca")).alias("term_key")
    )
    terms = reqs.select("term_key").distinct()
    named = terms.filter(F.col("term_key") != "").select("term_key", F.col("term_key").alias("pattern"))

    op_texts = operators.select(F.col("tax_id").alias("key"), F.explode(F.array("name", "tax_id")).alias("text"))
    op_matches = match_terms(named, op_texts).withColumnRenamed("key", "tax_id")

    # Totals: matching operators, and summaries whose tax id is a matching operator's.
    n_ops = op_matches.groupBy("term_key").agg(F.count(F.lit(1)).alias("n_operators"))
    money = op_matches.join(summaries.select("tax_id", "total"), "tax_id", "inner").groupBy("term_key").agg(
        F.sum("total").cast(TOTAL).alias("sum_total"), plain_mean(F.col("total")).alias("mean_total")
    )
    all_n = operators.agg(F.count(F.lit(1)).alias("n_operators")).withColumn("term_key", F.lit(""))
    all_money = summaries.agg(
        F.sum("total").cast(TOTAL).alias("sum_total"), plain_mean(F.col("total")).alias("mean_total")
    ).withColumn("term_key", F.lit(""))

    # The search view: summaries with the operator's values preferred, kept when
    # the operator's or the summary's name or tax id matches.
    ops = operators.select(
        F.col("tax_id").alias("_op_tax_id"), F.col("name").alias("_op_name"), F.col("state").alias("_op_state")
    )
    view = summaries.join(ops, summaries["tax_id"] == ops["_op_tax_id"], "left").select(
        F.struct(F.col("name").alias("n"), F.col("state").alias("s")).alias("_skey"),
        F.coalesce(F.col("_op_state"), F.col("state")).alias("_state"),
        F.col("total"),
        F.array("name", "tax_id", "_op_name", "_op_tax_id").alias("_texts"),
    )
    view_matches = match_terms(named, view.select(F.col("_skey").alias("key"), F.explode("_texts").alias("text")))
    view_rows = view_matches.join(view.withColumnRenamed("_skey", "key"), "key", "inner")
    all_view = view.withColumn("term_key", F.lit(""))

    def leading_state(rows: DataFrame) -> DataFrame:
        per_state = rows.filter(F.col("_state").isNotNull()).groupBy("term_key", "_state").agg(
            F.sum("total").cast(TOTAL).alias("_state_total")
        )
        return per_state.groupBy("term_key").agg(
            F.min_by(
                F.struct(F.col("_state").alias("top_state"), F.col("_state_total").alias("top_state_total")),
                F.struct((-F.col("_state_total")).alias("t"), F.col("_state").alias("s")),
            ).alias("_top")
        ).select("term_key", "_top.top_state", "_top.top_state_total")

    n_all = n_ops.unionByName(all_n)
    money_all = money.unionByName(all_money)
    states = leading_state(view_rows).unionByName(leading_state(all_view))
    answered = (
        reqs.join(n_all, "term_key", "left").join(money_all, "term_key", "left").join(states, "term_key", "left")
    )
    return answered.select(
        "request_id",
        F.coalesce(F.col("n_operators"), F.lit(0).cast("bigint")).alias("n_operators"),
        F.coalesce(F.col("sum_total"), F.lit(0).cast(TOTAL)).alias("sum_total"),
        F.coalesce(F.col("mean_total"), F.lit(0.0)).alias("mean_total"),
        "top_state",
        "top_state_total",
    )
