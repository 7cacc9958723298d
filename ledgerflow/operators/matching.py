"""Matching many search terms against many texts without comparing every pair.

A term matches a text when the folded text contains the folded term, '%'
standing for any run and '_' for any one character. Every literal piece of
the term (between wildcards) must then occur in the text, so each term is
paired only with texts sharing its rarest gram, and the pairs are checked
exactly. Grams are the three-character substrings of a piece, or the whole
piece when it is shorter; texts are indexed by their 1-, 2- and 3-grams. Gram
counts come from one aggregate over the texts, a table bounded by the number
of distinct strings of up to three characters.

Terms made only of wildcards ('%', '_') match nearly every text by nature;
they alone are checked against every text, by a conditional join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import LIKE_ESCAPE, fold

GRAM = 3


def _grams_of(folded: str) -> str:
    """SQL for the distinct 1-, 2- and 3-grams of a folded text column."""
    return (
        f"array_distinct(flatten(transform(sequence(1, least({GRAM}, length({folded}))), "
        f"n -> transform(sequence(1, length({folded}) - n + 1), i -> substring({folded}, i, n)))))"
    )


def _term_grams(pattern_folded: str) -> str:
    """SQL for the grams of a folded term's literal pieces (between '%' and '_').

    A piece gives its trigrams, or itself when shorter than three characters.
    """
    return (
        f"array_distinct(flatten(transform(filter(split({pattern_folded}, '[%_]'), s -> length(s) > 0), "
        f"s -> transform(sequence(1, greatest(length(s) - {GRAM - 1}, 1)), "
        f"i -> substring(s, i, least({GRAM}, length(s)))))))"
    )


def match_terms(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(term_key, key)`` where a text of ``key`` matches the term's ``pattern``.

    ``terms`` has columns ``term_key`` and ``pattern``; ``texts`` has ``key`` and
    ``text``, one row or more per key. Null texts never match. Each pair appears
    once per term row, however many of the key's texts match, so pairs need no
    ``distinct``, which would hold them all in memory.
    """
    folded_texts = texts.filter(F.col("text").isNotNull()).groupBy("key").agg(
        F.collect_set(fold(F.col("text"))).alias("_fts")
    )
    grams = f"array_distinct(flatten(transform(filter(_fts, t -> length(t) > 0), t -> {_grams_of('t')})))"
    text_grams = folded_texts.select("key", F.explode(F.expr(grams)).alias("gram"))
    gram_counts = text_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))

    folded_terms = terms.select("term_key", fold(F.col("pattern")).alias("_fp"))
    folded_terms = folded_terms.withColumn("_grams", F.expr(_term_grams("_fp")))

    def like(text: Column) -> Column:
        return F.like(text, F.concat(F.lit("%"), F.col("_fp"), F.lit("%")), F.lit(LIKE_ESCAPE))

    selective = folded_terms.filter(F.size("_grams") > 0)
    per_gram = selective.select("term_key", "_fp", F.explode("_grams").alias("gram")).join(
        gram_counts, "gram", "left"
    )
    # A gram no text has gets count 0 and is picked: such a term matches nothing.
    rarest = per_gram.groupBy("term_key", "_fp").agg(
        F.min_by(F.col("gram"), F.coalesce(F.col("_n"), F.lit(0))).alias("gram")
    )
    # The index compresses so well that it looks small enough to broadcast, but every task would hold it unpacked.
    candidates = rarest.join(text_grams.hint("merge"), "gram", "inner").join(folded_texts, "key", "inner")
    matching = F.exists("_fts", lambda text: F.contains(text, F.col("gram")) & like(text))
    selective_pairs = candidates.filter(matching).select("term_key", "key")

    broad = folded_terms.filter(F.size("_grams") == 0).select("term_key", "_fp")
    broad_pairs = folded_texts.join(F.broadcast(broad), F.exists("_fts", like), "inner").select("term_key", "key")
    return selective_pairs.unionByName(broad_pairs)
