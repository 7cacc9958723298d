"""Document fingerprints from the terms of middling rarity that a text holds (I-Match).

The lexicon keeps terms whose document frequency lies in a band: rarer ones are noise, more frequent
ones say nothing. Randomised subsets of the lexicon, at six densities, each give one hash of the distinct
terms that a text shares with the subset. Term hashes are combined by exclusive or, which like sorting
the terms first makes the order irrelevant. Two texts are compared on the subsets that hold about one of
their terms, where the share of equal hashes follows the share of common terms.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

RAREST, MOST_FREQUENT = 1 / 1000, 1 / 10
DENSITIES = (2, 8, 32, 128, 512, 2048)
SUBSETS = 10
CELLS = len(DENSITIES) * SUBSETS
RANGE = 1024


def _terms(text: Column) -> Column:
    """Distinct runs of letters and digits, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def lexicon(documents: DataFrame, rarest: float = RAREST, most_frequent: float = MOST_FREQUENT) -> DataFrame:
    """``term, hash, subsets``: terms in the frequency band, and as a bit mask the subsets that hold them.

    Copies of a text count once, or a large group of them would push its own terms out of the band. The
    size is bounded by the mean number of distinct terms of a text divided by ``rarest``.
    """
    whole = F.xxhash64("text").alias("whole")
    distinct = stored(documents.groupBy(whole).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct-texts")
    total = distinct.count()
    copied = distinct.where("n > 1").select("whole", "first")
    once = documents.select("doc_id", "text", whole).join(copied, "whole", "left").where("first is null or doc_id = first")
    counts = once.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = counts.where((F.col("count") >= rarest * total) & (F.col("count") <= max(1.0, most_frequent * total)))
    held = [F.when(F.pmod(F.xxhash64("term", F.lit(k)), F.lit(DENSITIES[k // SUBSETS])) == 0, 1 << k).otherwise(0) for k in range(CELLS)]
    mask = held[0]
    for one in held[1:]:
        mask = mask.bitwiseOR(one)
    return kept.select("term", F.xxhash64("term").alias("hash"), mask.cast("long").alias("subsets"))


def signatures(texts: DataFrame, words: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``signature`` (number of lexicon terms, hash of all, hashes per subset) for each ``text``.

    ``keys`` must tell the rows apart. A text without lexicon terms is known by its own hash only.
    """
    whole = F.xxhash64("text").alias("whole")
    rows = texts.select(*keys, whole, F.explode_outer(_terms(F.col("text"))).alias("term"))
    rows = rows.join(F.broadcast(words), "term", "left")
    cells = [F.bit_xor(F.when(F.col("subsets").bitwiseAND(F.lit(1 << k)) != 0, F.col("hash")).otherwise(0)).alias(f"c{k}") for k in range(CELLS)]
    found = rows.groupBy(*keys, "whole").agg(F.count("hash").alias("n"), F.bit_xor("hash").alias("all"), *cells)
    short = F.array(*[F.shiftrightunsigned(f"c{k}", 48).cast("int") for k in range(CELLS)])
    return found.select(*keys, F.struct("n", F.coalesce("all", "whole").alias("all"), short.alias("cells")).alias("signature"))


def fingerprint(signature: Column) -> Column:
    """A signature as text: equal texts have equal ones."""
    cells = F.transform(signature["cells"], lambda x: F.lpad(F.hex(x), 4, "0"))
    return F.concat_ws("-", F.hex(signature["n"]), F.hex(signature["all"]), F.array_join(cells, ""))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the share of equal hashes among the subsets that suit the larger text."""
    n = F.greatest(a["n"], b["n"])
    start = F.lit(1)
    for k in range(1, len(DENSITIES) - 1):
        start = F.when(n > 2 * DENSITIES[k - 1], 1 + k * SUBSETS).otherwise(start)
    pairs = F.arrays_zip(F.slice(a["cells"], start, 2 * SUBSETS).alias("a"), F.slice(b["cells"], start, 2 * SUBSETS).alias("b"))
    used = F.filter(pairs, lambda x: (x["a"] != 0) | (x["b"] != 0))
    equal = F.filter(used, lambda x: x["a"] == x["b"])
    share = F.when(F.size(used) > 0, F.size(equal) / F.size(used)).otherwise(0.0)
    return F.when((a["all"] == b["all"]) & (a["n"] == b["n"]), 1.0).otherwise(share)


def _ranges_below(ranges: DataFrame) -> DataFrame:
    """``range, below``: the next lower range that holds documents; the lowest has none.

    Ordered in groups first, so that one task sees a row per million ids only.
    """
    ranges = ranges.withColumn("group", F.expr(f"range div {RANGE}"))
    groups = ranges.groupBy("group").agg(F.max("range").alias("top"))
    groups = groups.select("group", F.lag("top").over(Window.orderBy("group")).alias("outer"))
    inner = F.lag("range").over(Window.partitionBy("group").orderBy("range"))
    return ranges.withColumn("inner", inner).join(groups, "group").select("range", F.coalesce("inner", "outer").alias("below"))


def with_next(documents: DataFrame) -> DataFrame:
    """``range, doc_id, text, next_id, next_text``: each document and the one with the next smaller id.

    After the smallest id comes the largest. Documents are ordered within ranges of ids, and the largest
    of each range is also sent to the range above it. Null texts are empty.
    """
    documents = documents.select(F.expr(f"doc_id div {RANGE}").alias("range"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tops = documents.groupBy("range").agg(F.max("doc_id").alias("top"))
    last = documents.agg(F.max("doc_id").alias("last"))
    below = _ranges_below(tops.select("range")).join(tops.toDF("below", "top"), "below", "left").crossJoin(F.broadcast(last))
    guests = stored(below.select("range", F.coalesce("top", "last").alias("doc_id")), "range-ends")
    guests = documents.drop("range").join(guests, "doc_id").select("range", "doc_id", "text", F.lit(1).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"))
    rows = documents.withColumn("guest", F.lit(0)).unionByName(stored(guests, "range-ends"))
    rows = rows.withColumn("next_id", F.lead("doc_id").over(order)).withColumn("next_text", F.lead("text").over(order))
    return rows.where("guest = 0").drop("guest")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of edited copies, to see how they follow an edit.

    The copy has the last third of a text replaced by the start of the next document's text. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    documents = documents.select("doc_id", "text")
    words = stored(lexicon(documents), "lexicon")
    size = F.length("text")
    cut = F.expr("length(text) div 3").cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_next(documents).select("range", "doc_id", "next_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    own = ["range", "doc_id", "next_id", "n_chars", "edited_sha256"]
    both = F.explode(F.array(F.struct(F.lit(0).alias("side"), "text"), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text"))))
    found = signatures(rows.select(*own, both.alias("one")).select(*own, "one.*"), words, [*own, "side"])
    sides = [F.max(F.when(F.col("side") == k, F.col("signature"))).alias(name) for k, name in enumerate(("own", "changed"))]
    found = stored(found.groupBy(*own).agg(*sides).drop("range"), "fingerprints")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return found.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
