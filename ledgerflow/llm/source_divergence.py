"""How far the sources of each language differ in their words, and which words set a source apart.

Tasks index their documents in memory: blocks of postings, a count of occurrences and of documents for each
language, source and term. When a block has grown to its limit it leaves as a run in term order. Terms are
dealt over hash shards, where Spark's external sort merges the runs by its heap, and equal postings, now side
by side, are added up.

A term that a source doesn't use still has a small share there, and most terms are missing from most sources.
So two sources are first compared as if no term occurred in both, from how often each share occurs per source.
Then the shards are read once in term order, and each term that two sources do share gives its correction.

Every share and value is a whole number, so the results don't depend on how the work was dealt out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import slices, stored, texts

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
POSTINGS_IN_MEMORY = 400_000
# ASCII letters, lower-cased, and all bytes beyond ASCII make up terms; the rest parts them.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def term_runs(documents: DataFrame) -> DataFrame:
    """``lang, term, source, count, docs``: postings of one block of documents after another, each in term order."""

    def run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for lang in sorted({lang for lang, _ in block}):
            parts = []
            for source in sorted(source for other, source in block if other == lang):
                docs, more = block[lang, source]
                count = [n + more[term] if term in more else n for term, n in docs.items()] if more else docs.values()
                columns = [pa.repeat(pa.scalar(name, pa.string()), len(docs)) for name in (lang, source)]
                columns += [pa.array(docs, pa.binary()), pa.array(count, pa.int64()), pa.array(docs.values(), pa.int64())]
                parts.append(pa.table(columns, names=["lang", "source", "term", "count", "docs"]))
            rows = pa.concat_tables(parts)
            order = pc.sort_indices(rows.select(["term"]), [("term", "ascending")])
            yield from rows.take(order).select(["lang", "term", "source", "count", "docs"]).to_batches(max_chunksize=1 << 16)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per language and source: documents with a term, and its occurrences beyond the first in a document.
        block: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for batch in slices(batches, 256):
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for key, text in zip(keys, texts(batch), strict=True):
                terms = Counter(text.translate(_LETTERS).split())
                docs, more = block[key]
                docs.update(iter(terms))
                if len(terms) < terms.total():
                    more.update({term: n - 1 for term, n in terms.items() if n > 1})
            if sum(len(docs) for docs, _ in block.values()) > POSTINGS_IN_MEMORY:
                yield from run(block)
                block.clear()
        yield from run(block)

    return documents.mapInArrow(step, "lang string, term binary, source string, count long, docs long")


def whole_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``lang, term`` in tables that hold all rows of each of their terms."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        lang, term = batch.column("lang"), batch.column("term")
        last = pc.and_(pc.equal(lang, lang[-1]), pc.equal(term, term[-1]))
        before = batch.num_rows - pc.sum(last).as_py()
        if held and (before or held[0]["lang"][0] != lang[0] or held[0]["term"][0] != term[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, before)])
            held = []
        elif before:
            yield pa.Table.from_batches([batch.slice(0, before)])
        held.append(batch.slice(before))
    if held:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, *columns: str) -> np.ndarray:
    """Whether a row differs from the one before in any of the columns."""
    found = np.ones(table.num_rows, bool)
    codes = [table[name].combine_chunks().dictionary_encode().indices.to_numpy() for name in columns]
    found[1:] = np.any([code[1:] != code[:-1] for code in codes], axis=0)
    return found


def frequencies(runs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, source, count, total``: merged postings of the terms in enough documents of their language.

    ``total`` is the term's count in the whole language.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_terms(batches):
            first = np.flatnonzero(_starts(table, "lang", "term", "source"))
            count, docs = (np.add.reduceat(table[name].to_numpy(), first) for name in ("count", "docs"))
            table = table.select(["lang", "term", "source"]).take(pa.array(first))
            term = _starts(table, "lang", "term")
            of = np.cumsum(term) - 1
            kept = np.add.reduceat(docs, np.flatnonzero(term))[of] >= least_documents
            table = table.append_column("count", pa.array(count))
            table = table.append_column("total", pa.array(np.add.reduceat(count, np.flatnonzero(term))[of]))
            yield from table.filter(pa.array(kept)).to_batches()

    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(merge, "lang string, term binary, source string, count long, total long")


def _share(count: str, n: str, terms: str) -> Column:
    """The share of a term with ``count`` of ``n`` occurrences, in parts of a thousand million; never 0."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(28,0)) * 1000000000) div ({n} + 2 * {terms})")


def _apart(p: str, q: str) -> Column:
    """How far two shares differ."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_sizes(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Every language and source that occurs, with its occurrences ``n`` of kept terms, how many terms it uses
    (``used``) and its share of a term that it doesn't use (``unused``); ``lang_n`` and ``terms`` are the language's."""
    by_term = counts.groupBy("lang", "term").agg(F.first("total").alias("total"))
    languages = by_term.groupBy("lang").agg(F.sum("total").alias("lang_n"), F.count("*").alias("terms"))
    sources = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.count("*").alias("used"))
    found = documents.select("lang", "source").distinct().join(languages, "lang", "left").join(sources, ["lang", "source"], "left")
    found = found.fillna(0, ["lang_n", "terms", "n", "used"])
    return found.withColumn("unused", F.when(F.col("terms") > 0, _share("0", "n", "terms")).otherwise(1))


def shared_corrections(weighed: DataFrame) -> DataFrame:
    """``lang, source, other, value``: what terms used by both sources add to their unshared comparison.

    Partial sums; ``source`` is the smaller of the two. Terms are read in order, and a step holds one batch of them.
    """

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // (p + q)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_terms(batches):
            term = np.cumsum(_starts(table, "lang", "term"))
            lang, source = (table[name].combine_chunks().dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            share, unused = table["share"].to_numpy(), table["unused"].to_numpy()
            size, sums = len(lang.dictionary) * len(source.dictionary), Counter()
            for gap in range(1, len(term)):
                a = np.flatnonzero(term[gap:] == term[:-gap])
                if not len(a):
                    break
                b = a + gap
                value = apart(share[a], share[b]) - apart(share[a], unused[b]) - apart(unused[a], share[b]) + apart(unused[a], unused[b])
                pair = group[a] * size + group[b]
                order = np.argsort(pair, kind="stable")
                first = np.flatnonzero(np.diff(pair[order], prepend=-1))
                sums.update(dict(zip(pair[order][first].tolist(), np.add.reduceat(value[order], first).tolist(), strict=True)))
            a, b = np.divmod(np.array(list(sums), np.int64), size)
            columns = [
                lang.dictionary.take(pa.array(a // len(source.dictionary))),
                source.dictionary.take(pa.array(a % len(source.dictionary))),
                source.dictionary.take(pa.array(b % len(source.dictionary))),
                pa.array(list(sums.values()), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "other", "value"])

    rows = weighed.select("lang", "term", "source", "share", "unused")
    rows = rows.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return rows.mapInArrow(step, "lang string, source string, other string, value long")


def divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``documents``.

    ``pair`` rows rank all other sources of the language by how far their words differ, ``term`` rows the terms
    that a source uses more than its language does. Null texts, languages and sources are empty ones, repeated
    rows count as documents, ties go to the smaller item. A source alone in its language has no pair, and a
    language without a common term has pairs of value 0. The result holds every pair of sources of a language.
    """
    documents = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = stored(frequencies(term_runs(documents), least_documents), "term-frequencies")
    sizes = stored(source_sizes(documents, counts), "source-sizes")
    weighed = counts.join(sizes, ["lang", "source"]).withColumn("share", _share("count", "n", "terms"))

    common = weighed.withColumn("usual", _share("total", "lang_n", "terms")).where("share > usual")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    common = common.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), _apart("share", "usual").alias("value"))
    common = common.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    others = sizes.select("lang", F.col("source").alias("other"), F.col("unused").alias("other_unused"), F.col("used").alias("other_used"))
    none = sizes.join(others, "lang").where("source < other")
    none = none.select("lang", "source", "other", ((F.expr("terms - used - other_used")) * _apart("unused", "other_unused")).alias("value"))
    spread = weighed.groupBy("lang", "source", "share").count().join(others, "lang").where("source != other")
    one = spread.groupBy("lang", F.least("source", "other").alias("source"), F.greatest("source", "other").alias("other")).agg(
        F.sum(F.col("count") * _apart("share", "other_unused")).alias("value")
    )
    sums = none.unionByName(one).unionByName(shared_corrections(weighed))
    sums = sums.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = sums.select("lang", "value", ways.alias("way")).select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(common)
