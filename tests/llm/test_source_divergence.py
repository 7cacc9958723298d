"""Divergence of sources against a plain computation over all terms and pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def apart(p, q):
    return (p - q) ** 2 // (p + q)


def ranked(values):
    return [(item, value, k + 1) for k, (value, _, item) in enumerate(sorted((-v, i.encode(), i) for i, v in values.items()))]


def expected(rows, least, top):
    documents, counts, found = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    for lang, sources in counts.items():
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(count, kept=kept):
            n = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (n + 2 * len(kept)) for term in kept}

        share = {source: shares(count) for source, count in sources.items()}
        usual = shares(sum(sources.values(), Counter()))
        for source, own in share.items():
            pairs = {o: sum(apart(own[t], other[t]) for t in kept) for o, other in share.items() if o != source}
            terms = {t: apart(own[t], usual[t]) for t in kept if sources[source][t] and own[t] > usual[t]}
            found |= {(lang, source, "pair", item, -value, rank) for item, value, rank in ranked(pairs)}
            found |= {(lang, source, "term", item, -value, rank) for item, value, rank in ranked(terms)[:top]}
    return found


def made_up(n):
    draw = random.Random(5)
    words = ["river", "Stone", "Über", "漢字", "a", "don't", "x1y", "low_er", *(f"w{chr(97 + k)}" for k in range(26))]
    rows = []
    for _ in range(n):
        source = draw.choice(["s1", "s2", "s3", "S", "", None])
        first = draw.randint(0, 20) if source == "s1" else 0
        rows.append((draw.choice(["en", "de", None]), source, " ".join(draw.choices(words[first:], k=draw.randint(0, 30)))))
    return rows + [("en", "silent", None), ("fr", "alone", "one two"), ("it", "p", "rare"), ("it", "q", ""), ("en", "s1", "river " * 50_000)]


@pytest.mark.parametrize(("least", "postings"), [(10, 400_000), (2, 50), (10**6, 400_000)])
def test_all_values_equal_a_plain_computation(spark, monkeypatch, least, postings):
    """Runs of a few postings and one run for all give the same rows."""
    monkeypatch.setattr(source_divergence, "POSTINGS_IN_MEMORY", postings)
    rows = made_up(300) + made_up(20)
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, count int, term string")
    found = [tuple(r) for r in source_divergence.divergence(frame, least, 3).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, least, 3)


def test_no_documents_give_no_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert source_divergence.divergence(frame).count() == 0


def test_terms_larger_than_a_batch_stay_together(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = [("en", f"s{k}", f"stone {'river ' * k}") for k in range(12)] * 2
        frame = spark.createDataFrame(rows, "lang string, source string, text string")
        assert {tuple(r) for r in source_divergence.divergence(frame, 10, 5).collect()} == expected(rows, 10, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
