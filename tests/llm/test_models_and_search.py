"""Fingerprints, attention scores, page extraction and vector search on small rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm import attention_model, byte_pairs, fingerprints, nearest, page_text


def syllables(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ta", "ru"], k=draw.randint(1, 4))) for _ in range(n))


def test_fingerprints_follow_edits(spark):
    rows = [(10 * k, syllables(k, 120)) for k in range(60)]
    rows += [(3000, rows[0][1]), (4001, None), (900_000, ""), (5000, syllables(99, 20_000))]
    frame = spark.createDataFrame([(k, text, 1, "x") for k, text in rows], "doc_id long, text string, range int, term string")
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(frame).collect()}
    order = sorted(rows, reverse=True, key=lambda row: row[0])
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[doc_id].near_next <= 1
    assert found[0].fingerprint == found[3000].fingerprint != found[10].fingerprint
    ordinary = [found[k] for k, _ in rows[1:60]]
    assert sum(r.near_edited for r in ordinary) > 3 * sum(r.near_next for r in ordinary)
    assert fingerprints.edited_fingerprints(frame.limit(0)).count() == 0


def test_fingerprints_of_a_large_group_of_copies_follow_edits(spark):
    rows = [(k, syllables(k, 120)) for k in range(60)] + [(100 + k, syllables(500, 120) + " own words of these copies") for k in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = {r.term for r in fingerprints.lexicon(frame).collect()}
    assert {"own", "words", "of", "these", "copies"} <= lexicon


def test_scores_use_context_and_match_word_counts(spark):
    """In these texts a word is always followed by the same one, which only a model with context can use."""
    words = syllables(5, 30).split()
    rows = [(k, " ".join(words[(k + j) % 30] for j in range(40))) for k in range(200)]
    rows += [(200, None), (201, ""), (202, "Ünseen é中 words " * 900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in attention_model.scored(frame, F.col("doc_id") % 10 == 2, byte_pairs.vocabulary_text()).collect()}
    tokens = {k: [*(text or "").lower().split(), None] for k, text in rows}
    counts = Counter(word for k, words in tokens.items() if k % 10 != 2 for word in words)
    total = sum(counts.values())
    for k, words in tokens.items():
        row = found[k]
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[word] > 0 for word in words), total)
        assert row.held_out == (k % 10 == 2) and math.isfinite(row.score) and row.score < 0
    unseen = [found[k] for k in range(2, 200, 10)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    nothing = attention_model.scored(frame.limit(3), F.lit(True), byte_pairs.vocabulary_text()).collect()
    assert len(nothing) == 3 and all(r.n_known == 0 and math.isfinite(r.score) for r in nothing)


def test_window_scores_add_up_to_one():
    """Over all continuations of a context, probabilities sum to one, and no window scores a place twice."""
    head = attention_model.Head(np.full((attention_model.CLASSES,) * 2, 1 / attention_model.CLASSES, np.float32))
    head.part["out"][:] = np.random.default_rng(1).normal(0, 1, head.part["out"].shape)
    for n in (1, 5, attention_model.WINDOW, attention_model.WINDOW + 1, 1000):
        assert attention_model.windows(np.arange(n).astype(np.uint8), 0)[2].sum() == n
    seen = np.zeros((attention_model.CLASSES, attention_model.WINDOW), np.uint8)
    scored = np.zeros(seen.shape, bool)
    scored[:, 3] = True
    following = np.repeat(np.arange(attention_model.CLASSES)[:, None], attention_model.WINDOW, axis=1)
    assert math.isclose(np.exp(head.log_probability(seen, following, scored).astype(float)).sum(), 1, rel_tol=1e-4)


def test_training_takes_every_window_once(monkeypatch):
    """Texts of 1 to 3,000 subwords: over a model's turns, steps score each of their subwords one time."""
    taken = []
    monkeypatch.setattr(attention_model.Head, "step", lambda self, seen, following, scored: taken.append((len(seen), int(scored.sum()))))
    sizes = [1, 5, 40, 3000, 17, 700]
    texts = [np.arange(n).astype(np.uint8).tobytes() for n in sizes]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), pa.array(texts, pa.binary())], names=["doc_id", "classes"])
    head = attention_model.Head(np.full((attention_model.CLASSES,) * 2, 1 / attention_model.CLASSES, np.float32))
    turns = attention_model.ROUNDS
    counted = [row["n"] for turn in range(turns) for out in attention_model._train(head, 0, turn, turns)(iter([batch])) for row in out.to_pylist()]
    assert sum(scored for _, scored in taken) == sum(sizes)
    assert sum(n for n, _ in taken) == sum(counted) and max(n for n, _ in taken) <= attention_model.STEP_WINDOWS


def test_main_text_of_pages(spark):
    """Made-up pages with the usual parts around an article."""
    story = "The river was in the valley and it is said that a bridge of stone was there for the people of the town."
    pages = {
        1: f"<nav><a href='/'>Home</a></nav><article><header><h1>Tom &amp; Co</h1></header><p>One&nbsp;<b>bold</b>\n line<p>XX!! YY!!<script>var a='</p>';</script>"
        f"<div class='comments'><p>{story}</p></div><footer>me</footer></article><aside>{story}</aside>",
        2: f"<div class='cookie-notice'>{story}</div><div><h2>Heading</h2><p>{story}</p><p>Short.</p></div><div><a href='x'>{story}</a></div><form>{story}</form>",
        3: None,
        4: "",
        5: "<article><p>open &lt;tag <!-- gone -->kept",
    }
    frame = spark.createDataFrame([(k, "u", html) for k, html in pages.items()], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extracted(frame).collect()}
    assert found == {1: "Tom & Co\nOne bold line\nXX!! YY!!", 2: f"Heading\n{story}\nShort.", 3: "", 4: "", 5: "open <tag kept"}


def test_search_finds_nearly_all_neighbours(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = {k: (centres[k % 12] + 0.4 * draw.normal(size=16)) * draw.uniform(0.5, 2) for k in range(3000)}
    rows |= {3000 + k: rows[7] for k in range(1500)}
    table = [(k, v.tolist(), 1) for k, v in rows.items()]
    table += [(9000, None, 1), (9020, [0.0] * 16, 1), (9040, [float("nan")] * 16, 1), (9060, [None] * 16, 1), (9080, [], 1)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, list int")
    found: dict = {}
    for row in nearest.nearest(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    ids, matrix = np.array(list(rows)), np.array(list(rows.values()))
    hits = 0
    for query, best in found.items():
        scores = matrix @ rows[query]
        assert all(math.isclose(score, rows[k] @ rows[query], rel_tol=1e-12) for k, score in best)
        assert best == sorted(best, key=lambda x: (-x[1], x[0])) and query not in dict(best) and len(best) == 20
        scores[ids == query] = -np.inf
        hits += len({k for k, _ in best} & set(ids[np.lexsort((ids, -scores))[:20]].tolist()))
    assert set(found) == {k for k in rows if k % 20 == 0} and hits >= 0.9 * 20 * len(found)
    few = frame.where("vec_id < 5")
    assert nearest.nearest(few, few).count() == 20 and nearest.nearest(frame.limit(0), few).count() == 0


def _graph(points: np.ndarray) -> nearest.CentroidGraph:
    links = np.argsort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[:, : nearest.LINKS + 1]
    return nearest.CentroidGraph(points, links, np.arange(0, len(points), 10), 1.0, np.empty(0), np.empty(0))


def test_queries_read_every_list_within_the_ratio():
    """Scattered centroids are all compared; where they form clusters, the graph finds nearly all of a query's lists."""
    draw = np.random.default_rng(4)
    scattered = draw.normal(size=(300, 17))
    scattered /= np.linalg.norm(scattered, axis=1, keepdims=True)
    clustered = np.repeat(draw.normal(size=(30, 17)), 10, axis=0) + 0.05 * draw.normal(size=(300, 17))
    near = clustered[::15] + 0.2 * draw.normal(size=(20, 17))
    for points, rows, many in ((scattered, 0.1 * draw.normal(size=(20, 17)), True), (clustered, near, False)):
        pairs = set(zip(*(x.tolist() for x in _graph(points).read_by(rows, np.ones(300, np.int64), 0)), strict=True))
        distance = np.linalg.norm(rows[:, None] - points, axis=2)
        wanted = np.argwhere(distance <= nearest.READ_RATIO * distance.min(axis=1, keepdims=True))
        assert pairs <= set(map(tuple, wanted.tolist())) and len(pairs) >= (1 if many else 0.9) * len(wanted)
        assert (len(wanted) > nearest.BEAM * 20) == many


def test_search_among_vectors_of_the_common_length(spark):
    """One longer vector takes no part and changes nothing; equal vectors come by id."""
    rows = [(k, [float(k % 7 == j) + 0.1 for j in range(8)]) for k in range(200)] + [(1000, [1.0] * 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for row in nearest.nearest(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == {q: [k for k in range(200) if k % 7 == q % 7 and k != q][:20] for q in range(0, 200, 20)}
