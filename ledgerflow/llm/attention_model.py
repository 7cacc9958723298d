"""Score texts with a small causal self-attention model over subword ids.

A text is its words in lower case, each with one space before it, and an end. The model predicts the next
subword in two steps: its class from the context, and the subword within its class from the counts of all
training documents. Frequent subwords have a class of their own. A class's odds are its frequency
after the class before, counted over all training documents, times a factor that one attention head reads
from the context. The factor is a square, which costs far less than an exponential and fits as well.

The head is trained where the data lies, on every window of every training document: each round, all tasks
take gradient steps on a share of their windows, and their parameters are averaged, weighted by their windows.
Tasks that begin with an untrained head drift apart, so a short round before gives them a common start. Long
texts are read in windows that overlap by a quarter; every subword is scored once.

The word model that scores are compared with is an add-0.1 unigram model over the same documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.byte_pairs import encoder
from ledgerflow.llm.common import slices, stored, texts

CLASSES = 256
SHARED_CLASSES = 16
WIDTH = 16
WINDOW = 16
CONTEXT = WINDOW // 4
STEP_WINDOWS = 64
ROUNDS = 3
# The common start is found on one window in so many.
START_SHARE = 48
LEAST_FACTOR = np.float32(0.01)
FREQUENT_WORDS = 1 << 17
SMOOTHING = 0.1
_MASK = np.where(np.tri(WINDOW, dtype=bool), 0, -1e9).astype(np.float32)


class Head:
    """One attention head from class embeddings to class scores, with Adam steps."""

    shapes = {"embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}

    def __init__(self, follows: np.ndarray, flat: np.ndarray | None = None):
        self.follows = follows
        sizes = [int(np.prod(shape)) for shape in self.shapes.values()]
        self.flat = np.random.default_rng(11).normal(0, 0.2, sum(sizes)).astype(np.float32) if flat is None else flat.astype(np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.part = {name: part.reshape(shape) for (name, shape), part in zip(self.shapes.items(), parts, strict=True)}
        if flat is None:
            self.part["out"][:] = 0
        self.mean, self.square, self.steps = np.zeros_like(self.flat), np.zeros_like(self.flat), 0

    def context(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        p, shape = self.part, (*seen.shape, WIDTH)
        x = (p["embed"][seen] + p["place"]).reshape(-1, WIDTH)
        q, k, v = ((x @ p[name]).reshape(shape) for name in ("query", "key", "value"))
        weight = q @ k.transpose(0, 2, 1)
        weight *= np.float32(WIDTH**-0.5)
        weight += _MASK
        np.exp(np.minimum(weight, 30, out=weight), out=weight)
        weight /= weight.sum(axis=2, keepdims=True)
        return x.reshape(shape), q, k, v, weight, weight @ v

    def odds(self, seen: np.ndarray, read: np.ndarray) -> np.ndarray:
        """Class probabilities of each row, not yet scaled to a sum of one."""
        found = read @ self.part["out"]
        found += 1
        np.square(found, out=found)
        found += LEAST_FACTOR
        found *= self.follows[seen]
        return found

    def log_probability(self, seen: np.ndarray, following: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural log probability of each scored subword's class, in order."""
        odds = self.odds(seen[scored], self.context(seen)[-1][scored])
        return np.log(odds[np.arange(len(odds)), following[scored]] / odds.sum(axis=1))

    def step(self, seen: np.ndarray, following: np.ndarray, scored: np.ndarray, rate: float = 0.01) -> None:
        p, scale = self.part, np.float32(WIDTH**-0.5)
        x, q, k, v, weight, read = self.context(seen)
        flat_read = read.reshape(-1, WIDTH)
        odds = self.odds(seen.ravel(), flat_read)
        odds /= odds.sum(axis=1, keepdims=True)
        odds[np.arange(len(odds)), following.ravel()] -= 1
        odds *= (scored.ravel() / max(scored.sum(), 1)).astype(np.float32)[:, None]
        root = flat_read @ p["out"] + 1
        odds *= 2 * root / (root * root + LEAST_FACTOR)
        d_read = (odds @ p["out"].T).reshape(read.shape)
        d_weight = d_read @ v.transpose(0, 2, 1)
        d_match = weight * (d_weight - (d_weight * weight).sum(axis=2, keepdims=True)) * scale
        d_q, d_k, d_v = d_match @ k, d_match.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ d_read
        x, d_q, d_k, d_v = (part.reshape(-1, WIDTH) for part in (x, d_q, d_k, d_v))
        d_x = d_q @ p["query"].T + d_k @ p["key"].T + d_v @ p["value"].T
        which = (seen.ravel()[None, :] == np.arange(CLASSES, dtype=np.uint8)[:, None]).astype(np.float32)
        places = d_x.reshape(read.shape).sum(axis=0)
        parts = (which @ d_x, places, x.T @ d_q, x.T @ d_k, x.T @ d_v, flat_read.T @ odds)
        gradient = np.concatenate([part.ravel() for part in parts])
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        self.flat -= rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)


def windows(classes: np.ndarray, end: int, first: int = 0, step: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes seen, classes that follow, and which positions are scored, one window per row.

    ``first`` and ``step`` choose some of the windows.
    """
    n, stride = len(classes), WINDOW - CONTEXT
    count = 1 + max(0, -(-(n - WINDOW) // stride))
    padded = np.full(count * stride + CONTEXT + 1, end, np.uint8)
    padded[1 : n + 1] = classes
    at = np.arange(first, count, step)[:, None] * stride + np.arange(WINDOW)
    scored = at < n
    scored[int(first == 0) :, :CONTEXT] = False
    return padded[at], padded[at + 1], scored


@dataclass
class WordModel:
    """Counts over the training documents: all words, distinct words, and a table of every word's count."""

    total: int
    distinct: int
    counts: DataFrame

    def log10(self, count):
        return np.log10((count + SMOOTHING) / (self.total + SMOOTHING * (self.distinct + 1)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    for batch in slices(batches):
        for text in texts(batch):
            found.update(text.lower().split())
            found[b""] += 1  # the end
        if len(found) > 500_000:
            yield counted()
            found.clear()
    yield counted()


def count_words(training: DataFrame) -> WordModel:
    """Count the words of all training documents; the empty word stands for the end of a text."""
    counts = stored(training.select("doc_id", "text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    return WordModel(size["total"], size["distinct"], counts)


class Subwords:
    """Ids of words, the class of every id, and the log probability of an id within its class."""

    def __init__(self, vocabulary: str, counts: np.ndarray, end: int):
        order = np.argsort(-counts, kind="stable")
        order = np.concatenate([[end], order[order != end]])
        self.vocabulary, self.end = vocabulary, end
        self.classes = np.zeros(len(counts), np.uint8)
        own = CLASSES - SHARED_CLASSES
        self.classes[order[:own]] = np.arange(own)
        # The others share classes of about equal weight, from frequent to rare.
        weight = np.cumsum(counts[order[own:]] + SMOOTHING)
        self.classes[order[own:]] = own + np.minimum(weight / weight[-1] * SHARED_CLASSES, SHARED_CLASSES - 1).astype(int)
        smooth = counts + SMOOTHING
        self.inner = np.log(smooth / np.bincount(self.classes, smooth, CLASSES)[self.classes])


def _subword_counts(vocabulary: str):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        found = np.zeros(own.tokenizer.get_vocab_size(), np.int64)
        for batch in slices(batches, 4096):
            words = [b" " + word for word in batch.column(0).to_pylist()]
            if len(own.pieces) > own.remembered_pieces:
                own.pieces.clear()
            known = own.learn(words)
            ids = [known[word] if len(word) > 1 else b"" for word in words]
            times = np.repeat(batch.column(1).to_numpy(), [len(x) // 4 for x in ids])
            np.add.at(found, np.frombuffer(b"".join(ids), "<u4"), times)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["id", "n"])

    return step


def _subwords(words: WordModel, vocabulary: str) -> Subwords:
    tokenizer = encoder(vocabulary).tokenizer
    counts = np.zeros(tokenizer.get_vocab_size())
    found = words.counts.mapInArrow(_subword_counts(vocabulary), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in found.collect():  # at most one row per id of the vocabulary
        counts[row["id"]] = row["n"]
    return Subwords(vocabulary, counts, len(counts) - 1)


def _read(subwords: Subwords, frequent: dict[bytes, float]):
    """Turn texts into classes, and score frequent words; the others are left for a join."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(subwords.vocabulary)
        known: dict[bytes, tuple[bytes, float, float | None]] = {}
        finish = subwords.classes[subwords.end].tobytes(), float(subwords.inner[subwords.end])
        for batch in slices(batches, 256):
            rows = [text.lower().split() for text in texts(batch)]
            if len(known) > own.remembered_pieces:
                known.clear()
                own.pieces.clear()
            new = list(set().union(*rows).difference(known))
            ids = own.learn([b" " + word for word in new])
            for word in new:
                at = np.frombuffer(ids[b" " + word], "<u4")
                known[word] = subwords.classes[at].tobytes(), float(subwords.inner[at].sum()), frequent.get(word)
            sizes, counts, bases, rest, classes, inner = [], [], [], [], [], []
            for words in rows:
                codes, logs, scores = zip(*[known[word] for word in words], strict=True) if words else ((), (), ())
                rare = [word for word, score in zip(words, scores, strict=True) if score is None]
                sizes.append(len(words) + 1)
                counts.append(len(words) - len(rare))
                bases.append(float(sum(filter(None, scores))))
                rest.append(rare)
                classes.append(b"".join(codes) + finish[0])
                inner.append(sum(logs) + finish[1])
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.binary(), pa.float64())
            arrays = [pa.array(column, kind) for column, kind in zip((sizes, counts, bases, rest, classes, inner), kinds, strict=True)]
            names = ["doc_id", "held_out", "n_tokens", "frequent", "base", "rare", "classes", "inner"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=names)

    return step


def _followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of neighbouring classes; every text starts after an end and stops with one."""
    found = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in slices(batches):
        after = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8)
        before = np.concatenate([after[-1:], after[:-1]]).astype(np.int64)
        found += np.bincount(before * CLASSES + after, minlength=len(found))
    used = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["pair", "n"])


def _train(head: Head, end: int, turn: int, turns: int):
    """Take steps on one window in ``turns`` of every text; over all turns each window comes once."""
    follows, flat = head.follows, head.flat

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, count, held, size = Head(follows, flat.copy()), 0, [], 0
        for batch in slices(batches, 64):
            for doc_id, classes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.append(windows(np.frombuffer(classes, np.uint8), end, (doc_id + turn) % turns, turns))
                size += len(held[-1][0])
                if size >= STEP_WINDOWS:
                    parts = [np.concatenate(part) for part in zip(*held, strict=True)]
                    whole = size - size % STEP_WINDOWS
                    for k in range(0, whole, STEP_WINDOWS):
                        own.step(*(part[k : k + STEP_WINDOWS] for part in parts))
                    count, held, size = count + whole, [tuple(part[whole:] for part in parts)], size - whole
        if size:
            own.step(*(np.concatenate(part) for part in zip(*held, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array([count + size]), pa.array([own.flat.tobytes()])], names=["n", "flat"])

    return step


def train(read: DataFrame, end: int) -> Head:
    """Fit the model to ``doc_id, classes`` of the training documents."""
    counts = np.full(CLASSES * CLASSES, 0.0)
    for row in read.select("classes").mapInArrow(_followers, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    pairs = counts.reshape(CLASSES, CLASSES)
    single = (pairs.sum(axis=0) + SMOOTHING) / (pairs.sum() + SMOOTHING * CLASSES)
    follows = ((pairs + 5 * single) / (pairs.sum(axis=1, keepdims=True) + 5)).astype(np.float32)
    head = Head(follows)
    for turn, turns in [(0, START_SHARE), *((turn, ROUNDS) for turn in range(ROUNDS))]:
        updates = read.select("doc_id", "classes").mapInArrow(_train(head, end, turn, turns), "n long, flat binary").where("n > 0")
        parts = updates.rdd.map(lambda row: (row["n"], row["n"] * np.frombuffer(row["flat"], np.float32).astype(float)))
        # The common start is that of the task that saw most windows.
        joined = (lambda a, b: max(a, b, key=lambda x: (x[0], x[1].tobytes()))) if turns == START_SHARE else (lambda a, b: (a[0] + b[0], a[1] + b[1]))
        total, weighted = parts.treeAggregate((0, np.zeros(len(head.flat))), joined, joined)
        if total:
            head = Head(follows, weighted / total)
    return head


def _score(head: Head, end: int):
    follows, flat = head.follows, head.flat

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Head(follows, flat)
        for batch in slices(batches, 64):
            found = [windows(np.frombuffer(classes, np.uint8), end) for classes in batch.column(1).to_pylist()]
            seen, following, scored = (np.concatenate(part) for part in zip(*found, strict=True))
            logs = [own.log_probability(seen[k : k + 64], following[k : k + 64], scored[k : k + 64]) for k in range(0, len(seen), 64)]
            ends = np.cumsum([part[2].sum() for part in found])
            sums = np.add.reduceat(np.concatenate(logs).astype(float), np.concatenate([[0], ends[:-1]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums)], names=["doc_id", "outer"])

    return step


def scored(documents: DataFrame, held_out: F.Column, vocabulary: str) -> DataFrame:
    """Score every whole text by both models, learning from the documents that aren't ``held_out``.

    Takes ``doc_id`` (long, unique) and ``text``; ``held_out`` is a condition on ``doc_id``. Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, scores being log10
    probabilities. A null or empty text is just an end. Without training documents all words are unknown.
    """
    documents = documents.select("doc_id", held_out.alias("held_out"), "text")
    words = count_words(documents.where("not held_out"))
    top = words.counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    frequent = {bytes(row["word"]): float(words.log10(row["n"])) for row in top}
    subwords = _subwords(words, vocabulary)
    end = int(subwords.classes[subwords.end])
    schema = "doc_id long, held_out boolean, n_tokens long, frequent long, base double, rare array<binary>, classes binary, inner double"
    read = stored(documents.mapInArrow(_read(subwords, frequent), schema), "subword-classes")
    head = train(read.where("not held_out"), end)
    outer = read.select("doc_id", "classes").mapInArrow(_score(head, end), "doc_id long, outer double")

    rest = read.select("doc_id", F.explode("rare").alias("word")).join(words.counts, "word", "left")
    whole = words.total + SMOOTHING * (words.distinct + 1)
    log = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / whole)
    rest = rest.groupBy("doc_id").agg(F.sum(log).alias("rest"), F.count("n").alias("known"))
    finish = float(words.log10(next((row["n"] for row in words.counts.where("word = X''").collect()), 0)))
    return (
        read.drop("rare", "classes")
        .join(outer, "doc_id")
        .join(rest, "doc_id", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("frequent") + F.coalesce("known", F.lit(0)) + int(words.total > 0)).alias("n_known"),
            F.lit(words.total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rest", F.lit(0.0)) + finish).alias("base_score"),
            ((F.col("inner") + F.col("outer")) / float(np.log(10))).alias("score"),
        )
    )
