"""Encoding by token ranks against the vocabulary's own library, on made-up texts."""

from __future__ import annotations

import random

import pytest
import tiktoken

from ledgerflow.llm import ranked_tokens


@pytest.fixture(scope="module")
def own():
    return ranked_tokens.vocabulary(ranked_tokens.rank_text())


@pytest.fixture(scope="module")
def library(own):
    return tiktoken.Encoding("own", pat_str=ranked_tokens.SPLIT, mergeable_ranks=own.merged.ranks, special_tokens={})


def test_every_token_has_one_slot_and_finds_itself(own, library):
    assert sorted(own.whole.slots.tolist()) == list(range(len(own.merged.ranks)))
    tokens = [token.decode() for token in own.merged.ranks if token.isascii()]
    assert [ids.tolist() for ids in own.encode(tokens)] == [library.encode_ordinary(token) for token in tokens]


def test_odd_texts_encode_as_the_library_does(own, library):
    draw = random.Random(1)
    letters = "ab' tsreldvm\n\t\r   éßж漢　\U0001f600" + "12!?.-_\x00\x1c "
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)] + ["x" * 5000, " " * 3000]
    assert [ids.tolist() for ids in own.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_long_texts_are_cut_between_words(own, library, monkeypatch):
    monkeypatch.setattr(ranked_tokens, "PORTION", 40)
    text = "It's  a long text, isn't it?\n\n   With words like antidisestablishmentarianism and 12345. " * 30
    assert len(list(ranked_tokens.portions(text))) > 20 and "".join(ranked_tokens.portions(text)) == text
    assert own.encode([text, "", text])[2].tolist() == library.encode_ordinary(text)


def test_round_trip_of_a_table(spark, library):
    rows = [(1, "Hello world", "a", 1), (2, None, "b", 2), (3, "", "c", 3), (4, "ünseen zqxv words " * 9000, "d", 4), (1, "Hello world", "a", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bytes string, ids int")
    ranks = ranked_tokens.rank_text()
    found = ranked_tokens.decoded(ranked_tokens.encoded(frame, ranks), ranks).collect()
    assert sorted((r.doc_id, list(r.ids), bytes(r.bytes)) for r in found) == sorted(
        (k, library.encode_ordinary(text or ""), (text or "").encode()) for k, text, _, _ in rows
    )
    assert ranked_tokens.encoded(frame.limit(0), ranks).count() == 0
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert bytes(ranked_tokens.decoded(nothing, ranks).first().bytes) == b""
