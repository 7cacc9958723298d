"""Which strings compression takes for credentials. All credentials here are random strings made up for the tests."""

import random
import string

import pytest

from ledgerflow.llm.secret_spans import Novelty, identifiers, spans

DRAW = random.Random(11)
LINES = [
    "DB_PASS={}",
    'encryption_key = "{}"',
    "auth_header={}",
    'password => "{}"',
    "client_secret_value: {}",
    "Authorization: Bearer {}",
    "curl -H 'bearer {}'",
    "config['signing_key'] = '{}'",
]
ORDINARY = [
    'encryption_key = "customer_default_rotation_policy"',
    "secret_name: internationalization",
    "auth_class = ApplicationSettingsManager",
    "DB_PASS=process.env.DATABASE_PASSWORD",
    "client_secret_value: your-password-goes-here",
    "token_store = com.example.security.TokenStore",
    "auth_url: https://example.org/login/oauth/authorize",
    "see https://example.org/file/9fQz7LmX2rTb8VwK4cYd and password rules",
    '<img src="data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYAAACNbyblAAAA">',
    "pass: xxxxxxxxxxxxxxxxxxxxxxxx",
]


@pytest.fixture(scope="module")
def novelty():
    return Novelty(identifiers())


@pytest.mark.parametrize("line", LINES)
def test_random_values_of_sensitive_names_are_found(novelty, line):
    for length in (20, 24, 32, 40):
        for before in ("", "The service reads its settings when it starts.\n" * 20):
            value = "".join(DRAW.choices(string.ascii_letters + string.digits, k=length))
            text = before + line.format(value)
            start = text.index(value)
            assert (start, 3, start + length) in spans(text.encode(), novelty)


@pytest.mark.parametrize("line", ORDINARY)
def test_ordinary_strings_are_left_alone(novelty, line):
    assert spans(line.encode(), novelty) == []


def test_known_spans_are_not_reported_again(novelty):
    """A value inside a longer known span is no candidate, however many spans come before it."""
    value = "".join(DRAW.choices(string.ascii_letters + string.digits, k=24))
    text = f"{'f' * 32} api_key={value} " * 50
    assert {kind for _, kind, _ in spans(text.encode(), novelty)} == {0, 2}
