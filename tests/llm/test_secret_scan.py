"""Secrets against a plain scan of characters; all credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import string

from feedsmith.llm.secret_scan import assigned_literals, secrets
from tests.llm.helpers import by_id, documents

VALUE = "q7Zk29xLmP4vT8sW1nB6"
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
VALUE_LETTERS = set(string.ascii_letters + string.digits + "+/_.=-")


def run_end(text, start, letters):
    while start < len(text) and text[start] in letters:
        start += 1
    return start


def assignment_end(text, start):
    """The end of an assignment that starts here with a well-known name, and of its value; 0 if there is none."""
    name = next((n for n in NAMES if text[start : start + len(n)].translate(LOWER) == n), None)
    if name is None:
        return 0, 0
    at = start + len(name)
    at += text[at : at + 1] in ("'", '"')
    at = run_end(text, at, " ")
    if text[at : at + 1] not in (":", "="):
        return 0, 0
    at = run_end(text, at + 1, " ")
    quoted = text[at : at + 1] in ("'", '"')
    end = run_end(text, at + quoted, VALUE_LETTERS)
    return (end, end - at - quoted) if end > at + quoted else (0, 0)


LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_scan(text):
    found, at = [], 0
    while at < len(text):
        end, size = assignment_end(text, at)
        found += [(at, 0, f"assign:{at}:{end}")] if size >= 12 else []
        at = end or at + 1
    for place, kind, start, letters, least in ((1, "access", "AKIA", set(string.ascii_uppercase + string.digits), 18), (2, "hex", "", set("0123456789abcdef"), 16)):
        at = 0
        while at < len(text):
            end = run_end(text, at + len(start), letters) if text.startswith(start, at) else at
            if end <= at + len(start):
                at += 1
                continue
            found += [(at, place, f"{kind}:{at}:{end}")] if end - at >= least else []
            at = end
    return [x for _, _, x in sorted(found)]


def test_fixed_patterns_equal_a_plain_scan(spark):
    r = random.Random(4)
    pieces = [*NAMES, "Token", "ſecret", "AKIA", "AKI", "B" * 14, "B" * 13, "0af9" * 4, "0af9" * 3, "abc", "ghijklmnopqr", "é", " ", "  ", "\t", "\n", ":", "=", '"', "'", "-", "K"]
    texts = [None, "", *("".join(r.choice(pieces) for _ in range(r.randint(1, 60))) for _ in range(1500)), f"x token={'ab1-' * 50_000} " + "0a" * 90_000]
    got = by_id(secrets(documents(spark, texts)))
    for i, text in enumerate(texts):
        want = plain_scan(text or "")
        row = got[i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(x.startswith(k) for x in want) for k in ("assign", "access", "hex")), text
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [x for x in row.spans.split(",") if x and not x.startswith("literal")] == want
    assert sum(r.n_assign > 0 for r in got.values()) > 20
    assert secrets(documents(spark, texts).limit(0)).isEmpty()


def literals(text):
    return [text[a:b] for a, b in assigned_literals(text)]


def test_literals_of_any_length_in_every_syntax():
    long = VALUE * 300
    parts = [VALUE[i % 19 : i % 19 + 2] for i in range(80)]
    assert literals(f'client_secret_value = "{long}"') == literals(f"client_secret_value: {long}") == [long]
    assert literals("db_password = " + " + ".join(f"'{p}'" for p in parts)) == parts
    assert literals("x" * 300 + f'_secret = "{VALUE}"') == literals("secret" + " " * 200 + f'= "{VALUE}"') == [VALUE]
    for line in ('x_token: str = "%s"', 'private Map[str, List[int]] apiToken := "%s"', '{"accessKey": "%s"}', "auth = %s", "bearer: '%s'", 'signature => "%s"'):
        assert literals(line % VALUE) == [VALUE], line


def test_names_stand_for_earlier_literals():
    assert literals(f'a = "{VALUE}"\nb = a\nclient_secret = b') == [VALUE]
    assert literals(f'a = "{VALUE[:9]}"\nb = "{VALUE[9:]}"\nsecret = a + b') == [VALUE[:9], VALUE[9:]]
    assert literals(f'a = "{VALUE}"\na = "plain"\nclient_secret = a') == []
    assert literals(f'a = "{VALUE}"\n' + "a = a + a\n" * 2000 + "secret = a") == [VALUE]


def test_harmless_assignments_are_left_alone():
    for line in (f'title = "{VALUE}"', f'key = "{VALUE}"', 'password = "correct horse battery staple"', 'token = "tokenizer"', f'secret == "{VALUE}"', "secret = "):
        assert literals(line) == [], line
