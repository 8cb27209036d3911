"""Secrets in text: fixed patterns, and literals that source or configuration text assigns to sensitive names.

Three patterns find assignments to well-known names, access keys and long
hexadecimal strings anywhere.  Besides, each text is read as source or
configuration syntax: pairs of a name and a literal (``name = "x"``, ``name: x``,
``"name": "x"``, ``name: str = "x"``, with ``+`` between literals), and names that
stand for earlier literals, so that ``k = "..."`` followed by ``client_secret = k``
is found at the literal.  A literal counts if the names that it reaches are
sensitive enough for how random the whole value looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedsmith.llm.tables import read_table, texts
from feedsmith.llm.textbytes import parts

KINDS = ("assign", "access", "hex", "literal")
LEAST_SCORE = 1.8
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
#: How much a part of a name says that its value is secret; parts that say little alone add up, to ``MOST_SENSITIVE``.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 3, "apikey": 3, "credential": 3, "credentials": 3,
    "privatekey": 3, "accesskey": 3, "auth": 2, "bearer": 2, "signature": 2, "private": 1, "access": 1, "api": 1, "key": 1, "client": 1,
}
MOST_SENSITIVE = 3
# Repetitions that never give characters back keep the time in proportion to the text.
_LITERAL = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[A-Za-z0-9+/_.=~!@%^&*-]++)"""
_TYPE = r"(?::[ \t]*+[A-Za-z_][A-Za-z0-9_.]*+(?:\[(?:[^][\n=]|\[[^][\n=]*+\])*+\])?+[ \t]*+(?==))?+"
_PAIR = re.compile(
    rf"""(?<![A-Za-z0-9_.-])["']?([A-Za-z_][A-Za-z0-9_.-]*+)["']?[ \t]*+{_TYPE}(?::=|=>|[:=])(?![:=])[ \t]*+({_LITERAL}(?:[ \t]*+\+[ \t]*+{_LITERAL})*+)"""
)
_ONE_LITERAL = re.compile(_LITERAL)
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


def name_score(name: str) -> int:
    """How sensitive a name is, from its parts and from neighbouring parts together (``api_key``, ``privateKey``)."""
    split = [x.lower() for x in _NAME_PARTS.findall(name)]
    said = {*split, *(a + b for a, b in zip(split, split[1:], strict=False))}
    return min(MOST_SENSITIVE, sum(SENSITIVE.get(x, 0) for x in said))


def randomness(letters: Counter[str]) -> float:
    """From 0 to 1, from how often a value has each character: its entropy, of 4 bits; plain words and short values have none."""
    n = letters.total()
    if n < 12 or " " in letters or not any("0" <= c <= "9" for c in letters) or not any(c.isascii() and c.isalpha() for c in letters):
        return 0.0
    return min(1.0, sum(-x / n * math.log2(x / n) for x in letters.values()) / 4)


class Value:
    """What a name stands for: literals, and the values of other names.

    Only the counts of its characters are added up, so names built from each other
    over and over cost no more than others.
    """

    __slots__ = ("letters", "spans", "values")

    def __init__(self):
        self.letters: Counter[str] = Counter()
        self.spans: list[tuple[int, int]] = []
        self.values: list[Value] = []

    def gather(self, found: set[tuple[int, int]]) -> None:
        """Move the spans of all its literals to ``found``; a later call has nothing left to do."""
        left = [self]
        while left:
            value = left.pop()
            found.update(value.spans)
            left += value.values
            value.spans, value.values = [], []


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name and look random, without their quotes."""
    meaning: dict[str, Value] = {}
    found: set[tuple[int, int]] = set()
    for pair in _PAIR.finditer(text):
        value = Value()
        for literal in _ONE_LITERAL.finditer(text, pair.start(2), pair.end(2)):
            start, end = literal.span()
            if text[start] in "\"'":
                start, end = start + 1, end - 1
            elif literal[0] in meaning and _NAME.fullmatch(literal[0]):
                value.values.append(meaning[literal[0]])
                value.letters.update(meaning[literal[0]].letters)
                continue
            elif literal[0] == "+":
                continue
            if start < end:
                value.spans.append((start, end))
                value.letters.update(text[start:end])
        meaning[pair[1]] = value
        sensitive = name_score(pair[1])
        if sensitive and sensitive * randomness(value.letters) >= LEAST_SCORE:
            value.gather(found)
    return sorted(found)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every find, by start and then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("literal", *span) for span in assigned_literals(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _joined(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "text"):
            found = [find_secrets(text) for text in part["text"].to_pylist()]
            counts = [pa.array([sum(x[0] == kind for x in f) for f in found], pa.int64()) for kind in KINDS]
            base = [hashlib.sha256(_joined([x for x in f if x[0] != "literal"]).encode()).hexdigest() for f in found]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *counts[:3], pa.array(base), pa.array([_joined(f) for f in found]), counts[3]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal"],
            )


def secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts by kind and ``spans`` (``kind:start:end``, code points) of every row.

    ``base_sha256`` is the digest of the spans that the three fixed patterns
    found.  NULL counts as the empty text, which has no secrets.  Rows that repeat
    an id each get their own answer.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long"
    return texts(docs, doc_id, text).mapInArrow(_scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secrets(read_table(spark, folder, "documents"))
