"""Token alignment against the plain use of both libraries; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import sys
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedsmith.llm.token_alignment import TOKENIZER_A, TOKENIZER_B, Aligner, byte_letters, cut, piece_bytes, token_alignment
from feedsmith.llm.tokenizing import tokenizer_path
from tests.llm.helpers import by_id, documents, made_up_words

TEXTS = [
    None, "", " ", "  ", "\n", " x", "x ", " 5 6 ", "a  b\t\tc\n\n d", "a b▁c", "one <|endoftext|> two <s> <0x0A>", "don't  12,345.67!",
    "日本語のテキスト 😀😀 é é \x00 ﻿", "the cat sat on the mat", "the cat sat on the mat", "ﬁne", "x" * 3000, " ".join(made_up_words(4000, 1)),
]


def brute_force(texts):
    a = Tokenizer.from_file(tokenizer_path(TOKENIZER_A))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path(TOKENIZER_B))
    letters, links, shown = byte_letters(), [], []
    for text in texts:
        whole, ids = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in t) for t in whole.tokens]
        bytes_b = [piece_bytes(b.id_to_piece(i)) for i in ids]
        groups = defaultdict(lambda: ([], []))
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ends_a, ends_b = (list(accumulate(map(len, x))) for x in (bytes_a, bytes_b))
            shared = sorted(set(ends_a) & set(ends_b))
            for side, (ends, tokens) in enumerate(((ends_a, whole.ids), (ends_b, ids))):
                at = 0
                for end, token in zip(ends, tokens, strict=True):
                    groups[at][side].append(token)
                    at += end == shared[at]
        shown.append(list(groups.values()))
        links.append(Counter((i, j) for x, y in groups.values() for i in x for j in y))
    counts = Counter(link for found in links for link in found)
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    out = []
    for groups, found in zip(shown, links, strict=True):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), found.total(),
            sum(n for link, n in found.items() if counts[link] == best[link[0]]), sum(counts[link] * n for link, n in found.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


def test_alignment_equals_plain_use_of_the_libraries(spark):
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "row").withColumnRenamed("source", "links")
    got = by_id(token_alignment(docs, tokenizer_path(TOKENIZER_A), tokenizer_path(TOKENIZER_B)))
    for i, want in enumerate(brute_force(TEXTS)):
        assert tuple(got[i])[1:] == want, repr(TEXTS[i])[:80]


@pytest.mark.parametrize("texts", [[], [None], ["a▁b"]])
def test_without_tokens(spark, texts):
    rows = token_alignment(documents(spark, texts), tokenizer_path(TOKENIZER_A), tokenizer_path(TOKENIZER_B)).collect()
    assert [tuple(r) for r in rows] == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(len(texts))]


def test_new_words_are_aligned_together():
    aligner, text, calls = Aligner(tokenizer_path(TOKENIZER_A), tokenizer_path(TOKENIZER_B)), " ".join(made_up_words(4000, 2)), []
    aligner.align(["once"])  # what a first call imports does not count
    aligner.learn(set(cut(text)))
    sys.setprofile(lambda frame, event, _: calls.append(frame.f_code.co_name) if event == "call" else None)
    try:
        aligner.align([text])
    finally:
        sys.setprofile(None)
    assert len(calls) < 1000
