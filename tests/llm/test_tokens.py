import zlib

import numpy as np
from tokenizers import Tokenizer

from feedsmith.llm.packing import Capacity, best_fit, packed
from feedsmith.llm.token_counts import token_counts
from feedsmith.llm.tokenizing import tokenizer_path

from .helpers import by_id, documents, made_up_words

# Made up to cover the places where tokenizers cut.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n\nb c", "don't we'll 'sno", "x y z  q", "a ́b", "é é É",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>c", "<|ENDOFTEXT|> x", "İstanbul ΣΑΣ ς Straße", "12 345.67, a.b;c!!?", "\x1c a\x1cb \x85 c",
    "日本語 テスト", "🙂 🙂🙂", "x" * 50_000, " ".join(made_up_words(30_000, 5)), "word, Word. WORD: word",
]


def test_token_counts_equal_those_of_the_whole_text(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    got = by_id(token_counts(documents(spark, ODD), path))
    for i, text in enumerate(ODD):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 1024), text
    assert token_counts(documents(spark, ["a"]).limit(0), path).count() == 0


def test_pieces_hold_the_ids_of_the_whole_text_and_fill_sequences_without_gaps(spark):
    path = tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = ODD + [" ".join(made_up_words(n, n)) for n in range(10, 900, 7)]
    rows = packed(documents(spark, texts), path).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k, start in enumerate(range(0, len(ids), 4096)):
            own, r = ids[start : start + 4096], pieces.pop((i, k))
            assert (r.start, r.length, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes())), text
    assert not pieces
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_every_capacity_holds():
    lengths = np.random.default_rng(1).integers(1, 100, 2000)
    sequence, offset = best_fit(lengths, Capacity(tokens=500, pieces=8, attention=40_000))
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 500 and len(own) <= 8 and (own**2).sum() <= 40_000
        assert sorted(offset[sequence == s]) == sorted(np.cumsum(own[np.argsort(offset[sequence == s])]) - own[np.argsort(offset[sequence == s])])
