"""Encoding texts with a public tokenizer, each distinct piece of text once.

Texts are cut only where the tokenizer's own split pattern always cuts: at a
space between two other characters, and between a letter and a mark such as a
full stop.  The pieces that a worker has not met yet are encoded together, and
their results are remembered up to a fixed number.  Pieces of plain letters are
single words to every split pattern, so they go straight to the tokenizer's
vocabulary model; all others take the tokenizer's whole way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

from tokenizers import Tokenizer, pre_tokenizers

MOST_REMEMBERED = 700_000
_ACCENTED = "À-ÖØ-öø-įı-ž"
_WORD_AND_MARKS = re.compile(f"([A-Za-z{_ACCENTED}]+)([.,;:!?]*)")
_SPACE_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_SPACE_BESIDE_SPACE = re.compile(r"\s | \s")
_BATCH_CHARS = 1 << 18


def tokenizer_path(name: str) -> str:
    """The file of that name in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_at_spaces(text: str) -> list[str]:
    """The text without the spaces at which it may be cut."""
    return _SPACE_BETWEEN.split(text) if _SPACE_BESIDE_SPACE.search(text) else text.split(" ")


class PieceEncoder:
    """Encoded pieces of text: ``convert`` makes a result from a list of ids; results are joined with ``+``.

    ``prefix``, a space or nothing, stands before every piece in ``known``, nothing before those in
    ``first``; ``lower`` says that the tokenizer lower-cases its input.
    """

    def __init__(self, path: str, convert: Callable, prefix: str = "", lower: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.convert, self.prefix, self.lower = convert, prefix, lower
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in (*range(65, 91), *range(97, 123), *range(0xC0, 0x17F))}
        self.space = as_bytes.pre_tokenize_str(" ")[0][0]
        self.known: dict = {}
        self.first: dict = {}

    def learn(self, pieces: set[str], first: Iterable[str] = ()) -> None:
        """Makes ``known`` and ``first`` hold these pieces."""
        if len(self.known) + len(self.first) > MOST_REMEMBERED:
            self.known, self.first = {}, {}
        self._encode(self.first, first, "")
        self._encode(self.known, pieces, self.prefix)

    def _encode(self, into: dict, pieces: Iterable[str], prefix: str) -> None:
        others, size = [], 0
        for piece in pieces:
            if piece in into:
                continue
            if found := _WORD_AND_MARKS.fullmatch(piece):
                word, marks = found.groups()
                word = word.lower() if self.lower else word
                word = word if word.isascii() else word.translate(self.letters)
                word = self.space + word if prefix else word
                result = self.convert([token.id for token in self.model.tokenize(word)])
                if marks:
                    if marks not in self.first:
                        self._encode_others(self.first, [marks], "")
                    result += self.first[marks]
                into[piece] = result
                continue
            others.append(piece)
            size += len(piece)
            if size > _BATCH_CHARS:
                self._encode_others(into, others, prefix)
                others, size = [], 0
        self._encode_others(into, others, prefix)

    def _encode_others(self, into: dict, pieces: list[str], prefix: str) -> None:
        encoded = self.tokenizer.encode_batch_fast([prefix + x for x in pieces], add_special_tokens=False)
        into.update(zip(pieces, (self.convert(e.ids) for e in encoded), strict=True))
