"""Alignment of two tokenizers' tokens by the bytes that they stand for.

Every text is tokenized whole by a byte-level BPE (A) and a SentencePiece model
(B).  The bytes at which tokens of both end cut it into groups, and all tokens of a
group are linked.  Many texts are aligned at once, as arrays of token ids.

A text's distinct links leave the workers with their numbers.  How many documents
hold each link is counted over the whole corpus, and looked up for every text.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedsmith.llm.tables import read_table, saved, texts, written
from feedsmith.llm.textbytes import parts
from feedsmith.llm.tokenizing import PieceEncoder, split_at_spaces, tokenizer_path
from feedsmith.operators.joins import broadcast_if_small

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
MOST_REMEMBERED = 700_000  # pieces of text
_SHOWN = 8  # a separator and the digits of an id, at most
_FIGURES = ("n_a", "n_b", "n_groups", "n_links")
_SCHEMA = f"doc_id long, {', '.join(f'{x} long' for x in _FIGURES)}, groups_sha256 string, links array<long>, times array<int>"
_SPACE_MARK = "▁"
_SPACE_INSIDE = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level BPE writes for each byte: itself if it can be seen, or else one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a SentencePiece piece, ``<0xHH>`` being a single one."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(_SPACE_MARK, " ").encode()


def cut(text: str) -> list[str]:
    """The text without the single spaces inside it; those at its ends may belong to a longer token."""
    return _SPACE_INSIDE.split(text) if text[:1].isspace() or text[-1:].isspace() else split_at_spaces(text)


class Vocabulary:
    """The bytes of every id, and the id in decimal digits behind a place for a separator."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.length = np.array([len(t) for t in tokens])
        self.bits = len(tokens).bit_length()
        self.shown = np.array([f" {i}" for i in range(len(tokens))], f"S{_SHOWN}").view(np.uint8).reshape(-1, _SHOWN)

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


@dataclass
class Groups:
    """The tokens between the bytes at which tokens of both end: where each group starts, how many it has, and its text."""

    start_a: np.ndarray
    start_b: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray
    text: np.ndarray


class Aligner:
    """Both tokenizers, and the pieces of text tokenized so far."""

    def __init__(self, path_a: str, path_b: str):
        self.encoder_a = PieceEncoder(path_a, _packed, prefix=" ")
        tokenizer = self.encoder_a.tokenizer
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_letters()
        names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self.a = Vocabulary([bytes(letters[c] for c in name) for name in names])
        self.encoder_b = SentencePieceProcessor(model_file=path_b)
        self.b = Vocabulary([piece_bytes(self.encoder_b.id_to_piece(i)) for i in range(self.encoder_b.get_piece_size())])
        self.known_b: dict[str, bytes] = {}
        self.odd: set[str] = set()  # pieces of text whose tokens have other bytes

    def learn(self, pieces: set[str]) -> None:
        """Tokenize the pieces that are new; neither tokenizer joins characters across the space before a piece."""
        if len(self.known_b) > MOST_REMEMBERED:
            self.known_b, self.odd, self.encoder_a.known = {}, set(), {}
        self.encoder_a.learn(pieces)
        new = [p for p in pieces if p not in self.known_b]
        for piece, ids in zip(new, self.encoder_b.encode(new, num_threads=1), strict=True):
            self.known_b[piece] = _packed(ids)
            if self.b.joined(ids) != (" " + piece).encode():  # A keeps every byte
                self.odd.add(piece)

    def tokens(self, pieces: list[str]) -> tuple[bytes, bytes]:
        """All ids of A and of B for a text in learned pieces; none if it is empty or their bytes are not its own."""
        if pieces == [""] or (self.odd and not self.odd.isdisjoint(pieces)):
            return b"", b""
        return tuple(b"".join(map(known.__getitem__, pieces)) for known in (self.encoder_a.known, self.known_b))

    def groups(self, a: np.ndarray, b: np.ndarray, text_ends: np.ndarray) -> Groups:
        """The groups of all texts; both tokenizers' ids of a text stand for the same bytes, so its end is one of theirs."""
        ends_a, ends_b = self.a.length[a].cumsum(), self.b.length[b].cumsum()
        same = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[same] == ends_a) if len(a) else same
        starts = [np.append([0], last + 1) for last in (last_a, same[last_a])]
        return Groups(*(x[:-1] for x in starts), *map(np.diff, starts), np.searchsorted(text_ends, last_a, "right"))

    def links(self, a: np.ndarray, b: np.ndarray, groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the link, and how often it occurs there, for each text's distinct links in order."""
        many = groups.size_a * groups.size_b
        group = np.repeat(np.arange(len(many)), many)
        in_a, in_b = np.divmod(np.arange(len(group)) - np.repeat(many.cumsum() - many, many), groups.size_b[group])
        ids_a, ids_b = a[groups.start_a[group] + in_a].astype(np.int64), b[groups.start_b[group] + in_b]
        held = (groups.text[group] << self.a.bits | ids_a) << self.b.bits | ids_b
        held, times = np.unique(held, return_counts=True)
        texts_and_a, ids_b = held >> self.b.bits, held & (1 << self.b.bits) - 1
        return texts_and_a >> self.a.bits, (texts_and_a & (1 << self.a.bits) - 1) << 32 | ids_b, times

    def digests(self, a: np.ndarray, b: np.ndarray, groups: Groups, text_ends: np.ndarray) -> list[str]:
        """The digest of each text's groups; ``text_ends`` counts the tokens of both."""
        at_a = np.arange(len(a)) + np.repeat(groups.start_b, groups.size_a)
        at_b = np.arange(len(b)) + np.repeat(groups.start_a + groups.size_a, groups.size_b)
        shown = np.empty((len(a) + len(b), _SHOWN), np.uint8)
        shown[at_a], shown[at_b] = self.a.shown[a], self.b.shown[b]
        shown[:, 0] = ord(",")
        shown[at_a[groups.start_a], 0], shown[at_b[groups.start_b], 0] = ord(";"), ord("|")
        used = shown != 0
        ends = np.append([0], np.count_nonzero(used, axis=1).cumsum())[np.append([0], text_ends)].tolist()
        written = shown[used]
        return [hashlib.sha256(written[i + 1 : j]).hexdigest() if i < j else "" for i, j in pairwise(ends)]

    def align(self, column: list[str]) -> dict[str, pa.Array]:
        """The figures, groups and links of each text."""
        pieces = [cut(text) for text in column]
        self.learn(set(chain.from_iterable(pieces)))
        tokens = [self.tokens(p) for p in pieces]
        a, b = (np.frombuffer(b"".join(x), np.int32) for x in zip(*tokens, strict=True))
        many_a, many_b = (np.array([len(t[i]) // 4 for t in tokens]) for i in (0, 1))
        groups = self.groups(a, b, many_a.cumsum())
        text, links, times = self.links(a, b, groups)
        bounds = np.searchsorted(text, np.arange(len(column) + 1)).astype(np.int32)
        return {
            "n_a": pa.array(many_a),
            "n_b": pa.array(many_b),
            "n_groups": pa.array(np.bincount(groups.text, minlength=len(column))),
            "n_links": pa.array(np.bincount(groups.text, groups.size_a * groups.size_b, len(column)).astype(np.int64)),
            "groups_sha256": pa.array(self.digests(a, b, groups, (many_a + many_b).cumsum()), pa.string()),
            "links": pa.ListArray.from_arrays(bounds, links),
            "times": pa.ListArray.from_arrays(bounds, times.astype(np.int32)),
        }


@lru_cache(1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def _align(path_a: str, path_b: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            for part in parts(batch, "text"):
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **aligner.align(part["text"].to_pylist())})

    return align


def aligned_texts(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's figures, the digest of its groups, and its distinct ``links`` with the ``times`` that each occurs.

    A link is ``A id * 2**32 + B id``.  ``groups_sha256`` is the digest of the groups
    written like ``a1,a2|b1;a3|b2,b3``.  The tokenizers' files must be there on every
    executor.  NULL and empty texts have no tokens, nor have texts that a tokenizer
    does not give back byte for byte.
    """
    return texts(docs, doc_id, text).mapInArrow(_align(tokenizer_a, tokenizer_b), _SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, ``count`` (rows that hold it) and ``best``: whether no other link of its A id has a higher count."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    counts = saved(counts.withColumn("id_a", F.shiftright("link", 32)))
    highest = counts.groupBy("id_a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "id_a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def token_alignment(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the numbers of tokens, groups and links, ``n_best``, ``count_sum`` and ``groups_sha256`` of every row.

    ``n_best`` are the links that their A id has in the most rows of the corpus, and
    ``count_sum`` adds up those numbers over all links.  See ``aligned_texts`` for texts
    without tokens.  Rows that repeat an id each get their own answer.
    """
    aligned = written(aligned_texts(docs, tokenizer_a, tokenizer_b, doc_id, text).withColumn("row", F.monotonically_increasing_id()))
    counts = broadcast_if_small(saved(link_counts(aligned)))
    held = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("row", F.col("x.links").alias("link"), "x.times")
    best = F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")
    sums = held.join(counts, "link").groupBy("row").agg(best, F.sum(F.col("count") * F.col("times")).alias("count_sum"))
    found = aligned.drop("links", "times").join(sums, "row", "left")
    return found.select("doc_id", *_FIGURES, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return token_alignment(read_table(spark, folder, "documents"), tokenizer_path(TOKENIZER_A), tokenizer_path(TOKENIZER_B))
