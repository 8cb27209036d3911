"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, pieces, and attention cost (the sum
of squared piece lengths).  Pieces are placed from the longest to the shortest,
each in the open sequence that it leaves with the smallest weighted norm of
what remains, among those where it fits in every capacity.  The pieces are
dealt evenly into groups that are packed apart from each other, which costs at
most about one part-filled sequence a group.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.tables import read_table, saved, texts
from feedsmith.llm.textbytes import parts
from feedsmith.llm.tokenizing import PieceEncoder, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 1
GROUP_PIECES = 8_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most; the weights say how much room left in each counts when sequences are compared."""

    tokens: int = 4096
    pieces: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


@lru_cache(1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path, lambda ids: struct.pack(f"<{len(ids)}I", *ids), lower=True)


def _split_words(text: bytes) -> list[str]:
    """The tokenizer lower-cases text and drops white space, but knows its special strings only as they are."""
    return b" ".join((text if b"<|" in text else text.lower()).split()).decode().split(" ")


def _cutter(path: str, most: int, token_ids: bool):
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for part in parts(batch, "text"):
                split = [_split_words(text) for text in part["text"].cast(pa.binary()).to_pylist()]
                encoder.learn(set().union(*split))
                rows, held = [], []
                for doc_id, words in zip(part["doc_id"].to_pylist(), split, strict=True):
                    ids = b"".join([*map(encoder.known.__getitem__, words), end])
                    held += [ids] * token_ids
                    for piece, start in enumerate(range(0, len(ids), 4 * most)):
                        own = ids[start : start + 4 * most]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                found = dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), map(pa.array, columns, types), strict=True))
                if token_ids:
                    bounds = np.cumsum([0, *found["length"].to_numpy()]).astype(np.int32)
                    found["token_ids"] = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(held), np.int32))
                yield pa.RecordBatch.from_pydict(found)

    return cut


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, from 0, and its offset there."""
    full = np.array([capacity.tokens, capacity.pieces, capacity.attention], float)
    scale = np.array(capacity.weights) / full**2
    room = np.empty((len(lengths), 3))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = closed = 0  # sequences before ``closed`` are full
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        left = room[closed:opened] - need
        score = np.where((left >= 0).all(axis=1), left**2 @ scale, np.inf)
        best = int(score.argmin()) if len(score) else 0
        if not len(score) or score[best] == np.inf:
            best = opened - closed
            room[opened] = full
            opened += 1
        best += closed
        sequence[i], offset[i] = best, full[0] - room[best, 0]
        room[best] -= need
        while closed < opened and room[closed, 0] < 1:
            closed += 1
    return sequence, offset


def _packer(capacity: Capacity):
    def pack(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("row", "ascending")])
        sequence, offset = best_fit(pieces["length"].to_numpy(), capacity)
        sequence += pieces["part"].to_numpy() * (1 << 32)
        pieces = pieces.drop_columns(["part"])
        return pieces.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pack


def packed(
    docs: DataFrame,
    tokenizer: str,
    capacity: Capacity = Capacity(),
    token_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is the ids of its whole text and an end mark, so that NULL and
    empty texts have one token.  Only documents longer than a sequence are cut.
    Rows that repeat an id are packed as documents of their own.  ``token_ids`` adds
    a column of that name with the piece's ids.

    With the default capacity only the tokens can fill a sequence; the limits on
    pieces and attention cost are there for those who set lower ones.
    """
    if min(capacity.tokens, capacity.pieces, capacity.attention) < 1:
        raise ValueError("a sequence must hold at least one piece")
    most = min(capacity.tokens, int(capacity.attention**0.5))
    columns = f"{_PIECE}, token_ids array<int>" if token_ids else _PIECE
    pieces = texts(docs, doc_id, text).mapInArrow(_cutter(tokenizer, most, token_ids), columns)
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()))
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.drop("token_ids").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    places = dealt.groupBy("part").applyInArrow(_packer(capacity), f"{_PIECE}, row long, sequence_id long, offset long")
    if token_ids:  # they are shuffled once, without passing through the packing
        places = places.join(pieces.select("row", "token_ids"), "row")
    return places.drop("row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packed(read_table(spark, folder, "documents"), tokenizer_path(TOKENIZER))
