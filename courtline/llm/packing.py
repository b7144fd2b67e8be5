"""Pack tokenized examples into training sequences under several limits at once.

A sequence holds pieces of examples. It is limited in tokens, in pieces (segments) and in
tokens that bear loss: those of a prompt are context only. This is bin packing with vectors:
each waiting piece asks for a share of every limit. A sequence takes the piece whose demand
has the largest dot product with the room left, so that large and well-shaped pieces go
first. When no waiting piece fits whole, one is cut and its rest waits on.

Sequences are padded to the token limit unless their length is a power of two, so one that
can't be filled is cut back to a power of two, and what was cut off waits on. No padding is left.

Every task packs its own rows with a bounded number of waiting pieces, so nothing is
shuffled, and an example's pieces may lie in several sequences of its task. A task that is
run again packs the same rows alike. Rows must therefore come in a repeatable order, as they
do from a table.

A null or empty text has only its closing id. Null and empty prompts are the same. Rows that
repeat an id are packed one by one. An empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.byte_bpe import PATTERN, loaded, read_ranks, share_ranks
from courtline.llm.tables import read_documents

#: Ends every example.
CLOSING_ID = 0
#: This text has an id of its own, which follows those of the rank file.
SPECIAL = "<|endoftext|>"
#: Pieces that wait in a task before sequences are packed, and texts that are tokenized at a time.
WAITING, TEXTS = 1_024, 256


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 1_024
    segments: int = 64
    loss_tokens: int = 1_024


class Example(NamedTuple):
    """The ids of one row; the first ``prompt`` of them bear no loss."""

    key: int | None
    ids: np.ndarray
    prompt: int


class Piece(NamedTuple):
    """Ids ``start`` to ``end`` of an example."""

    example: Example
    start: int
    end: int

    @property
    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.example.prompt))


def _longest(piece: Piece, tokens: int, loss: int) -> int:
    """How many of the piece's first tokens fit into the room left."""
    free = max(0, piece.example.prompt - piece.start)
    return min(piece.end - piece.start, tokens, free + loss)


class Packer:
    """Waiting pieces, and the sequences made of them."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.shape = 1 / np.array(limits, dtype=float)
        self.waiting: list[Piece] = []
        self.demand = np.zeros((0, 3))

    def add(self, examples: list[Example]) -> None:
        """Let examples wait, in pieces that each fit into an empty sequence."""
        pieces = []
        for example in examples:
            start = 0
            while start < len(example.ids):
                rest = Piece(example, start, len(example.ids))
                pieces.append(rest._replace(end=start + _longest(rest, self.limits.tokens, self.limits.loss_tokens)))
                start = pieces[-1].end
        self._wait(pieces)

    def _wait(self, pieces: list[Piece]) -> None:
        self.waiting += pieces
        new = np.array([(p.end - p.start, 1, p.loss) for p in pieces], dtype=float).reshape(-1, 3)
        self.demand = np.concatenate([self.demand, new])

    def _take(self, at: int) -> Piece:
        piece, last = self.waiting[at], self.waiting.pop()
        self.demand[at] = self.demand[-1]
        self.demand = self.demand[:-1]
        if at < len(self.waiting):
            self.waiting[at] = last
        return piece

    def sequence(self) -> list[Piece]:
        """The pieces of the next sequence; there must be a waiting one."""
        room, chosen, rests = np.array(self.limits, dtype=float), [], []
        while self.waiting and room[0] and room[1]:
            value = self.demand @ (room * self.shape * self.shape)
            fits = (self.demand <= room).all(axis=1)
            at = int(np.argmax(np.where(fits, value, -1.0) if fits.any() else value))
            piece = self.waiting[at]
            size = _longest(piece, int(room[0]), int(room[2]))
            if not size:
                break
            self._take(at)
            part = piece._replace(end=piece.start + size)
            chosen.append(part)
            if part.end < piece.end:
                rests.append(piece._replace(start=part.end))
            room -= (size, 1, part.loss)
        used = self.limits.tokens - int(room[0])
        excess = used - (1 << (used.bit_length() - 1)) if room[0] else 0
        while excess:
            piece = chosen.pop()
            kept = max(piece.start, piece.end - excess)
            excess -= piece.end - kept
            rests.append(piece._replace(start=kept))
            if kept > piece.start:
                chosen.append(piece._replace(end=kept))
        self._wait(rests)
        return chosen


class Encoder:
    """Texts to ids, SPECIAL included."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        ids = {token: i for i, token in enumerate(read_ranks(ranks))}
        self.special = len(ids)
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={SPECIAL: self.special})

    def ids(self, text: str | None) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # a run of white space too long for the library's matcher
            packed = np.array([self.special], dtype="<u4").tobytes().join(map(loaded(self.ranks).encode, text.split(SPECIAL)))
            return np.frombuffer(packed, dtype="<u4")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def _examples(encoder: Encoder, batch: pa.RecordBatch) -> Iterator[list[Example]]:
    for at in range(0, len(batch), TEXTS):
        rows = zip(*(batch[c].slice(at, TEXTS).to_pylist() for c in ("doc_id", "prompt", "text")), strict=True)
        parts = [(key, encoder.ids(prompt), encoder.ids(text)) for key, prompt, text in rows]
        yield [Example(key, np.concatenate([prompt, text, [CLOSING_ID]]).astype("<u4"), len(prompt)) for key, prompt, text in parts]


PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")


def _rows(first: int, sequences: list[list[Piece]]) -> pa.RecordBatch:
    rows = []
    for number, sequence in enumerate(sequences, first):
        offset = 0
        for example, start, end in sequence:
            rows.append((example.key, start, end - start, example.ids[start:end].tobytes(), len(example.ids), number, offset,
                         Piece(example, start, end).loss))
            offset += end - start
    names = [column.split()[0] for column in PIECES.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack(examples: DataFrame, ranks: Broadcast, limits: Limits = Limits()) -> DataFrame:
    """One row for each piece, as PIECES lists them: where it lies in its example and in its sequence.

    ``examples`` has columns doc_id, prompt and text. ``ids`` are little-endian unsigned 32-bit
    integers. A sequence's pieces have offsets without gaps from 0.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder = Packer(limits), _encoder(ranks.value)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for examples in _examples(encoder, batch):
                packer.add(examples)
                sequences = []
                while len(packer.waiting) > WAITING:
                    sequences.append(packer.sequence())
                if sequences:
                    yield _rows(number, sequences)
                    number += len(sequences)
        while packer.waiting:
            yield _rows(number, [packer.sequence()])
            number += 1
    return examples.select(F.col("doc_id").cast("long").alias("doc_id"), "prompt", "text").mapInArrow(packed, PIECES)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents, whose ids all bear loss, into sequences of 1,024 tokens."""
    docs = read_documents(spark, root).withColumn("prompt", F.lit(None).cast("string"))
    return pack(docs, share_ranks(spark)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
