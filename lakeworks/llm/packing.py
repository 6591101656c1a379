"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.tokens import load_encoding, ranks_path
from lakeworks.sources.tables import read_table

END_OF_TEXT = 1
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``end`` of a document; those from ``loss_from`` on bear loss."""

    doc_id: int | None
    ids: np.ndarray
    loss_from: int
    start: int
    end: int

    def __len__(self) -> int:
        return self.end - self.start

    @property
    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.loss_from))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        middle = self.start + length
        return (Piece(self.doc_id, self.ids, self.loss_from, self.start, middle),
                Piece(self.doc_id, self.ids, self.loss_from, middle, self.end))

    def fitting(self, tokens: int, loss: int) -> int:
        """Length of the longest head within both limits."""
        return min(len(self), tokens, max(0, self.loss_from - self.start) + loss)


def fill_sequence(pool: list[Piece], limits: Limits) -> list[Piece]:
    """Take one sequence out of ``pool``.

    The next piece is the one whose needs (tokens, loss-bearing tokens, one segment) have the
    largest dot product with what is left of the limits, each in shares of its limit. When no piece
    fits whole, the head of the one with the longest fitting head fills the gap. Copies of a document
    share a sequence only if nothing else would fill it.
    """
    chosen: list[Piece] = []
    places = [(p.start, p.end, p.loss_from, -1 - i if p.doc_id is None else p.doc_id) for i, p in enumerate(pool)]
    start, end, loss_from, owners = np.array(places, np.int64).reshape(-1, 4).T
    needs = np.column_stack((end - start, np.maximum(0, end - np.maximum(start, loss_from)), np.ones(len(pool)))).astype(float)
    scale = np.array([limits.tokens, limits.loss_tokens, limits.segments], float)
    left, taken, repeated = scale.copy(), np.zeros(len(pool), bool), np.zeros(len(pool), bool)
    while left[0] and left[2] and not taken.all():
        usable = ~taken & ~repeated
        if not usable.any():
            usable = ~taken
        fits = usable & (needs <= left).all(1)
        if fits.any():
            best = int(np.argmax(np.where(fits, needs @ (left / scale ** 2), -1)))
            taken[best] = True
            repeated |= owners == owners[best]
            left -= needs[best]
            chosen.append(pool[best])
            continue
        heads = np.minimum(np.minimum(end - start, int(left[0])), np.maximum(0, loss_from - start) + int(left[1])) * usable
        best = int(np.argmax(heads))
        if heads[best]:
            head, pool[best] = pool[best].cut(int(heads[best]))
            chosen.append(head)
        break
    rest = [p for p, t in zip(pool, taken) if not t]
    pool[:] = rest
    return chosen


def without_padding(sequence: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Cut a sequence that isn't full into lengths that are powers of two, largest first."""
    rest = sum(map(len, sequence))
    if rest == limits.tokens:
        yield sequence
        return
    sequence = sequence[::-1]
    while rest:
        room = 1 << rest.bit_length() - 1
        rest -= room
        part = []
        while room:
            piece = sequence.pop()
            if len(piece) > room:
                piece, tail = piece.cut(room)
                sequence.append(tail)
            part.append(piece)
            room -= len(piece)
        yield part


def pack(documents: Iterable[Piece], limits: Limits, pool_size: int = 64) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every token of ``documents`` once.

    Stretches that fill a sequence alone are cut off first; the remainders are packed from a pool. A sequence is
    taken out once the pool holds ``pool_size`` pieces and the tokens of two sequences, so short documents fill sequences too.
    Memory doesn't grow with the number of documents.
    """
    pool: list[Piece] = []
    held = 0
    for piece in documents:
        while len(piece) >= limits.tokens and piece.fitting(limits.tokens, limits.loss_tokens) == limits.tokens:
            head, piece = piece.cut(limits.tokens)
            yield [head]
        if len(piece):
            pool.append(piece)
            held += len(piece)
        while len(pool) >= pool_size and held >= 2 * limits.tokens:
            sequence = fill_sequence(pool, limits)
            held -= sum(map(len, sequence))
            yield from without_padding(sequence, limits)
    while pool:
        yield from without_padding(fill_sequence(pool, limits), limits)


def pack_documents(docs: DataFrame, ranks: str | None = None, limits: Limits = Limits(), prompt_col: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text", end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenize documents and pack them into sequences within all three ``limits``.

    Each document is its token ids followed by ``end_id``; a null text counts as empty, so it still
    gives one token. With ``prompt_col`` the prompt's tokens come first and bear no loss. Returns one row per piece: ``start`` and ``length`` in the
    document, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``loss_tokens``, and the
    ``offset`` in its sequence. Sequences hold ``limits.tokens`` tokens or a power of two.

    Every task packs its own part of the input, so nothing is shuffled and a lost task repeats alone.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    path = ranks_path(ranks)
    prompt = F.col(prompt_col) if prompt_col else F.lit("")

    def packed(batches):
        encode = load_encoding(path).encode_ordinary
        first = TaskContext.get().partitionId() << 36

        def pieces():
            for batch in batches:
                for doc_id, lead, text in zip(batch["id"], batch["prompt"], batch["text"]):
                    head = encode(lead) if lead else []
                    ids = np.array(array("I", [*head, *encode(text or ""), end_id]), "<u4")
                    yield Piece(None if pd.isna(doc_id) else int(doc_id), ids, len(head), 0, len(ids))

        rows = []
        for number, sequence in enumerate(pack(pieces(), limits)):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p), p.ids[p.start:p.end].tobytes(), len(p.ids), p.loss, first + number, offset))
                offset += len(p)
            if len(rows) >= 2000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    return docs.select(F.col(id_col).cast("long").alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text")).mapInPandas(packed, PIECES)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def run_pack_documents(spark, root: str) -> DataFrame:
    """Where every token of the documents lies in sequences of 2,048, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
