"""Pack documents into training sequences of a fixed number of tokens.

Sum-of-squares packing: a document goes to the fill level for which the squared counts of partly
filled sequences, summed over the levels, end up smallest. That keeps sequences of every level in
stock, so that a fitting one is mostly there. Sequences that stay open are filled by cutting the
documents of others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.llm.byte_tokens import byte_tokenizer
from sellerbooks.llm.characters import slices
from sellerbooks.llm.documents import read_documents

SEQUENCE = 2048
#: Id that closes every document.
END = 1
#: Open sequences that a task holds at most before it fills them up by cutting.
OPEN = 4096

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


class Piece(NamedTuple):
    """Some tokens of a document: those from ``start`` on, out of ``doc_tokens``."""

    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Places pieces of documents into sequences of ``size`` tokens.

    ``counts[h]`` is the number of open sequences that are filled up to h.
    """

    def __init__(self, size: int = SEQUENCE):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.done: list[list[Piece]] = []

    def place(self, piece: Piece) -> None:
        """Add a piece of 1 to ``size`` tokens to the sequence that the sum of squares prefers."""
        size, counts, length = self.size, self.counts, len(piece.ids)
        if length == size:
            self.done.append([piece])
            return
        # Moving a sequence from level h to h + length changes the sum by 2 * (there - here) + 2.
        change = 2 * (counts[length:] - counts[: size + 1 - length]) + 2
        change[counts[: size + 1 - length] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[length] + 1  # a new sequence leaves no level
        if counts[size - length]:
            change[-1] = 1 - 2 * counts[size - length]  # a full one is on no level
        level = int(change.argmin())
        sequence = self.open[level].pop() if level else []
        counts[level] -= level > 0
        sequence.append(piece)
        if level + length == size:
            self.done.append(sequence)
        else:
            counts[level + length] += 1
            self.open[level + length].append(sequence)

    def close(self) -> None:
        """Fill open sequences one after another, cutting pieces where one is full; the last may stay short."""
        filled, room = [], self.size
        for piece in (p for level in reversed(self.open) for sequence in level for p in sequence):
            while len(piece.ids) >= room:
                head, piece = piece.cut(room)
                self.done.append([*filled, head])
                filled, room = [], self.size
            if len(piece.ids):
                filled.append(piece)
                room -= len(piece.ids)
        if filled:
            self.done.append(filled)
        self.counts[:] = 0
        self.open = [[] for _ in range(self.size + 1)]


def packed(frames: Iterator[pd.DataFrame], definition: str) -> Iterator[pd.DataFrame]:
    """Pieces of the documents in ``frames``, a task's share, with their place in the task's sequences."""
    tokenizer, packer = byte_tokenizer(definition, True), Packer()
    numbers = count(TaskContext.get().partitionId() << 40)

    def finished() -> pd.DataFrame:
        rows = []
        for sequence, number in zip(packer.done, numbers, strict=False):
            offset = 0
            for doc_id, start, ids, doc_tokens in sequence:
                rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, number, offset))
                offset += len(ids)
        packer.done = []
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for frame in slices(frames):
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            ids = np.array([*tokenizer.encode(text or ""), END], dtype="<u4")
            for start in range(0, len(ids), SEQUENCE):
                packer.place(Piece(doc_id, start, ids[start : start + SEQUENCE].copy(), len(ids)))
        if packer.counts.sum() > OPEN:
            packer.close()
        yield finished()
    packer.close()
    yield finished()


def pack_documents(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of ``SEQUENCE`` tokens; each token lies in one piece.

    A piece has its document's ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers, as in flat token files), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every document ends with ``END``; null and empty
    texts are that token alone. Documents are cut where they are longer than a sequence, and where
    sequences that are still open at the end of a task are filled up, so at most one sequence of a
    task is short. Repeated rows are packed each. An empty table gives no pieces.

    ``vocabulary_path`` is a ``tokenizers`` file of a byte-level vocabulary on the machine that starts the
    job; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Special tokens in a
    text, such as ``<|endoftext|>``, get their own ids.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    return documents.select("doc_id", "text").mapInPandas(lambda frames: packed(frames, definition.value), PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` packed, with a checksum in place of each piece's ids."""
    pieces = pack_documents(read_documents(spark, folder))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
