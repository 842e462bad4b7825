"""Harmonic packing of tokenised documents into fixed-length sequences.

Lengths fall into classes by how many of them fit into one sequence: class ``k``
holds the lengths above ``capacity / (k + 1)`` and up to ``capacity / k``, and each
of its sequences takes exactly ``k`` pieces.  The shortest lengths share a last class,
whose sequences take pieces until the next one no longer fits.  Documents are cut so that
nearly every piece fills its class's share.  Each worker fills its own sequences, so nothing is
shuffled; when its input ends it packs the pieces of its unfinished sequences
together, which leaves one partly filled sequence per worker.  Where a document is
repeated, its copies go to different sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sensorlake.llm.batches import id_and_text, slices, texts_of
from sensorlake.llm.tokens import worker_tokenizer

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
# Pieces that fit at least so often share the last class.
MOST_PER_SEQUENCE = 64
# So many repeated pieces of a class wait for a sequence without them; further ones don't.
MOST_WAITING = 100
# Sequence ids hold the worker's partition number above so many bits.
SEQUENCE_BITS = 40


def per_sequence(length: int, capacity: int) -> int:
    """The class of a length: how many such pieces one sequence takes, or at least takes in the last class."""
    return min(capacity // length, MOST_PER_SEQUENCE)


def cut_lengths(length: int, capacity: int, slack: int) -> list[int]:
    """Lengths of the pieces of a document, in order.

    Whole sequences come first.  The rest is cut at the largest share
    ``capacity // k`` it covers, until what remains misses its own share by at
    most ``slack`` tokens.
    """
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = per_sequence(rest, capacity)
        if k == MOST_PER_SEQUENCE or capacity // k - rest <= slack:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


def best_fit(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Pack pieces (length at index 2), longest first, each where it leaves least room."""
    room: list[tuple[int, int]] = []
    groups: list[list[tuple]] = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = bisect_left(room, (piece[2], -1))
        while at < len(room) and any(other[:2] == piece[:2] for other in groups[room[at][1]]):
            at += 1  # it holds this part of the document already
        if at < len(room):
            left, group = room.pop(at)
        else:
            left, group = capacity, len(groups)
            groups.append([])
        groups[group].append(piece)
        insort(room, (left - piece[2], group))
    return groups


class _Sequences:
    """Fills sequences class by class and numbers them within one worker."""

    def __init__(self, capacity: int, worker: int):
        self.capacity = capacity
        self.next_id = worker << SEQUENCE_BITS
        self.open: dict[int, list[tuple]] = defaultdict(list)
        # Tokens in the last class's open sequence.
        self.filled = 0
        # The parts of documents that each class's open sequence holds, and repeats of them that wait for the next.
        self.inside: dict[int, set[tuple]] = defaultdict(set)
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        k = per_sequence(piece[2], self.capacity)
        while k == MOST_PER_SEQUENCE and self.filled + piece[2] > self.capacity:
            self.close_class(k)
        if piece[:2] in self.inside[k] and len(self.waiting[k]) < MOST_WAITING:
            self.waiting[k].append(piece)
            return
        self.open[k].append(piece)
        self.inside[k].add(piece[:2])
        if k == MOST_PER_SEQUENCE:
            self.filled += piece[2]
        elif len(self.open[k]) == k:
            self.close_class(k)

    def close_class(self, k: int) -> None:
        """Close the class's sequence and begin the next one with the pieces that waited for it."""
        self.close(self.open.pop(k))
        del self.inside[k]
        if k == MOST_PER_SEQUENCE:
            self.filled = 0
        for piece in self.waiting.pop(k, []):
            self.add(piece)

    def close(self, group: list[tuple]) -> None:
        offset = 0
        for doc_id, start, length, crc, tokens in group:
            self.rows.append((doc_id, start, length, crc, tokens, self.next_id, offset))
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        left = chain.from_iterable([*self.open.values(), *self.waiting.values()])
        for group in best_fit(list(left), self.capacity):
            self.close(group)
        for pieces in (self.open, self.inside, self.waiting):
            pieces.clear()
        self.filled = 0

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        self.rows = []
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack_harmonic(
    documents: DataFrame, tokenizer_json: str, *, capacity: int = 2048, end_id: int = 1, slack: int = 24
) -> DataFrame:
    """Pack all ``documents`` (``doc_id, text``) into sequences of ``capacity`` tokens.

    Returns one row per piece: the document, the piece's first token in it, its
    length, the CRC-32 of its ids as little-endian unsigned 32-bit integers, the
    document's token count with the closing ``end_id``, and the sequence and offset
    where the piece lies.  Other input columns are ignored.  A null or empty text has
    the closing id alone; repeated rows are packed each time; no rows give no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_json)
        sequences = _Sequences(capacity, TaskContext.get().partitionId())
        for batch in slices(batches, 1000):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), map(tokenizer.encode, texts_of(batch)), strict=True):
                ids = np.append(ids, np.array([end_id], dtype="<u4"))
                start = 0
                for length in cut_lengths(len(ids), capacity, slack):
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    sequences.add((doc_id, start, length, crc, len(ids)))
                    start += length
            yield sequences.take()
        sequences.finish()
        yield sequences.take()

    return id_and_text(documents).mapInArrow(pack, SCHEMA)
