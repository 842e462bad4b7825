"""Best-fit-decreasing packing into rows of token ids, ready to train on.

Each worker packs its documents in windows.  Within a window the pieces are placed
longest first, each into the row it fills best.  A segment tree over the free
lengths finds that row in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sensorlake.llm.batches import id_and_text, slices, texts_of
from sensorlake.llm.tokens import worker_tokenizer

SCHEMA = (
    "row_id long, input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)
ROW_BITS = 40


class CapacityTree:
    """Rows by their free length; finds the least free length that is still enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.leaves
        while not self.filled[node]:
            self.filled[node] = 1
            node = node >> 1 or 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return ``(free, row)`` with the least ``free >= needed``."""
        filled, node = self.filled, needed + self.leaves
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            filled[node] = 0
            while node > 1 and not filled[node ^ 1]:
                node >>= 1
                filled[node] = 0
        return free, row


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` per packed row; no row exceeds ``capacity``."""
    tree, rows = CapacityTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, row = tree.take(lengths[piece]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.put(free - lengths[piece], row)
    return rows


def row_batch(rows: list[list[tuple]], first_id: int, capacity: int, pad_id: int) -> pa.RecordBatch:
    """Rows of pieces ``(doc_id, start, ids)`` as a batch of ``SCHEMA``, numbered from ``first_id``."""
    doc_ids, doc_starts, ids = zip(*(piece for row in rows for piece in row), strict=True)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    bounds = np.cumsum([0, *map(len, rows)])
    totals = np.add.reduceat(lengths, bounds[:-1])
    starts = np.cumsum(lengths) - lengths
    starts -= np.repeat(starts[bounds[:-1]], np.diff(bounds))
    matrix = np.full((len(rows), capacity), pad_id, dtype="<u4")
    for line, total, low, high in zip(matrix, totals, bounds[:-1], bounds[1:], strict=True):
        np.concatenate(ids[low:high], out=line[:total])

    def lists(values: np.ndarray | tuple, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))

    columns = {
        "row_id": pa.array(np.arange(first_id, first_id + len(rows))),
        "input_ids": pa.array([line.tobytes() for line in matrix], pa.binary()),
        "n_tokens": pa.array(totals, pa.int32()),
        "cu_seqlens": lists(np.insert(starts, bounds[1:], totals), bounds + np.arange(len(bounds)), pa.int32()),
        "position_resets": lists(starts, bounds, pa.int32()),
        "doc_ids": lists(doc_ids, bounds, pa.int64()),
        "doc_starts": lists(doc_starts, bounds, pa.int64()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def pack_token_rows(
    documents: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int = 2048,
    end_id: int = 50256,
    pad_id: int = 50256,
    window_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenise all ``documents`` (``doc_id, text``) and pack them into rows of ids.

    Each result row holds ``capacity`` ids as little-endian unsigned 32-bit integers
    (``input_ids``; ``numpy.frombuffer`` restores the matrix row), of which the first
    ``n_tokens`` are text and the rest ``pad_id``; the cumulative segment lengths from
    0 to ``n_tokens``; the offsets at which position ids start again from 0; and each
    segment's document and first token in it.  Every document ends with ``end_id``, and
    one longer than a row continues in others without loss.  Null and empty texts have
    the end id alone; repeated rows are packed each time; no rows give no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_json)
        next_row = TaskContext.get().partitionId() << ROW_BITS
        pieces: list[tuple] = []
        waiting = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_row
            rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], capacity)
            for first in range(0, len(rows), 512):
                some = rows[first : first + 512]
                yield row_batch([[pieces[i] for i in row] for row in some], next_row, capacity, pad_id)
                next_row += len(some)

        for batch in slices(batches, 1000):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), map(tokenizer.encode, texts_of(batch)), strict=True):
                ids = np.append(ids, np.array([end_id], dtype="<u4"))
                pieces += [(doc_id, start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)]
                waiting += len(ids)
            if waiting >= window_tokens:
                yield from packed()
                pieces, waiting = [], 0
        yield from packed()

    return id_and_text(documents).mapInArrow(pack, SCHEMA)
