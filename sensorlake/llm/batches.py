"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One batch handed to Python holds at most so many text bytes, however long the texts are.
BATCH_BYTES = 32 * 1024 * 1024


def bounded_batches(df: DataFrame) -> DataFrame:
    """``df`` after limiting the bytes of the Arrow batches its session sends to Python."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def id_and_text(documents: DataFrame, *more: str) -> DataFrame:
    """The columns ``doc_id`` and ``text`` and those named in ``more``, in Python-sized batches."""
    return bounded_batches(documents.select("doc_id", F.col("text").cast("string").alias("text"), *more))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts; a null text counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Rows sorted by ``keys`` as tables that hold every group they begin entirely."""
    kept: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        kept = table if kept is None else pa.concat_tables([kept, table])
        last = np.logical_and.reduce([kept.column(k).to_numpy() == kept.column(k)[-1].as_py() for k in keys])
        start = int(np.argmax(last))
        if start:
            yield kept.slice(0, start)
            kept = kept.slice(start)
    if kept is not None:
        yield kept


def group_ends(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    """The position after each group's last row, for rows sorted by ``keys``."""
    columns = [table.column(k).to_numpy() for k in keys]
    changes = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(np.r_[changes, True]) + 1


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the smallest row that the pairs ``a, b`` connect it to."""
    label = np.arange(size)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if np.array_equal(label, before):
            return label
