"""Conditions on vector columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))
