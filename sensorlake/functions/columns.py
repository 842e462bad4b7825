"""Evaluating a set of expressions once per row.

Catalyst merges adjacent projections and pushes filters below them by
substituting each column's defining expression wherever it is used.  For an
expensive expression that is referenced many times (a JSON parse feeding six
fields, a field feeding a chain of rule checks) that multiplies the work and can
push generated code past the JVM's 64 KB method limit.  Producing the columns
through a one-element ``inline`` (a ``Generate`` node) makes them plain
attributes that later operators reference instead of re-deriving.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated(df: DataFrame, columns: dict[str, Column], keep: Iterable[str] | None = None) -> DataFrame:
    """``df`` (or its ``keep`` columns) plus ``columns``, each evaluated once per row."""
    kept = list(df.columns if keep is None else keep)
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*kept, F.inline(F.array(packed)))
