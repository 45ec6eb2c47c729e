"""Top-k with a 1-based rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position.

    ``order`` must be total so the result is deterministic. Spark plans
    this as a take-ordered (each partition keeps its own top k), so only
    ``k`` rows per partition reach the final task.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    ranked = head.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])
