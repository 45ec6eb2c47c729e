"""Deterministic de-duplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def preference_order(df: DataFrame, keys: Sequence[str], latest: str | None = None) -> list[Column]:
    """Latest ``latest`` first, then the remaining columns in table order,
    each ascending with nulls last: a total order over distinct rows."""
    order = [F.col(latest).desc_nulls_last()] if latest else []
    skip = set(keys) | ({latest} if latest else set())
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]
    return order


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (null equal to null): the first by ``order``.

    Expressed as ``row_number() = 1`` so Spark plans a per-partition
    group limit before the shuffle: repeated rows of a hot key are reduced
    map-side and never travel as a single group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__crease_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def keep_latest(df: DataFrame, keys: Sequence[str], latest: str = "loaded_at") -> DataFrame:
    """One row per key: the latest ``latest``, ties to the smallest row."""
    return keep_first(df, keys, preference_order(df, keys, latest))
