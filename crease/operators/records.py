"""Leading rows of a result packed as name-to-value JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def pack_records(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 n: int = 10, record_cols: Sequence[str] | None = None,
                 count_col: str = "n_rows", records_col: str = "records") -> DataFrame:
    """Per group: the row count and a JSON array of the first ``n`` rows.

    Each record is an object from column name to value in column order,
    with nulls written as null. The top ``n`` per group is a windowed
    ``row_number`` filter, which Spark limits per partition before the
    shuffle, so a hot group never gathers more than ``n`` rows per map
    task; the row count is a separate partial aggregation.
    """
    record_cols = list(record_cols or df.columns)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    pos = "__crease_pos"
    head = (df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)
              .groupBy(*group_cols)
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.col(pos), F.struct(*[F.col(c) for c in record_cols]).alias("r")))).alias("__rows")))
    records = F.to_json(F.transform("__rows", lambda x: x["r"]), {"ignoreNullFields": "false"})
    head = head.select(*group_cols, records.alias(records_col))
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(count_col))
    cond = [counts[g].eqNullSafe(head[g]) for g in group_cols]
    return (counts.join(head, cond, "left")
                  .select(*[counts[g] for g in group_cols], counts[count_col],
                          F.coalesce(head[records_col], F.lit("[]")).alias(records_col)))
