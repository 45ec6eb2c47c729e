"""What the columns of saved tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.session import store

TOP_VALUES = 10


def _as_text(name: str, kind: str) -> Column:
    """A column as text that differs exactly where its values do."""
    column = F.col(f"`{name}`")
    if kind == "timestamp":                      # its text would repeat an hour when clocks go back
        column = F.unix_micros(column)
    elif kind in ("double", "float"):            # 0.0 and -0.0 are equal
        column = column + F.lit(0.0).cast(kind)
    return column.cast("string").alias(name)


def _value_counts(df: DataFrame) -> DataFrame:
    """How often each column of ``df`` has each value: column_name, value as
    text, is_string and n. Each column is read and counted on its own, in its own
    type, and only its different values become text."""
    return reduce(DataFrame.unionByName, (
        df.groupBy(F.col(f"`{c}`").alias("value")).agg(F.count("*").alias("n"))
          .select(F.lit(c).alias("column_name"), _as_text("value", kind), F.lit(kind == "string").alias("is_string"), "n")
        for c, kind in df.dtypes))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: table_name, column_name, position (from
    1), column_type, row_count, nulls, distinct_values (exact, without null)
    and, for strings, top_values: the ten most frequent values, ties in
    code-point order. Strings are compared exactly. Columns of a table without
    rows count 0.

    Equal values are counted before they are shuffled, so a value that most
    rows hold costs no more than others.
    """
    spark = next(iter(tables.values())).sparkSession
    column = ["table_name", "column_name"]
    counted = reduce(DataFrame.unionByName, (
        store(_value_counts(df), "column-values").withColumn("table_name", F.lit(name)) for name, df in tables.items()))
    sums = counted.groupBy(*column).agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                                        F.count("value").alias("distinct_values"))
    place = F.row_number().over(Window.partitionBy(*column).orderBy(F.col("n").desc(), "value"))
    top = (counted.where("is_string and value is not null").withColumn("place", place).where(F.col("place") <= TOP_VALUES)
           .groupBy(*column).agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda s: s["value"]).alias("top_values")))
    columns = spark.createDataFrame(
        [(name, c, k, kind) for name, df in tables.items() for k, (c, kind) in enumerate(df.dtypes, 1)],
        "table_name string, column_name string, position int, column_type string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "nulls", "distinct_values")]
    strings = F.when(F.col("column_type") == "string", F.coalesce("top_values", F.array().cast("array<string>")))
    return (columns.join(sums, column, "left").join(top, column, "left")
            .select(*column, "position", "column_type", *counts, strings.alias("top_values")))
