"""Table refresh: bronze, silver and gold tables in dependency order.

Each layer is written, then the next layer reads the saved table, so gold
always agrees with the silver that was written (and Spark never has to
overwrite a table that the same plan reads).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from crease.operators.dedup import keep_latest
from crease.plans import gold, silver
from crease.schemas import DELIVERY_KEY, MATCH_KEY
from crease.session import cut_lineage
from crease.sources.tables import Lakehouse, read_table

BRONZE = ["matches_bronze", "deliveries_bronze"]
SILVER = ["matches_silver", "deliveries_silver"]
GOLD = ["batting_stats_gold", "bowling_stats_gold", "head_to_head_gold", "season_summary_gold"]


def row_counts(lake: Lakehouse, names: list[str]) -> DataFrame:
    """(table_name, row_count) of written tables, in one Spark job."""
    parts = [lake.table(n).agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_gold(lake: Lakehouse) -> None:
    """Replace the four gold tables from the saved silver tables."""
    m, d = lake.table("matches_silver"), lake.table("deliveries_silver")
    lake.overwrite(gold.batting_stats(d), "batting_stats_gold")
    lake.overwrite(gold.bowling_stats(d), "bowling_stats_gold")
    lake.overwrite(gold.head_to_head(m), "head_to_head_gold")
    lake.overwrite(gold.season_summary(m), "season_summary_gold")


def refresh_all(lake: Lakehouse, matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rebuild all eight tables; returns their row counts."""
    lake.overwrite(matches, "matches_bronze")
    lake.overwrite(deliveries, "deliveries_bronze")
    lake.overwrite(silver.clean_matches(lake.table("matches_bronze")), "matches_silver")
    lake.overwrite(silver.clean_deliveries(lake.table("deliveries_bronze")), "deliveries_silver")
    write_gold(lake)
    return row_counts(lake, BRONZE + SILVER + GOLD)


def refresh_gold(lake: Lakehouse) -> DataFrame:
    """Rebuild the gold tables from saved silver; bronze and silver untouched."""
    write_gold(lake)
    return row_counts(lake, GOLD)


def answerable_tables(lake: Lakehouse) -> dict[str, DataFrame]:
    return {n: lake.table(n) for n in SILVER + GOLD}


def refresh_tables(spark: SparkSession, folder: str, lake: Lakehouse | None = None) -> dict[str, DataFrame]:
    """Refresh all tables from the raw tables in ``folder``; returns the
    six silver and gold tables."""
    lake = lake or Lakehouse(spark)
    refresh_all(lake, read_table(spark, folder, "matches"), read_table(spark, folder, "deliveries"))
    return answerable_tables(lake)


def snapshot_tables(spark: SparkSession, matches: DataFrame, deliveries: DataFrame) -> dict[str, DataFrame]:
    """The six silver and gold tables built from raw records, as Parquet
    in a fresh folder under the checkpoint root, read back as DataFrames.

    Used where the tables are only read (answering questions): nothing in
    the catalog is replaced, no bronze copy is made, and later queries
    still get column pruning and filter push-down from the Parquet files.
    Gold is computed from the stored silver, so the two always agree.
    """
    from crease.session import scratch_path
    root = scratch_path(spark, "answer-tables")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    m = store(silver.clean_matches(matches), "matches_silver")
    d = store(silver.clean_deliveries(deliveries), "deliveries_silver")
    return {"matches_silver": m, "deliveries_silver": d,
            "batting_stats_gold": store(gold.batting_stats(d), "batting_stats_gold"),
            "bowling_stats_gold": store(gold.bowling_stats(d), "bowling_stats_gold"),
            "head_to_head_gold": store(gold.head_to_head(m), "head_to_head_gold"),
            "season_summary_gold": store(gold.season_summary(m), "season_summary_gold")}


# Hash buckets of the match id. A silver table partitioned by bucket is
# merged one bucket at a time: a load rewrites only the buckets its
# matches fall in, not the whole table. The count is chosen when the table
# is created (aim for buckets of about a gigabyte: at 100 TB of deliveries
# that is tens of thousands) and recorded with the table, so every later
# merge hashes the same way. Up to 200 shuffle partitions, Spark writes rows
# straight to their files; for more, a task first holds all that it reads in
# memory, and spills what doesn't fit.
MERGE_BUCKETS = 200
BUCKETS_PROPERTY = "crease.merge_buckets"


def bucket_of(col: str, buckets: int = MERGE_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def table_buckets(lake: Lakehouse, table: str) -> int:
    """The bucket count recorded with ``table`` (the default if none is)."""
    return int(lake.get_property(table, BUCKETS_PROPERTY) or MERGE_BUCKETS)


def _latest_by_bucket(rows: DataFrame, key: list[str], id_col: str, buckets: int) -> DataFrame:
    """One row per ``key``, the latest load first, dealt out by bucket.

    One shuffle serves both the choice and the write: each task gets one bucket,
    or a part of one where the session asks for more shuffle partitions.
    """
    parts = -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    dealt = (rows.withColumn("bucket", bucket_of(id_col, buckets)).withColumn("part", bucket_of(id_col, buckets * parts))
             .repartitionById(buckets * parts, "part"))
    return keep_latest(dealt, ["bucket", "part", *key], "loaded_at").drop("part")


def create_bucketed(lake: Lakehouse, df: DataFrame, table: str, id_col: str,
                    buckets: int = MERGE_BUCKETS, key: list[str] | None = None) -> DataFrame:
    """Create or replace ``table`` with the rows of ``df``, partitioned by
    the hash bucket of ``id_col`` into ``buckets`` buckets (recorded with
    the table); returns the table without the bucket column. Given a ``key``,
    which must include ``id_col``, only its latest record is kept."""
    if key:
        rows = _latest_by_bucket(df, key, id_col, buckets)
    else:
        rows = df.withColumn("bucket", bucket_of(id_col, buckets)).hint("rebalance", "bucket")
    lake.create_partitioned(rows, table, ["bucket"], {BUCKETS_PROPERTY: str(buckets)})
    return lake.table(table).drop("bucket")


def _merge(lake: Lakehouse, records: DataFrame, table: str, key: list[str],
           id_col: str) -> DataFrame:
    """Upsert records into ``table`` by ``key``, latest load first.

    A bucketed table has only the buckets the records fall in read,
    merged and replaced; any other table is rewritten whole. New files never
    replace those that are being read.
    """
    current = lake.table(table)
    if "bucket" not in current.columns:
        merged = keep_latest(current.unionByName(records).repartition(id_col), key, "loaded_at")
        return lake.overwrite(merged, table)
    buckets = table_buckets(lake, table)
    touched = [r["bucket"] for r in records.select(bucket_of(id_col, buckets).alias("bucket")).distinct().collect()]
    if not touched:
        return current.drop("bucket")
    old = current.where(F.col("bucket").isin(touched)).drop("bucket")
    lake.replace_partitions(_latest_by_bucket(old.unionByName(records), key, id_col, buckets), table)
    return lake.table(table).drop("bucket")


def merge_matches(lake: Lakehouse, batch: DataFrame, table: str = "matches_silver") -> DataFrame:
    """Upsert a load of raw match records into ``matches_silver`` by id.

    A batch record with both teams replaces the current one when its
    ``loaded_at`` is later; new ids are inserted. The result equals
    cleaning all records at once, and merging a batch twice is a no-op.
    """
    return _merge(lake, silver.clean_matches(batch), table, MATCH_KEY, "id")


def merge_deliveries(lake: Lakehouse, batch: DataFrame, table: str = "deliveries_silver") -> DataFrame:
    """Upsert a load of raw delivery records into ``deliveries_silver`` by
    ball key (null equal to null), with the same preference as cleaning."""
    return _merge(lake, silver.with_both_teams(batch), table, DELIVERY_KEY, "match_id")


def utc_instant(text: str):
    """A timestamp literal for a UTC wall-clock time 'yyyy-MM-dd HH:mm:ss'."""
    t = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(t.timestamp()) * 1_000_000))


def split_at(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows loaded before ``cutoff`` (UTC) and the rows at or after it."""
    c = utc_instant(cutoff)
    return df.where(F.col("loaded_at") < c), df.where(F.col("loaded_at") >= c)


def _some_distinct(rows: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` distinct rows. Each task reads on only until it has found
    that many, and passes no more of them on."""
    def first_distinct(batches):
        found = set()
        for batch in batches:
            for k, row in enumerate(batch.to_pylist()):
                values = tuple(row.values())
                if values not in found:
                    found.add(values)
                    yield batch.slice(k, 1)
                if len(found) == n:
                    return

    return rows.mapInArrow(first_distinct, rows.schema).distinct().limit(n)


def preview(lake: Lakehouse, names: list[str], n: int = 5) -> DataFrame:
    """Up to ``n`` distinct rows of each table as JSON records."""
    out = None
    for name in names:
        df = lake.table(name)
        record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
        part = _some_distinct(df.select(F.lit(name).alias("table_name"), record.alias("record")), n)
        out = part if out is None else out.unionByName(part)
    return out


def typed_matches(rows: DataFrame, *more: str) -> DataFrame:
    """Landed match text typed to the match schema; 'NA', empty and
    unparseable numbers become null; other text passes through. Columns
    ``more`` are kept."""
    from crease.schemas import MATCHES_SCHEMA
    return rows.select(*[
        (F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")
         if not isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in MATCHES_SCHEMA.fields if f.name != "loaded_at"], "loaded_at", *more)


def typed_deliveries(rows: DataFrame, *more: str) -> DataFrame:
    """Landed delivery text typed to the delivery schema, as for matches;
    columns ``more`` are kept."""
    from crease.schemas import DELIVERIES_SCHEMA
    return rows.select(*[
        (F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")
         if not isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in DELIVERIES_SCHEMA.fields if f.name != "loaded_at"], "loaded_at", *more)


def first_copies(delivery_events: DataFrame, files: DataFrame) -> DataFrame:
    """(path, member) of the archive members whose bytes had not landed before."""
    members = (delivery_events.where(F.col("kind") == "member").select("path", "member", "digest")
               .join(files, "path"))
    return (members.groupBy("digest")
            .agg(F.min(F.struct("modification_time", "path", "member")).alias("f"))
            .select(F.col("f.path").alias("path"), F.col("f.member").alias("member")))


def refresh_from_landing(lake: Lakehouse, landing: DataFrame) -> DataFrame:
    """The whole refresh from landed files.

    Match CSVs and delivery archives are parsed once into events (saved,
    so rows and quarantine come from the same parse); an archive member
    whose bytes repeat an earlier-landed member is counted once; text is
    typed; ``loaded_at`` is the file's modification time. Then bronze,
    silver and gold are rebuilt as :func:`refresh_all` does.
    """
    from crease.sources import landing as ld
    files = landing.select("path", "modification_time")
    m_ev = cut_lineage(ld.parse_landing(landing, ld.MATCH_CSV_COLUMNS, archives=False))
    d_ev = cut_lineage(ld.parse_landing(landing, ld.DELIVERY_CSV_COLUMNS, archives=True))
    lake.overwrite(ld.quarantine(m_ev).unionByName(ld.quarantine(d_ev)), "landing_quarantine")

    d_rows = (d_ev.where(F.col("kind") == "row").join(first_copies(d_ev, files), ["path", "member"], "left_semi")
              .join(files, "path").withColumnRenamed("modification_time", "loaded_at"))
    m_rows = (m_ev.where(F.col("kind") == "row").join(files, "path")
              .withColumnRenamed("modification_time", "loaded_at"))
    return refresh_all(lake, typed_matches(m_rows), typed_deliveries(d_rows))

