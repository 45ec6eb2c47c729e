"""Bronze, silver and gold tables kept current from a stream of landed files.

Every micro-batch appends to bronze, merges into the silver buckets that its
records fall in, and adds those buckets up again. Gold is the sum of what the
buckets add up to, so its cost follows the number of players and buckets, not
that of deliveries. Each step replaces what it wrote before, so a batch that is
repeated after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.plans import gold, refresh, silver
from crease.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from crease.session import cut_lineage
from crease.sources import landing
from crease.sources.tables import Lakehouse
from crease.streaming.jobs import run

MEMBERS, QUARANTINE = "landed_members", "landing_quarantine"

# Tables of sums kept apart by bucket: the silver table they add up, how,
# and the gold table that they merge into, and how.
SUMS = {
    "batting_by_bucket": ("deliveries_silver", gold.batting_totals, "batting_stats_gold", gold.merge_batting),
    "bowling_by_bucket": ("deliveries_silver", gold.bowling_totals, "bowling_stats_gold", gold.merge_bowling),
    "head_to_head_by_bucket": ("matches_silver", gold.head_to_head, "head_to_head_gold", gold.merge_head_to_head),
}

TABLES = [*refresh.BRONZE, *refresh.SILVER, *refresh.GOLD, *SUMS, MEMBERS, QUARANTINE]


def _create_missing(lake: Lakehouse, buckets: int) -> None:
    spark = lake.spark
    matches, deliveries = spark.createDataFrame([], MATCHES_SCHEMA), spark.createDataFrame([], DELIVERIES_SCHEMA)
    batch_id = F.lit(0).cast("bigint")
    for name, rows in {
        "matches_bronze": matches, "deliveries_bronze": deliveries.withColumn("digest", F.lit("")),
        MEMBERS: spark.createDataFrame([], "digest string, loaded_at timestamp"),
        QUARANTINE: spark.createDataFrame([], "path string, member string, line bigint, reason string, detail string"),
    }.items():
        if not lake.open(name):
            lake.create_partitioned(rows.withColumn("batch_id", batch_id), name, ["batch_id"])
    for name, rows, key in (("matches_silver", silver.clean_matches(matches), "id"), ("deliveries_silver", deliveries, "match_id")):
        if not lake.open(name):
            refresh.create_bucketed(lake, rows, name, key, buckets)
    for name, (source, add_up, _, _) in SUMS.items():
        if not lake.open(name):
            lake.create_partitioned(add_up(lake.table(source).limit(0), "bucket"), name, ["bucket"])


def _new_deliveries(lake: Lakehouse, events: DataFrame, files: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The batch's delivery records that change bronze, and the digests of
    archive members that landed before but turn out to have arrived earlier.

    A member sent several times counts once, with its earliest arrival;
    copies may come in any order.
    """
    members = events.where("kind = 'member'").select("path", "member", "digest").join(files, "path")
    lake.replace_partitions(members.select("digest", "loaded_at", F.lit(batch_id).alias("batch_id")), MEMBERS)
    own = members.groupBy("digest").agg(F.min(F.struct("loaded_at", "path", "member")).alias("first"))
    known = lake.table(MEMBERS).where(F.col("batch_id") != batch_id).groupBy("digest").agg(F.min("loaded_at").alias("known_at"))
    news = cut_lineage(own.join(known, "digest", "left").where("known_at IS NULL OR first.loaded_at < known_at")
                       .select("digest", "first.*", F.col("known_at").isNotNull().alias("moved")))
    rows = events.where("kind = 'row'").drop("digest").join(news, ["path", "member"])
    return refresh.typed_deliveries(rows, "digest", "moved"), news.where("moved").select("digest", F.col("loaded_at").alias("earlier"))


def _buckets(rows: DataFrame, key: str, buckets: int) -> list[int]:
    return [r[0] for r in rows.select(refresh.bucket_of(key, buckets)).distinct().collect()]


def _redate(lake: Lakehouse, moved: DataFrame) -> None:
    """Give bronze deliveries the earlier arrival of their archive member."""
    bronze = lake.table("deliveries_bronze")
    batches = [r[0] for r in bronze.join(moved, "digest", "left_semi").select("batch_id").distinct().collect()]
    rows = bronze.where(F.col("batch_id").isin(batches)).join(moved, "digest", "left")
    lake.replace_partitions(rows.withColumn("loaded_at", F.coalesce("earlier", "loaded_at")), "deliveries_bronze")


def _rebuild_deliveries(lake: Lakehouse, touched: list[int], buckets: int) -> None:
    """Clean the bronze records of some buckets anew."""
    bucket = refresh.bucket_of("match_id", buckets)
    rows = lake.table("deliveries_bronze").select(*DELIVERIES_SCHEMA.names).where(bucket.isin(touched))
    lake.replace_partitions(silver.clean_deliveries(rows).withColumn("bucket", bucket), "deliveries_silver")


def start_landing_to_gold(lake: Lakehouse, files: DataFrame, checkpoint: str,
                          buckets: int = refresh.MERGE_BUCKETS, **kw) -> StreamingQuery:
    """Keep the eight tables equal to what ``refresh_from_landing`` makes of all files seen.

    Files may come in any order and any split into batches, and the process
    may end at any time. Malformed records and unreadable archives go to
    ``landing_quarantine``. Bronze tables also say which batch brought a row.
    ``buckets`` counts the silver buckets of new tables.
    """
    _create_missing(lake, buckets)

    def step(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("path", F.col("modification_time").alias("loaded_at"))
        match_events = cut_lineage(landing.parse_landing(batch, landing.MATCH_CSV_COLUMNS, archives=False))
        events = cut_lineage(landing.parse_landing(batch, landing.DELIVERY_CSV_COLUMNS, archives=True))
        this = F.lit(batch_id).cast("bigint")
        bad = landing.quarantine(match_events).unionByName(landing.quarantine(events))
        lake.replace_partitions(bad.withColumn("batch_id", this), QUARANTINE)

        matches = cut_lineage(refresh.typed_matches(match_events.where("kind = 'row'").join(arrived, "path")))
        lake.replace_partitions(matches.withColumn("batch_id", this), "matches_bronze")
        refresh.merge_matches(lake, matches)

        deliveries, moved = _new_deliveries(lake, events, arrived, batch_id)
        deliveries = cut_lineage(deliveries)
        new = deliveries.where("NOT moved").drop("moved")
        lake.replace_partitions(new.withColumn("batch_id", this), "deliveries_bronze")
        count = refresh.table_buckets(lake, "deliveries_silver")
        touched = {"deliveries_silver": _buckets(deliveries, "match_id", count),
                   "matches_silver": _buckets(matches, "id", refresh.table_buckets(lake, "matches_silver"))}
        if moved.isEmpty():
            refresh.merge_deliveries(lake, new.drop("digest"))
        else:
            _redate(lake, moved)
            _rebuild_deliveries(lake, touched["deliveries_silver"], count)

        for name, (source, add_up, target, merge) in SUMS.items():
            rows = lake.table(source).where(F.col("bucket").isin(touched[source]))
            lake.replace_partitions(add_up(rows, "bucket"), name)
            lake.overwrite(merge(lake.table(name), "bucket"), target)
        lake.overwrite(gold.season_summary(lake.table("matches_silver")), "season_summary_gold")

    return run(files, step, checkpoint, **kw)
