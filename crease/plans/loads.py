"""Accounting for what was loaded, and taking a load back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crease.plans import refresh, silver
from crease.schemas import DELIVERY_KEY, MATCH_KEY
from crease.session import cut_lineage, store
from crease.sources import landing as ld
from crease.sources.tables import Lakehouse

FATES = ["resent", "malformed", "no_team", "superseded", "kept"]


def landed_record_ledger(landing: DataFrame) -> DataFrame:
    """What a refresh from landed files makes of every record, file by file.

    One row per CSV file and per CSV member of a readable archive: path,
    member (null for a plain file), records, and how many of them were
    ``resent`` (the member's bytes had landed before), ``malformed``,
    ``no_team`` (dropped for a missing team), ``superseded`` (another record
    of the same key is current) and ``kept`` (in silver). The five add up to
    records. Of equal records in several files the first file's is kept. An
    archive that can't be read has null counts.
    """
    files = landing.select("path", "modification_time")
    arrived = files.withColumnRenamed("modification_time", "loaded_at")
    match_events = cut_lineage(ld.parse_landing(landing, ld.MATCH_CSV_COLUMNS, archives=False))
    events = cut_lineage(ld.parse_landing(landing, ld.DELIVERY_CSV_COLUMNS, archives=True))
    first = cut_lineage(refresh.first_copies(events, files).distinct().withColumn("first", F.lit(True)))

    def tally(rows: DataFrame, **counts: Column) -> DataFrame:
        """Rows to add up: the given counts, and 0 for the others."""
        return rows.select("path", "member", *(counts.get(c, F.lit(0)).cast("bigint").alias(c) for c in ["records", *FATES]))

    def fates(events: DataFrame, is_first: Column, no_team: Column) -> DataFrame:
        record, bad = F.col("kind").isin("row", "bad"), F.col("kind") == "bad"
        return tally(events.where(F.col("kind") != "unreadable"), records=record, resent=record & ~is_first, malformed=bad & is_first,
                     no_team=(F.col("kind") == "row") & is_first & no_team)

    known = events.join(first, ["path", "member"], "left")
    matches = refresh.typed_matches(match_events.where("kind = 'row'").join(arrived, "path"), "path", "member")
    deliveries = refresh.typed_deliveries(known.where("kind = 'row' and first").join(arrived, "path"), "path", "member")
    # Cleaning settles ties by the remaining columns in order, so by path and member last.
    parts = [fates(match_events, F.lit(True), F.expr("team1 is null or team2 is null")),
             fates(known, F.coalesce("first", F.lit(False)), F.expr("batting_team is null or bowling_team is null")),
             tally(silver.clean_matches(matches), kept=F.lit(1)), tally(silver.clean_deliveries(deliveries), kept=F.lit(1))]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    sums = counts.groupBy("path", "member").agg(*(F.sum(c).alias(c) for c in ["records", *FATES]))
    known_fates = sum((F.col(c) for c in FATES if c != "superseded"), F.lit(0))
    unreadable = events.where("kind = 'unreadable'").select("path", "member")
    return (sums.withColumn("superseded", F.col("records") - known_fates)
            .unionByName(unreadable, allowMissingColumns=True).select("path", "member", "records", *FATES))


def withdraw_load(lake: Lakehouse, since: str, until: str) -> DataFrame:
    """Take back all records loaded from ``since`` until before ``until`` (UTC).

    The eight tables, as ``refresh_all`` writes them, become what it would
    write without those records: a silver record that a withdrawn one had
    replaced comes back. Only keys whose current record is withdrawn are
    cleaned again. Returns, per silver table and match, how many silver records
    are ``removed`` for good and how many ``restored`` from another load.

    The bronze tables are replaced last. A process lost on the way leaves the
    load in bronze, and the same call then does the rest; once bronze is free of
    the load, another call changes nothing.
    """
    withdrawn = F.coalesce((F.col("loaded_at") >= refresh.utc_instant(since)) & (F.col("loaded_at") < refresh.utc_instant(until)), F.lit(False))
    changes, found = [], False
    for source, name, clean, key in (("matches_bronze", "matches_silver", silver.clean_matches, MATCH_KEY),
                                     ("deliveries_bronze", "deliveries_silver", silver.clean_deliveries, DELIVERY_KEY)):
        bronze, current = lake.table(source), lake.table(name)
        found = found or not bronze.where(withdrawn).isEmpty()
        gone = current.where(withdrawn).select(*(F.col(c).alias(f"gone_{c}") for c in key))
        same = [F.col(c).eqNullSafe(F.col(f"gone_{c}")) for c in key]
        # First by match alone: few ids to look up, so that Spark need not shuffle all of bronze for them.
        affected = store(gone.select(f"gone_{key[0]}").distinct(), "affected-matches")
        others = bronze.where(~withdrawn).join(affected, same[0], "left_semi")
        restored = store(clean(others.join(gone, same, "left_semi")), "restored")
        match = F.col(key[0]).alias("match_id")
        changed = (gone.select(F.col(f"gone_{key[0]}").alias("match_id"), F.lit(1).alias("removed"), F.lit(0).alias("restored"))
                   .unionByName(restored.select(match, F.lit(-1).alias("removed"), F.lit(1).alias("restored"))))
        changes.append(cut_lineage(changed.groupBy("match_id").agg(F.sum("removed").alias("removed"), F.sum("restored").alias("restored"))
                                   .select(F.lit(name).alias("table_name"), "match_id", "removed", "restored")))
        if found:
            lake.overwrite(current.where(~withdrawn).unionByName(restored), name)
    if found:
        refresh.write_gold(lake)
        for name in refresh.BRONZE:
            lake.overwrite(lake.table(name).where(~withdrawn), name)
    return changes[0].unionByName(changes[1])
