"""One spelling for every player, team and venue."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crease.plans.silver import CLEAN_DELIVERIES_SQL, CLEAN_MATCHES_SQL
from crease.session import ship_package

# The silver columns that hold names, and what they name.
NAME_COLUMNS = {
    "batter": "player", "bowler": "player", "non_striker": "player", "player_dismissed": "player", "fielder": "player",
    "player_of_match": "player",
    "batting_team": "team", "bowling_team": "team", "team1": "team", "team2": "team", "toss_winner": "team", "winner": "team",
    "venue": "venue",
}
# Stands where a column has nothing to name.
NO_NAME = "NA"
# Aliases are kept by hand; every Python worker gets them all.
MOST_ALIASES = 100_000

# The characters that Unicode calls white space.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def canonical_name(kind: str, name: str, teams: dict[str, str | None]) -> str | None:
    """Composed accents and single spaces; a team's alias gives the team, and
    a venue loses what follows its first comma. Null if nothing is left."""
    name = _SPACE.sub(" ", unicodedata.normalize("NFC", name)).strip(" ")
    if kind == "team":
        name = teams.get(name, name)
    elif kind == "venue":
        name = name.split(",")[0].strip(" ")
    return name or None


def read_aliases(team_aliases: DataFrame) -> dict[str, str | None]:
    """The team of each alias; of several teams the first in order."""
    rows = (team_aliases.where(F.col("alias").isNotNull()).groupBy("alias").agg(F.min("team").alias("team"))
            .limit(MOST_ALIASES + 1).collect())
    if len(rows) > MOST_ALIASES:
        raise ValueError(f"more than {MOST_ALIASES} team aliases")
    return {r.alias: r.team for r in rows}


def conform(silver: DataFrame, teams: dict[str, str | None]) -> DataFrame:
    """``silver`` with each name replaced by its canonical one; no row is merged or lost.

    Names repeat a lot, so each batch spells every distinct one once.
    """
    ship_package(silver.sparkSession)
    kinds = [NAME_COLUMNS.get(c) for c in silver.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            for k, kind in enumerate(kinds):
                if kind:
                    names = columns[k].dictionary_encode()
                    spelt = [n if n == NO_NAME else canonical_name(kind, n, teams) for n in names.dictionary.to_pylist()]
                    columns[k] = pa.array(spelt, columns[k].type).take(names.indices)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return silver.mapInArrow(run, silver.schema)


def name_spellings(matches_silver: DataFrame, deliveries_silver: DataFrame, teams: dict[str, str | None]) -> DataFrame:
    """Every distinct name with its canonical spelling and how often it occurs:
    kind, name, canonical, uses."""
    ship_package(matches_silver.sparkSession)

    def held(df: DataFrame) -> DataFrame:
        names = [F.struct(F.lit(NAME_COLUMNS[c]).alias("kind"), F.col(c).alias("name")) for c in df.columns if c in NAME_COLUMNS]
        return df.select(F.inline(F.array(*names)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, name, uses = batch.columns
            spelt = [canonical_name(k, n, teams) for k, n in zip(kind.to_pylist(), name.to_pylist())]
            yield pa.RecordBatch.from_arrays([kind, name, pa.array(spelt, pa.string()), uses], ["kind", "name", "canonical", "uses"])

    return (held(matches_silver).unionByName(held(deliveries_silver)).where(F.col("name") != NO_NAME)
            .groupBy("kind", "name").agg(F.count(F.lit(1)).alias("uses"))
            .mapInArrow(run, "kind string, name string, canonical string, uses long"))


# Reads the tables as loaded.
NAME_SPELLINGS_SQL = f"""
WITH names AS (
  SELECT 'player' AS kind, unnest([batter, bowler, non_striker, player_dismissed, fielder]) AS name FROM ({CLEAN_DELIVERIES_SQL})
  UNION ALL SELECT 'team', unnest([batting_team, bowling_team]) FROM ({CLEAN_DELIVERIES_SQL})
  UNION ALL SELECT 'player', player_of_match FROM ({CLEAN_MATCHES_SQL})
  UNION ALL SELECT 'team', unnest([team1, team2, toss_winner, winner]) FROM ({CLEAN_MATCHES_SQL})
  UNION ALL SELECT 'venue', venue FROM ({CLEAN_MATCHES_SQL})),
tidy AS (SELECT kind, name, count(*) AS uses, trim(regexp_replace(nfc_normalize(name), '[\\s\\p{{Z}}\\x{{85}}]+', ' ', 'g')) AS plain
         FROM names WHERE name <> 'NA' GROUP BY kind, name),
teams AS (SELECT alias, min(team) AS team FROM team_aliases GROUP BY alias)
SELECT kind, name, NULLIF(CASE WHEN kind = 'team' AND alias IS NOT NULL THEN team WHEN kind = 'venue' THEN trim(split_part(plain, ',', 1))
                               ELSE plain END, '') AS canonical, uses
FROM tidy LEFT JOIN teams ON kind = 'team' AND alias = plain
"""
