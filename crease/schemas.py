"""Declared schemas, keys and the fixed value lists the cleaning rules use."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a match record, in table order.
MATCH_COLUMNS = [
    "id", "season", "city", "date", "match_type", "player_of_match", "venue",
    "team1", "team2", "toss_winner", "toss_decision", "winner", "result",
    "result_margin", "target_runs", "target_overs", "super_over", "method",
    "umpire1", "umpire2",
]

# Columns of a delivery record, in table order.
DELIVERY_COLUMNS = [
    "match_id", "inning", "batting_team", "bowling_team", "over", "ball",
    "batter", "bowler", "non_striker", "batsman_runs", "extra_runs",
    "total_runs", "extras_type", "is_wicket", "player_dismissed",
    "dismissal_kind", "fielder",
]

MATCH_KEY = ["id"]
DELIVERY_KEY = ["match_id", "inning", "over", "ball", "batter"]

MATCHES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("player_of_match", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("team1", T.StringType()),
    T.StructField("team2", T.StringType()),
    T.StructField("toss_winner", T.StringType()),
    T.StructField("toss_decision", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("result_margin", T.StringType()),
    T.StructField("target_runs", T.IntegerType()),
    T.StructField("target_overs", T.DoubleType()),
    T.StructField("super_over", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("umpire1", T.StringType()),
    T.StructField("umpire2", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("batting_team", T.StringType()),
    T.StructField("bowling_team", T.StringType()),
    T.StructField("over", T.IntegerType()),
    T.StructField("ball", T.IntegerType()),
    T.StructField("batter", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("batsman_runs", T.IntegerType()),
    T.StructField("extra_runs", T.IntegerType()),
    T.StructField("total_runs", T.IntegerType()),
    T.StructField("extras_type", T.StringType()),
    T.StructField("is_wicket", T.IntegerType()),
    T.StructField("player_dismissed", T.StringType()),
    T.StructField("dismissal_kind", T.StringType()),
    T.StructField("fielder", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Integer-typed columns of the two record kinds; landed text must parse as
# whole numbers in these.
MATCH_INT_COLUMNS = ["id", "target_runs"]
DELIVERY_INT_COLUMNS = [
    "match_id", "inning", "over", "ball", "batsman_runs", "extra_runs",
    "total_runs", "is_wicket",
]

# Dismissal kinds that do not credit the bowler with a wicket.
NON_BOWLER_DISMISSALS = ["run out", "retired hurt", "obstructing the field"]

# The standard dismissal kinds.
STANDARD_DISMISSALS = [
    "caught", "bowled", "lbw", "run out", "stumped", "caught and bowled",
    "hit wicket", "retired hurt", "obstructing the field", "retired out",
]

# The tables a generated question-answering query may read.
ANSWERABLE_TABLES = [
    "matches_silver", "deliveries_silver", "batting_stats_gold",
    "bowling_stats_gold", "head_to_head_gold", "season_summary_gold",
]

# Tables whose schema is shown to the model when asking for SQL.
PROMPT_TABLES = [
    "matches_silver", "batting_stats_gold", "bowling_stats_gold",
    "head_to_head_gold", "season_summary_gold",
]

# Statement keywords that make generated SQL unsafe to run.
WRITE_KEYWORDS = [
    "DROP", "INSERT", "DELETE", "UPDATE", "MERGE", "CREATE", "ALTER",
    "TRUNCATE", "GRANT",
]
