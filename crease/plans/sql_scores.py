"""Generated SQL judged by its result, where the right answer is known.

Questions of a few kinds have an answer in the gold and silver tables. A
statement is right if its whole result holds that answer, under any column
names, in any order, with or without other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crease.functions.cricket import trim_ws
from crease.plans import answering
from crease.plans.question_log import distinct_questions
from crease.session import scratch_path

# How each kind of question reads; what stands in parentheses is taken as written.
KINDS = {
    "top_run_scorers": r"who has scored the most runs\?",
    "top_wicket_takers": r"who has taken the most wickets\?",
    "most_team_wins": r"which team has won the most matches\?",
    "best_strike_rate": r"who has the best strike rate among players with more than ([0-9]+) runs\?",
    "season_champion": r"who won the (.+) final\?",
    "team_pair_record": r"(.+?) vs (.+) head to head record\?",
}

_EXPECTED = "array<struct<name:string,number:double>>"


def known_kinds(questions: DataFrame) -> DataFrame:
    """The questions of a known kind: question_id, kind, and a and b, what they ask about."""
    text = trim_ws("question")
    kind, a, b = F.lit(None).cast("string"), F.lit(""), F.lit("")
    for name, pattern in KINDS.items():
        whole, groups = f"(?is)^{pattern}$", pattern.count("(")
        kind = F.when(text.rlike(whole), name).otherwise(kind)
        a = F.when(text.rlike(whole), F.regexp_extract(text, whole, 1)).otherwise(a) if groups else a
        b = F.when(text.rlike(whole), F.regexp_extract(text, whole, 2)).otherwise(b) if groups > 1 else b
    return distinct_questions(questions).select("question_id", kind.alias("kind"), a.alias("a"), b.alias("b")).where("kind IS NOT NULL")


def _first(kind: str, table: DataFrame, name: str, value: str, least: DataFrame | None = None) -> DataFrame:
    """Who has the highest value, ties included; one answer for each number of
    runs in ``least`` (a) that must be exceeded."""
    rows = table.select(F.col(name).alias("name"), F.col(value).alias("value"), *([] if least is None else ["total_runs"])).where("value IS NOT NULL")
    rows = rows.withColumn("a", F.lit("")) if least is None else rows.join(least, F.expr("total_runs > try_cast(a AS BIGINT)"))
    best = rows.groupBy("a").agg(F.max("value").alias("value"))
    return rows.join(best, ["a", "value"]).groupBy("a").agg(F.collect_set(F.struct("name", F.lit(None).cast("double").alias("number"))).alias("expected")).select(
        F.lit(kind).alias("kind"), "a", F.lit("").alias("b"), F.lit(True).alias("any"), "expected")


def known_answers(asked: DataFrame, tables: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """The answer to every distinct question asked: kind, a, b, expected (its
    rows), and any (whether one of them is the answer instead of all)."""
    distinct = asked.select("kind", "a", "b").distinct()
    batting, matches = tables["batting_stats_gold"], tables["matches_silver"]
    wins = matches.where("winner IS NOT NULL").groupBy("winner").agg(F.count("*").alias("wins"))

    finals = tables["season_summary_gold"].groupBy(F.col("season").alias("a")).agg(F.collect_list(F.struct(
        F.col("winner").alias("name"), F.lit(None).cast("double").alias("number"))).alias("expected"))
    seasons = distinct.where("kind = 'season_champion'").join(finals, "a").select("kind", "a", "b", F.lit(False).alias("any"), "expected")

    def team(side: str) -> DataFrame:
        return aliases.select(F.col("alias").alias(side), F.col("team").alias(f"{side}_team"))
    pairs = distinct.where("kind = 'team_pair_record'").join(team("a"), "a", "left").join(team("b"), "b", "left")
    teams = [F.coalesce("a_team", "a"), F.coalesce("b_team", "b")]
    pairs = pairs.select("kind", "a", "b", F.least(*teams).alias("one"), F.greatest(*teams).alias("two"))
    played = tables["head_to_head_gold"].groupBy(F.least("team1", "team2").alias("one"), F.greatest("team1", "team2").alias("two"), "winner").agg(
        F.sum("count").alias("n")).groupBy("one", "two").agg(F.collect_list(F.struct(F.col("winner").alias("name"), F.col("n").cast("double").alias("number"))).alias("expected"))
    records = pairs.join(played, ["one", "two"]).select("kind", "a", "b", F.lit(False).alias("any"), "expected")

    return (_first("top_run_scorers", batting, "batter", "total_runs")
            .unionByName(_first("top_wicket_takers", tables["bowling_stats_gold"], "bowler", "wickets"))
            .unionByName(_first("most_team_wins", wins, "winner", "wins"))
            .unionByName(_first("best_strike_rate", batting, "batter", "strike_rate", distinct.where("kind = 'best_strike_rate'").select("a")))
            .unionByName(seasons).unionByName(records).withColumn("expected", F.col("expected").cast(_EXPECTED)))


def _holds(records: Column, expected: Column, any_of: Column, numbered: Column) -> Column:
    """Whether some columns of the records are the expected rows."""
    columns = F.map_keys(F.get(records, 0))
    wanted = F.sort_array(expected)

    def rows(name: Column, number: Column | None = None) -> Column:
        value = F.lit(None).cast("double")
        return F.sort_array(F.transform(records, lambda r: F.struct(
            F.element_at(r, name).alias("name"), (value if number is None else F.element_at(r, number).try_cast("double")).alias("number"))).cast(_EXPECTED))
    one = F.exists(columns, lambda c: F.when(any_of, F.exists(expected, lambda e: e["name"].eqNullSafe(F.element_at(F.get(records, 0), c))))
                   .otherwise(rows(c).eqNullSafe(wanted)))
    two = F.exists(columns, lambda c: F.exists(columns, lambda d: (c != d) & rows(c, d).eqNullSafe(wanted)))
    return F.coalesce(F.when(numbered, two).otherwise(one), F.lit(False))


def score_generated_sql(spark: SparkSession, questions: DataFrame, completions: DataFrame, tables: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """question_id, kind and verdict of every question of a known kind.

    'no_reference': the tables hold no answer. 'not_run': the statement was
    rejected or failed, or there is none. Else 'correct' or 'wrong'. The
    answerable ``tables`` must be registered under their names.
    """
    path = scratch_path(spark, "sql-scores")
    asked = known_kinds(questions)
    known_answers(asked, tables, aliases).write.parquet(path)
    answers = spark.read.parquet(path)
    # A result with as many rows as the answer is then packed whole.
    most = answers.agg(F.max(F.size("expected"))).first()[0] or 0
    vetted = answering.vet_generated_sql(completions.join(asked.select("question_id"), "question_id", "left_semi"))
    ran = answering.run_generated_sql(spark, vetted, n=max(10, most)).where("error IS NULL")

    judged = asked.join(answers, ["kind", "a", "b"], "left").join(ran.select("question_id", "row_count", "result_json"), "question_id", "left")
    records = F.from_json("result_json", "array<map<string,string>>")
    whole = F.col("row_count") == F.when(F.col("any"), 1).otherwise(F.size("expected"))
    right = whole & _holds(records, F.col("expected"), F.col("any"), F.col("kind") == "team_pair_record")
    return judged.select("question_id", "kind", F.when(F.col("expected").isNull(), "no_reference").when(F.col("row_count").isNull(), "not_run")
                         .when(right, "correct").otherwise("wrong").alias("verdict"))
