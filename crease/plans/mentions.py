"""Players, teams, venues and seasons that questions mention, as the tables
spell them."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.functions.text import normalize_question
from crease.plans.question_log import distinct_questions
from crease.session import cut_lineage, ship_package

KINDS = ["player", "team", "venue", "season"]


def known_names(players: DataFrame, matches_silver: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """What a question can mean by a name: name (in a question's normal form),
    kind and value. ``players`` has a column player.

    A team is also named by its aliases, a season by the years it was played in.
    """
    def named(df: DataFrame, kind: str, value: Column, *others: Column) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), value.alias("value"), F.explode(F.array(value, *others)).alias("name"))

    m, a = matches_silver, team_aliases
    year = F.date_format("date", "yyyy")
    rows = (named(players, "player", F.col("player")).unionByName(named(m, "team", F.col("team1"))).unionByName(named(m, "team", F.col("team2")))
            .unionByName(named(a, "team", F.col("team"), F.col("alias"))).unionByName(named(m, "venue", F.col("venue")))
            .unionByName(named(m, "season", F.col("season"), year)))
    return (rows.where("value is not null and value != '' and name is not null").distinct()
            .select(normalize_question("name", lower=True).alias("name"), "kind", "value").where("name != ''").distinct())


@lru_cache(maxsize=1 << 16)
def _in_word(char: str) -> bool:
    """Whether a name can't begin or end beside this character."""
    category = unicodedata.category(char)
    return category[0] in "LM" or category == "Nd"


def _places(text: str, lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of every part of ``text`` that may be a name of one of these lengths."""
    word = [False, *map(_in_word, text), False]           # one further on than the text
    for start in range(len(text)):
        if not word[start]:
            for length in lengths:
                if start + length > len(text):
                    break
                if not word[start + length + 1]:
                    yield start, start + length


def _longest_first(found: Column) -> Column:
    """Reading from the left, the longest name at each place, and on behind it."""
    def step(state: Column, f: Column) -> Column:
        free = f["start"] >= state["at"]
        return F.struct(F.when(free, -f["back"]).otherwise(state["at"]).alias("at"),
                        F.when(free, F.array_append(state["taken"], f)).otherwise(state["taken"]).alias("taken"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,back:int,name:string>>").alias("taken"))
    return F.aggregate(F.array_sort(found), nothing, step, lambda state: state["taken"])


def link_question_names(questions: DataFrame, names: DataFrame) -> DataFrame:
    """The mentions of ``names`` (from :func:`known_names`) in each question:
    question_id, start (code points of the question's normal form, from 1),
    kind and value.

    A name counts only between characters that aren't letters, digits or
    combining marks; mentions never overlap. One that can mean several values
    gives a row for each. Names are found by an equi-join with the parts of
    questions that are as long as some name, so neither side has to fit into memory.
    """
    names = cut_lineage(names)
    lengths = sorted(r[0] for r in names.select(F.char_length("name")).distinct().collect())
    ship_package(questions.sparkSession)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for question, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at = list(_places(text, lengths))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([question] * len(at), pa.int64()), pa.array([a for a, _ in at], pa.int32()), pa.array([-b for _, b in at], pa.int32()),
                     pa.array([text[a:b] for a, b in at], pa.string())], ["question_id", "start", "back", "name"])

    asked = (distinct_questions(questions).select("question_id", normalize_question("question", lower=True).alias("text"))
             .where("text != ''").mapInArrow(parts, "question_id long, start int, back int, name string"))
    taken = (asked.join(names.select("name").distinct(), "name", "left_semi").groupBy("question_id")
             .agg(F.collect_list(F.struct("start", "back", "name")).alias("found"))
             .select("question_id", F.inline(_longest_first(F.col("found")))))
    return taken.join(names, "name").select("question_id", (F.col("start") + 1).alias("start"), "kind", "value")


def followup_context(questions: DataFrame, mentions: DataFrame) -> DataFrame:
    """What each question is about, with what earlier ones of its session said.

    One row per question and kind mentioned so far: question_id, kind,
    source_question_id (the last question up to this one that mentions the
    kind) and names (the values it mentions, in order). Questions follow one
    another by asked_at, then question_id.
    """
    said = (mentions.groupBy("question_id").pivot("kind", KINDS)
            .agg(F.array_sort(F.collect_set("value"))))
    asked = distinct_questions(questions).select("question_id", "session_id", "asked_at").join(said, "question_id", "left")
    so_far = Window.partitionBy("session_id").orderBy("asked_at", "question_id").rowsBetween(Window.unboundedPreceding, 0)

    def last(kind: str) -> Column:
        source = F.when(F.size(kind) > 0, F.struct(F.col("question_id").alias("source_question_id"), F.col(kind).alias("names")))
        return F.struct(F.lit(kind).alias("kind"), F.last(source, ignorenulls=True).over(so_far).alias("source"))

    return (asked.select("question_id", F.array(*map(last, KINDS)).alias("kinds")).select("question_id", F.inline("kinds"))
            .where("source is not null").select("question_id", "kind", "source.*"))
