"""Names in questions; names, teams and chats here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

from crease import jobs
from crease.plans import mentions

NAMES = [("ann lee", "player", "Ann Lee"), ("ann lee", "player", "ann lee"), ("ann", "player", "Ann"), ("lee park", "venue", "Lee Park"),
         ("hawks", "team", "Hill Hawks"), ("hill hawks", "team", "Hill Hawks"), ("2019", "season", "2019/20"), ("2019", "season", "2019"),
         ("2019/20", "season", "2019/20"), ("zoé", "player", "Zoé")]
ASKED = [(1, "Did ANN   Lee play at Lee Park?"), (2, "annual hawks2 (Hill Hawks)"), (3, "ann lee park in 2019/20, 2019"), (4, None), (5, "  "),
         (6, "Zoé or zoé̂, hawks hawks"), (6, "Zoé or zoé̂, hawks hawks"), (7, "nothing 😀 here"), (8, "😀 ann")]


def plain_search(text: str, names: list[tuple[str, str, str]]) -> set[tuple[int, str, str]]:
    """One question, read from left to right."""
    inside = lambda k: 0 <= k < len(text) and unicodedata.category(text[k])[:1] in "LM" or 0 <= k < len(text) and text[k].isdecimal()
    at, out = 0, set()
    while at < len(text):
        here = [n for n, _, _ in names if text.startswith(n, at) and not inside(at - 1) and not inside(at + len(n))]
        if here:
            name = max(here, key=len)
            out |= {(at + 1, kind, value) for n, kind, value in names if n == name}
            at += len(name)
        else:
            at += 1
    return out


def normal(text: str | None) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text or "")).strip().lower()


def test_mentions_equal_a_plain_search(spark):
    known = spark.createDataFrame(NAMES, "name string, kind string, value string")
    asked = spark.createDataFrame(ASKED, "question_id long, question string")
    got = [tuple(r) for r in mentions.link_question_names(asked, known).collect()]
    want = {(q, *m) for q, text in ASKED for m in plain_search(normal(text), NAMES)}
    assert len(got) == len(set(got)) and set(got) == want
    assert {(3, 1, "player", "Ann Lee"), (3, 17, "season", "2019/20"), (8, 3, "player", "Ann")} <= want
    assert mentions.link_question_names(asked.limit(0), known).count() == 0
    assert mentions.link_question_names(asked, known.limit(0)).count() == 0


def test_later_questions_take_over_what_came_before(spark):
    at = dt.datetime(2024, 1, 1)
    asked = spark.createDataFrame([(1, 1, at), (3, 1, at), (2, 1, at), (4, 1, at + dt.timedelta(1)), (5, 2, at), (5, 2, at)],
                                  "question_id long, session_id long, asked_at timestamp")
    said = spark.createDataFrame([(1, 1, "player", "B"), (1, 9, "player", "A"), (1, 20, "player", "A"), (2, 1, "team", "T"), (4, 1, "player", "C")],
                                 "question_id long, start int, kind string, value string")
    got = {tuple(r)[:3] + (tuple(r.names),) for r in mentions.followup_context(asked, said).collect()}
    assert got == {(1, "player", 1, ("A", "B")), (2, "player", 1, ("A", "B")), (3, "player", 1, ("A", "B")), (4, "player", 4, ("C",)),
                   (2, "team", 2, ("T",)), (3, "team", 2, ("T",)), (4, "team", 2, ("T",))}


def test_logged_questions_mention_what_a_plain_search_finds(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {tuple(r) for r in jobs.link_question_names(spark, folder).collect()}
    texts = {r.question_id: normal(r.question) for r in spark.read.parquet(f"{folder}/questions.parquet").select("question_id", "question").collect()}
    assert got and all(texts[q][start - 1:] for q, start, _, _ in got)
    assert {k for _, _, k, _ in got} == set(mentions.KINDS)
    for q, start, kind, value in got:
        if kind in ("player", "venue"):
            assert texts[q].startswith(normal(value), start - 1)
