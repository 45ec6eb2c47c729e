"""The language model on made-up languages that it has to tell apart."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from crease.llm import languages
from tests.llm.common import ODD, empty

SYLLABLES = {"one": ["ka", "lo", "mié", "ren"], "two": ["su", "to", "lo", "grü"], "three": ["да", "не", "ka", "ро"]}


def text(lang: str, seed: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(2, 4))).capitalize() for _ in range(pick.randint(3, 60)))


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, lang, text(lang, k)) for lang in SYLLABLES for k in range(300)] + [(k, None, t) for k, t in ODD]
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "doc_id long, lang string, text string, score string, row int")
    model = languages.learn(docs.where("doc_id < 200"))
    assert model.languages == sorted(SYLLABLES)
    got = languages.identify(docs, model)
    assert got.columns == ["doc_id", "lang", "row", "lang_pred", "score", "trusted"]
    new = got.where("doc_id >= 200 AND lang IS NOT NULL").collect()
    assert len(new) == 300 and sum(r.lang == r.lang_pred for r in new) > 295
    assert all(0 < r.score <= 1 for r in new)
    # The odd rows have no language; those without letters get none.
    und = got.where(F.col("lang").isNull() & (F.col("lang_pred") == "und")).collect()
    assert sorted(r.doc_id for r in und) == [2, 3, 3, 4] and all((r.score, r.trusted) == (0, False) for r in und)


def test_the_sample_is_bounded_and_repeatable(spark):
    docs = spark.createDataFrame([(lang, text(lang, k)) for lang in SYLLABLES for k in range(100 if lang == "one" else 9)], "lang string, text string")
    first = languages.labelled_sample(docs, size=30).collect()
    assert first == languages.labelled_sample(docs.repartition(7), size=30).collect()
    assert sorted(r.lang for r in first) == ["one"] * 10 + ["three"] * 9 + ["two"] * 9
    assert max(len(r.text) for r in first) <= languages.MOST_PASSAGE


def test_means_equal_plain_averages():
    model = languages.fit(["ab cd", "ef"], ["x", "y"])
    for t in (" Ab, é ", "  ", " a "):
        data = np.frombuffer(t.encode(), np.uint8)
        folded = bytes(languages._LETTERS[data])
        keys = [languages.subwords(np.frombuffer(folded[k:k + 3], np.uint8), np.array([0, 3]))[0] for k in range(len(folded) - 2) if folded[k + 1] != 32]
        want = np.mean([model.embeddings[k] for k in keys], axis=0) if keys else np.zeros(languages.DIMENSIONS)
        assert np.allclose(languages.mean_embeddings(model, data, np.array([0, len(data)]))[0], want, atol=1e-6)


def test_without_labels_nothing_is_known(spark):
    model = languages.learn(empty(spark), lang="source")
    docs = spark.createDataFrame([("a text",)], "text string")
    assert [tuple(r) for r in languages.identify(docs, model).collect()] == [("und", 0.0, False)]
    assert languages.identify(docs.limit(0), model).count() == 0
