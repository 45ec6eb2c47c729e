"""Phrases against a plain count of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from crease.llm import collocations
from tests.llm.common import ODD, empty, fold, table


def mined(rows, least, contained, best):
    """lang, rank, phrase, a, l, r, n, score by counting every run of words."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            count.update((lang, tuple(w[i:i + k])) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for (lang, p), a in count.items():
        inside = any(len(q) == 3 and m == lang and p in (q[:2], q[1:]) and b >= least and 100 * b >= contained * a
                     for (m, q), b in count.items()) if len(p) == 2 else False
        if len(p) > 1 and a >= least and not inside:
            score, k = min((1_000_000 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p)))
            out.append((lang, -score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    rank = Counter()
    for lang, score, a, p, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= best:
            yield lang, rank[lang], p.decode(), -a, left, right, total[lang], -score


def rows(seed: int) -> list[tuple[str | None, str | None]]:
    pick, names = random.Random(seed), ["New", "York", "the", "é😀", "x-y", "#", "of", "a"]
    texts = [" ".join(pick.choice(names) + pick.choice(["", "", "", "", ",", ".\n", "\t ", "\r"]) for _ in range(pick.randint(1, 60))) for _ in range(60)]
    return [(pick.choice(["en", "de", None]), t) for t in texts] + [("en", texts[0])] * 15 + [("de", t) for _, t in ODD]


def test_phrases_equal_a_plain_count(spark):
    data = rows(0)
    docs = spark.createDataFrame([(lang, text, 1.5, "x") for lang, text in data], "lang string, text string, n double, phrase string")
    got = collocations.mine(docs, best=40).collect()
    assert sorted(map(tuple, got)) == sorted(mined(data, 10, 50, 40)) and len(got) > 50


LONG = ["ab cd " * 30 + ", " + "ef " * 90, "x" * 200 + " a b c d, e f " * 20, "a, b, c, d, " * 40, "a b\n" * 100, "b", ". ", "a. b c",
        " ".join(t for _, t in rows(1) if t)[:20000]]


@pytest.mark.parametrize("size", [64, 1 << 20])
@pytest.mark.parametrize("every", [1, 2, 16])
def test_chunks_hold_every_phrase_once(monkeypatch, size, every):
    """Also in texts that are cut into small views."""
    monkeypatch.setattr(collocations, "GROUP_BYTES", size)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", every)
    for text in LONG:
        got, want = Counter(), Counter()
        for texts, goes_on in collocations._views(pa.array([text])):
            for view, n, first, _ in collocations._phrases(collocations.parse(texts, goes_on)[1]):
                got.update(bytes(view.data[view.word_start[k]:view.word_end[k + n - 1]]).decode() for k in first)
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            want.update(" ".join(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
        assert got == want


def test_no_rows_give_no_phrases(spark):
    assert collocations.mine(empty(spark), lang="source").count() == 0
    assert collocations.mine(table(spark, [(1, None), (2, "")]), lang="source").count() == 0
