"""Each document operator against a brute-force version on small odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import decontamination, mixing, near_copies, personal_data, quality, repeats, scoring
from tests.llm.common import ODD, copies, empty, fold, prose, table, words


def quality_measures(text):
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    runs = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
    count, repeated = Counter(runs), set()
    for k, run in enumerate(runs):
        if count[run] > 1:
            repeated.update(range(k, k + 5))
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(spark):
    rows = copies() + [(900, "a line of it\n" * 9), (901, "Wo# wo* rd$ " * 2 + prose(1, 30)), (902, prose(2, 40).upper())]
    got = quality.judge(table(spark, rows)).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *quality_measures(t)) for i, t in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id: r.kept for r in got}
    assert kept[100] and not any(kept[k] for k in (900, 901, 902))
    assert quality.judge(empty(spark)).count() == 0


def test_the_order_of_rules_does_not_change_the_verdict(spark):
    docs = table(spark, copies())
    first = quality.keep_good(docs)
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, quality.keep_good(docs, quality.RULES[::-1]).collect()))
    assert quality.keep_good(empty(spark)).count() == 0


def linked(rows):
    """doc_id, size of its set and smallest id it is linked to, by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = words(fold(text))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        least[g] += [i] if i is not None else []
    return Counter((i, len(s), (min(least[g], default=None) if s else i)) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block", [1000, 2])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_MEMBERS", block)
    rows = copies()
    got = near_copies.near_copies(table(spark, rows))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == linked(rows)


def test_one_document_of_each_group_stays(spark):
    rows = copies()
    docs = table(spark, rows)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    want = {c for _, n, c in linked(rows) if n}
    got = [r.doc_id for r in kept.collect() if words(r.text)]
    assert sorted(got) == sorted([*want, 8])        # two unrelated texts have the id 8
    assert near_copies.drop_near_copies(empty(spark)).count() == 0


def test_training_text_holds_no_copies_from_80_per_cent_up(spark):
    rows = []
    for k in range(20):
        text = prose(k, 206).split(" ")
        rows.append((2 * k, " ".join(text)))
        text[20:200:50] = ["changed"] * 4           # 182 of 222 word runs are in both: 82 per cent
        rows.append((2 * k + 1, " ".join(text)))
    docs = table(spark, rows)
    assert near_copies.drop_near_copies(docs).count() == 40
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == list(range(0, 40, 2))
    assert (near_copies.bands_for(85), near_copies.bands_for(80)) == (25, 37)


def without_repeats(rows):
    """Cut 50-byte strings of documents with smaller ids, by looking at all of them."""
    data = [(math.inf if i is None else i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, b in data:
        for k in range(len(b) - 49):
            least[b[k:k + 50]] = min(i, least.get(b[k:k + 50], i))
    out = []
    for (i, b), (doc, _) in zip(data, rows):
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if least[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((doc, len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def test_repeats_equal_brute_force(spark):
    a = "abcdefghij" * 5
    rows = copies() + [(50, a), (51, "x" + a + "y"), (52, a[:49]), (53, a + "é" * 40 + a), (54, "é" * 60), (55, "\0" * 80), (56, "\0" * 80),
                       (57, "zz" + "q" * 50 + a + "w"), (49, "q" * 70), (None, a + a)]
    assert Counter(tuple(r)[:5] for r in repeats.remove_repeats(table(spark, rows)).collect()) == without_repeats(rows)
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_scores_follow_word_counts_and_beat_them_on_held_out_copies(spark):
    rows = [(i, prose(i % 60, 80)) for i in range(400)] + ODD
    docs = table(spark, rows).withColumn("held_out", scoring.held_out(F.col("doc_id")))
    got = scoring.score(docs).collect()
    tokens = [(i, words(fold(t)) + ["\n"], i is not None and zlib.crc32(str(i).encode()) % 7 == 2) for i, t in rows]
    count = Counter(w for _, ws, out in tokens if not out for w in ws)
    n = sum(count.values())
    want = Counter((i, out, len(ws), sum(w in count for w in ws), n, round(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in ws), 6))
                   for i, ws, out in tokens)
    assert Counter((*tuple(r)[:5], round(r.base_score, 6)) for r in got) == want
    assert sum(r.score - r.base_score for r in got if r.held_out) > 0
    assert scoring.score(docs.limit(0)).count() == 0


def test_every_counted_item_is_in_the_model(spark, monkeypatch):
    # So many bits that nothing is mistaken for something else, and the whole filter takes over 64 MB.
    monkeypatch.setattr(scoring, "BITS_PER_KEY", 1_000_000)
    rows = [(i, prose(i % 20, 12)) for i in range(70)] + [(i, prose(i, 12)) for i in range(70, 75)] + ODD[:6]
    docs = table(spark, rows).withColumn("held_out", scoring.held_out(F.col("doc_id")))
    texts = [(i, ["\n"] + words(fold(t)) + ["\n"], i is not None and zlib.crc32(str(i).encode()) % 7 == 2) for i, t in rows]
    count = Counter(w for _, ws, out in texts if not out for w in ws[1:])
    pairs = Counter(p for _, ws, out in texts if not out for p in zip(ws, ws[1:]))
    total = sum(count.values()) + len(count) + 1

    def about(n):
        return float(scoring._VALUES[scoring.levels(np.array([n]))[0]])

    def chance(a, b):
        weight = scoring.PAIR_WEIGHT if count[a] else 0
        return weight * min(1, about(pairs[a, b]) / max(about(count[a]), 1)) + (1 - weight) * (about(count[b]) + 1) / total

    want = Counter((i, round(sum(math.log10(chance(*p)) for p in zip(ws, ws[1:])), 6)) for i, ws, _ in texts)
    assert Counter((r.doc_id, round(r.score, 6)) for r in scoring.score(docs).collect()) == want


def test_a_stored_model_scores_texts_it_has_not_seen(spark, tmp_path, monkeypatch):
    rows = [(i, prose(i % 20, 60)) for i in range(60)] + ODD
    docs = table(spark, rows).withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    together = Counter((r.doc_id, r.n_tokens, round(r.score, 6)) for r in scoring.score(docs).collect() if r.held_out)
    scoring.train(docs.where("not held_out"), str(tmp_path / "model"))
    model = scoring.open_model(spark, str(tmp_path / "model"))
    unseen = docs.where("held_out").select("doc_id", "text")
    assert Counter((r.doc_id, r.n_tokens, round(r.score, 6)) for r in scoring.score_texts(unseen, model).collect()) == together
    monkeypatch.setattr(scoring, "RANGE_ITEMS", 3)           # several copies of each slice answer
    assert Counter((r.doc_id, r.n_tokens, round(r.score, 6)) for r in scoring.score_texts(unseen, model).collect()) == together
    nothing = scoring.train(docs.limit(0), str(tmp_path / "nothing"))
    assert {round(r.score, 6) for r in scoring.score_texts(unseen, nothing).collect()} == {0.0}
    assert scoring.score_texts(unseen.limit(0), model).isEmpty()


def test_the_filter_gives_counts_back():
    ids = np.arange(1, 5001, dtype=np.uint64) * np.uint64(77777) % np.uint64(1 << 32)
    counts = np.arange(1, 5001)
    model = scoring.CountFilter(1, 3000)
    model.table |= scoring.CountFilter.fill(ids, scoring.levels(counts), 3000)
    guessed = model.counts(ids)
    assert (guessed >= counts / 1.6).all() and np.median(guessed / counts) < 1.3
    assert (scoring.CountFilter(1, 4).counts(ids) == 0).all()


def test_leaks_are_found_though_edited(spark):
    items = [(k, prose(1000 + k, 40)) for k in range(20)] + [(98, None), (99, "too short")]
    edited = items[1][1].split(" ")
    edited[5], edited[20], edited[31:33] = "other", "words", []
    rows = [(1, prose(1, 200) + " " + items[0][1] + " " + prose(2, 100)), (2, " ".join(edited).upper()), (3, prose(3, 300))] + [(k + 10, t) for k, t in ODD if k]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert {r.doc_id: r.similarity for r in found}[1] == 1
    left = decontamination.drop_leaks(table(spark, rows), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, _ in rows if i not in (1, 2))
    assert decontamination.find_leaks(table(spark, rows), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(empty(spark), benchmark).count() == 0


def test_leaks_equal_aligning_every_document_with_every_item(spark):
    items = {k: prose(2000 + k, n) for k, n in enumerate([12, 40, 60, 300, 300])}
    part, edited = items[3].split(" ")[150:270], items[4].split(" ")[40:160]
    edited[::9] = ["other"] * len(edited[::9])
    rows = [(1, " ".join(part)), (2, prose(21, 80) + " " + " ".join(edited)), (3, prose(22, 500)), (4, items[0] + " " + prose(23, 50) + " " + items[2]),
            (5, " ".join(items[3].split(" ")[:15]) + " " + prose(24, 90)), (6, " ".join(items[1].split(" ")[10:])), (7, None), (8, "")]
    split = lambda text: np.array([hash(w) for w in words(fold(text))])
    want = set()
    for i, text in rows:
        for k, item in items.items():
            size = min(len(words(item)), decontamination.PASSAGE_WORDS)
            if len(split(text)) and decontamination.align(split(item), split(text)) >= decontamination.LEAST_SIMILARITY * decontamination.MATCH * size:
                want.add((i, k))
    found = decontamination.find_leaks(table(spark, rows), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want == {(1, 3), (2, 4), (4, 0), (4, 2), (6, 1)}


def test_alignment_equals_the_full_matrix():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 4, 12), rng.integers(0, 4, 17)
        m = np.zeros((13, 18), int)
        for i in range(12):
            for j in range(17):
                m[i + 1, j + 1] = max(0, m[i, j] + (2 if a[i] == b[j] else -1), m[i, j + 1] - 1, m[i + 1, j] - 1)
        assert decontamination.align(a, b) == m.max()


def test_mix_meets_targets_and_agrees_between_runs(spark):
    rows = [(i, prose(i, 20 + i % 50)) for i in range(600)] + ODD
    docs = table(spark, rows)
    got = mixing.mix_report(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_report(docs.repartition(7)).collect()))
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(words(t))) for i, t in rows)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = Counter(), {}, {}
    for r in got:
        assert r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    longest = max(r.size for r in got)
    assert all(t <= 2 * size[s] + 1e-6 and abs(taken[s] - t) <= longest for s, t in target.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_report(empty(spark)).count() == 0


def test_mix_report_follows_the_schedule_in_training_order(spark):
    # Made-up documents of ten words each, from three sources of equal size.
    docs = spark.createDataFrame([(i, "abc"[i % 3], prose(i, 10)) for i in range(900)], "doc_id long, source string, text string")
    source = {r.doc_id: r.source for r in docs.collect()}
    got = mixing.mix_report(docs).collect()
    first = [r.positions[0] if r.positions else 2 for r in got]
    assert first == sorted(first) and all(r.taken == r.size * len(r.positions) for r in got)
    read = sorted((x, r.doc_id) for r in got for x in r.positions)
    assert [i for _, i in read] == [r.doc_id for r in mixing.mix_documents(docs).collect()]
    target = {source[r.doc_id]: r.target for r in got}
    for t in (0.1, 0.25, 0.5, 0.8, 1.0):
        for name, slope in zip("abc", mixing.SLOPES):
            # The weight 1 + slope * (1 - 2 * s), summed up in small steps of s until t.
            demand = sum(1 + slope * (1 - 2 * (k + 0.5) / 1000) for k in range(round(1000 * t))) / 1000
            used = sum(10 for x, i in read if x < t and source[i] == name)
            assert abs(used - target[name] * demand) <= 10

# The addresses and numbers below are made up for the test.
PERSONAL = ODD + [(20, "a@b.co_x@y.com 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111 1111 1111 +1 (234) 567-8901 é@x.y a..b@c.d.e-"),
                  (21, "😀 ann@example.org 256.0.0.1 0001.2.3.4"), (22, "zorblax ann@example.org and more"), (23, "so zorblax ann@example.org")]


def base_spans(text):
    def valid(kind, m):
        digits = re.sub("[^0-9]", "", m)
        if kind == "ip":
            return all(int(x) <= 255 for x in m.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in patterns.items()]


def test_personal_data_and_revealing_words(spark):
    got = personal_data.report(table(spark, PERSONAL)).collect()
    want = Counter()
    for i, t in PERSONAL:
        spans = base_spans(t)
        want[(i, *map(len, spans), hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest())] += 1
    assert Counter(tuple(r)[:6] for r in got) == want
    assert {r.doc_id for r in got if "term:" in r.spans} == {22, 23}
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, PERSONAL)).collect()}
    assert clean[22] == " [email] and more" and clean[2] is None and clean[21].startswith("😀 [email] 256.0.0.1")
    assert personal_data.report(empty(spark)).count() == 0


def test_words_far_from_an_entity_reveal_it_and_copies_are_no_evidence(spark):
    letters = [(k, f"Quorvath wrote: {prose(40 + k, 60)} answer to joe@example.org {prose(60 + k, 20)}") for k in range(5)]
    copied = "Wimbleck said so, ask sue@example.org for more"
    rows = letters + [(10, copied), (11, copied), (11, copied), (12, "Trellby"), (13, "trellby bob@example.org"), (14, "bob@example.org, trellby!"), (15, None)]
    got = {r.doc_id: (r.text_id, r.terms) for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    for k, text in letters:
        assert (0, 8, 0.0) in [tuple(t) for t in got[k][1]] and text[:8] == "Quorvath"
    assert not any(got[k][1] for k in (10, 11, 13, 14, 15))
    assert personal_data.find_personal_data(table(spark, rows)).count() == len(rows)


def test_texts_without_revealing_words_stay_where_they_are(spark):
    # Made-up texts and addresses: each pair shares an address and 50 words that no other text has; the last 100 hold nothing.
    rows = [(i, f"pair{i // 2}@example.org n{i} " + " ".join(f"w{i // 2}x{k}" for k in range(50))) for i in range(200)]
    rows += [(i, prose(i, 30)) for i in range(200, 300)]
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Room for the ids of those texts, but not for their words.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
        found = personal_data.find_personal_data(table(spark, rows))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {r.doc_id: len(r.terms) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert re.search(r"SortMergeJoin \[text_id#\d+L\], \[text_id#\d+L\], Inner", plan)
    assert re.search(r"BroadcastHashJoin \[text_id#\d+L\], \[text_id#\d+L\], LeftSemi", plan)
    assert got == {i: 50 if i < 200 else 0 for i in range(300)}


def test_long_runs_in_texts_keep_executors_alive(spark):
    rows = [(1, "1" * 1_000_000), (2, "a@b" + ".c" * 1_000_000), (3, "1 " * 1_000_000), (4, "+1" + " (2)" * 100_000), (5, "1." * 4000)]
    got = {r.doc_id: r.spans for r in personal_data.report(table(spark, rows)).collect()}
    assert got == {1: "", 2: "email:0:2000003", 3: "", 4: "", 5: ",".join(f"ip:{k}:{k + 7}" for k in range(0, 8000, 8))}
