"""Page texts, URL lists and token files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import pages, tokens, urls
from crease.llm.graph import connected_components
from crease.session import scratch_path
from tests.llm.common import copies, empty, table


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><div id=wrap><div class="sidebar"><a href=x>a b c</a></div>
        <div><h1>Title &amp; x</h1><div><p>The first part is long enough to count\n as text.<p>Two <i>it</i>alic</div><div><p>The second
        section has more text to read.</div><div class="comments"><p>a long comment by some reader of it</div></div></div>
        <form>q<input></form><footer>c</footer><script>var a = "<p>";</script></body></html>"""
    assert pages.main_text(page) == ("Title & x\nThe first part is long enough to count as text.\nTwo italic\n"
                                     "The second section has more text to read.")


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("just <b>text</b>, 1 < 2", "just text, 1 < 2"), ("<p>x<script>", "x"),
                                        ("<article><p>a<br>b</p><nav>m</nav><p>c", "a b\nc"), ("<!-- never closed", ""), ("<p a='>x", "x")])
def test_odd_pages(html, text):
    assert pages.main_text(html) == text


def test_page_rows(spark):
    got = pages.extract_text(spark.createDataFrame([(1, "u", "<p>é😀"), (1, "u", "<p>é😀"), (None, None, None)], "page_id long, url string, html string"))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "é😀", 2), (1, "u", "é😀", 2), (None, None, "", 0)]


def test_longest_entry_decides(spark):
    rows = ["http://A.Example.org/es/x?q", "https://example.org/en/12", "http://notexample.org/en/1", "x://com/fr/", "http://a.com/de/#f", "http://org",
            "no url", None, "http://a.b/c", "http://a.b/c"]
    listed = urls.entries(spark, urls.ENTRIES + (("b", "/c", "block"), ("b", "/c", "allow")))
    got = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), listed).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/en/1", "org/", "allow"), ("com", "/fr/", "com/fr/", "allow"), ("a.com", "/de/", "com/de/", "block"), ("org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.b", "/c", "b/c", "block"), ("a.b", "/c", "b/c", "block")]


def test_codec_round_trip_and_damage():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.zipf(1.3, 700_000), 40_000).astype(np.int64)
    codec = tokens.Codec(*np.unique(ids, return_counts=True))
    for part in (ids, ids[:1], ids[:513], ids[:0]):
        assert (codec.decode(codec.encode(part)) == part).all()
    block = bytearray(codec.encode(ids))
    assert len(block) < 2 * len(ids)
    block[-1000] ^= 1
    with pytest.raises(ValueError):
        codec.decode(bytes(block))


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = copies() + [(500, "It's DON'T, <|endoftext|> <|ENDOFTEXT|> e\u0301\u00a0x\x85y"), (501, "ΑΣ ΑΣ. 12 3"),
                        (502, "don't!! it's's 'S ... a|b | c| a\u2026. b\u2260. ,, 12,3%")]
    path = scratch_path(spark, "tokens")
    stored = tokens.store_tokens(table(spark, rows), definition, path).orderBy("start").collect()
    plain = Tokenizer.from_file(definition)
    want = sorted((-1 if i is None else i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
                  for i, t in rows for ids in [plain.encode(t or "", add_special_tokens=False).ids + [2]])
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in stored) == want
    assert [r.start for r in stored] == np.cumsum([0] + [r.n_tokens for r in stored])[:-1].tolist()
    named = [r.doc_id for r in stored if r.doc_id is not None]
    assert named == sorted(named)
    assert tokens.store_tokens(empty(spark), definition, scratch_path(spark, "tokens")).count() == 0


def test_wide_ids_round_trip(spark):
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert tokens.id_width(definition, 2) == 2 and tokens.id_width(definition, 1 << 16) == 4
    path = scratch_path(spark, "tokens")
    given = tokens.encode_texts(table(spark, [(2, "two words"), (1, None)]), definition, 70_000, width=4)
    tokens.write_tokens(given, path, width=4)
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4") for r in tokens.read_tokens(spark, path).collect()}
    assert got[1].tolist() == [70_000]
    assert got[2][-1] == 70_000 and len(got[2]) > 1


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(k, 200 + (k - 199) % 9) for k in range(200, 209)] + [(7, 7), (300, 300)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long").withColumn("c", F.lit(1)))
    want = {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 140)} | {k: 200 for k in range(201, 209)}
    assert {r.node: r.component for r in got.collect()} == want
