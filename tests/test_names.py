"""Names spelt in several ways; all names here are made up for the tests."""

from __future__ import annotations

from crease.plans import names


def test_names_get_one_spelling_and_rows_stay(spark):
    teams = names.read_aliases(spark.createDataFrame(
        [("NK", "North Kites"), ("North Kites", "Northern Kites"), ("Gone", None), (None, "Nobody")], "alias string, team string"))
    rows = [("Zoé  Ray ", "NK", "Oval, East"), ("Zoé Ray", "North Kites", " Oval "), ("NA", "NA", ", East"), (None, None, None),
            ("nk", "Gone", "NA"), ("nk", "Gone", "NA"), ("　", "", "Oval")]
    silver = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "batter string, batting_team string, venue string, size int")
    got = names.conform(silver, teams).orderBy("size").collect()
    assert [tuple(r)[:3] for r in got] == [
        ("Zoé Ray", "North Kites", "Oval"), ("Zoé Ray", "Northern Kites", "Oval"), ("NA", "NA", None), (None, None, None),
        ("nk", None, "NA"), ("nk", None, "NA"), (None, None, "Oval")]
    spelt = {(r.kind, r.name): (r.canonical, r.uses) for r in names.name_spellings(silver.drop("batter"), silver.select("batter"), teams).collect()}
    assert spelt[("team", "Gone")] == (None, 2) and spelt[("player", "nk")] == ("nk", 2) and spelt[("venue", "Oval")] == ("Oval", 1)
    assert not any(name in ("NA", None) for _, name in spelt) and len(spelt) == 12
    assert names.conform(silver.limit(0), teams).count() == 0
