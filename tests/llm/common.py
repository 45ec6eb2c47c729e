"""Rows made up for these tests: odd ids and texts, repeats, ties, and extra
columns named like the operators' own."""

from __future__ import annotations

import random
import re

ODD = [(1, "One text of plain words that is long enough to be kept by all rules, or so it seems."), (2, None), (3, ""), (3, ""),
       (None, "A text without an id, with the same words as some other text has it."), (4, " \t\n"), (5, "\0\0 é\u0301 😀 ß"),
       (6, "word " * 3000), (7, "x" * 30000), (8, "A text without an id, with the same words as some other text has it."),
       (8, "Another text under an id that is taken.")]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "ren", "su", "to"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


def copies() -> list[tuple[int | None, str | None]]:
    """Texts, exact copies, copies with words replaced, and all of ODD."""
    rows, pick = list(ODD), random.Random(3)
    for k in range(12):
        text = prose(k, 30 + 40 * k)
        rows.append((100 + 10 * k, text))
        for n in range(1, 6):
            changed = text.split(" ")
            for _ in range(n - 1):
                changed[pick.randrange(len(changed))] = "changed"
            rows.append((100 + 10 * k + n, " ".join(changed)))
    return rows


def table(spark, rows):
    """doc_id, text, source, and columns that clash with results."""
    return spark.createDataFrame([(i, t, None if (i or 0) % 4 == 3 else f"s{(i or 0) % 3}", "x", None, 1.5) for i, t in rows],
                                 "doc_id long, text string, source string, kept string, size long, part double")


def empty(spark):
    return table(spark, ODD).limit(0)
