"""Text helpers for question and completion text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from crease.functions.cricket import collapse_ws, trim_ws


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (composed accents), vectorised over Arrow
    batches; null stays null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_question(c: Column | str, lower: bool = False) -> Column:
    """Trimmed, NFC-normalised text with inner white-space runs made one
    space; lower-cased when asked."""
    text = nfc(collapse_ws(trim_ws(c)))
    return F.lower(text) if lower else text


def strip_code_fences(c: Column | str) -> Column:
    """Remove every triple backtick (with a lower-case ``sql`` right after
    it) and trim white space, newlines and tabs from both ends."""
    text = F.col(c) if isinstance(c, str) else c
    return trim_ws(F.regexp_replace(text, "```(sql)?", ""))
