"""Cricket scoring rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from crease.schemas import NON_BOWLER_DISMISSALS, STANDARD_DISMISSALS


def credited_wicket() -> Column:
    """True when the row's dismissal is credited to a named bowler.

    A wicket row whose kind is null, or exactly one of the kinds that earn
    the bowler nothing, is not credited; any other text is (case matters).
    """
    kind = F.col("dismissal_kind")
    return ((F.col("is_wicket") == 1) & F.col("bowler").isNotNull()
            & kind.isNotNull() & ~kind.isin(NON_BOWLER_DISMISSALS))


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, 1))


def legal_ball() -> Column:
    """A counted ball that is neither a wide nor a no-ball."""
    et = F.col("extras_type")
    return F.col("ball").isNotNull() & (et.isNull() | ~et.isin("wides", "noballs"))


def per_ball_rate(runs: Column | str, balls: Column | str, per: float) -> Column:
    """``(runs / balls) * per`` rounded half up to two places; null for 0 balls.

    Used as strike rate (per 100 balls).
    """
    return F.round(F.try_divide(_c(runs).cast("double"), _c(balls)) * F.lit(per), 2)


def per_over_rate(runs: Column | str, balls: Column | str) -> Column:
    """``runs / (balls / 6)`` rounded half up to two places; null for 0 balls.

    Used as economy and run rate; the operation order matters for rounding.
    """
    return F.round(F.try_divide(_c(runs).cast("double"), _c(balls) / F.lit(6)), 2)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to two places; null when ``den`` is 0."""
    return F.round(F.try_divide(_c(num).cast("double"), _c(den)), 2)


def innings_phase(over: Column | str = "over") -> Column:
    """powerplay for overs 0-5, middle for 6-14, death from 15 on (0-based)."""
    o = _c(over)
    return (F.when(o <= 5, "powerplay").when(o <= 14, "middle")
            .when(o.isNotNull(), "death"))


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Make every run of (Unicode) white space a single space."""
    return F.regexp_replace(_c(c), r"(?U)\s+", " ")


def canonical_dismissal(kind: Column | str = "dismissal_kind") -> Column:
    """The standard dismissal kind a spelling stands for, else null.

    Trimmed, lower-cased, '&' read as ' and ' with the spaces around it
    collapsed to one.
    """
    text = F.lower(trim_ws(F.regexp_replace(_c(kind), r"(?U)\s*&\s*", " and ")))
    return F.when(text.isin(STANDARD_DISMISSALS), text)


def standard_dismissal(kind: Column | str = "dismissal_kind") -> Column:
    """Kind lower-cased, trimmed, inner spaces single, '&' read as ' and ';
    null or 'na' gives 'unknown'."""
    text = F.lower(trim_ws(collapse_ws(F.regexp_replace(_c(kind), "&", " and "))))
    return F.when(text.isNull() | (text == "na"), F.lit("unknown")).otherwise(text)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
