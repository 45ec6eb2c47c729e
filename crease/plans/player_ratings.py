"""Runs per ball of batters and bowlers, adjusted for whom they faced.

A ball's runs are modelled as the overall mean plus an effect of its batter
and one of its bowler, fitted by least squares with a penalty on the effects.
Balls are first added up for each pair of players. The normal equations of all
players are then solved by conjugate gradients: each step is two joins of
the pairs with a number per player, so no matrix has to fit anywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from crease.session import cut_lineage

PRIOR = 100.0
TOLERANCE = 1e-9         # of the remaining error, relative to that at the start
MOST_STEPS = 500


def opposition_adjusted_ratings(deliveries_silver: DataFrame, prior: float = PRIOR) -> DataFrame:
    """role ('batter' or 'bowler'), player, balls and rating: expected runs
    per ball against average opposition.

    ``prior`` weighs the penalty: a player's effect is drawn towards zero as if
    by so many balls of average outcome. Balls without a number or a bowler
    don't count.
    """
    faced = deliveries_silver.where("ball IS NOT NULL AND bowler IS NOT NULL")
    pairs = cut_lineage(faced.groupBy("batter", "bowler").agg(F.count("*").alias("n"), F.sum("batsman_runs").alias("runs")))
    total = pairs.agg(F.sum("n"), F.sum("runs")).first()
    mean = total[1] / total[0] if total[0] else 0.0

    def players(role: str) -> DataFrame:
        return cut_lineage(pairs.groupBy(role).agg(F.sum("n").alias("balls"), (F.sum("runs") - mean * F.sum("n")).alias("above")))
    batters, bowlers = players("batter"), players("bowler")
    weight = F.col("balls") + prior

    def across(values: DataFrame, role: str, other: str) -> DataFrame:
        """Per ``other`` player, the sum of ``v`` over the balls against each ``role`` player."""
        return pairs.join(values, role).groupBy(other).agg(F.sum(F.col("n") * F.col("v")).alias("met"))

    def through_bowlers(values: DataFrame) -> DataFrame:
        """What batters' effects ``v`` say about batters, by way of the bowlers they share."""
        met = across(values, "batter", "bowler").join(bowlers, "bowler")
        return across(met.select("bowler", (F.col("met") / weight).alias("v")), "bowler", "batter")

    # Bowlers' effects follow from batters', so only the latter are solved for.
    start = across(bowlers.select("bowler", (F.col("above") / weight).alias("v")), "bowler", "batter")
    state = batters.join(start, "batter").select("batter", weight.alias("w"), F.lit(0.0).alias("x"), (F.col("above") - F.col("met")).alias("r"))
    state = cut_lineage(state.withColumn("p", F.col("r") / F.col("w")))
    first = None
    for _ in range(MOST_STEPS):
        image = through_bowlers(state.select("batter", F.col("p").alias("v")))
        state = cut_lineage(state.join(image, "batter").withColumn("q", F.col("w") * F.col("p") - F.col("met")).drop("met"))
        rr, pq, rq, qq = state.selectExpr("sum(r * r / w)", "sum(p * q)", "sum(r * q / w)", "sum(q * q / w)").first()
        first = first or rr
        if not rr or math.sqrt(rr / first) < TOLERANCE or not pq:
            break
        step = rr / pq
        turn = max(0.0, rr - 2 * step * rq + step * step * qq) / rr
        r = F.col("r") - step * F.col("q")
        state = state.select("batter", "w", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"), (r / F.col("w") + turn * F.col("p")).alias("p"))

    met = across(state.select("batter", F.col("x").alias("v")), "batter", "bowler")
    bowling = bowlers.join(met, "bowler").select(F.lit("bowler").alias("role"), F.col("bowler").alias("player"), "balls",
                                                 (mean + (F.col("above") - F.col("met")) / weight).alias("rating"))
    return batters.join(state, "batter").select(F.lit("batter").alias("role"), F.col("batter").alias("player"), "balls",
                                                (mean + F.col("x")).alias("rating")).unionByName(bowling)
