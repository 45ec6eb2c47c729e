"""Win probabilities of matches before they start."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

CUTOFF = "2023-01-01"
FEATURES = 1 << 14       # places for team names and the like
PENALTY = 0.003          # on the weights, so that rare teams stay near average

# Known after the toss.
_KNOWN = ["team1", "team2", "toss"]


def _features(matches: DataFrame) -> DataFrame:
    """Each match with its teams, and who won the toss and chose what, as a sparse vector."""
    toss = F.concat_ws(" ", F.when(F.col("toss_winner") == F.col("team1"), "team1").when(F.col("toss_winner") == F.col("team2"), "team2"), "toss_decision")
    return FeatureHasher(inputCols=_KNOWN, outputCol="features", numFeatures=FEATURES).transform(matches.withColumn("toss", toss))


def predict_match_winners(matches_silver: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """For each match dated ``cutoff`` or later: id, date and
    team1_win_probability, strictly between 0 and 1.

    A logistic regression learns from the decided matches before ``cutoff``
    how strong each team is when listed first and second, and what the toss
    is worth. Teams it hasn't seen count as average. Without a match to learn
    from, chances are even.
    """
    day = F.lit(cutoff).cast("date")
    past = matches_silver.where((F.col("date") < day) & F.col("winner").isin(F.col("team1"), F.col("team2")))
    past = _features(past).select("features", (F.col("winner") == F.col("team1")).cast("double").alias("label"))
    later = _features(matches_silver.where(F.col("date") >= day))
    if past.isEmpty():
        return later.select("id", "date", F.lit(0.5).alias("team1_win_probability"))
    model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=200, tol=1e-10).fit(past)
    chance = F.element_at(vector_to_array("probability"), -1) if model.numClasses > 1 else F.lit(0.5)
    return model.transform(later).select("id", "date", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance)).alias("team1_win_probability"))
