"""Match result prediction from each team's earlier results in the season.

Features are running per-team figures taken strictly before each match
(games, points per game, goal difference per game, for both sides), built
with window functions partitioned by team-season. A multinomial logistic
regression from Spark ML is trained on finished matches and scores the
matches not yet finished.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.standings import team_side_rows

LABELS = ["H", "D", "A"]
FEATURES = ["home_games", "home_ppg", "home_gdpg", "away_games", "away_ppg", "away_gdpg"]


def _form_before(outcomes: DataFrame, upcoming: DataFrame | None = None) -> DataFrame:
    """Per (season, match, team): the team's running figures before the match.

    Matches still to come take their place in the order but add nothing.
    """
    rows = team_side_rows(outcomes).select(
        "season_id", "match_id", "team_id", "kickoff_at", "points",
        (F.coalesce("goals_for", F.lit(0)) - F.coalesce("goals_against", F.lit(0))).alias("gd"),
    )
    if upcoming is not None:
        sides = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
        rows = rows.unionByName(upcoming.select("season_id", "match_id", sides, "kickoff_at"), allowMissingColumns=True)
    earlier = (
        Window.partitionBy("season_id", "team_id")
        .orderBy(F.col("kickoff_at").asc_nulls_last(), F.col("match_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    games = F.count("points").over(earlier)
    return rows.select(
        "season_id", "match_id", "team_id",
        games.alias("games"),
        F.coalesce(F.try_divide(F.sum("points").over(earlier), games), F.lit(0.0)).alias("ppg"),
        F.coalesce(F.try_divide(F.sum("gd").over(earlier), games), F.lit(0.0)).alias("gdpg"),
    )


def _attach(matches: DataFrame, form: DataFrame, keys: list[str]) -> DataFrame:
    out = matches
    for side in ("home", "away"):
        f = form.select(
            *[F.col(k) for k in keys if k != "team_id"],
            F.col("team_id").alias(f"{side}_team_id"),
            *[F.col(c).alias(f"{side}_{c}") for c in ("games", "ppg", "gdpg")],
        )
        out = out.join(f, [k for k in keys if k != "team_id"] + [f"{side}_team_id"], "left")
    return out.fillna(0, subset=FEATURES)


def training_frame(outcomes: DataFrame) -> DataFrame:
    labelled = outcomes.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()).select(
        "season_id", "match_id", "home_team_id", "away_team_id",
        F.when(F.col("home_team_status") == "W", 0.0).when(F.col("home_team_status") == "D", 1.0).otherwise(2.0).alias("label"),
    )
    return _attach(labelled, _form_before(outcomes), ["season_id", "match_id", "team_id"])


def fit(outcomes: DataFrame, max_iter: int = 50):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=0.01).fit(
        assembler.transform(training_frame(outcomes))
    )
    return assembler, model


def score(assembler, model, frame: DataFrame) -> DataFrame:
    scored = model.transform(assembler.transform(frame))
    probs = vector_to_array("probability")
    return scored.select(
        *[c for c in frame.columns if c not in FEATURES],
        probs[0].alias("p_home"), probs[1].alias("p_draw"), probs[2].alias("p_away"),
        F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("prediction").cast("int") + 1).alias("predicted"),
    )


def predict_upcoming(stg: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Train on finished matches and score the current matches not yet finished."""
    assembler, model = fit(outcomes)
    upcoming = stg.where(~F.col("status").eqNullSafe("FullTime")).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    ).select("season_id", "match_id", "kickoff_at", "home_team_id", "away_team_id")
    frame = _attach(upcoming, _form_before(outcomes, upcoming), ["season_id", "match_id", "team_id"])
    return score(assembler, model, frame)
