"""Forecasts from the goal ratings: chances of single results, final tables, and how good past forecasts were.

The goals of both sides are taken as independent Poisson numbers whose means follow
from the two teams' ratings. A team without ratings counts as average.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.plans.goal_model import earlier_ratings, goal_ratings, scored
from touchline.plans.ratings import team_components
from touchline.plans.standings import match_outcomes
from touchline.session import shared_dir

#: Seasons are played to their end BLOCKS x RUNS times: a chance of one half is then off by 0.005 as a rule, others by less.
BLOCKS, RUNS = 4, 2500

# Points, goal difference and goals in one number that orders teams like the three do.
_POINT, _DIFFERENCE = 1 << 40, 1 << 20


@F.pandas_udf(StructType([StructField(result, DoubleType()) for result in ("home", "draw", "away")]))
def result_chances(home: pd.Series, away: pd.Series) -> pd.DataFrame:
    """Chances of a home win, a draw and an away win for the two sides' mean goals."""
    most = max(home.max(), away.max()) if len(home) else 0.0
    goals = np.arange(int(most + 12 * np.sqrt(most)) + 20)
    log_factorial = np.cumsum(np.log(np.maximum(goals, 1)))
    scores = [np.exp(np.log(mean.to_numpy())[:, None] * goals - mean.to_numpy()[:, None] - log_factorial) for mean in (home, away)]
    fewer = [np.cumsum(chance, axis=1) - chance for chance in scores]
    return pd.DataFrame({"home": (scores[0] * fewer[1]).sum(axis=1), "draw": (scores[0] * scores[1]).sum(axis=1), "away": (scores[1] * fewer[0]).sum(axis=1)})


def with_mean_goals(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``home_mean`` and ``away_mean``; fixtures of seasons without ratings are left out."""
    seasons = ratings.groupBy("season_id").agg(F.max("base").alias("base"), F.max("home_factor").alias("home_factor"))
    rated = fixtures.join(seasons, "season_id")
    for side in ("home", "away"):
        own = ratings.select("season_id", F.col("team_id").alias(f"{side}_team_id"), F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence"))
        rated = rated.join(own, ["season_id", f"{side}_team_id"], "left").fillna(1.0, [f"{side}_attack", f"{side}_defence"])
    means = {"home_mean": F.expr("base * home_factor * home_attack * away_defence"), "away_mean": F.expr("base * away_attack * home_defence")}
    return rated.withColumns(means).select(*fixtures.columns, *means)


def _play_on(key: tuple, teams: pd.DataFrame, fixtures: pd.DataFrame) -> pd.DataFrame:
    """One block of runs of a league's remaining fixtures: how often each team came first and last."""
    season, league, block = key
    teams, fixtures = teams.sort_values("team_id"), fixtures.sort_values(["home_team_id", "away_team_id", "match_id"])
    seeded = np.random.default_rng([zlib.crc32(f"{season} {league}".encode()), int(block)])
    standing = teams["points"] * _POINT + (teams["goals"] - teams["against"]) * _DIFFERENCE + teams["goals"]
    final = np.repeat(standing.to_numpy(np.int64)[:, None], RUNS, axis=1)
    place = pd.Index(teams["team_id"])
    sides = (place.get_indexer(fixtures["home_team_id"]), place.get_indexer(fixtures["away_team_id"]))
    for home, away, home_mean, away_mean in zip(*sides, fixtures["home_mean"], fixtures["away_mean"]):
        h, a = seeded.poisson(home_mean, RUNS), seeded.poisson(away_mean, RUNS)
        draw = (h == a).astype(np.int64)
        final[home] += (3 * (h > a) + draw) * _POINT + (h - a) * _DIFFERENCE + h
        final[away] += (3 * (a > h) + draw) * _POINT + (a - h) * _DIFFERENCE + a
    first, last = final == final.max(axis=0), final == final.min(axis=0)
    shares = {"p_first": (first / first.sum(axis=0)).mean(axis=1), "p_last": (last / last.sum(axis=0)).mean(axis=1)}
    return pd.DataFrame({"season_id": season, "team_id": teams["team_id"].to_numpy(), **shares})


def season_forecast(stg: DataFrame) -> DataFrame:
    """Points so far, expected points, and the chances of ending first and last for every team of a league.

    A league is the teams of a season linked by any chain of matches. Expected points are
    exact sums; places come from seeded runs, so that reruns agree. Teams equal in
    points, goal difference and goals share a place.
    """
    shared_dir(stg.sparkSession)
    known = stg.where("home_team_id IS NOT NULL AND away_team_id IS NOT NULL").checkpoint()
    outcomes = match_outcomes(known)
    leagues = team_components(known).checkpoint()
    ratings = goal_ratings(outcomes, leagues)
    members = leagues.withColumnRenamed("component", "league").join(ratings.select("season_id").distinct(), "season_id").checkpoint()

    def row(side: str, other: str):
        goals, against = (F.coalesce(F.col(f"{s}_score_final"), F.lit(0)) for s in (side, other))
        return F.struct(F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_team_points").alias("points"), goals.alias("goals"), against.alias("against"))

    played = outcomes.select("season_id", F.explode(F.array(row("home", "away"), row("away", "home"))).alias("row"))
    played = played.groupBy("season_id", "row.team_id").agg(*[F.sum(f"row.{c}").alias(c) for c in ("points", "goals", "against")])
    teams = members.join(played, ["season_id", "team_id"], "left").fillna(0, ["points", "goals", "against"]).checkpoint()

    left = known.where(~F.col("status").eqNullSafe("FullTime")).select("season_id", "match_id", "home_team_id", "away_team_id")
    left = with_mean_goals(left, ratings).checkpoint()
    chances = left.withColumn("p", result_chances("home_mean", "away_mean"))
    gains = F.array(*[F.struct(F.col(f"{side}_team_id").alias("team_id"), (3 * F.col(f"p.{side}") + F.col("p.draw")).alias("due")) for side in ("home", "away")])
    # A team listed against itself has one match left, not two.
    once = F.when((F.col("at") == 1) & (F.col("home_team_id") == F.col("away_team_id")), 0).otherwise(1)
    due = chances.select("season_id", "home_team_id", "away_team_id", F.posexplode(gains).alias("at", "gain"))
    due = due.groupBy("season_id", "gain.team_id").agg(F.sum(once).alias("to_play"), F.sum("gain.due").alias("due"))

    key, blocks = ["season_id", "league", "block"], F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))).alias("block")
    fixtures = left.join(members.withColumnRenamed("team_id", "home_team_id"), ["season_id", "home_team_id"]).select("*", blocks)
    fixtures = fixtures.toDF(*fixtures.columns)  # columns of its own, as both sides come from the same tables
    # Few rows take long here, so the number of tasks doesn't follow from their size.
    n_tasks = max(stg.sparkSession.sparkContext.defaultParallelism, BLOCKS * teams.count() // 10_000)
    of_league, to_play = (rows.repartition(n_tasks, *key).groupBy(*key) for rows in (teams.select("*", blocks), fixtures))
    runs = of_league.cogroup(to_play).applyInPandas(_play_on, "season_id string, team_id string, p_first double, p_last double")
    places = runs.groupBy("season_id", "team_id").agg(F.avg("p_first").alias("p_first"), F.avg("p_last").alias("p_last"))
    sizes = members.groupBy("season_id", "league").agg(F.count("*").alias("league_teams"))
    joined = teams.join(sizes, ["season_id", "league"]).join(due, ["season_id", "team_id"], "left").fillna(0, ["to_play", "due"]).join(places, ["season_id", "team_id"])
    return joined.select("season_id", "team_id", "league_teams", "points", "to_play", (F.col("points") + F.col("due")).alias("expected_points"), "p_first", "p_last")


def forecast_backtest(outcomes: DataFrame) -> DataFrame:
    """Log loss per matchweek of forecasts made from the season's earlier weeks only, beside that of plain result frequencies.

    Every week is fitted as if the season had ended before it, all weeks at once.
    """
    shared_dir(outcomes.sparkSession)
    sides = ["home_team_id", "away_team_id", "home_score_final", "away_score_final"]
    result = F.when(F.col("home_score_final") > F.col("away_score_final"), "home").when(F.col("home_score_final") < F.col("away_score_final"), "away").otherwise("draw")
    games = scored(outcomes).where("matchweek IS NOT NULL").select("season_id", "matchweek", *sides, result.alias("result")).checkpoint()
    until = F.concat_ws("/", "week", "season_id")
    by_week = games.groupBy("season_id", "matchweek").agg(F.count("*").alias("n"), *[F.count_if(F.col("result") == r).alias(f"n_{r}") for r in ("home", "draw", "away")])
    earlier = by_week.join(by_week.select("season_id", F.col("matchweek").alias("week")), "season_id").where("matchweek < week")
    counts = earlier.groupBy(until.alias("season_id")).agg(*[F.sum(c).alias(c) for c in ("n", "n_home", "n_draw", "n_away")])
    asked = games.withColumn("week", F.col("matchweek")).withColumn("until", until).select(F.col("until").alias("season_id"), F.col("season_id").alias("season"), "matchweek", *sides[:2], "result")
    forecast = with_mean_goals(asked, earlier_ratings(games).withColumn("season_id", until).drop("week")).withColumn("p", result_chances("home_mean", "away_mean")).join(counts, "season_id")

    def happened(prefix: str):
        return F.when(F.col("result") == "home", F.col(f"{prefix}home")).when(F.col("result") == "draw", F.col(f"{prefix}draw")).otherwise(F.col(f"{prefix}away"))

    losses = {"log_loss": F.avg(-F.log(happened("p."))), "base_log_loss": F.avg(-F.log((happened("n_") + 1) / (F.col("n") + 3)))}
    return forecast.groupBy(F.col("season").alias("season_id"), "matchweek").agg(F.count("*").alias("matches"), *[loss.alias(name) for name, loss in losses.items()])
