"""Elo strength ratings per season, applied match by match in kickoff order.

Elo is sequential, but only within a set of teams that play each other. The
season's match graph is split into connected components, in practice one per
competition, and each component's matches are replayed in one pandas task. No task ever
holds more than one competition-season.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.session import shared_dir

START, K = 1500.0, 20.0

RATING_SCHEMA = "season_id string, team_id string, rating double, matches bigint"


def team_components(games: DataFrame) -> DataFrame:
    """(season_id, team_id, component): the smallest team id reachable from
    each team over the season's matches."""
    home, away = (F.struct("season_id", F.col(f"{side}_team_id").alias("team_id")) for side in ("home", "away"))
    found = connected_components(games.select(home.alias("a"), away.alias("b")))
    return found.select("node.season_id", "node.team_id", F.col("component.team_id").alias("component"))


HISTORY_SCHEMA = "season_id string, team_id string, match_id string, matchweek int, step long, rating double"


def _ordered(matches: pd.DataFrame) -> pd.DataFrame:
    return matches.sort_values(["kickoff_at", "match_id"], na_position="last", kind="mergesort")


def _updates(ordered: pd.DataFrame):
    """Yield (step, home, away, rating_home_after, rating_away_after) per match."""
    ratings: dict[str, float] = {}
    score = {"W": 1.0, "D": 0.5, "L": 0.0}
    rows = zip(ordered["home_team_id"], ordered["away_team_id"], ordered["home_team_status"])
    for step, (home, away, result) in enumerate(rows):
        rh, ra = ratings.get(home, START), ratings.get(away, START)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        delta = K * (score[result] - expected)
        ratings[home] = rh + delta
        ratings[away] = ratings.get(away, START) - delta  # of a team against itself, nothing stays
        yield step, home, away, ratings[home], ratings[away]


def _replay(matches: pd.DataFrame) -> pd.DataFrame:
    ratings: dict[str, float] = {}
    played: dict[str, int] = {}
    for _, home, away, rh, ra in _updates(_ordered(matches)):
        ratings[home], ratings[away] = rh, ra
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    season = matches["season_id"].iloc[0]
    return pd.DataFrame(
        {
            "season_id": [season] * len(ratings),
            "team_id": list(ratings),
            "rating": list(ratings.values()),
            "matches": [played[t] for t in ratings],
        }
    )


def _history(matches: pd.DataFrame) -> pd.DataFrame:
    ordered = _ordered(matches)
    season = matches["season_id"].iloc[0]
    out = []
    for (step, home, away, rh, ra), mid, week in zip(_updates(ordered), ordered["match_id"], ordered["matchweek"]):
        out.append((season, home, mid, week, step, rh))
        out.append((season, away, mid, week, step, ra))
    frame = pd.DataFrame(out, columns=["season_id", "team_id", "match_id", "matchweek", "step", "rating"])
    frame["matchweek"] = frame["matchweek"].astype("Int32")
    return frame


def _component_games(outcomes: DataFrame) -> DataFrame:
    """Finished matches with both team ids, tagged with their component."""
    shared_dir(outcomes.sparkSession)
    # The finished matches are read by every propagation round and by the
    # replay; a checkpoint in the shared folder computes them once.
    games = outcomes.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()).select(
        "season_id", "match_id", "kickoff_at", "matchweek", "home_team_id", "away_team_id", "home_team_status"
    ).checkpoint()
    components = team_components(games).withColumnRenamed("team_id", "home_team_id")
    return games.join(components, ["season_id", "home_team_id"])


def rating_trend(outcomes: DataFrame) -> DataFrame:
    """Each team's rating after its last match of every matchweek it played."""
    history = _component_games(outcomes).groupBy("season_id", "component").applyInPandas(
        lambda pdf: _history(pdf.drop(columns=["component"])), HISTORY_SCHEMA
    )
    return history.groupBy("season_id", "team_id", "matchweek").agg(
        F.max_by("rating", "step").alias("rating"), F.count(F.lit(1)).alias("matches")
    )


def elo_ratings(outcomes: DataFrame) -> DataFrame:
    """Rating after each team's last match of the season, and matches played."""
    return _component_games(outcomes).groupBy("season_id", "component").applyInPandas(
        lambda pdf: _replay(pdf.drop(columns=["component"])), RATING_SCHEMA
    )
