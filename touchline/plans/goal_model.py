"""Attack and defence strength of every team, fitted jointly to all scorelines of a season.

The goals of team i against team j are Poisson numbers with mean base x attack_i x
defence_j, times a home factor for the home side. Strengths are held near 1 by a
normal prior on their logarithms, which makes the best fit unique.

Given a season's base and home factor, its leagues have nothing more to do with each
other. So every league is fitted on its own, in one task with other leagues, and adds
up how its goals follow the base and the home factor, which are then improved by
Newton steps. About four passes over the matches do.

A league here is all teams linked by any chain of matches. Where a cup links so many
that a task could not hold them, the season's fit goes round by joins instead: all
attacks given the defences, all defences given the attacks, then base and home factor,
each from sums over pairs of teams. Shifts that leave every mean as it is, such as
stronger attacks against better defences within one league, are settled at once,
because going round would move them only slowly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.plans.ratings import team_components
from touchline.session import run_dir

#: Logarithms are settled when none moves by more than this in a round.
SETTLED, MOST_ROUNDS = 1e-4, 100

#: Most teams of a league that one task fits.
LARGEST_LEAGUE = 500

RATING = "team_id string, attack double, defence double, base double, home_factor double, matches bigint"


def _kept(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back, which ends their plan there."""
    path = run_dir(df.sparkSession, "goal-ratings")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scored(outcomes: DataFrame) -> DataFrame:
    """Finished matches with both teams and scores that can be counted."""
    known = " AND ".join(f"{side}_team_id IS NOT NULL AND {side}_score_final >= 0" for side in ("home", "away"))
    return outcomes.where(known)


def _strength(goals: Column, expected: Column, now: Column) -> Column:
    """Logarithm of the best strength for so many goals where ``expected`` are due at strength 1: Newton steps from ``now``."""
    def step(at: Column, _: Column) -> Column:
        due = expected * F.exp(at)
        return at + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (goals - due - at) / (due + 1)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(12)), now, step)


def _due(pairs: DataFrame, teams: DataFrame, to: str, by: str, strength: str) -> DataFrame:
    """(season_id, team_id, due_home, due_away): goals due to each ``to`` from the strengths of all ``by`` it met, by who was at home."""
    others = teams.select("season_id", F.col("team_id").alias(by), strength, "base", "home")
    mean = F.col("n") * F.exp(F.col("base") + F.col(strength))
    sums = [F.sum(F.when(F.col("at_home") == at_home, mean * (F.exp("home") if at_home else 1)).otherwise(0.0)).alias(name) for name, at_home in (("due_home", True), ("due_away", False))]
    return pairs.join(others, ["season_id", by]).groupBy("season_id", F.col(to).alias("team_id")).agg(*sums)


def _round(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    team, league = ["season_id", "team_id"], ["season_id", "component"]
    due = F.col("due_home") + F.col("due_away")
    teams = teams.withColumns({"old_attack": F.col("attack"), "old_defence": F.col("defence")})
    teams = teams.join(_due(pairs, teams, "scorer", "conceder", "defence"), team).withColumn("attack", _strength(F.col("scored"), due, F.col("attack"))).drop("due_home", "due_away")
    teams = _kept(teams.join(_due(pairs, teams, "conceder", "scorer", "attack"), team).withColumn("defence", _strength(F.col("conceded"), due, F.col("defence"))))
    by_league = teams.groupBy(*league).agg(((F.avg("defence") - F.avg("attack")) / 2).alias("shift"))
    of_season = {f"all_{side}": F.sum(F.col(f"due_{side}") * F.exp("defence")) for side in ("home", "away")}
    by_season = teams.groupBy("season_id").agg(((F.avg("attack") + F.avg("defence")) / 2).alias("level"), *[total.alias(name) for name, total in of_season.items()])
    away, home = F.log(F.col("away_goals") / F.col("all_away")), F.log(F.col("home_goals") / F.col("all_home"))
    moved = teams.join(by_league, league).join(by_season, "season_id").withColumns(
        {
            "attack": F.col("attack") + F.col("shift") - F.col("level"),
            "defence": F.col("defence") - F.col("shift") - F.col("level"),
            "base": F.col("base") + 2 * F.col("level") + away,
            "home": F.col("home") + home - away,
            "moved": F.greatest(F.abs(away), F.abs(home)),
        }
    )
    change = F.greatest("moved", F.abs(F.col("attack") - F.col("old_attack")), F.abs(F.col("defence") - F.col("old_defence")))
    return moved.withColumn("moved", change).drop("old_attack", "old_defence", "due_home", "due_away", "shift", "level", *of_season)


def _fitted_by_joins(games: DataFrame) -> DataFrame:
    """Ratings of seasons with leagues of any size."""
    games = _kept(games)
    totals = games.groupBy("season_id").agg(F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals"), F.count("*").alias("games")).where("home_goals > 0 AND away_goals > 0")
    rows = F.array(
        F.struct(F.col("home_team_id").alias("scorer"), F.col("away_team_id").alias("conceder"), F.lit(True).alias("at_home"), F.col("home_goals").alias("goals")),
        F.struct(F.col("away_team_id").alias("scorer"), F.col("home_team_id").alias("conceder"), F.lit(False).alias("at_home"), F.col("away_goals").alias("goals")),
    )
    pairs = games.join(totals.select("season_id"), "season_id").select("season_id", F.explode(rows).alias("row")).groupBy("season_id", "row.scorer", "row.conceder", "row.at_home")
    pairs = _kept(pairs.agg(F.sum("row.goals").alias("goals"), F.count("*").alias("n")))
    one_side = [pairs.groupBy("season_id", F.col(role).alias("team_id")).agg(F.sum("goals").alias(name), F.sum("n").alias(f"{name}_in")) for role, name in (("scorer", "scored"), ("conceder", "conceded"))]
    own = pairs.where("scorer = conceder AND at_home").select("season_id", F.col("scorer").alias("team_id"), F.col("n").alias("against_itself"))
    teams = one_side[0].join(one_side[1], ["season_id", "team_id"]).join(own, ["season_id", "team_id"], "left").join(team_components(games), ["season_id", "team_id"]).join(totals, "season_id")
    start = {"attack": F.lit(0.0), "defence": F.lit(0.0), "base": F.log(F.col("away_goals") / F.col("games")), "home": F.log(F.col("home_goals") / F.col("away_goals"))}
    teams = teams.withColumns(start | {"matches": F.col("scored_in") - F.coalesce("against_itself", F.lit(0))}).drop("scored_in", "conceded_in", "against_itself", "games")
    for _ in range(MOST_ROUNDS):
        teams = _kept(_round(pairs, teams))
        if (teams.agg(F.max("moved")).first()[0] or 0.0) < SETTLED:
            break
        teams = teams.drop("moved")
    return teams.select("season_id", "team_id", F.exp("attack").alias("attack"), F.exp("defence").alias("defence"), F.exp("base").alias("base"), F.exp("home").alias("home_factor"), "matches")


def _solved(games: pd.DataFrame, fits: pd.DataFrame) -> Iterator[tuple]:
    """A league's best strengths for each fit, which takes the matches before its ``week`` and has a ``base`` and ``home`` factor.

    Yields some of the fits at a time: (fits, teams, matches of each home and away team, logarithms
    of attacks and then defences, goals due from scorer to conceder at home and in all, curvature).
    """
    sides, teams = pd.factorize(np.concatenate([games["home_team_id"], games["away_team_id"]]), sort=True)
    (home, away), n = sides.reshape(2, -1), len(teams)
    at_once, diagonal = max(1, 4_000_000 // (2 * n) ** 2), np.arange(2 * n)
    for start in range(0, len(fits), at_once):
        part = fits.iloc[start : start + at_once]
        first = np.searchsorted(part["week"], games["matchweek"], side="right")
        played, goals = np.zeros((len(part) + 1, n, n)), np.zeros((len(part) + 1, 2 * n))
        np.add.at(played, (first, home, away), games["n"])
        for scorer, conceder, scored_goals in ((home, away, games["home_goals"]), (away, home, games["away_goals"])):
            np.add.at(goals, (first, scorer), scored_goals)
            np.add.at(goals, (first, n + conceder), scored_goals)
        played, goals = played.cumsum(axis=0)[:-1], goals.cumsum(axis=0)[:-1]
        base, factor = (np.exp(part[name].to_numpy())[:, None, None] for name in ("base", "home"))
        strengths = np.zeros((len(part), 2 * n))
        for _ in range(MOST_ROUNDS):
            means = base * np.exp(strengths[:, :n, None] + strengths[:, None, n:])
            at_home = means * played * factor
            due = at_home + means * played.transpose(0, 2, 1)
            curvature = np.zeros((len(part), 2 * n, 2 * n))
            curvature[:, :n, n:], curvature[:, n:, :n] = due, due.transpose(0, 2, 1)
            sums = np.concatenate([due.sum(axis=2), due.sum(axis=1)], axis=1)
            curvature[:, diagonal, diagonal] = sums + 1
            step = np.linalg.solve(curvature, (goals - sums - strengths)[:, :, None])[:, :, 0]
            largest = np.abs(step).max(axis=1, keepdims=True)
            if largest.max() < 1e-8:
                break
            strengths += step / np.maximum(largest, 1)
        yield part, teams, played, strengths, at_home, due, curvature


def _goals_due(games: pd.DataFrame, fits: pd.DataFrame) -> pd.DataFrame:
    """A league's goals due in all and at home, and how they change with the logarithms of base and home factor."""
    found = []
    for part, _, _, _, at_home, due, curvature in _solved(games, fits):
        sums = np.stack([np.concatenate([x.sum(axis=2), x.sum(axis=1)], axis=1) for x in (due, at_home)], axis=2)
        # The strengths give way when base or home factor changes.
        given = sums.transpose(0, 2, 1) @ np.linalg.solve(curvature, sums)
        total, home = due.sum(axis=(1, 2)), at_home.sum(axis=(1, 2))
        found.append(pd.DataFrame({"week": part["week"], "due": total, "due_home": home, "by_base": total - given[:, 0, 0], "by_both": home - given[:, 0, 1], "by_home": home - given[:, 1, 1]}))
    return pd.concat(found)


def _league_ratings(games: pd.DataFrame, fits: pd.DataFrame) -> pd.DataFrame:
    found = []
    for part, teams, played, strengths, *_ in _solved(games, fits):
        matches = played.sum(axis=2) + played.sum(axis=1) - np.diagonal(played, axis1=1, axis2=2)
        fit, team = np.nonzero(matches)
        attack, defence = np.exp(strengths[fit, team]), np.exp(strengths[fit, len(teams) + team])
        of_season = {"base": np.exp(part["base"].to_numpy()[fit]), "home_factor": np.exp(part["home"].to_numpy()[fit])}
        found.append(pd.DataFrame({"week": part["week"].to_numpy()[fit], "team_id": teams[team], "attack": attack, "defence": defence, **of_season, "matches": matches[fit, team].astype(np.int64)}))
    return pd.concat(found)


def _fitted_by_league(games: DataFrame, leagues: DataFrame, weeks: DataFrame) -> DataFrame:
    """(season_id, week, ratings) for every week of ``weeks``, fitted to the season's matches before it."""
    spark, sums = games.sparkSession, [F.sum(c).alias(c) for c in ("home_goals", "away_goals", "n")]
    games = games.groupBy("season_id", "matchweek", "home_team_id", "away_team_id").agg(*[F.sum(c).alias(c) for c in ("home_goals", "away_goals")], F.count("*").alias("n"))
    games = _kept(games.join(leagues.withColumnRenamed("team_id", "home_team_id"), ["season_id", "home_team_id"]))
    by_week = games.groupBy("season_id", "matchweek").agg(*sums)
    # A season has a few numbers for each week, so these pass through the driver.
    fits = by_week.join(weeks, "season_id").where("matchweek < week").groupBy("season_id", "week").agg(*sums).where("home_goals > 0 AND away_goals > 0").toPandas()
    fits = fits.sort_values(["season_id", "week"], ignore_index=True)
    # The rows are few for the work they take, so the number of tasks doesn't follow from their size.
    n_tasks = max(spark.sparkContext.defaultParallelism, int(fits.groupby("season_id")["n"].max().sum()) // 100_000)
    fits["base"], fits["home"] = np.log(fits["away_goals"] / fits["n"]), np.log(fits["home_goals"] / fits["away_goals"])

    def by_league(task, schema: str) -> DataFrame:
        of_season = dict(list(fits.groupby("season_id")))

        def one(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
            return task(own, of_season[key[0]]).assign(season_id=key[0])

        league = ["season_id", "component"]
        return games.where(F.col("season_id").isin(list(of_season))).repartition(n_tasks, *league).groupBy(*league).applyInPandas(one, f"season_id string, week int, {schema}")

    if fits.empty:
        return spark.createDataFrame([], f"season_id string, week int, {RATING}")
    for _ in range(MOST_ROUNDS):
        names = ["due", "due_home", "by_base", "by_both", "by_home"]
        due = by_league(_goals_due, ", ".join(f"{name} double" for name in names)).groupBy("season_id", "week").agg(*[F.sum(name).alias(name) for name in names])
        now = fits.merge(due.toPandas(), on=["season_id", "week"])
        more, more_home = now["home_goals"] + now["away_goals"] - now["due"], now["home_goals"] - now["due_home"]
        area = now["by_base"] * now["by_home"] - now["by_both"] ** 2
        steps = (now["by_home"] * more - now["by_both"] * more_home) / area, (now["by_base"] * more_home - now["by_both"] * more) / area
        for name, step in zip(("base", "home"), steps):
            fits[name] += step.clip(-1, 1)
        if max(step.abs().max() for step in steps) < SETTLED:
            break
    return _kept(by_league(_league_ratings, RATING))


def _ratings(games: DataFrame, weeks: DataFrame, leagues: DataFrame) -> DataFrame:
    wide = [row.season_id for row in leagues.groupBy("season_id", "component").count().where(F.col("count") > LARGEST_LEAGUE).select("season_id").distinct().collect()]
    if not wide:
        return _fitted_by_league(games, leagues, weeks)
    is_wide = F.col("season_id").isin(wide)
    # Each week is fitted as a season of its own, which ended before it.
    until = games.where(is_wide).join(weeks, "season_id").where("matchweek < week").withColumn("season_id", F.concat_ws("/", "week", "season_id"))
    joined = _fitted_by_joins(until.drop("week", "matchweek"))
    split = {"week": F.substring_index("season_id", "/", 1).cast("int"), "season_id": F.expr("substring(season_id, instr(season_id, '/') + 1)")}
    return _fitted_by_league(games.where(~is_wide), leagues, weeks).unionByName(joined.withColumns(split))


def _games(outcomes: DataFrame, matchweek: Column) -> DataFrame:
    return _kept(scored(outcomes).where("season_id IS NOT NULL").select("season_id", matchweek.alias("matchweek"), "home_team_id", "away_team_id", F.col("home_score_final").alias("home_goals"), F.col("away_score_final").alias("away_goals")))


def goal_ratings(outcomes: DataFrame, leagues: DataFrame | None = None) -> DataFrame:
    """(season_id, team_id, attack, defence, base, home_factor, matches) for every team of a season with home and away goals.

    ``leagues`` may give the ``team_components`` of these and further matches, if they are known.
    """
    games = _games(outcomes, F.lit(0))
    weeks = games.select("season_id", F.lit(1).alias("week")).distinct()
    return _ratings(games, weeks, _kept(team_components(games)) if leagues is None else leagues).drop("week")


def earlier_ratings(outcomes: DataFrame) -> DataFrame:
    """``goal_ratings`` for each ``week`` of a season, from its matches of earlier weeks only."""
    games = _games(outcomes.where("matchweek IS NOT NULL"), F.col("matchweek"))
    return _ratings(games, games.select("season_id", F.col("matchweek").alias("week")).distinct(), _kept(team_components(games)))
