"""Goal ratings against a direct Newton fit of the whole season. Matches built here are made up."""

from collections import defaultdict

import numpy as np
import pytest

from touchline import jobs
from touchline.plans import goal_model
from touchline.plans.goal_model import earlier_ratings, goal_ratings


def _fit(games):
    """Maximum of the penalised likelihood by Newton steps over all logarithms at once."""
    teams = sorted({t for i, j, *_ in games for t in (i, j)})
    at = {t: k for k, t in enumerate(teams)}
    n = len(teams)
    rows, goals = [], []
    for i, j, home, away in games:
        for a, d, is_home, scored in ((i, j, 1, home), (j, i, 0, away)):
            row = np.zeros(2 * n + 2)
            row[at[a]] += 1
            row[n + at[d]] += 1
            row[-2], row[-1] = 1, is_home
            rows.append(row)
            goals.append(scored)
    design, goals = np.array(rows), np.array(goals, dtype=float)
    penalty = np.r_[np.ones(2 * n), 0, 0]
    theta = np.zeros(2 * n + 2)
    theta[-2] = np.log(goals.mean())
    for _ in range(100):
        mean = np.exp(design @ theta)
        step = np.linalg.solve((design.T * mean) @ design + np.diag(penalty), design.T @ (goals - mean) - penalty * theta)
        theta += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-10:
            break
    value = np.exp(theta)
    return {t: (value[k], value[n + k], value[-2], value[-1], sum(t in (i, j) for i, j, *_ in games)) for t, k in at.items()}


def _check(found, games):
    expected = {(season, team): values for season, own in games.items() if sum(g[2] for g in own) and sum(g[3] for g in own) for team, values in _fit(own).items()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-3), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_goal_ratings_are_the_best_fit(spark, data_dir, folder):
    games = defaultdict(list)
    for r in jobs.match_outcomes(spark, f"{data_dir}/{folder}").collect():
        if None not in (r.home_team_id, r.away_team_id, r.home_score_final, r.away_score_final):
            games[r.season_id].append((r.home_team_id, r.away_team_id, r.home_score_final, r.away_score_final))
    _check(jobs.goal_ratings(spark, f"{data_dir}/{folder}"), games)


def test_leagues_of_unlike_level_and_seasons_without_goals(spark):
    games = {"1": [("a", "b", 9, 7), ("b", "a", 8, 9), ("c", "d", 0, 0), ("d", "c", 1, 0), ("e", "e", 1, 1), ("c", "e", 0, 0)], "2": [("a", "b", 0, 3)], "3": [("a", "b", 1, 1)]}
    rows = [(season, *game) for season, own in games.items() for game in own] + [("1", None, "a", 1, 1), ("1", "a", "b", None, 1), ("1", "a", "b", -1, 1)]
    table = spark.createDataFrame(rows, "season_id string, home_team_id string, away_team_id string, home_score_final int, away_score_final int")
    _check(goal_ratings(table), games)
    assert goal_ratings(table.limit(0)).count() == 0


def test_leagues_too_large_for_a_task_get_the_same_ratings_in_more_passes(spark, monkeypatch):
    games = [(season, week, *pair, (week * 7 + k) % 4, (week + 3 * k) % 3) for season in ("1", "2/b") for week in (1, 2, 4) for k, pair in enumerate(("ab", "cd", "ca") if season == "1" else ("xy", "yx"))]
    table = spark.createDataFrame(games, "season_id string, matchweek int, home_team_id string, away_team_id string, home_score_final int, away_score_final int")

    def rated(group, largest):
        monkeypatch.setattr(goal_model, "LARGEST_LEAGUE", largest)
        spark.sparkContext.setJobGroup(group, group)
        try:
            found = {(r.season_id, r.week, r.team_id): (r.attack, r.defence, r.base, r.home_factor, r.matches) for r in earlier_ratings(table).collect()}
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    (by_league, few), (by_joins, many) = rated("leagues that fit", 500), rated("leagues that don't", 2)
    assert by_league.keys() == by_joins.keys() and {week for _, week, _ in by_league} == {2, 4}
    for key, values in by_league.items():
        assert values == pytest.approx(by_joins[key], rel=1e-3), key
    assert few < many / 2
