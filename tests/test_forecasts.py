"""Forecasts and title decisions against plain versions of their definitions. Matches built here are made up."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest

from touchline import jobs
from touchline.plans.forecast import forecast_backtest, season_forecast
from touchline.plans.goal_model import goal_ratings
from touchline.plans.leagues import match_competitions, title_decided
from touchline.plans.standings import match_outcomes

STG = ("season_id string, match_id string, matchweek int, kickoff_at timestamp_ntz, status string, home_team_id string, home_team string, home_score_final int, "
       "away_team_id string, away_team string, away_score_final int, loaded_at timestamp_ntz, created_at timestamp")


def staged(spark, games):
    """Current matches from (season, week, home, away, home goals, away goals); goals of None: not played yet, of '?': no score."""
    rows = []
    for i, (season, week, home, away, h, a) in enumerate(games):
        kickoff = datetime(2025, 8, 1) + timedelta(days=7 * week) if week else None
        h, a, status = (None if h == "?" else h), (None if a == "?" else a), "PreMatch" if h is None else "FullTime"
        rows.append((season, str(i), week, kickoff, status, home, home, h, away, away, a, None, None))
    return spark.createDataFrame(rows, STG)


def poisson(k, mean):
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


def points(h, a):
    return (3, 0) if h is not None and a is not None and h > a else (1, 1) if h is not None and h == a else (0, 3)


def test_forecast_equals_all_ways_the_season_can_end(spark):
    played = [("1", 1, "a", "b", 2, 1), ("1", 1, "c", "d", 0, 0), ("1", 2, "b", "c", 1, "?"), ("1", 2, "d", "a", 1, 3), ("1", 2, None, "a", 1, 0)]
    left = [("1", 3, "a", "c", None, None), ("1", None, "b", "new", None, None)]
    stg = staged(spark, [*played, *left, ("2", 1, "x", "y", None, None), ("1", 1, "e", "f", 1, 1)])
    rated = {r.team_id: r for r in goal_ratings(match_outcomes(stg)).collect()}
    base, factor = rated["a"].base, rated["a"].home_factor
    attack, defence = ({t: getattr(r, name) for t, r in rated.items()} | {"new": 1.0} for name in ("attack", "defence"))
    so_far = defaultdict(lambda: [0, 0, 0])
    for _, _, home, away, h, a in played[:4]:
        for team, won, f, g in zip((home, away), points(h, None if a == "?" else a), (h, a), (a, h)):
            f, g = (0 if x == "?" else x for x in (f, g))
            so_far[team] = [x + y for x, y in zip(so_far[team], (won, f - g, f))]
    teams = ["a", "b", "c", "d", "new"]
    due, first, last = (dict.fromkeys(teams, 0.0) for _ in range(3))
    means = [m for _, _, i, j, *_ in left for m in (base * factor * attack[i] * defence[j], base * attack[j] * defence[i])]
    for goals in product(range(11), repeat=4):
        chance, end = math.prod(map(poisson, goals, means)), {t: list(so_far[t]) for t in teams}
        for (_, _, i, j, *_), h, a in zip(left, goals[::2], goals[1::2]):
            for team, won, f, g in zip((i, j), points(h, a), (h, a), (a, h)):
                end[team] = [x + y for x, y in zip(end[team], (won, f - g, f))]
        for place, best in ((first, max(end.values())), (last, min(end.values()))):
            equal = [t for t in teams if end[t] == best]
            for t in equal:
                place[t] += chance / len(equal)
        for t in teams:
            due[t] += chance * end[t][0]
    found = {r.team_id: r for r in season_forecast(stg).collect()}
    assert found.keys() == {*teams, "e", "f"}
    for t in teams:
        assert found[t][2:5] == (5, so_far[t][0], {"a": 1, "b": 1, "c": 1, "new": 1}.get(t, 0))
        assert found[t].expected_points == pytest.approx(due[t], abs=0.01)
        assert (found[t].p_first, found[t].p_last) == pytest.approx((first[t], last[t]), abs=0.02)
    assert (found["e"].p_first, found["e"].p_last, found["e"].to_play) == (0.5, 0.5, 0)


def test_backtest_uses_earlier_weeks_only(spark):
    games = [("1", 1, "a", "b", 2, 1), ("1", 1, "c", "d", 0, 1), ("1", 2, "b", "c", 1, 1), ("1", 2, "d", "a", 0, 3), ("1", 4, "a", "new", 1, 0), ("1", 4, "b", "d", 2, 2)]
    found = {r.matchweek: r for r in forecast_backtest(match_outcomes(staged(spark, games))).collect()}
    assert found.keys() == {2, 4}
    for week, row in found.items():
        earlier, asked = [g for g in games if g[1] < week], [g for g in games if g[1] == week]
        rated = {r.team_id: r for r in goal_ratings(match_outcomes(staged(spark, earlier))).collect()}
        one = next(iter(rated.values()))
        loss = plain = 0.0
        for _, _, i, j, h, a in asked:
            (ai, di), (aj, dj) = ((rated[t].attack, rated[t].defence) if t in rated else (1.0, 1.0) for t in (i, j))
            means = one.base * one.home_factor * ai * dj, one.base * aj * di
            loss -= math.log(sum(poisson(x, means[0]) * poisson(y, means[1]) for x in range(40) for y in range(40) if points(x, y) == points(h, a)))
            plain -= math.log((sum(points(*g[4:]) == points(h, a) for g in earlier) + 1) / (len(earlier) + 3))
        assert (row.matches, row.log_loss, row.base_log_loss) == (len(asked), pytest.approx(loss / len(asked), abs=1e-3), pytest.approx(plain / len(asked)))


def leagues_of(matches):
    """{(season, team): least team linked to it}."""
    league = {(m.season_id, t): t for m in matches for t in (m.home_team_id, m.away_team_id)}
    changed = True
    while changed:
        changed = False
        for m in matches:
            sides = (m.season_id, m.home_team_id), (m.season_id, m.away_team_id)
            least = min(league[s] for s in sides)
            changed |= any(league[s] != least for s in sides)
            league.update(dict.fromkeys(sides, least))
    return league


def titles(stg):
    """Every league's first moment at which a team has the title, by trying all moments and teams."""
    matches = [m for m in stg.collect() if m.home_team_id and m.away_team_id and m.home_team_id != m.away_team_id]
    league, grouped, out = leagues_of(matches), defaultdict(list), {}
    for m in matches:
        grouped[m.season_id, league[m.season_id, m.home_team_id]].append(m)
    for key, own in grouped.items():
        for t in sorted({m.kickoff_at for m in own if m.status == "FullTime" and m.kickoff_at}):
            at = defaultdict(lambda: [0, 0, 0, 0])
            for m in own:
                h, a = m.home_score_final, m.away_score_final
                played = m.status == "FullTime" and m.kickoff_at and m.kickoff_at <= t
                for team, won, f, g in zip((m.home_team_id, m.away_team_id), points(h, a), (h or 0, a or 0), (a or 0, h or 0)):
                    at[team] = [x + y for x, y in zip(at[team], (won, f - g, f, 0) if played else (0, 0, 0, 1))]
            has = [x for x, mine in at.items() if all(
                mine[0] > his[0] + 3 * his[3] or (mine[3] == his[3] == 0 and mine[:3] > his[:3]) for y, his in at.items() if y != x)]
            if has:
                out[key] = (has[0], t, at[has[0]][0], at[has[0]][3])
                break
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_titles_are_decided_when_no_rival_can_catch_up(spark, data_dir, folder):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.title_decided(spark, f"{data_dir}/{folder}").collect()}
    assert found == titles(jobs.stg_matches(spark, f"{data_dir}/{folder}"))


def test_titles_early_level_and_open(spark):
    games = [("1", w, "a", t, 3, 0) for w, t in enumerate("bcbc", 1)] + [("1", 9, "b", "c", None, None)]  # early
    games += [("2", 1, "a", "b", 2, 0), ("2", 2, "b", "a", 1, 0)]  # on goal difference
    games += [("3", 1, "a", "b", 1, 0), ("3", 2, "b", "a", 1, 0)]  # all equal
    games += [("4", 1, "a", "b", 1, 0), ("4", None, "b", "a", 1, 0), ("4", 3, "a", "a", 1, 0)]  # one match of unknown date
    games += [("5", 1, "a", "b", 1, "?"), ("5", 1, "c", "d", None, None)]
    stg = staged(spark, games)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in title_decided(stg).collect()}
    assert found == titles(stg) and {k[0] for k in found} == {"1", "2", "5"} and found["1", "a"][3] == 1
    assert title_decided(stg.limit(0)).count() == 0


def test_competitions_of_matches(spark):
    landed = [(i, "teams", c, 2025, None, None, 200, '{"data": [%s]}' % ", ".join('{"id": "%s"}' % t for t in teams))
              for i, (c, teams) in enumerate([(8, "abz"), (8, "abz"), (5, "abc"), (4, "abc"), (3, "x")])]
    columns = "response_id int, feed string, competition_id int, season_id int, team_id string, matchweek int, http_status int, body string"
    games = [("1", 1, "b", "a", 1, 0), ("1", 1, "c", "b", None, None), ("1", 1, None, "c", 1, 0), ("1", 1, "x", None, 1, 0), ("1", 1, None, None, 1, 0), ("1", 1, "q", "x2", 1, 0)]
    found = match_competitions(spark.createDataFrame(landed, columns), staged(spark, games))
    assert [tuple(r)[2:] for r in found.orderBy("match_id").collect()] == [("a", 4), ("a", 4), ("a", 4), ("x", 3), (None, None), ("q", None)]
