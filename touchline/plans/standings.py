"""League tables: match outcomes, home and away records and their totals.

The outcome rule is deliberately asymmetric: a finished match with a NULL
score is a home loss and an away win. Records are grouped by team id and
name, and joined home to away by id only, so a team spelt two ways gets one
row per spelling pair. The full outer join keeps keys and stamps from the
home side unless ``fill_missing_side`` asks for the completed version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import DEFAULT_AS_OF, away_outcome, home_outcome, points_of
from touchline.plans.staging import finished, stg_matches

STANDINGS_COLUMNS = [
    "season_id", "team_id", "team_name", "total_games",
    "total_home_games", "total_home_points", "total_home_scores", "total_home_against",
    "home_goal_difference", "home_win", "home_draw", "home_lose",
    "total_away_games", "total_away_points", "total_away_scores", "total_away_against",
    "away_goal_difference", "away_win", "away_draw", "away_lose",
    "total_win", "total_draw", "total_lose", "goal_scored", "goal_against", "goal_difference",
    "total_points", "loaded_at", "created_at",
]


def match_outcomes(stg: DataFrame) -> DataFrame:
    """Points (3/1/0) and W/D/L for both sides of every finished match."""
    h, a = F.col("home_score_final"), F.col("away_score_final")
    return (
        finished(stg)
        .select(
            "season_id", "match_id", "home_team_id", "home_team", "home_score_final", "away_score_final",
            "away_team_id", "away_team", "loaded_at", "created_at", "matchweek", "kickoff_at",
        )
        .withColumn("home_team_status", home_outcome(h, a))
        .withColumn("away_team_status", away_outcome(h, a))
        .withColumn("home_team_points", points_of(F.col("home_team_status")))
        .withColumn("away_team_points", points_of(F.col("away_team_status")))
    )


def side_record(outcomes: DataFrame, side: str) -> DataFrame:
    """Record of one side ('home' or 'away') per (season_id, team id, team name).

    goals_for and goals_against are the side's own and the opponent's goals.
    """
    return _named(_side_records(outcomes), side)


def _named(records: DataFrame, side: str) -> DataFrame:
    return records.where(F.col("side") == side).select(
        "season_id", "team_id", "team_name",
        F.col("games").alias(f"total_{side}_games"),
        F.col("win").alias(f"{side}_win"), F.col("draw").alias(f"{side}_draw"), F.col("lose").alias(f"{side}_lose"),
        F.col("points").alias(f"total_{side}_points"),
        "goals_for", "goals_against", "loaded_at", "created_at",
    )


def _side_records(outcomes: DataFrame) -> DataFrame:
    """Home and away records in one aggregation.

    Each finished match becomes two rows, one per side, so the current
    matches are scanned and deduplicated once for both records. A match id
    occurs once per season among current rows, so counting match ids within
    a (season, side, team, name) group is the distinct count.
    """
    def side_rows(side: str, other: str) -> DataFrame:
        return outcomes.select(
            F.lit(side).alias("side"), "season_id", "match_id",
            F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_team").alias("team_name"),
            F.col(f"{side}_team_status").alias("status"), F.col(f"{side}_team_points").alias("points"),
            F.col(f"{side}_score_final").alias("gf"), F.col(f"{other}_score_final").alias("ga"),
            "loaded_at", "created_at",
        )

    both = side_rows("home", "away").unionByName(side_rows("away", "home"))
    status = F.col("status")
    return both.groupBy("side", "season_id", "team_id", "team_name").agg(
        F.count("match_id").alias("games"),
        F.count(F.when(status == "W", 1)).alias("win"),
        F.count(F.when(status == "D", 1)).alias("draw"),
        F.count(F.when(status == "L", 1)).alias("lose"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
        F.max("loaded_at").alias("loaded_at"),
        F.max("created_at").alias("created_at"),
    )


def standings_from_outcomes(outcomes: DataFrame, fill_missing_side: bool = False, keep_origin: bool = False) -> DataFrame:
    """Join home and away records and derive totals and goal differences.

    The join is a full outer join of home and away records on (team id,
    season), computed without a join operator: records are grouped by
    (season, team id) into one small list per side, the lists are paired
    (every home spelling with every away spelling), and a missing side
    leaves the other alone. A NULL team id matches nothing, so its records
    stay unpaired. This reads and deduplicates the matches once.

    ``keep_origin`` adds ``origin_season``, the season a row was computed
    for, which stays set on rows whose season_id is NULL (away-only teams),
    so a stored table can be replaced season by season.
    """
    record = F.struct(
        "season_id", "team_id", "team_name", "games", "win", "draw", "lose", "points",
        "goals_for", "goals_against", "loaded_at", "created_at",
    )
    # Records without a team id pair with nothing; each gets a group of its own.
    apart = F.when(F.col("team_id").isNull(), F.xxhash64("side", "team_name")).alias("_apart")
    grouped = _side_records(outcomes).groupBy("season_id", "team_id", apart).agg(
        F.collect_list(F.when(F.col("side") == "home", record)).alias("homes"),
        F.collect_list(F.when(F.col("side") == "away", record)).alias("aways"),
    )
    none = F.lit(None).cast(grouped.schema["homes"].dataType.elementType)
    paired = F.flatten(F.transform("homes", lambda h: F.transform("aways", lambda a: F.struct(h.alias("h"), a.alias("a")))))
    alone = F.concat(
        F.transform("homes", lambda h: F.struct(h.alias("h"), none.alias("a"))),
        F.transform("aways", lambda a: F.struct(none.alias("h"), a.alias("a"))),
    )
    both_sides = F.col("team_id").isNotNull() & (F.size("homes") > 0) & (F.size("aways") > 0)
    rows = grouped.select(F.col("season_id").alias("_season"), F.explode(F.when(both_sides, paired).otherwise(alone)).alias("p"))

    h, a = F.col("p.h"), F.col("p.a")
    has_h, has_a = h.isNotNull(), a.isNotNull()

    def m(side, present, name):
        c = side[name]
        return F.when(present, c).otherwise(F.lit(0).cast("bigint")) if fill_missing_side else c

    if fill_missing_side:
        keys = [F.coalesce(h[k], a[k]).alias(k) for k in ("season_id", "team_id", "team_name")]
        stamps = [F.greatest(h[k], a[k]).alias(k) for k in ("loaded_at", "created_at")]
    else:
        keys = [h[k].alias(k) for k in ("season_id", "team_id", "team_name")]
        stamps = [h[k].alias(k) for k in ("loaded_at", "created_at")]

    hg, hp, hw, hd, hl, hf, ha = (m(h, has_h, n) for n in ("games", "points", "win", "draw", "lose", "goals_for", "goals_against"))
    ag, ap, aw, ad, al, af, aa = (m(a, has_a, n) for n in ("games", "points", "win", "draw", "lose", "goals_for", "goals_against"))
    return rows.select(
        keys[0], keys[1], keys[2],
        (hg + ag).alias("total_games"),
        hg.alias("total_home_games"), hp.alias("total_home_points"),
        hf.alias("total_home_scores"), ha.alias("total_home_against"), (hf - ha).alias("home_goal_difference"),
        hw.alias("home_win"), hd.alias("home_draw"), hl.alias("home_lose"),
        ag.alias("total_away_games"), ap.alias("total_away_points"),
        af.alias("total_away_scores"), aa.alias("total_away_against"), (af - aa).alias("away_goal_difference"),
        aw.alias("away_win"), ad.alias("away_draw"), al.alias("away_lose"),
        (hw + aw).alias("total_win"), (hd + ad).alias("total_draw"), (hl + al).alias("total_lose"),
        (hf + af).alias("goal_scored"), (ha + aa).alias("goal_against"),
        ((hf + af) - (ha + aa)).alias("goal_difference"),
        (hp + ap).alias("total_points"),
        stamps[0], stamps[1],
        *([F.col("_season").alias("origin_season")] if keep_origin else []),
    )


def fact_standings(raw_matches: DataFrame, as_of: str | datetime = DEFAULT_AS_OF, fill_missing_side: bool = False) -> DataFrame:
    """League table per season with home, away and total records."""
    return standings_from_outcomes(match_outcomes(stg_matches(raw_matches, as_of)), fill_missing_side)


def standings_order(standings: DataFrame) -> DataFrame:
    """Season ascending (NULLs last), then points, goal difference and goals
    scored descending with NULLs first, then team id as a last tie-break."""
    return standings.orderBy(
        F.col("season_id").asc_nulls_last(),
        F.col("total_points").desc_nulls_first(),
        F.col("goal_difference").desc_nulls_first(),
        F.col("goal_scored").desc_nulls_first(),
        F.col("team_id").asc_nulls_last(),
    )


def standings_as_of(raw_matches: DataFrame, as_at: str | datetime, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The table as it stood at ``as_at``: only loads stamped at or before it."""
    cutoff = F.lit(as_at if isinstance(as_at, str) else as_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return fact_standings(raw_matches.where(F.col("loaded_at") <= cutoff), as_of)


def standings_positions(standings: DataFrame) -> DataFrame:
    """League position per season: 1..k without gaps or ties.

    Teams are numbered among those with equal points, after all teams with more
    points, so that no task has to order a whole season.
    """
    teams = standings.where(F.col("season_id").isNotNull() & F.col("team_id").isNotNull()).select(
        "season_id", "team_id", "team_name", "total_points", "goal_difference", "goal_scored"
    )
    above = Window.partitionBy("_season").orderBy(F.col("_points").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ahead = teams.groupBy(F.col("season_id").alias("_season"), F.col("total_points").alias("_points")).count()
    ahead = ahead.select("_season", "_points", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("_ahead"))
    equal = Window.partitionBy("season_id", "total_points").orderBy(
        F.col("goal_difference").desc_nulls_first(),
        F.col("goal_scored").desc_nulls_first(),
        F.col("team_id").asc_nulls_first(),
        F.col("team_name").asc_nulls_first(),
    )
    numbered = teams.withColumn("_place", F.row_number().over(equal))
    placed = numbered.join(ahead, (F.col("season_id") == F.col("_season")) & F.col("total_points").eqNullSafe(F.col("_points")))
    return placed.select(
        "season_id",
        (F.col("_ahead") + F.col("_place")).cast("int").alias("position"),
        "team_id", "team_name", "total_points", "goal_difference", "goal_scored",
    )


def standings_movement(from_positions: DataFrame, to_positions: DataFrame) -> DataFrame:
    """Change of position per (season, team id, name) between two moments.

    A team with several away spellings has several table rows; its best position counts.
    """
    keys = ["season_id", "team_id", "team_name"]
    f = from_positions.groupBy(*keys).agg(F.min("position").alias("from_position"))
    t = to_positions.groupBy(*keys).agg(F.min("position").alias("to_position"))
    moments = f.unionByName(t, allowMissingColumns=True)
    both = moments.groupBy(*keys).agg(F.max("from_position").alias("from_position"), F.max("to_position").alias("to_position"))
    return both.withColumn("moved", F.col("from_position") - F.col("to_position"))


def home_advantage(outcomes: DataFrame) -> DataFrame:
    """Share of all points that home sides won, per season."""
    totals = outcomes.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("home_team_points").cast("bigint").alias("home_points"),
        F.sum("away_team_points").cast("bigint").alias("away_points"),
    )
    return totals.withColumn("home_share", F.col("home_points") / (F.col("home_points") + F.col("away_points")))


RUNS = {"winning": ("W",), "unbeaten": ("W", "D"), "winless": ("D", "L"), "losing": ("L",)}


def longest_runs(outcomes: DataFrame) -> DataFrame:
    """Each team's longest run of every kind per season, with its first and last match.

    Within a kind, the matches that break runs are counted up to each match; the
    matches between two breaks share that number and form one run.
    """
    played = team_side_rows(outcomes.where(~F.coalesce(F.col("home_team_id") == F.col("away_team_id"), F.lit(False))))
    kinds = F.explode(F.array(*[F.struct(F.lit(run).alias("run"), F.col("result").isin(*kept).alias("kept")) for run, kept in RUNS.items()]))
    rows = played.select("season_id", "team_id", "match_id", "kickoff_at", kinds.alias("k")).select("*", "k.run", "k.kept")
    order = Window.partitionBy("season_id", "team_id", "run").orderBy(F.col("kickoff_at").asc_nulls_last(), F.col("match_id").asc_nulls_last())
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("breaks", F.sum(F.when(F.col("kept"), 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.where("kept").groupBy("season_id", "team_id", "run", "breaks").agg(
        F.count(F.lit(1)).alias("length"), F.min_by("match_id", "place").alias("first_match_id"), F.max_by("match_id", "place").alias("last_match_id")
    )
    best = F.max(F.struct("length", (-F.col("breaks")).alias("earliest"), "first_match_id", "last_match_id")).alias("best")
    return runs.groupBy("season_id", "team_id", "run").agg(best).select("season_id", "team_id", "run", "best.length", "best.first_match_id", "best.last_match_id")


def team_side_rows(outcomes: DataFrame) -> DataFrame:
    """One row per team and finished match: the team's own result, points and
    goals, from whichever side it played. Rows with a NULL team id are dropped."""
    home = outcomes.select(
        "season_id", "match_id", "matchweek", "kickoff_at",
        F.col("home_team_id").alias("team_id"), F.col("home_team_status").alias("result"),
        F.col("home_team_points").alias("points"),
        F.col("home_score_final").alias("goals_for"), F.col("away_score_final").alias("goals_against"),
    )
    away = outcomes.select(
        "season_id", "match_id", "matchweek", "kickoff_at",
        F.col("away_team_id").alias("team_id"), F.col("away_team_status").alias("result"),
        F.col("away_team_points").alias("points"),
        F.col("away_score_final").alias("goals_for"), F.col("home_score_final").alias("goals_against"),
    )
    return home.unionByName(away).where(F.col("team_id").isNotNull())


def standings_by_matchweek(outcomes: DataFrame) -> DataFrame:
    """Running table after each matchweek that occurs in a season.

    Per team and matchweek the results of that week are aggregated first,
    then a running sum over matchweeks gives the totals; each team's weeks
    are the season's distinct matchweeks from its first week on. Distinct-match counting stays exact because a match has a single
    matchweek: each (team, match) pair is counted in exactly one week.
    """
    rows = team_side_rows(outcomes).where(F.col("matchweek").isNotNull())
    # One row per (team, match) so a match a team plays on both sides counts once.
    per_match = rows.groupBy("season_id", "team_id", "matchweek", "match_id").agg(
        F.sum(F.when(F.col("result") == "W", 1).otherwise(0)).alias("wins"),
        F.sum(F.when(F.col("result") == "D", 1).otherwise(0)).alias("draws"),
        F.sum(F.when(F.col("result") == "L", 1).otherwise(0)).alias("losses"),
        F.sum("points").alias("points"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
    weekly = per_match.groupBy("season_id", "team_id", "matchweek").agg(
        F.count("match_id").alias("games"),
        F.sum("wins").alias("wins"), F.sum("draws").alias("draws"), F.sum("losses").alias("losses"),
        F.sum("points").alias("points"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).alias("goals_against"),
    )
    # The season's matchweeks as one short sorted list per season; each team
    # takes the weeks from its first one on.
    weeks = outcomes.where(F.col("matchweek").isNotNull()).groupBy("season_id").agg(
        F.array_sort(F.collect_set("matchweek")).alias("weeks")
    )
    first_week = weekly.groupBy("season_id", "team_id").agg(F.min("matchweek").alias("first_week"))
    grid = first_week.join(weeks, "season_id").select(
        "season_id", "team_id",
        F.explode(F.filter("weeks", lambda w: w >= F.col("first_week"))).alias("matchweek"),
    )
    measures = ["games", "wins", "draws", "losses", "points", "goals_for", "goals_against"]
    running = Window.partitionBy("season_id", "team_id").orderBy("matchweek").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = grid.join(weekly, ["season_id", "team_id", "matchweek"], "left")
    return filled.select(
        "season_id", "matchweek", "team_id",
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(running).cast("bigint").alias(m) for m in measures],
    )


def standings_invariants(standings: DataFrame) -> DataFrame:
    """Per season and law, rows checked and rows breaking the law."""
    measures = [c for c in STANDINGS_COLUMNS if c not in ("season_id", "team_id", "team_name", "loaded_at", "created_at")]
    complete = standings.where(F.col("season_id").isNotNull())
    for m in measures:
        complete = complete.where(F.col(m).isNotNull())
    laws = {
        "points": F.col("total_points") == 3 * F.col("total_win") + F.col("total_draw"),
        "games": F.col("total_games") == F.col("total_win") + F.col("total_draw") + F.col("total_lose"),
        "difference": F.col("goal_difference") == F.col("goal_scored") - F.col("goal_against"),
    }
    law_rows = F.array(*[F.struct(F.lit(name).alias("law"), ok.alias("ok")) for name, ok in laws.items()])
    return (
        complete.select("season_id", F.explode(law_rows).alias("l"))
        .groupBy("season_id", F.col("l.law").alias("law"))
        .agg(
            F.count(F.lit(1)).alias("rows_checked"),
            F.sum(F.when(F.col("l.ok"), 0).otherwise(1)).cast("bigint").alias("violations"),
        )
    )
