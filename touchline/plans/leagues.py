"""Leagues found from who plays whom: the competition behind each, and when its title was decided.

A league is the teams of one season linked by any chain of matches, named by its least team id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.ratings import team_components
from touchline.plans.standings import match_outcomes
from touchline.session import shared_dir
from touchline.sources.landed import listed_teams


def match_competitions(landed: DataFrame, stg: DataFrame) -> DataFrame:
    """(match_id, season_id, league, competition_id) of every current match.

    The competition is the one whose teams payloads, of any season, list most of the
    league's teams, and more than half of them; the smallest of equals. A match with one
    unknown side belongs to the other side's league, one with two to none.
    """
    shared_dir(stg.sparkSession)
    matches = stg.select("match_id", "season_id", "home_team_id", "away_team_id").checkpoint()
    linked = team_components(matches.where("home_team_id IS NOT NULL AND away_team_id IS NOT NULL"))
    teams = matches.select("season_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).where("team_id IS NOT NULL").distinct()
    teams = teams.join(linked, ["season_id", "team_id"], "left").select("season_id", "team_id", F.coalesce("component", "team_id").alias("league")).checkpoint()
    sizes = teams.groupBy("season_id", "league").agg(F.count("*").alias("teams"))
    listed = teams.join(listed_teams(landed).select("competition_id", "team_id").distinct(), "team_id").groupBy("season_id", "league", "competition_id").agg(F.count("*").alias("listed"))
    named = listed.join(sizes, ["season_id", "league"]).where("2 * listed > teams").groupBy("season_id", "league")
    named = named.agg(F.min(F.struct(-F.col("listed"), "competition_id"))["competition_id"].alias("competition_id"))
    # One side tells the league, since both are in the same.
    either = matches.withColumn("team_id", F.coalesce("home_team_id", "away_team_id"))
    return either.join(teams, ["season_id", "team_id"], "left").join(named, ["season_id", "league"], "left").select("match_id", "season_id", "league", "competition_id")


def title_decided(stg: DataFrame) -> DataFrame:
    """When each league's title was out of every other team's reach, and whose it was.

    The points a team has only grow, and the points it can still reach only fall. So
    whoever leads at the end is the only one who can have the title, and each rival is out
    of reach from one moment on; the last of these moments decides. That takes one short
    timeline per rival and no comparison of all teams at all times.
    """
    shared_dir(stg.sparkSession)
    matches = stg.where("home_team_id <> away_team_id").checkpoint()
    members = team_components(matches).withColumnRenamed("component", "league").checkpoint()
    sides = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    fixtures = matches.select("season_id", sides).groupBy("season_id", "team_id").agg(F.count("*").alias("fixtures"))

    def row(side: str, other: str):
        goals, against = (F.coalesce(F.col(f"{s}_score_final"), F.lit(0)) for s in (side, other))
        return F.struct(F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_team_points").alias("points"), (goals - against).alias("difference"), goals.alias("goals"))

    played = match_outcomes(matches).where("kickoff_at IS NOT NULL").select("season_id", "kickoff_at", F.explode(F.array(row("home", "away"), row("away", "home"))).alias("row"))
    played = played.select("season_id", "kickoff_at", "row.*").checkpoint()
    totals = played.groupBy("season_id", "team_id").agg(F.count("*").alias("played"), *[F.sum(c).alias(c) for c in ("points", "difference", "goals")])
    teams = members.join(fixtures, ["season_id", "team_id"]).join(totals, ["season_id", "team_id"], "left").fillna(0, ["played", "points", "difference", "goals"])
    standing = F.struct("points", "difference", "goals")
    teams = teams.select("season_id", "league", "team_id", "fixtures", (F.col("fixtures") - F.col("played")).alias("unplayed"), standing.alias("final")).checkpoint()
    leaders = teams.groupBy("season_id", "league").agg(F.max_by(F.struct("team_id", "fixtures", "unplayed", "final"), F.struct("final", "team_id")).alias("leader")).checkpoint()

    # Each step moves the leader's lead over what a rival can still reach.
    rivals = teams.join(leaders, ["season_id", "league"]).where("team_id <> leader.team_id").withColumnRenamed("team_id", "rival")
    won = played.select("season_id", F.col("team_id").alias("leading"), "kickoff_at", F.col("points").alias("step"))
    lost = played.select("season_id", F.col("team_id").alias("rival"), "kickoff_at", (3 - F.col("points")).alias("step"))
    led = rivals.withColumn("leading", F.col("leader.team_id"))
    columns = ["season_id", "league", "rival", "kickoff_at", "step"]
    steps = led.join(won, ["season_id", "leading"]).select(*columns).union(led.join(lost, ["season_id", "rival"]).select(*columns))
    so_far = Window.partitionBy("season_id", "league", "rival").orderBy("kickoff_at")
    leads = steps.withColumn("gained", F.sum("step").over(so_far)).join(rivals, ["season_id", "league", "rival"])
    beaten = F.min(F.when(F.col("gained") > 3 * F.col("fixtures"), F.col("kickoff_at")))
    level = F.max(F.when((F.col("unplayed") == 0) & (F.col("leader.unplayed") == 0) & (F.col("leader.final") > F.col("final")), F.col("kickoff_at")))
    out = leads.groupBy("season_id", "league", "rival").agg(F.coalesce(beaten, level).alias("out_at"))
    decided = rivals.select("season_id", "league", "rival").join(out, ["season_id", "league", "rival"], "left").groupBy("season_id", "league")
    decided = decided.agg(F.max("out_at").alias("decided_at"), F.count_if(F.col("out_at").isNull()).alias("open")).where("open = 0").join(leaders, ["season_id", "league"])
    own = decided.select("season_id", "league", "decided_at", "leader.team_id", "leader.fixtures").join(played, ["season_id", "team_id"]).where("kickoff_at <= decided_at")
    own = own.groupBy("season_id", "league", "team_id", "decided_at", "fixtures").agg(F.sum("points").alias("points"), F.count("*").alias("n"))
    return own.select("season_id", "league", "team_id", "decided_at", "points", (F.col("fixtures") - F.col("n")).alias("matches_left"))
