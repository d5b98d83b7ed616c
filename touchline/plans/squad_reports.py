"""Squad reports over the current squads (``stg_team_squad``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIONS = {"goalkeepers": "Goalkeeper", "defenders": "Defender", "midfielders": "Midfielder", "forwards": "Forward"}


def squad_size(squad: DataFrame) -> DataFrame:
    """Distinct players per team-season, with loan players and positions."""
    player = F.col("player_id")
    return squad.groupBy("season_id", "team_id").agg(
        F.count_distinct(player).alias("players"),
        F.count_distinct(F.when(F.col("is_loan") == 1, player)).alias("loan_players"),
        *[F.count_distinct(F.when(F.col("position") == p, player)).alias(name) for name, p in POSITIONS.items()],
        F.max("loaded_at").alias("snapshot_loaded_at"),
    )


def player_age_profile(squad: DataFrame) -> DataFrame:
    """Whole-year ages on 1 August of the season year, per team-season."""
    born = F.col("birth_date")
    after_cutoff = (F.month(born) > 8) | ((F.month(born) == 8) & (F.dayofmonth(born) > 1))
    age = (F.col("season_id").cast("int") - F.year(born) - F.when(after_cutoff, 1).otherwise(0)).cast("int")
    people = (
        squad.where(F.col("player_id").isNotNull() & F.col("birth_date").isNotNull())
        .select("season_id", "team_id", "player_id", "birth_date")
        .distinct()
        .withColumn("age", age)
    )
    return people.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("avg_age"),
    )


def player_movements(squad: DataFrame) -> DataFrame:
    """Players whose squad team changes from one season to the next."""
    stints = (
        squad.where(F.col("player_id").isNotNull())
        .select("player_id", F.col("season_id").cast("int").alias("season"), "season_id", "team_id")
        .distinct()
    )
    before = stints.select("player_id", F.col("season").alias("y"), F.col("season_id").alias("from_season"),
                           F.col("team_id").alias("from_team_id"))
    after = stints.select("player_id", (F.col("season") - 1).alias("y"), F.col("season_id").alias("to_season"),
                          F.col("team_id").alias("to_team_id"))
    return (
        before.join(after, ["player_id", "y"])
        .where(~F.col("from_team_id").eqNullSafe(F.col("to_team_id")))
        .select("player_id", "from_season", "from_team_id", "to_season", "to_team_id")
    )


def loan_players(squad: DataFrame, team_id: str = "3") -> DataFrame:
    """One team's players flagged as on loan, in every season."""
    return squad.where((F.col("team_id") == F.lit(team_id)) & (F.col("is_loan") == 1)).select(
        "season_id", "team_id", "player_id", "display_name", "position", "is_loan"
    )


def duplicate_shirt_numbers(squad: DataFrame) -> DataFrame:
    """Shirt numbers held by more than one distinct player of a current squad."""
    grouped = (
        squad.where(F.col("shirt_num").isNotNull() & F.col("player_id").isNotNull())
        .groupBy("season_id", "team_id", "shirt_num")
        .agg(F.array_sort(F.collect_set("player_id")).alias("players"))
    )
    return grouped.where(F.size("players") > 1)


def squad_orphans(squad: DataFrame, teams: DataFrame) -> DataFrame:
    """Current squads whose team-season has no current team row."""
    sizes = squad.groupBy("season_id", "team_id").agg(F.count(F.lit(1)).alias("players"))
    return sizes.join(teams.select("season_id", "team_id"), ["season_id", "team_id"], "left_anti")


def team_season_profile(standings: DataFrame, teams: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per standings row with stadium and squad size, for dashboards."""
    keys = ["season_id", "team_id"]
    base = standings.where(F.col("season_id").isNotNull() & F.col("team_id").isNotNull()).select(
        *keys, "team_name", "total_points", "goal_difference"
    )
    stadium = teams.select(*keys, "stadium_name", "city", "capacity")
    squad = sizes.select(*keys, "players")
    return base.join(stadium, keys, "left").join(squad, keys, "left").select(
        *keys, "team_name", "total_points", "goal_difference", "stadium_name", "city", "capacity", "players"
    )


def age_and_points(age_profile: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Mean squad age against points per game, per team-season.

    ``team_rows`` holds one row per team and finished match (its own points);
    teams are matched by id, so spellings do not split them. Both sides are
    aggregated per team-season before they meet.
    """
    results = team_rows.groupBy("season_id", "team_id").agg(
        F.count_distinct("match_id").alias("games"), F.sum("points").cast("bigint").alias("points")
    )
    return age_profile.select("season_id", "team_id", "players", "avg_age").join(
        results, ["season_id", "team_id"]
    ).select(
        "season_id", "team_id", "players", "avg_age", "games",
        (F.col("points") / F.col("games")).alias("points_per_game"),
    )
