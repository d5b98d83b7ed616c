"""What a match looked like to its teams on the day: how crowded their calendar was, and whom they had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def match_sides(matches: DataFrame) -> DataFrame:
    """Two rows per match, one for each side's team."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_team_id").alias("team_id")) for side in ("home", "away")])
    return matches.select("match_id", "season_id", "kickoff_at", F.explode(sides).alias("of")).select("match_id", "season_id", "of.side", "of.team_id", "kickoff_at")


def fixture_congestion(matches: DataFrame) -> DataFrame:
    """Each team's matches in the seven days before every match, and its hours of rest.

    A match a whole week before doesn't count, nor do matches at the same time.
    """
    sides = match_sides(matches).where("kickoff_at IS NOT NULL AND team_id IS NOT NULL").withColumn("at", F.unix_micros(F.col("kickoff_at").cast("timestamp")))
    # A team listed on both sides has one match, not two, so its second row counts for nothing.
    once = F.row_number().over(Window.partitionBy("team_id", "match_id", "season_id").orderBy("side")) == 1
    counted = sides.withColumn("one", once.cast("long"))
    team = Window.partitionBy("team_id").orderBy("at")
    week, earlier = team.rangeBetween(1 - _WEEK_MICROS, -1), team.rangeBetween(Window.unboundedPreceding, -1)
    rest = (F.col("at") - F.max("at").over(earlier)) / 3_600_000_000
    return counted.select("match_id", "season_id", "side", "team_id", "kickoff_at", F.coalesce(F.sum("one").over(week), F.lit(0)).alias("matches_before"), rest.alias("rest_hours"))


def squad_at_kickoff(matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """The squad that each side had when its match kicked off: that of the newest load before.

    Loads and kickoffs of a team-season are put in one order, in which every kickoff sees the last load before it.
    """
    sides = match_sides(matches)
    squads = raw_players.select(F.col("season_id").cast("string").alias("season_id"), "team_id", "loaded_at", "player_id").where("loaded_at IS NOT NULL")
    players = squads.groupBy("season_id", "team_id", "loaded_at").agg(F.array_sort(F.collect_set("player_id")).alias("player_ids"))
    # At the same moment kickoffs come first, since a squad counts only if it was loaded earlier.
    events = sides.withColumns({"at": F.col("kickoff_at"), "load": F.lit(False)}).unionByName(
        players.select("season_id", "team_id", F.col("loaded_at").alias("at"), F.lit(True).alias("load"), F.struct("loaded_at", "player_ids").alias("squad")), allowMissingColumns=True
    )
    before = Window.partitionBy("season_id", "team_id").orderBy("at", "load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("team_id").isNotNull() & F.col("kickoff_at").isNotNull(), F.last("squad", ignorenulls=True).over(before))
    seen = events.withColumn("seen", known).where("NOT load")
    none = F.array().cast("array<string>")
    return seen.select("match_id", "season_id", "side", "team_id", "kickoff_at", F.col("seen.loaded_at").alias("squad_loaded_at"), F.coalesce("seen.player_ids", none).alias("player_ids"))
