"""Change history in the raw tables: corrections, withdrawn results, squad
turnover, versioned team attributes and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.dedup import first_row_per_key
from touchline.operators.sequence import with_previous
from touchline.plans.pipeline import aside
from touchline.plans.staging import MATCH_KEYS, TEAM_KEYS, current_matches

TEAM_ATTRIBUTES = ["team_name", "short_name", "abbreviation", "stadium_name", "city", "capacity", "country"]


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def match_corrections(raw_matches: DataFrame) -> DataFrame:
    """Every change of status or final score between consecutive loads of a match."""
    per_load = first_row_per_key(raw_matches, [*MATCH_KEYS, "loaded_at"]).select(
        *MATCH_KEYS, "loaded_at", "status", "home_score", "away_score"
    )
    seq = with_previous(per_load, MATCH_KEYS, "loaded_at", ["status", "home_score", "away_score"])
    changed = (
        _differs("status", "previous_status")
        | _differs("home_score", "previous_home_score")
        | _differs("away_score", "previous_away_score")
    )
    return seq.where(F.col("has_previous") & changed).select(
        "match_id", "season_id", "previous_loaded_at", "loaded_at", "previous_status", "status",
        "previous_home_score", "home_score", "previous_away_score", "away_score",
    )


def withdrawn_results(raw_matches: DataFrame) -> DataFrame:
    """Matches once reported FullTime whose current row no longer is."""
    fulltime = (
        raw_matches.where(F.col("status") == "FullTime")
        .groupBy(*MATCH_KEYS)
        .agg(F.max("loaded_at").alias("last_fulltime_loaded_at"))
    )
    current = current_matches(raw_matches).where(~F.col("status").eqNullSafe("FullTime")).select(
        *MATCH_KEYS,
        F.col("status").alias("current_status"),
        F.col("result_type").alias("current_result_type"),
        F.col("loaded_at").alias("current_loaded_at"),
    )
    cond = [fulltime[k].eqNullSafe(current[k]) for k in MATCH_KEYS]
    return fulltime.join(current, cond).select(
        fulltime["match_id"], fulltime["season_id"], "last_fulltime_loaded_at",
        "current_status", "current_result_type", "current_loaded_at",
    )


def squad_turnover(raw_players: DataFrame) -> DataFrame:
    """Players joining and leaving each team-season between consecutive squad loads."""
    members = raw_players.where(F.col("loaded_at").isNotNull()).select(*TEAM_KEYS, "loaded_at", "player_id")
    snapshots = members.select(*TEAM_KEYS, "loaded_at").distinct()
    order = Window.partitionBy(*TEAM_KEYS).orderBy("loaded_at")
    links = snapshots.select(
        *TEAM_KEYS, "loaded_at", F.lag("loaded_at").over(order).alias("previous_loaded_at")
    ).where(F.col("previous_loaded_at").isNotNull())
    players = members.where(F.col("player_id").isNotNull()).distinct()
    later = links.join(players, [*TEAM_KEYS, "loaded_at"])
    earlier = links.join(
        players.withColumnRenamed("loaded_at", "previous_loaded_at"), [*TEAM_KEYS, "previous_loaded_at"]
    )
    keys = [*TEAM_KEYS, "loaded_at", "previous_loaded_at", "player_id"]
    joined = later.select(*keys).join(earlier.select(*keys), keys, "left_anti").withColumn("change", F.lit("joined"))
    left = earlier.select(*keys).join(later.select(*keys), keys, "left_anti").withColumn("change", F.lit("left"))
    return joined.unionByName(left).select("team_id", "season_id", "loaded_at", "player_id", "previous_loaded_at", "change")


def team_history(raw_teams: DataFrame) -> DataFrame:
    """Versions of each team-season's attributes: a new one whenever any changes."""
    per_load = first_row_per_key(raw_teams.where(F.col("loaded_at").isNotNull()), [*TEAM_KEYS, "loaded_at"])
    order = Window.partitionBy(*TEAM_KEYS).orderBy("loaded_at")
    prev = F.lag(F.struct(*TEAM_ATTRIBUTES)).over(order)
    current = F.struct(*TEAM_ATTRIBUTES)
    starts = per_load.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(current)
    )
    versions = Window.partitionBy(*TEAM_KEYS).orderBy("loaded_at")
    return starts.select(
        *TEAM_KEYS, *TEAM_ATTRIBUTES,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(versions).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULLs equal.

    Only rows whose hash occurs more than once are compared; the others are distinct and stay where they are.
    """
    row_hash = F.xxhash64(*df.columns)
    repeated = df.select(row_hash.alias("_hash")).groupBy("_hash").count().where("count > 1").select("_hash")
    # Stored first, so that Spark knows whether they are few enough to send to all tasks.
    repeated = aside(repeated, "repeated-rows")
    hashed = df.withColumn("_hash", row_hash)
    alone, alike = (hashed.join(repeated, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return alone.union(alike.distinct())
