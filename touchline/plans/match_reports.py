"""Season and team reports over the current matches.

Every report starts from ``stg_matches`` (one current row per match and
season) or from ``match_outcomes``; aggregation happens before any join, so
joins only meet small per-team or per-season frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.staging import finished
from touchline.plans.standings import team_side_rows

HOUR_MICROS = 3_600_000_000


def _not(status_value: str):
    """status differs from ``status_value``; a NULL status counts as different."""
    return ~F.col("status").eqNullSafe(status_value)


def season_summary(stg: DataFrame) -> DataFrame:
    """Matches, goals, home wins, draws, away wins and mean attendance per season."""
    h, a = F.col("home_score_final"), F.col("away_score_final")
    agg = finished(stg).groupBy("season_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum(h).alias("_hg"),
        F.sum(a).alias("_ag"),
        F.sum(F.when(h > a, 1).otherwise(0)).cast("bigint").alias("home_wins"),
        F.sum(F.when(h == a, 1).otherwise(0)).cast("bigint").alias("draws"),
        F.sum(F.when((h > a) | (h == a), 0).otherwise(1)).cast("bigint").alias("away_wins"),
        F.avg("attendance").alias("avg_attendance"),
    )
    goals = F.when(F.col("_hg").isNull() & F.col("_ag").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("_hg"), F.lit(0)) + F.coalesce(F.col("_ag"), F.lit(0))
    )
    return agg.select("season_id", "matches", goals.cast("bigint").alias("goals"), "home_wins", "draws", "away_wins", "avg_attendance")


def scoreline_counts(stg: DataFrame) -> DataFrame:
    """How often each final scoreline occurs per season, with its share."""
    scored = finished(stg).where(F.col("home_score_final").isNotNull() & F.col("away_score_final").isNotNull())
    counts = scored.groupBy("season_id", "home_score_final", "away_score_final").agg(
        F.count_distinct("match_id").alias("matches")
    )
    # Each current match has exactly one scoreline, so the season total is the
    # sum over its scorelines: a window over the small aggregate, no rescan.
    season_total = F.sum("matches").over(Window.partitionBy("season_id"))
    return counts.withColumn("share", F.col("matches") / season_total)


def halftime_fulltime(stg: DataFrame) -> DataFrame:
    """Half-time against full-time result (H, D, A) combinations per season."""
    cols = ["home_score_halftime", "away_score_halftime", "home_score_final", "away_score_final"]
    rows = finished(stg)
    for c in cols:
        rows = rows.where(F.col(c).isNotNull())

    def hda(home: str, away: str):
        return F.when(F.col(home) > F.col(away), "H").when(F.col(home) == F.col(away), "D").otherwise("A")

    return (
        rows.select(
            "season_id", "match_id",
            hda("home_score_halftime", "away_score_halftime").alias("ht"),
            hda("home_score_final", "away_score_final").alias("ft"),
        )
        .groupBy("season_id", "ht", "ft")
        .agg(F.count_distinct("match_id").alias("matches"))
    )


def top_attendance(stg: DataFrame, k: int = 10) -> DataFrame:
    """The k best attended finished matches of each season, ranked 1..k."""
    window = Window.partitionBy("season_id").orderBy(F.col("attendance").desc(), F.col("match_id").asc_nulls_first())
    return (
        finished(stg)
        .where(F.col("attendance").isNotNull())
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("season_id", "rank", "match_id", "home_team", "away_team", "attendance")
    )


def postponed_fixtures(stg: DataFrame) -> DataFrame:
    """Current matches marked postponed and not played."""
    return stg.where((F.col("result_type") == "Postponed") & _not("FullTime")).select(
        "match_id", "season_id", "matchweek", "kickoff_at", "home_team_id", "away_team_id", "loaded_at"
    )


def stale_unfinished(stg: DataFrame, grace_hours: float = 3) -> DataFrame:
    """Current matches still unfinished well after kickoff, as of their latest load."""
    late_micros = F.expr("timestampdiff(MICROSECOND, kickoff_at, loaded_at)")
    return (
        stg.where(F.col("kickoff_at").isNotNull() & F.col("loaded_at").isNotNull() & _not("FullTime"))
        .where(late_micros > F.lit(grace_hours * HOUR_MICROS))
        .select(
            "match_id", "season_id", "status", "result_type", "kickoff_at", "loaded_at",
            (late_micros / F.lit(float(HOUR_MICROS))).alias("hours_late"),
        )
    )


def _sides(stg: DataFrame, *extra: str) -> DataFrame:
    """Both sides of every current match as (season_id, match_id, side, team_id, team, ...)."""
    def side(name: str) -> DataFrame:
        return stg.select(
            "season_id", "match_id", F.lit(name).alias("side"),
            F.col(f"{name}_team_id").alias("team_id"), F.col(f"{name}_team").alias("team"),
            *[F.col(f"{name}_{e}").alias(e) for e in extra],
        )
    return side("home").unionByName(side("away"))


def discipline_table(stg: DataFrame) -> DataFrame:
    """Red cards per team and season over matches that have kicked off."""
    return (
        _sides(stg.where(_not("PreMatch")), "redcards")
        .where(F.col("team_id").isNotNull())
        .groupBy("season_id", "team_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.coalesce(F.sum("redcards"), F.lit(0)).cast("bigint").alias("red_cards"),
        )
    )


def name_variants(stg: DataFrame) -> DataFrame:
    """Teams spelt more than one way within a season across the current matches."""
    sides = _sides(stg).where(F.col("team_id").isNotNull())
    grouped = sides.groupBy("season_id", "team_id").agg(
        F.array_sort(F.collect_set("team")).alias("names"),
        F.count_distinct(F.when(F.col("side") == "home", F.col("team"))).alias("home_names"),
        F.count_distinct(F.when(F.col("side") == "away", F.col("team"))).alias("away_names"),
    )
    return grouped.where(F.size("names") > 1)


def orphan_match_teams(stg: DataFrame, teams: DataFrame) -> DataFrame:
    """Team ids of current matches with no current team row for the season."""
    sides = _sides(stg).where(F.col("team_id").isNotNull())
    per_side = sides.groupBy("season_id", "team_id", "side").agg(F.count_distinct("match_id").alias("matches"))
    return per_side.join(teams.select("season_id", "team_id"), ["season_id", "team_id"], "left_anti")


def stadium_utilisation(stg: DataFrame, teams: DataFrame) -> DataFrame:
    """Mean share of stadium capacity filled per home team and season.

    Matches are aggregated per home team before meeting the team table, so the
    join sees one row per team-season on each side.
    """
    per_team = (
        finished(stg)
        .where(F.col("attendance").isNotNull() & F.col("home_team_id").isNotNull())
        .groupBy("season_id", F.col("home_team_id").alias("team_id"))
        .agg(F.count_distinct("match_id").alias("matches"), F.avg("attendance").alias("avg_attendance"))
    )
    capacity = teams.where(F.col("capacity").isNotNull() & (F.col("capacity") != 0)).select("season_id", "team_id", "capacity")
    return per_team.join(capacity, ["season_id", "team_id"]).select(
        "season_id", "team_id", "matches", "avg_attendance", "capacity",
        (F.col("avg_attendance") / F.col("capacity")).alias("utilisation"),
    )


def head_to_head(outcomes: DataFrame) -> DataFrame:
    """Record between each unordered pair of teams per season."""
    rows = outcomes.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    home_is_a = F.col("home_team_id") <= F.col("away_team_id")
    team_a = F.when(home_is_a, F.col("home_team_id")).otherwise(F.col("away_team_id"))
    team_b = F.when(home_is_a, F.col("away_team_id")).otherwise(F.col("home_team_id"))
    a_result = F.when(home_is_a, F.col("home_team_status")).otherwise(F.col("away_team_status"))
    a_goals = F.when(home_is_a, F.col("home_score_final")).otherwise(F.col("away_score_final"))
    b_goals = F.when(home_is_a, F.col("away_score_final")).otherwise(F.col("home_score_final"))
    return rows.groupBy("season_id", team_a.alias("team_a"), team_b.alias("team_b")).agg(
        F.count_distinct("match_id").alias("games"),
        F.sum(F.when(a_result == "W", 1).otherwise(0)).cast("bigint").alias("a_wins"),
        F.sum(F.when(a_result == "D", 1).otherwise(0)).cast("bigint").alias("draws"),
        F.sum(F.when(a_result == "L", 1).otherwise(0)).cast("bigint").alias("b_wins"),
        F.coalesce(F.sum(a_goals), F.lit(0)).cast("bigint").alias("a_goals"),
        F.coalesce(F.sum(b_goals), F.lit(0)).cast("bigint").alias("b_goals"),
    )


def team_form(outcomes: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last results per season, newest first, as a W/D/L string."""
    window = Window.partitionBy("season_id", "team_id").orderBy(
        F.col("kickoff_at").desc_nulls_last(), F.col("match_id").desc_nulls_last()
    )
    recent = team_side_rows(outcomes).withColumn("n", F.row_number().over(window)).where(F.col("n") <= last)
    ordered = F.array_sort(F.collect_list(F.struct("n", "result")))
    return recent.groupBy("season_id", "team_id").agg(
        F.array_join(F.transform(ordered, lambda s: s["result"]), "").alias("form"),
        F.sum("points").cast("bigint").alias("points_last5"),
    )


def preview_rows(stg: DataFrame, n: int = 20) -> DataFrame:
    """The first n current matches by kickoff, match id and season."""
    return (
        stg.orderBy(F.col("kickoff_at").asc_nulls_last(), F.col("match_id").asc_nulls_last(), F.col("season_id").asc_nulls_last())
        .limit(n)
        .select("match_id", "season_id", "matchweek", "kickoff_at", "home_team", "away_team", "status",
                "home_score_final", "away_score_final")
    )


def attendance_by_kickoff_slot(stg: DataFrame) -> DataFrame:
    """Crowds per season, weekday (1 Sunday .. 7 Saturday) and kickoff hour of
    finished current matches: matches, mean attendance and the slot's share
    of the season's total attendance."""
    rows = finished(stg).where(F.col("attendance").isNotNull() & F.col("kickoff_at").isNotNull())
    slots = rows.groupBy(
        "season_id", F.dayofweek("kickoff_at").alias("weekday"), F.hour("kickoff_at").alias("kickoff_hour")
    ).agg(
        F.count_distinct("match_id").alias("matches"),
        F.avg("attendance").alias("avg_attendance"),
        F.sum("attendance").cast("bigint").alias("_total"),
    )
    season_total = F.sum("_total").over(Window.partitionBy("season_id"))
    return slots.withColumn("attendance_share", F.col("_total") / season_total).drop("_total")
