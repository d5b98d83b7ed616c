"""What the feeds still owe: requests without rows, and fixtures missing or doubled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans import staging
from touchline.sources import landed as L

REQUEST = ["feed", "competition_id", "season_id", "team_id", "matchweek"]
LEAGUE = ["competition_id", "season_id"]


def _request(feed: str, team_id: str = "null", matchweek: str = "null") -> list[str]:
    """Select list of an expected request; the fields its feed does not use are null."""
    return [f"'{feed}' AS feed", *LEAGUE, f"cast({team_id} AS string) AS team_id", f"cast({matchweek} AS int) AS matchweek"]


def refetch_list(landed: DataFrame, most_weeks: int = 38) -> DataFrame:
    """Requests that no response has served, with the reason and the attempts so far.

    Each landed league should have its teams, a squad for every listed team and
    every matchweek up to the latest landed one. A response serves its request
    if it is usable and lists at least one object.
    """
    sent = L.parse_envelope(landed.where(F.col("feed").isin("teams", "squad", "matches")))
    listed = L.objects(F.when(F.col("feed") == "squad", F.col("envelope.players")).otherwise(F.col("envelope.data")))
    usable = F.col("reason").isNull()
    served = usable & F.coalesce(F.size(listed) > 0, F.lit(False))
    answers = sent.select(*REQUEST, F.lit(1).alias("attempt"), usable.alias("usable"), served.alias("served"), "fetched_at")

    leagues = landed.groupBy(*LEAGUE).agg(F.max(F.when(F.col("feed") == "matches", F.col("matchweek"))).alias("last_week"))
    weeks = leagues.where("last_week >= 1").withColumn("week", F.explode(F.sequence(F.lit(1), F.least("last_week", F.lit(most_weeks)))))
    expected = (
        leagues.selectExpr(*_request("teams"))
        .unionByName(L.listed_teams(landed).selectExpr(*_request("squad", team_id="team_id")))
        .unionByName(weeks.selectExpr(*_request("matches", matchweek="week")))
    )
    requests = answers.unionByName(expected.withColumns({"attempt": F.lit(0), "usable": F.lit(False), "served": F.lit(False)}), allowMissingColumns=True)
    judged = requests.groupBy(*REQUEST).agg(
        F.sum("attempt").alias("attempts"), F.max("usable").alias("usable"), F.max("served").alias("served"), F.max("fetched_at").alias("last_fetched_at")
    )
    reason = F.when(F.col("attempts") == 0, "missing").when(~F.col("usable"), "failed").otherwise("empty")
    return judged.where(~F.col("served")).select(*REQUEST, reason.alias("reason"), "attempts", "last_fetched_at")


def fixture_check(landed: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Ordered pairs of a league's teams that do not have exactly one match in the season.

    The pairs of a league are its fixture list, so they number as many as its matches should.
    """
    teams = L.listed_teams(landed)
    guests = teams.withColumnRenamed("team_id", "away_team_id")
    pairs = teams.withColumnRenamed("team_id", "home_team_id").join(guests, LEAGUE).where("home_team_id <> away_team_id")
    sides = ["season_id", "home_team_id", "away_team_id"]
    played = staging.current_matches(raw_matches).groupBy(*sides).agg(F.array_sort(F.collect_set("match_id")).alias("match_ids"))
    matched = pairs.join(played, sides, "left").withColumn("match_ids", F.coalesce("match_ids", F.array().cast("array<string>")))
    matches = F.size("match_ids").cast("bigint")
    return matched.where(matches != 1).select(*LEAGUE, "home_team_id", "away_team_id", matches.alias("matches"), "match_ids")
