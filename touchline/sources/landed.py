"""Landed API responses: validation, quarantine and flattening into raw rows.

A response is usable when its HTTP status is 200 and its body parses as a JSON
object. Parsing happens in two steps, both with declared schemas:

1. The envelope is read with every top-level field as text, so only a
   syntactically broken body (truncated, HTML, an array or a scalar) is
   marked corrupt; a usable body whose fields are odd still yields rows.
2. The record array is read as an array of texts, elements that are no objects
   are dropped, and each one left is parsed with leaves read as text and typed
   afterwards with ``try_cast``; ids that arrive as JSON numbers become their
   integer digits.

Season, competition, team and matchweek of a request come from the envelope
row, never from the body. Payloads are never shuffled: every step is a
narrow projection or an ``explode``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import DEFAULT_LOADED_AT, run_stamp

CORRUPT = "_corrupt"
ENVELOPE_SCHEMA = f"struct<data:string, team:string, players:string, {CORRUPT}:string>"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TEAM_ELEMENT = "struct<id:string, name:string, shortName:string, abbr:string, stadium:struct<name:string, city:string, capacity:string, country:string>>"
PLAYER_ELEMENT = (
    "struct<id:string, name:struct<display:string, first:string, last:string>, position:string, shirtNum:string, "
    "dates:struct<birth:string, joinedClub:string>, country:struct<country:string>, height:string, weight:string, "
    "preferredFoot:string, loan:string>"
)
SIDE = "struct<id:string, name:string, abbr:string, halfTimeScore:string, score:string, redCards:string>"
MATCH_ELEMENT = (
    "struct<matchId:string, matchWeek:string, kickoff:string, period:string, resultType:string, ground:string, "
    f"attendance:string, homeTeam:{SIDE}, awayTeam:{SIDE}>"
)
# Read as numbers, ids that are JSON texts are null, which tells the two apart.
NUMERIC_IDS = "struct<id:double, matchId:double, homeTeam:struct<id:double>, awayTeam:struct<id:double>>"


def parse_envelope(landed: DataFrame) -> DataFrame:
    """Add ``envelope`` (the parsed top level) and ``reason`` (NULL when usable,
    else 'http_status' or 'unparseable'). Responses that have both stay as they are,
    so a run can parse every body once and store the result."""
    if {"envelope", "reason"} <= set(landed.columns):
        return landed
    env = F.from_json(F.col("body"), ENVELOPE_SCHEMA, PARSE_OPTIONS)
    # Within an array, a body with anything after its object gives more elements or none.
    parts = F.from_json(F.concat(F.lit("["), "body", F.lit(',"end"]')), "array<string>", STRICT_OPTIONS)
    one_object = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "end") & F.get(parts, F.lit(0)).startswith("{")
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
        .when(F.col("envelope").isNull() | F.col(f"envelope.{CORRUPT}").isNotNull() | ~F.coalesce(one_object, F.lit(False)), F.lit("unparseable"))
    )
    return landed.withColumn("envelope", env).withColumn("reason", reason)


def payload_quarantine(landed: DataFrame) -> DataFrame:
    """Rejected responses, one row each, with the reason."""
    return parse_envelope(landed).where(F.col("reason").isNotNull()).select("response_id", "feed", "http_status", "reason")


def usable(landed: DataFrame, feed: str | None = None) -> DataFrame:
    """Responses whose status is 200 and whose body is a JSON object."""
    parsed = parse_envelope(landed).where(F.col("reason").isNull())
    return parsed.where(F.col("feed") == feed) if feed else parsed


def id_text(path: str) -> Column:
    """The id at ``path`` of an element: text as it stands, a JSON number as its integer digits."""
    text = F.col(f"e.{path}")
    return F.when(F.col(f"numbers.{path}").isNotNull(), F.coalesce(text.try_cast("decimal(38,0)").cast("string"), text)).otherwise(text)


def as_double(c: Column) -> Column:
    return c.try_cast("double")


def as_long(c: Column) -> Column:
    d = c.try_cast("double")
    return F.when(d == F.floor(d), d.cast("bigint"))


def loan_flag(c: Column) -> Column:
    """1 for true or 1, 0 for false or 0, NULL otherwise."""
    v = F.lower(F.trim(c))
    return F.when(v.isin("true", "1", "1.0"), 1).when(v.isin("false", "0", "0.0"), 0).cast("int")


def objects(text: Column) -> Column:
    """The objects in a JSON array, each as text; other elements are left out.

    Read as texts, an object and a text that looks like one are the same. So where
    the array holds a text that begins like an object, the elements' types are looked up.
    """
    items = F.from_json(text, "array<string>")
    are_objects = F.transform(F.try_parse_json(text).cast("array<variant>"), lambda item: F.schema_of_variant(item).startswith("OBJECT"))
    typed = F.filter(F.zip_with(items, are_objects, lambda item, is_object: F.when(is_object, item)), lambda item: item.isNotNull())
    return F.when(F.contains(text, F.lit('"{')), typed).otherwise(F.filter(items, lambda item: item.startswith("{")))


def _elements(payloads: DataFrame, field: str, element_schema: str) -> DataFrame:
    """One row per object element of the array held in envelope field ``field``."""
    exploded = payloads.select("*", F.explode(objects(F.col(f"envelope.{field}"))).alias("_item"))
    return exploded.withColumn("e", F.from_json(F.col("_item"), element_schema)).withColumn("numbers", F.from_json(F.col("_item"), NUMERIC_IDS))


def flatten_teams(landed: DataFrame, loaded_at: str | datetime | None = DEFAULT_LOADED_AT) -> DataFrame:
    """One raw team row per team listed in a usable teams payload."""
    rows = _elements(usable(landed, "teams"), "data", TEAM_ELEMENT)
    out = rows.select(
        id_text("id").alias("team_id"),
        F.col("season_id").cast("bigint").alias("season_id"),
        F.col("e.name").alias("team_name"),
        F.col("e.shortName").alias("short_name"),
        F.col("e.abbr").alias("abbreviation"),
        F.col("e.stadium.name").alias("stadium_name"),
        F.col("e.stadium.city").alias("city"),
        as_double(F.col("e.stadium.capacity")).alias("capacity"),
        F.col("e.stadium.country").alias("country"),
    )
    return out if loaded_at is None else out.withColumn("loaded_at", run_stamp(loaded_at))


def flatten_squads(landed: DataFrame, loaded_at: str | datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """One raw player row per player of a usable squad payload."""
    payloads = usable(landed, "squad").withColumn(
        "_team", F.from_json(F.col("envelope.team"), "struct<name:string>")
    )
    rows = _elements(payloads, "players", PLAYER_ELEMENT)
    return rows.select(
        F.col("team_id"),
        F.col("season_id").cast("bigint").alias("season_id"),
        F.col("_team.name").alias("team_name"),
        id_text("id").alias("player_id"),
        F.col("e.name.display").alias("display_name"),
        F.col("e.name.first").alias("first_name"),
        F.col("e.name.last").alias("last_name"),
        F.col("e.position").alias("position"),
        as_double(F.col("e.shirtNum")).alias("shirt_num"),
        F.col("e.dates.birth").alias("birth_date"),
        F.col("e.dates.joinedClub").alias("joined_club"),
        F.col("e.country.country").alias("nationality"),
        as_double(F.col("e.height")).alias("height_cm"),
        as_double(F.col("e.weight")).alias("weight_kg"),
        F.col("e.preferredFoot").alias("preferred_foot"),
        loan_flag(F.col("e.loan")).alias("is_loan"),
        run_stamp(loaded_at).alias("loaded_at"),
    )


def _side(prefix: str, side: str, finished: Column) -> list[Column]:
    s = f"e.{side}"
    return [
        F.col(f"{s}.name").alias(f"{prefix}_team"),
        id_text(f"{side}.id").alias(f"{prefix}_team_id"),
        F.col(f"{s}.abbr").alias(f"{prefix}_abbr"),
        as_double(F.col(f"{s}.halfTimeScore")).alias(f"{prefix}_score_ht"),
        F.when(finished, as_double(F.col(f"{s}.score"))).alias(f"{prefix}_score"),
        as_double(F.col(f"{s}.redCards")).alias(f"{prefix}_redcard"),
    ]


def flatten_matches(landed: DataFrame, loaded_at: str | datetime | Column = DEFAULT_LOADED_AT) -> DataFrame:
    """One raw match row per match of a usable matches payload; final scores
    are masked unless the period is exactly FullTime."""
    rows = _elements(usable(landed, "matches"), "data", MATCH_ELEMENT)
    finished = F.coalesce(F.col("e.period") == "FullTime", F.lit(False))
    stamp = loaded_at if isinstance(loaded_at, Column) else run_stamp(loaded_at)
    return rows.select(
        id_text("matchId").alias("match_id"),
        F.col("season_id").cast("bigint").alias("season_id"),
        as_long(F.col("e.matchWeek")).alias("matchweek"),
        F.col("e.kickoff").alias("kickoff"),
        F.col("e.period").alias("status"),
        F.col("e.resultType").alias("result_type"),
        F.col("e.ground").alias("ground"),
        *_side("home", "homeTeam", finished),
        *_side("away", "awayTeam", finished),
        as_double(F.col("e.attendance")).alias("attendance"),
        stamp.alias("loaded_at"),
    )


def distinct_team_keys(landed: DataFrame) -> DataFrame:
    """Distinct (season_id, team_id) listed by usable teams payloads."""
    return flatten_teams(landed, None).select("season_id", "team_id").distinct()


def listed_teams(landed: DataFrame) -> DataFrame:
    """Distinct (competition_id, season_id, team_id) listed by usable teams payloads, null ids left out."""
    rows = _elements(usable(landed, "teams"), "data", TEAM_ELEMENT)
    return rows.select("competition_id", "season_id", id_text("id").alias("team_id")).where("team_id IS NOT NULL").distinct()


def squad_scope(landed: DataFrame) -> DataFrame:
    """Squad responses of teams that their season's usable teams payloads list.

    The key set is one row per team-season; a semi join keeps the payload
    rows in place and lets Spark broadcast the keys when their measured size
    allows it.
    """
    keys = distinct_team_keys(landed)
    squads = landed.where(F.col("feed") == "squad")
    return squads.join(keys, ["season_id", "team_id"], "left_semi").select(*landed.columns)


def extract_scope(
    landed: DataFrame, competition_id: int = 8, season_start: int = 2025, season_end: int = 2025, matchweeks: int = 38
) -> DataFrame:
    """Matches responses of one competition, an inclusive season range and
    matchweeks 1..n, whatever their status.

    The scope is a range predicate, not an enumerated key table, so it is
    pushed into the Parquet scan and needs no join.
    """
    return landed.where(
        (F.col("feed") == "matches")
        & (F.col("competition_id") == competition_id)
        & F.col("season_id").between(season_start, season_end)
        & F.col("matchweek").between(1, matchweeks)
    )


def run_scope(landed: DataFrame, competition_id: int | None, season_start: int, season_end: int, matchweeks: int) -> DataFrame:
    """All feeds' responses of one competition (None: of all) and season range; those of matches for matchweeks 1..n."""
    return landed.where(
        (F.lit(True) if competition_id is None else F.col("competition_id") == competition_id)
        & F.col("season_id").between(season_start, season_end)
        & ((F.col("feed") != "matches") | F.col("matchweek").between(1, matchweeks))
    )


def season_range_teams(
    landed: DataFrame, competition_id: int = 8, season_start: int = 2021, season_end: int = 2025
) -> DataFrame:
    """Teams of a season range, stacked with duplicates kept, sorted by name then season."""
    scoped = landed.where((F.col("competition_id") == competition_id) & F.col("season_id").between(season_start, season_end))
    return flatten_teams(scoped, None).orderBy(F.col("team_name").asc_nulls_last(), F.col("season_id").asc_nulls_last())
