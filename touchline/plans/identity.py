"""The same player under different ids, recognised by personal details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.linkage import linked

#: A last name is compared by its beginning and its end, so that one wrong letter leaves the other alone.
DETAILS = ("birth_date", "first_name", "initial", "ending", "nationality", "height_cm", "weight_kg", "position", "preferred_foot")

#: True pairs share one of these at least, unless several details are missing or wrong.
BLOCKS = (("birth_date", "ending"), ("birth_date", "first_name", "initial"), ("birth_date", "first_name", "nationality"), ("ending", "first_name", "nationality"), ("ending", "initial", "nationality", "height_cm"))


def player_identity(register: DataFrame, earlier: DataFrame) -> DataFrame:
    """(player_id, earlier_id, probability): players of ``register`` whom ``earlier`` lists under another id.

    Both hold one row per player, laid out like ``raw_players``. Ids, teams, seasons and
    stamps are not compared.
    """
    name = F.lower(F.trim("last_name"))

    def described(players: DataFrame) -> DataFrame:
        told = players.withColumn("initial", F.nullif(F.substring(name, 1, 1), F.lit(""))).withColumn("ending", F.nullif(F.right(name, F.lit(3)), F.lit("")))
        return told.select(F.col("player_id").alias("id"), *DETAILS)

    return linked(described(register), described(earlier), DETAILS, BLOCKS).select(F.col("left_id").alias("player_id"), F.col("right_id").alias("earlier_id"), "probability")
