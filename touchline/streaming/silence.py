"""Alerts for matches under way that stop sending updates.

Updates of a match that follow each other closely form one session, and only the
sessions' ends can begin a silence. Spark keeps the sessions as streaming state, in
its checkpoint: a match polled every minute holds as little state as one polled once.
A late row joins, lengthens or bridges sessions, so the alerts depend on the rows
alone and not on their order of arrival. No watermark is set, since one would drop
late rows.

After every micro-batch the alerts are stored anew. The newest stamp of the whole
table tells the time, so a silence is reported as soon as other matches' updates
show that it has lasted long enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from touchline.operators.merge import VersionedStore
from touchline.plans.pipeline import aside
from touchline.plans.staging import MATCH_KEYS
from touchline.schemas import RAW_MATCHES
from touchline.streaming.live import current_row_order, raw_matches_stream

#: Rows of one session are reduced to one before the shuffle, so a match polled live doesn't send all its rows to one task.
EARLY_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

UNDER_WAY = ("FirstHalf", "HalfTime", "SecondHalf")

SILENCES = StructType(
    [RAW_MATCHES[key] for key in MATCH_KEYS]
    + [StructField("silent_since", TimestampNTZType()), StructField("status", StringType()), StructField("resumed_at", TimestampNTZType())]
)


def sessions(updates: DataFrame, silence_minutes: int) -> DataFrame:
    """(match, began, ended, status): stretches without a gap of more than ``silence_minutes``, with the last update's status."""
    # Sessions end before their gap is over, but an update after exactly that long still belongs to them.
    gap = F.session_window("loaded_at", f"{silence_minutes} minutes 1 microsecond")
    last = F.min(current_row_order()).alias("last")
    joined = updates.where("loaded_at IS NOT NULL").groupBy(*MATCH_KEYS, gap).agg(F.min("loaded_at").alias("began"), last)
    return joined.select(*MATCH_KEYS, "began", F.col("last.loaded_at").alias("ended"), F.col("last.status").alias("status"))


def silences(found: DataFrame, silence_minutes: int) -> DataFrame:
    """(match, silent_since, status, resumed_at) for every session that ended while the match was under way."""
    in_order = Window.partitionBy(*MATCH_KEYS).orderBy("began")
    now = found.agg(F.max("ended").alias("now"))
    followed = found.withColumn("resumed_at", F.lead("began").over(in_order)).where(F.col("status").isin(*UNDER_WAY))
    lasted = F.col("now") > F.col("ended") + F.make_dt_interval(mins=F.lit(silence_minutes))
    # One row tells the time to all.
    return followed.join(F.broadcast(now), lasted).select(*MATCH_KEYS, F.col("ended").alias("silent_since"), "status", "resumed_at")


def run_silence_alerts(spark: SparkSession, source_dir: str, root: str, silence_minutes: int = 30, max_files_per_trigger: int | None = None) -> None:
    """Take in everything that has arrived, then stop; call again to go on."""
    store = VersionedStore(spark, f"{root}/silences", SILENCES)
    spark.conf.set(EARLY_MERGE, "true")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Read twice, for the time and for the silences, but a batch may be computed only once.
        store.commit(silences(aside(batch, "sessions"), silence_minutes))

    (
        sessions(raw_matches_stream(spark, source_dir, max_files_per_trigger), silence_minutes)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def silent_matches(spark: SparkSession, root: str) -> DataFrame:
    return VersionedStore(spark, f"{root}/silences", SILENCES).read()
