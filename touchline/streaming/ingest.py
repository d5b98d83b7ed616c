"""Streaming ingest of landed matches payloads into raw_matches, exactly once.

The stream's checkpoint records which input files each micro-batch consumed,
so a restarted query neither repeats nor skips a payload. Each micro-batch
writes its rows into a folder named by its batch id with overwrite, so a batch
that is replayed after a crash between writing and committing replaces its
own earlier output instead of adding a second copy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.sources import landed as L
from touchline.sources.tables import align, stream_table


def landed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, source_dir, "landed_responses", schemas.LANDED_RESPONSES, max_files_per_trigger)


def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        rows = align(L.flatten_matches(batch, stamp), schemas.RAW_MATCHES)
        rows.write.mode("overwrite").parquet(f"{root}/raw_matches/batch={batch_id}")
        L.payload_quarantine(batch).write.mode("overwrite").parquet(f"{root}/rejected_payloads/batch={batch_id}")
    return write


def run_ingest(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Consume everything available now, then stop; call again to resume."""
    query = (
        landed_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_write_batch(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/raw_matches").select(*schemas.RAW_MATCHES.fieldNames())


def rejected(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/rejected_payloads").select(*schemas.QUARANTINE.fieldNames())
