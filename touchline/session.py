"""Session settings and the shared working folder.

Jobs that write tables, views, CSV files, stream checkpoints or merge targets
put them under a run folder inside ``spark.checkpoint.dir``: on a cluster that
setting names storage every executor can reach. A local session without the
setting gets a fresh temporary folder, so tests and ad hoc runs work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: zone-less timestamps are read in UTC and
# invalid casts raise (ANSI), which is what makes bad staging values fail.
# Raw rows take over twenty times their stored size once a task sorts them, so
# each task reads a small part of the files, however large the tables are.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}

# A task after a shuffle sorts its whole partition, so a fixed small number of
# partitions would make tasks grow with the tables. Shuffles start with at least
# this many, and Spark joins small ones again once it knows their size.
SHUFFLE_PARTITIONS = 48
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "touchline") -> SparkSession:
    """A session with the settings the jobs assume; for tests and local runs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if master.startswith("local"):
        # Keep the default catalog's folder out of the working directory.
        builder = builder.config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="touchline-warehouse-"))
    return builder.getOrCreate()


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options every job depends on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    chosen = [int(spark.conf.get(key, None) or 0) for key in ("spark.sql.shuffle.partitions", INITIAL_PARTITIONS_CONF)]
    spark.conf.set(INITIAL_PARTITIONS_CONF, str(max(SHUFFLE_PARTITIONS, *chosen)))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. Only a local-mode session may lack it;
    it then gets a new temporary folder, which is also set as its checkpoint
    directory.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
