"""Table scans by name, and the sinks: stored tables, views, CSV and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline import schemas

WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one table stored as Parquet under ``source_dir``.

    Raw tables are read with their declared schema, so a file written with a
    drifting type fails at the scan instead of deep inside a model.
    """
    reader = spark.read
    declared = schemas.RAW_SCHEMAS.get(name) or (schemas.LANDED_RESPONSES if name == "landed_responses" else None)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, source_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table as a stream of its Parquet files: those named after it in ``source_dir``, and those in folders named so."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name; a missing column raises."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ensure_layer(spark: SparkSession, layer: str, location: str | None = None) -> None:
    """Create a catalog database (a layer such as raw, staging or marts)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def load_table(df: DataFrame, name: str, mode: str = "append", partition_by: list[str] | None = None) -> int:
    """Write ``df`` to the catalog table ``name``.

    ``append`` adds rows matched by column name (created when absent; a column
    that the table lacks raises),
    ``replace`` leaves only this write, ``fail`` raises if the table exists.
    ``partition_by`` lays out a table that this write creates (appends keep
    the existing layout). Returns the number of rows written, observed
    during the write itself so the frame is not computed twice. Any failed
    write raises.
    """
    from pyspark.sql import Observation

    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}, not {mode!r}")
    spark = df.sparkSession
    observed = Observation(f"rows_{name.replace('.', '_')}")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if mode == "append" and table_exists(spark, name):
        existing = spark.catalog.listColumns(name)
        unknown = set(df.columns) - {c.name for c in existing}
        if unknown:
            raise ValueError(f"{name} has no columns {sorted(unknown)}")
        writer = counted.select(*[c.name for c in existing]).write.partitionBy(*[c.name for c in existing if c.isPartition])
    else:
        writer = counted.write.partitionBy(*partition_by) if partition_by else counted.write
    writer.mode(WRITE_MODES[mode]).saveAsTable(name)
    return int(observed.get.get("rows", 0))


def publish_view(spark: SparkSession, layer: str, name: str, select_sql: str) -> str:
    """Create the layer if absent and replace a persistent view in it."""
    ensure_layer(spark, layer)
    full = f"`{layer}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {select_sql}")
    return f"{layer}.{name}"


def publish_table(df: DataFrame, layer: str, name: str) -> str:
    """Rebuild a model as a stored table in its layer, replacing the old one."""
    ensure_layer(df.sparkSession, layer)
    df.write.mode("overwrite").saveAsTable(f"`{layer}`.`{name}`")
    return f"{layer}.{name}"


def export_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header line.

    Text with commas, quotes or line breaks is quoted, NULL is an empty
    unquoted field and timestamps are written with microseconds.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` back, every column as text."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": c, "type": "string", "nullable": True, "metadata": {}} for c in columns
    ]})
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Insert ``df`` into a new database table in batches of ``batch_size`` rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("errorifexists").save()


def read_jdbc(spark: SparkSession, url: str, table: str, predicates: list[str], properties: dict | None = None) -> DataFrame:
    """Read a database table with one task and connection for each predicate; every row must meet exactly one."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
