"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import run_dir

# Characters between words: the space and the ASCII controls tab to carriage return.
SPACES = " \t\n\u000b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

BATCH_ROWS = 1000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ``SPACES``, unchanged. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def row_key(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """64-bit key of a row's id and text.

    Rows that repeat both share a key, which is harmless: their results are
    equal too. Rows that share only the id keep apart.
    """
    return F.xxhash64(df[id_col], df[text_col])


def packed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Whole rows in one column ``row``, beside the columns that an operator works with.

    No other column of the table can clash with the operator's own names this way.
    """
    return df.select(F.struct("*").alias("row"), *columns)


def unpacked(df: DataFrame, **added: Column | str) -> DataFrame:
    """Packed rows as a table again, with columns added; one of the same name is replaced."""
    fresh = {name: (F.col(value) if isinstance(value, str) else value).alias(name) for name, value in added.items()}
    old = [name for name in df.schema["row"].dataType.names]
    return df.select(*[fresh.pop(name, F.col("row")[name].alias(name)) for name in old], *fresh.values())


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint directory and read it back.

    This cuts the lineage in a way that survives lost executors, and gives the
    optimiser the table's true size, so that it broadcasts only small tables. Python
    workers get ``BATCH_ROWS`` rows at a time meanwhile, since these hold whole texts.
    """
    path, conf = run_dir(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(_BATCH_CONF, None)
    conf.set(_BATCH_CONF, str(min(int(before or BATCH_ROWS), BATCH_ROWS)))
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_CONF, before) if before else conf.unset(_BATCH_CONF)
    return df.sparkSession.read.schema(df.schema).parquet(path)
