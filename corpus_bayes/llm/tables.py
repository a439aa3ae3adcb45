"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.session import fresh_dir, table_path

BROADCAST_BYTES = 32 << 20
BATCH_ROWS = 500


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat it nor depend on the executors that made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)  # texts and token ids take a third less than by default
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for broadcasting only if its counted rows are within
    ``BROADCAST_BYTES``; otherwise the join shuffles. Pass a stored table."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df



def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after setting its session's Arrow batches to few enough rows that
    whole texts, long ones included, fit a Python worker's memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df
