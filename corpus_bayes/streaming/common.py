"""Building blocks of the streaming jobs: file-stream sources, arrival
de-duplication and restart-safe per-batch output tables.

Message files land in a folder; a stream reads them in arrival order
(oldest file first). Re-delivered copies share ``msg_id``; the ids seen so far are
checkpointed state that does not expire, so a copy adds nothing however late it
comes. On a cluster keep that state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).

Micro-batch sinks written from ``foreachBatch`` are made idempotent by
writing each batch to its own ``batch_id=<n>`` folder with overwrite: a
batch replayed after a failure replaces its own output and nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_bayes.session import path_exists

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("raw_label", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``source_dir``, oldest
    first, optionally a bounded number of files per micro-batch."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def unique_arrivals(stream: DataFrame, key: str = "msg_id") -> DataFrame:
    """Drop re-delivered copies. Seen keys stay in the checkpointed state, so a
    first delivery counts however late it arrives."""
    return stream.dropDuplicates([key])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing any
    earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`write_batch`, with ``batch_id``; empty
    when none was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_batch(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the last batch written by :func:`write_batch`, or of the last one
    before a given batch, without ``batch_id``."""
    batches = read_batches(spark, path, schema)
    if before is not None:
        batches = batches.filter(F.col("batch_id") < before)
    last = batches.agg(F.max("batch_id")).first()[0]
    return batches.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row (highest ``batch_id``) of every key of an update-mode
    change log."""
    return changes.groupBy(*keys).agg(
        *[F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values]
    )


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
