"""Restartable batched export of feature triplets to a CSV folder.

Documents are cut into batches of ``batch_size`` consecutive row ids. Each
batch lands in its own ``batch=<k>`` folder of headed CSV part files. Jobs
write several batches at once with dynamic partition overwrite, and after a
job commits, its batch numbers are appended to a progress table in the
folder. Rows are range-partitioned by id once, for all jobs, so each task writes the
few batches that its range touches. A rerun reads the progress table and writes only the batches not
recorded there, so every batch ends up exactly once: a job stopped midway
left nothing committed for its batches, and they are redone whole.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.session import path_exists

PROGRESS = "_progress"


def _done(spark: SparkSession, out: str) -> set[int]:
    path = os.path.join(out, PROGRESS)
    if not path_exists(spark, path):
        return set()
    return {int(r["batch"]) for r in spark.read.schema("batch bigint").parquet(path).distinct().collect()}


def export_triplets(
    rows: DataFrame, out: str, batch_size: int = 100_000, batches_per_job: int = 100, stop_after_jobs: int | None = None
) -> None:
    """Write ``(vectorIndex, key, value)`` rows under ``out`` batch by batch.

    ``stop_after_jobs`` ends the run early, as an interruption would."""
    spark = rows.sparkSession
    # Range-partitioned by row id before caching, so each cached block holds
    # a narrow id range and a job's filter on its batches skips the others
    # by the cache's per-block statistics instead of scanning everything.
    batched = (
        rows.withColumn("batch", F.floor(F.col("vectorIndex") / F.lit(batch_size)).cast("bigint"))
        .repartitionByRange("vectorIndex")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        n_batches_row = batched.agg(F.max("batch").alias("m")).first()
        last = -1 if n_batches_row["m"] is None else int(n_batches_row["m"])
        done = _done(spark, out)
        todo = [b for b in range(last + 1) if b not in done]
        jobs = 0
        for start in range(0, len(todo), batches_per_job):
            if stop_after_jobs is not None and jobs >= stop_after_jobs:
                return
            chunk = todo[start : start + batches_per_job]
            part = batched.filter(F.col("batch").between(min(chunk), max(chunk)) & F.col("batch").isin(chunk))
            (
                part.select("vectorIndex", "key", "value", "batch")
                .sortWithinPartitions("batch", "vectorIndex", "key")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .option("header", True)
                .csv(out)
            )
            spark.createDataFrame([(b,) for b in chunk], "batch bigint").coalesce(1).write.mode("append").parquet(
                os.path.join(out, PROGRESS)
            )
            jobs += 1
    finally:
        batched.unpersist()


def read_export(spark: SparkSession, out: str) -> DataFrame:
    """The exported triplets, header lines dropped."""
    return (
        spark.read.option("header", True)
        .schema("vectorIndex bigint, key bigint, value bigint, batch bigint")
        .csv(out)
        .select("vectorIndex", "key", "value")
    )
