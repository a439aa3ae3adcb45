"""Session helpers: a configured local session and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder named
by ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). On a
cluster this must be a shared file system; the library never invents a
machine-local folder there. Only a local-mode session without a configured
folder gets a fresh temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "corpus_bayes") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC session time, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session; set only when unset and the master is local."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder on a shared file system"
        )
    folder = tempfile.mkdtemp(prefix="corpus-bayes-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat it nor depend on the executors that made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the file or folder ``path``, on whatever file system it names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jvm_path).getLength())
