"""Preparing message records: de-duplication, labels and train/test splits.

Re-delivered records repeat a ``msg_id`` with every column equal, possibly
in another file, so exact de-duplication needs one shuffle by ``msg_id``.
Callers project the columns they need first, so only those travel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import POSITIVE_LABELS, binary_label, seeded_hash32, seeded_md5

# Number of leading hex digits of the split key used to cut the key space
# into order-preserving buckets (16 ** 4 = 65,536 buckets).
_PREFIX_DIGITS = 4


def dedupe(df: DataFrame, key: str = "msg_id", partitions: int | None = None) -> DataFrame:
    """One row per ``key``. Rows sharing a key must be identical copies in
    the selected columns.

    The rows are hash-partitioned by ``key`` once and then de-duplicated on
    all columns with a hash aggregate, which needs no further exchange; the
    result stays partitioned by ``key``, so later per-document aggregations
    (by key and word, by key and class) run without another shuffle. Their tasks
    hold a whole partition's words; ``partitions`` fixes how many there are, which
    adaptive execution otherwise chooses by the number of cores."""
    dealt = df.repartition(partitions, key) if partitions else df.repartition(key)
    return dealt.distinct()


def dedupe_with_copies(df: DataFrame, key: str = "msg_id") -> DataFrame:
    """One row per ``key`` with every column unchanged plus ``copies``, the
    number of input rows carrying that key."""
    return df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def with_binary_label(
    df: DataFrame, raw_col: str = "raw_label", out_col: str = "label", positives=POSITIVE_LABELS
) -> DataFrame:
    """Add the binary class: 1 for an exact positive spelling, else 0."""
    return df.withColumn(out_col, binary_label(raw_col, positives))


def hash_split(df: DataFrame, id_col: str = "msg_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``side``: 'test' when the first 8 hex digits of the seeded MD5 key,
    as an unsigned number, fall below ``int(test_size * 2**32)``.

    A narrow projection: no shuffle, independent of partitioning."""
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie in (0, 1)")
    threshold = int(test_size * 2**32)
    return df.withColumn(
        "side", F.when(seeded_hash32(id_col, seed) < F.lit(threshold), F.lit("test")).otherwise(F.lit("train"))
    )


def exact_split(df: DataFrame, id_col: str = "msg_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``side``: the ``ceil(test_size * n)`` rows with the smallest seeded
    MD5 keys are 'test', all others 'train'. ``df`` has one row per id.

    MD5 keys are uniform, so a histogram over the first four hex digits
    (at most 65,536 small rows) locates the bucket holding the cut. Only that
    one bucket, about ``n / 65536`` rows, is ranked with a window; all other
    rows are assigned by a comparison, without a sort."""
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie in (0, 1)")
    keyed = df.withColumn("_key", seeded_md5(id_col, seed)).withColumn(
        "_prefix", F.substring("_key", 1, _PREFIX_DIGITS)
    )
    histogram = sorted(
        (r["_prefix"], int(r["n"])) for r in keyed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n = sum(c for _, c in histogram)
    if n == 0:
        raise ValueError("cannot split an empty table")
    n_test = math.ceil(test_size * n)
    if n_test >= n:
        raise ValueError("the train side would be empty")
    before = 0
    cut_prefix = histogram[-1][0]
    for prefix, count in histogram:
        if before + count >= n_test:
            cut_prefix = prefix
            break
        before += count
    needed = n_test - before
    cut = F.lit(cut_prefix)
    outside = keyed.filter(F.col("_prefix") != cut).withColumn(
        "side", F.when(F.col("_prefix") < cut, F.lit("test")).otherwise(F.lit("train"))
    )
    ranked = keyed.filter(F.col("_prefix") == cut).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_prefix").orderBy("_key", id_col))
    )
    inside = ranked.withColumn(
        "side", F.when(F.col("_rank") <= F.lit(needed), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank")
    return outside.unionByName(inside).drop("_key", "_prefix")


def hash_fold(id_col: str = "msg_id", n_folds: int = 5, seed: int = 42):
    """Fold number: the seeded 32-bit hash modulo ``n_folds``."""
    return (seeded_hash32(id_col, seed) % F.lit(n_folds)).cast("int")
