"""Dense numbering across many buckets equals a global sort."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_bayes.operators.corpus import exact_split
from corpus_bayes.operators.ordering import dense_index


@pytest.mark.parametrize("n_rows", [None, 10, 300])
def test_dense_index_matches_sorted_order(spark, n_rows):
    rng = random.Random(n_rows)
    keys = list({(rng.randint(-50, 50), rng.choice("abcdefgh")) for _ in range(300)})
    df = spark.createDataFrame(keys, "a bigint, b string").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one partition
    try:
        numbered = dense_index(df, ["a", "b"], "i", rows_per_bucket=100, n_rows=n_rows and min(n_rows, len(keys)))
        assert numbered.columns == ["a", "b", "i"]
        got = {(r["a"], r["b"]): r["i"] for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {k: i for i, k in enumerate(sorted(keys))}
    assert dense_index(df.limit(0), ["a", "b"], "i").count() == 0


def test_exact_split_sizes_at_the_cut(spark):
    for n in (1_000, 1_001, 7):
        df = spark.range(n).withColumnRenamed("id", "msg_id")
        sides = exact_split(df, "msg_id", 0.2, 42).groupBy("side").count().collect()
        counts = {r["side"]: r["count"] for r in sides}
        assert counts["test"] == -(-n * 2 // 10) and counts["test"] + counts["train"] == n
