"""Corpus statistics within stated error bounds.

Distinct words use HyperLogLog++ and token-count quantiles the Greenwald-
Khanna summary, both as mergeable partial aggregates, so each is one pass
with memory bounded per group whatever the corpus size. Heavy hitters come
from a frequent-items sketch, which is mergeable too and holds a fixed number of
words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.plans.common import token_docs, unique_messages
from corpus_bayes.functions.text import preprocess_tokens

# Relative standard deviation of the distinct-count sketch (5% is the bound
# asked for; 1% keeps the bound at five standard deviations).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Words that the frequent-items sketch counts at once. Its table has 2 ** 21 places,
# so a frequency is off by at most 3.5 / 2 ** 21 of all tokens: 0.34% of the least
# frequency that is reported.
TRACKED_WORDS = 1_000_000
MERGE_GROUPS = 64


def approx_word_frequency(
    spark: SparkSession, data_dir: str, support: float = 0.001, floor: float = 0.0005
) -> DataFrame:
    """Words whose frequency reaches ``support`` of all tokens, with their
    frequency; words below ``floor`` of all tokens are never reported.

    One pass over the tokens fills a frequent-items sketch per task. Sketches are
    merged in ``MERGE_GROUPS`` groups and then once more, so the last task's work
    does not grow with the corpus."""
    words = token_docs(spark, data_dir).select(F.explode_outer("tokens").alias("word"), (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
    sketch = F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch")
    parts = words.where("word is not null").groupBy("part").agg(sketch, F.count("*").alias("n"))
    merged = parts.agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS})").alias("sketch"), F.sum("n").alias("total"))
    # no more words than this can reach the floor
    top = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / floor)})")
    found = merged.where("total > 0").select("total", F.inline(top).alias("word", "frequency"))
    return found.where(F.col("frequency") >= (support + floor) / 2 * F.col("total")).select(
        "word", F.col("frequency").cast("double").alias("frequency")
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: exact message count and estimated distinct tokens."""
    docs = unique_messages(spark, data_dir, ["dataset", "text"])
    words = docs.select("dataset", F.posexplode_outer(preprocess_tokens("text")).alias("pos", "word"))
    # every message has one row at position 0, or one without a position
    return words.groupBy("dataset").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_messages"),
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("distinct_words"),
    )


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: estimated median, 90th and 99th percentile of tokens per
    message."""
    docs = unique_messages(spark, data_dir, ["dataset", "text"])
    lengths = docs.select("dataset", F.size(preprocess_tokens("text")).cast("bigint").alias("n_tokens"))
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lengths.groupBy("dataset").agg(q.alias("_q")).select(
        "dataset",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
