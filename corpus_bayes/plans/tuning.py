"""Model selection and drift jobs: cross-validation, parameter sweeps,
learning curves, rolling backtests and vocabulary drift.

The de-duplicated, tokenised messages are persisted once per job; all
variants of a sweep (folds, thresholds, smoothing strengths, subsets,
months) are trained and evaluated together in one plan keyed by variant, so
each sweep counts the training tokens once. Each variant's metrics are a
single aggregated row.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_bayes.functions.labels import seeded_hash32, utc_month
from corpus_bayes.operators.corpus import hash_fold
from corpus_bayes.operators.variants import VariantModels, band_counts, metrics_by_variant, variant_table
from corpus_bayes.plans.common import SQL_TOKENS, TEST, TRAIN, labelled_docs

# First instant of the second quarter of 2026, in UTC: the load time that
# separates base training messages from later ones.
SECOND_QUARTER = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
METRIC_FIELDS = [
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
]


def _persisted_docs(spark: SparkSession, data_dir: str, datasets, extra=()) -> DataFrame:
    docs = labelled_docs(spark, data_dir, datasets, extra).persist(StorageLevel.MEMORY_AND_DISK)
    docs.count()
    return docs


def _evaluate_variants(
    train_docs: DataFrame,
    test_docs: DataFrame,
    bands: list[tuple],
    params: list[tuple],
    variant_type: str = "int",
) -> tuple[VariantModels, dict]:
    """Train every variant from band counts and evaluate it on the test
    messages carrying its ``variant``; gives the models and a dict of
    metric rows by variant."""
    spark = train_docs.sparkSession
    counts = band_counts(train_docs)
    band_type = train_docs.schema["band"].dataType.simpleString()
    models = VariantModels(
        counts,
        variant_table(spark, bands, f"band {band_type}, variant {variant_type}"),
        variant_table(spark, params, f"variant {variant_type}, min_frequency int, alpha double"),
    )
    metrics = {r["variant"]: r for r in metrics_by_variant(models.predictions(test_docs), 1).collect()}
    models.unpersist()
    return models, metrics


def _metric_values(m, names=("accuracy", "precision", "recall", "f1")):
    return tuple(m[k] if m is not None else float("nan") for k in names)


def cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Five-fold cross-validation over the training messages: fold k's model
    is trained (vocabulary included) on the other folds and tested on fold k.
    All five models are trained and evaluated in one plan: tokens are
    counted once per fold, and each model sums the counts of its folds."""
    docs = _persisted_docs(spark, data_dir, [TRAIN]).withColumn("band", hash_fold("msg_id", n_folds, 42))
    try:
        bands = [(f, k) for k in range(n_folds) for f in range(n_folds) if f != k]
        params = [(k, 3, 1.0) for k in range(n_folds)]
        test = docs.withColumn("variant", F.col("band"))
        models, metrics = _evaluate_variants(docs, test, bands, params)
    finally:
        docs.unpersist()
    rows = [
        (k, models.n_train[k], metrics[k]["n_test"] if k in metrics else 0, models.vocabulary_size[k], *_metric_values(metrics.get(k)))
        for k in range(n_folds)
    ]
    schema = T.StructType(
        [
            T.StructField("fold", T.IntegerType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("vocabulary_size", T.LongType()),
            *METRIC_FIELDS,
        ]
    )
    return spark.createDataFrame(rows, schema)


def _all_test_variants(test_docs: DataFrame, variants: list) -> DataFrame:
    """Every test message once under each variant."""
    return test_docs.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in variants])))


def tune_min_frequency(spark: SparkSession, data_dir: str, thresholds=(1, 2, 3, 5, 10)) -> DataFrame:
    """Test quality of spam models for several vocabulary thresholds, all
    trained from one count of the training tokens."""
    train_docs = _persisted_docs(spark, data_dir, [TRAIN]).withColumn("band", F.lit(0))
    test_docs = _persisted_docs(spark, data_dir, [TEST])
    try:
        variants = list(range(len(thresholds)))
        models, metrics = _evaluate_variants(
            train_docs,
            _all_test_variants(test_docs, variants),
            [(0, v) for v in variants],
            [(v, int(mf), 1.0) for v, mf in zip(variants, thresholds)],
        )
    finally:
        train_docs.unpersist()
        test_docs.unpersist()
    rows = [(int(mf), models.vocabulary_size[v], *_metric_values(metrics.get(v))) for v, mf in zip(variants, thresholds)]
    schema = T.StructType(
        [T.StructField("min_frequency", T.IntegerType()), T.StructField("vocabulary_size", T.LongType()), *METRIC_FIELDS]
    )
    return spark.createDataFrame(rows, schema)


def tune_smoothing(spark: SparkSession, data_dir: str, alphas=(0.1, 0.5, 1.0, 2.0, 5.0)) -> DataFrame:
    """Test quality for several additive smoothing strengths; the counts are
    taken once and only the likelihood formula changes per variant."""
    train_docs = _persisted_docs(spark, data_dir, [TRAIN]).withColumn("band", F.lit(0))
    test_docs = _persisted_docs(spark, data_dir, [TEST])
    try:
        variants = list(range(len(alphas)))
        _, metrics = _evaluate_variants(
            train_docs,
            _all_test_variants(test_docs, variants),
            [(0, v) for v in variants],
            [(v, 3, float(a)) for v, a in zip(variants, alphas)],
        )
    finally:
        train_docs.unpersist()
        test_docs.unpersist()
    rows = [(float(a), *_metric_values(metrics.get(v))) for v, a in zip(variants, alphas)]
    schema = T.StructType([T.StructField("alpha", T.DoubleType()), *METRIC_FIELDS])
    return spark.createDataFrame(rows, schema)


def learning_curve(spark: SparkSession, data_dir: str, fractions=(0.1, 0.25, 0.5, 1.0)) -> DataFrame:
    """Test quality against nested hash-chosen subsets of the training set.
    A message's band is the smallest subset holding it; subset v trains on
    bands 0..v, so the subsets are nested by construction."""
    ordered = sorted(fractions)
    h = seeded_hash32("msg_id", 42)
    band = F.coalesce(
        *[F.when((F.lit(f) >= 1.0) | (h < F.lit(f * 2**32)), F.lit(i)) for i, f in enumerate(ordered)]
    )
    train_docs = _persisted_docs(spark, data_dir, [TRAIN]).withColumn("band", band).filter(F.col("band").isNotNull())
    test_docs = _persisted_docs(spark, data_dir, [TEST])
    try:
        variants = list(range(len(ordered)))
        models, metrics = _evaluate_variants(
            train_docs,
            _all_test_variants(test_docs, variants),
            [(b, v) for v in variants for b in range(v + 1)],
            [(v, 3, 1.0) for v in variants],
        )
    finally:
        train_docs.unpersist()
        test_docs.unpersist()
    rows = [
        (float(f), models.n_train[v], models.vocabulary_size[v], *_metric_values(metrics.get(v), ("accuracy", "f1")))
        for v, f in zip(variants, ordered)
    ]
    schema = T.StructType(
        [
            T.StructField("fraction", T.DoubleType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("vocabulary_size", T.LongType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("f1", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def rolling_backtest(
    spark: SparkSession, data_dir: str, months=("2026-02", "2026-03", "2026-04", "2026-05", "2026-06")
) -> DataFrame:
    """For each month, train on training messages sent before it and
    evaluate on the test messages sent within it. Tokens are counted once
    per sent month; month m's model sums the months before m."""
    docs = labelled_docs(spark, data_dir, [TRAIN, TEST], ["sent_at"]).filter(F.col("sent_at").isNotNull())
    docs = docs.withColumn("band", utc_month("sent_at")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_docs = docs.filter(F.col("dataset") == TRAIN)
        months = list(months)
        train_months = sorted(r["band"] for r in train_docs.select("band").distinct().collect())
        bands = [(b, m) for m in months for b in train_months if b < m]
        test = docs.filter((F.col("dataset") == TEST) & F.col("band").isin(months)).withColumn("variant", F.col("band"))
        trainable = sorted({m for _, m in bands})
        models, metrics = _evaluate_variants(
            train_docs, test.filter(F.col("variant").isin(trainable)), bands, [(m, 3, 1.0) for m in trainable], "string"
        ) if trainable else (None, {})
        n_test = {r["band"]: r["count"] for r in test.groupBy("band").count().collect()}
    finally:
        docs.unpersist()
    rows = []
    for m in months:
        n_train = models.n_train.get(m, 0) if models is not None else 0
        rows.append((m, n_train, n_test.get(m, 0), *_metric_values(metrics.get(m), ("accuracy", "f1"))))
    schema = T.StructType(
        [
            T.StructField("month", T.StringType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("f1", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def vocabulary_drift(spark: SparkSession, data_dir: str, min_frequency: int = 3) -> DataFrame:
    """Words of the early (first-quarter load) and late training
    vocabularies with their frequency in each half and which vocabulary
    holds them. One pass: tokens are counted by word with one sum per half."""
    docs = labelled_docs(spark, data_dir, [TRAIN], ["loaded_at"])
    early = F.col("loaded_at") < F.lit(SECOND_QUARTER)
    counts = (
        docs.select(early.alias("_early"), F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("_early")).alias("frequency_early"),
            F.count_if(~F.col("_early")).alias("frequency_late"),
        )
    )
    in_early = F.col("frequency_early") >= min_frequency
    in_late = F.col("frequency_late") >= min_frequency
    return counts.filter(in_early | in_late).select(
        "word",
        "frequency_early",
        "frequency_late",
        F.when(in_early & in_late, "both").when(in_early, "early_only").otherwise("late_only").alias("status"),
    )


# Reference SQL (DuckDB) for the drift job; the tests compare the job with it.

VOCABULARY_DRIFT_SQL = f"""
WITH d AS (
  SELECT msg_id, any_value(loaded_at) < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS early, any_value({SQL_TOKENS}) AS tokens
  FROM messages WHERE dataset = 'train' GROUP BY msg_id
),
c AS (
  SELECT word, count(*) FILTER (WHERE early) AS frequency_early, count(*) FILTER (WHERE NOT early) AS frequency_late
  FROM (SELECT early, unnest(tokens) AS word FROM d) GROUP BY word
)
SELECT word, frequency_early, frequency_late,
       CASE WHEN frequency_early >= 3 AND frequency_late >= 3 THEN 'both'
            WHEN frequency_early >= 3 THEN 'early_only' ELSE 'late_only' END AS status
FROM c WHERE frequency_early >= 3 OR frequency_late >= 3
"""
