"""Learning from unlabelled messages: the model labels them by probability and is
retrained on everything, round after round (expectation maximisation)."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.operators import evaluation as ev
from corpus_bayes.operators.features import vocabulary_fits_broadcast
from corpus_bayes.plans.common import INPUT, TEST, labelled_docs, spam_model
from corpus_bayes.session import fresh_dir, stored

ROUNDS = 10


def _terms(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(msg_id, dataset, label, feature_id, tf)``, at least one row per message; words
    that the vocabulary lacks have no feature_id."""
    words = vocabulary.select("word", "feature_id")
    words = F.broadcast(words) if vocabulary_fits_broadcast(vocabulary) else words
    counts = docs.select("msg_id", "dataset", "label", F.explode_outer("tokens").alias("word")).groupBy("msg_id", "dataset", "label", "word")
    return counts.agg(F.count("*").alias("tf")).join(words, "word", "left").drop("word")


def train_with_unlabelled(spark: SparkSession, data_dir: str, output_dir: str | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Test metrics of the spam model before and after each round of retraining on the
    training and the input messages.

    A training message counts once for its label. An input message, and its words,
    count for each class with the probability that the round before gives it. The
    vocabulary stays that of the training messages. Texts are cut once; a round is two
    aggregations of their stored word counts, and its results are stored too, so the
    plan does not grow. The last round's class and word tables are kept."""
    out = output_dir or fresh_dir(spark, "semi-supervised")
    model, _ = spam_model(spark, data_dir)
    k, size = range(len(model.classes)), model.vocabulary_size
    terms = stored(_terms(labelled_docs(spark, data_dir, [INPUT, TEST]), model.vocabulary), "terms")
    labelled = counts = stored(model.word_counts_wide(), "labelled-counts")
    n_docs, n_tokens = [float(c.n_docs) for c in model.classes], [float(c.n_tokens) for c in model.classes]
    is_input = F.col("dataset") == INPUT
    spam = model.labels.index(1) if 1 in model.labels else None
    rows = []
    for number in range(rounds + 1):
        weights = counts.select("feature_id", *[F.log((F.col(f"n_{i}") + 1) / (n_tokens[i] + size)).alias(f"w_{i}") for i in k])
        sums = terms.join(weights, "feature_id", "left").groupBy("msg_id", "dataset", "label")
        sums = sums.agg(*[F.coalesce(F.sum(F.col("tf") * F.col(f"w_{i}")), F.lit(0.0)).alias(f"s_{i}") for i in k])
        scores = sums.select("msg_id", "dataset", "label", *[(F.col(f"s_{i}") + math.log(n_docs[i] / sum(n_docs))).alias(f"score_{i}") for i in k])
        shares = [F.exp(F.col(f"score_{i}") - model.best_score_expr()) for i in k]
        scored = scores.select(
            "msg_id", "dataset", "label", model.prediction_expr().alias("prediction"),
            *[(share / sum(shares, F.lit(0.0))).alias(f"p_{i}") for i, share in enumerate(shares)])
        scored = stored(scored, "round")
        metrics = ev.binary_metrics(ev.confusion_matrix(scored.where(~is_input)), 1).first()
        found = scored.where(is_input).agg(F.count("*").alias("n"), *[F.coalesce(F.sum(f"p_{i}"), F.lit(0.0)).alias(f"p_{i}") for i in k]).first()
        share = math.nan if not found["n"] else found[f"p_{spam}"] / found["n"] if spam is not None else 0.0
        rows.append((number, share, *[metrics[m] for m in ev.METRICS]))
        if number == rounds:
            break
        guessed = terms.where(is_input & F.col("feature_id").isNotNull()).join(scored.select("msg_id", *[f"p_{i}" for i in k]), "msg_id")
        guessed = guessed.groupBy("feature_id").agg(*[F.sum(F.col("tf") * F.col(f"p_{i}")).alias(f"g_{i}") for i in k])
        both = [(F.col(f"n_{i}") + F.coalesce(f"g_{i}", F.lit(0.0))).alias(f"n_{i}") for i in k]
        counts = stored(labelled.join(guessed, "feature_id", "left").select("word", "feature_id", *both), "counts")
        n_docs = [c.n_docs + found[f"p_{i}"] for i, c in enumerate(model.classes)]
        total = counts.agg(*[F.coalesce(F.sum(f"n_{i}"), F.lit(0.0)).alias(f"n_{i}") for i in k]).first()
        n_tokens = [float(total[f"n_{i}"]) for i in k]
    counts.write.parquet(os.path.join(out, "word_counts"))
    classes = [(c.label, n_docs[i], n_tokens[i]) for i, c in enumerate(model.classes)]
    spark.createDataFrame(classes, "label int, n_docs double, n_tokens double").write.parquet(os.path.join(out, "classes"))
    model.unpersist()
    return spark.createDataFrame(rows, "round int, spam_share double, " + ", ".join(f"{m} double" for m in ev.METRICS))
