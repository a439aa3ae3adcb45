"""Ten-topic classifier: the same Naive Bayes model with the topic string as
the class, trained on training messages that carry a topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.functions.text import preprocess_tokens
from corpus_bayes.operators import evaluation as ev
from corpus_bayes.operators.model import NaiveBayesModel, train
from corpus_bayes.plans.common import (
    INPUT,
    SQL_MODEL_CTES,
    SQL_PER_CLASS_REPORT,
    SQL_SCORE_CTES,
    SQL_TOKENS,
    TEST,
    TRAIN,
    small_result,
    token_docs,
    unique_messages,
)
from corpus_bayes.session import fresh_dir


def topic_docs(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """``(msg_id, label, tokens)`` for messages of ``dataset`` with a topic."""
    base = unique_messages(spark, data_dir, ["topic", "text"], [dataset]).filter(F.col("topic").isNotNull())
    return base.select("msg_id", F.col("topic").alias("label"), preprocess_tokens("text").alias("tokens"))


def topic_model(spark: SparkSession, data_dir: str, store: bool = True) -> NaiveBayesModel:
    """Train the topic model; when ``store``, write its tables and use the
    stored copy."""
    model = train(topic_docs(spark, data_dir, TRAIN), min_frequency=3)
    if not store:
        return model
    path = fresh_dir(spark, "topic-model")
    model.save(path)
    model.unpersist()
    return NaiveBayesModel.load(spark, path)


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic test metrics of the topic model."""
    model = topic_model(spark, data_dir)
    preds = model.predict(topic_docs(spark, data_dir, TEST), keep=["label"])
    return small_result(ev.per_class_report(ev.confusion_matrix(preds)), model)


def label_input_topics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Predicted topic and its score for every input message; written as a
    table and read back."""
    model = topic_model(spark, data_dir)
    scored = model.predict(token_docs(spark, data_dir, [INPUT]), keep_scores=True)
    by_label = F.create_map(
        *[x for i, c in enumerate(model.classes) for x in (F.lit(c.label), F.col(f"score_{i}"))]
    )
    out = output_dir or fresh_dir(spark, "input-topics")
    scored.select("msg_id", F.col("prediction").alias("topic"), by_label[F.col("prediction")].alias("score")).write.mode(
        "overwrite"
    ).parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "predictions"))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the topic model's per-topic test report; the tests compare the job with it.
TOPIC_CLASSIFIER_SQL = (
    f"""WITH
docs AS (
  SELECT msg_id, any_value(dataset) AS dataset, any_value(topic) AS label, any_value({SQL_TOKENS}) AS tokens
  FROM messages WHERE topic IS NOT NULL GROUP BY msg_id
)"""
    + SQL_MODEL_CTES
    + SQL_SCORE_CTES
    + SQL_PER_CLASS_REPORT
)
