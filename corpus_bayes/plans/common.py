"""Shared steps of the message jobs: loading, de-duplication, labels, tokens
and the standard spam model.

Every job reads the ``messages`` table of a data folder, keeps only the
columns it needs (so the Parquet scan prunes the rest and pushes the dataset
filter down), and collapses re-delivered copies once by ``msg_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import binary_label
from corpus_bayes.functions.text import preprocess_tokens
from corpus_bayes.operators.corpus import dedupe
from corpus_bayes.operators.model import NaiveBayesModel, train
from corpus_bayes.session import fresh_dir, stored_bytes, table_path

TRAIN = "train"
TEST = "test"
INPUT = "input"

#: Stored bytes of messages whose texts one task cuts into words and counts.
TEXT_BYTES_PER_TASK = 8 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def text_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Partitions for the texts of ``messages``, so that a task's share stays the same
    as the table grows; None while there are cores enough for all of them."""
    n = math.ceil(stored_bytes(spark, table_path(data_dir, "messages")) / TEXT_BYTES_PER_TASK)
    return n if n > spark.sparkContext.defaultParallelism else None


def unique_messages(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str] = ("msg_id", "dataset", "raw_label", "text"),
    datasets: Iterable[str] | None = None,
) -> DataFrame:
    """One row per ``msg_id`` with the chosen columns, optionally only for
    some datasets (the filter reaches the Parquet scan)."""
    cols = list(dict.fromkeys(["msg_id", *columns]))
    df = messages(spark, data_dir)
    if datasets is not None:
        df = df.filter(F.col("dataset").isin(list(datasets)))
    return dedupe(df.select(*cols), partitions=text_partitions(spark, data_dir) if "text" in cols else None)


def labelled_docs(
    spark: SparkSession,
    data_dir: str,
    datasets: Iterable[str],
    extra: Iterable[str] = (),
    stop_words: Iterable[str] = (),
) -> DataFrame:
    """``(msg_id, dataset, label, tokens, *extra)`` with the binary label."""
    base = unique_messages(spark, data_dir, ["dataset", "raw_label", "text", *extra], datasets)
    return base.select(
        "msg_id",
        "dataset",
        binary_label("raw_label").alias("label"),
        preprocess_tokens("text", stop_words).alias("tokens"),
        *extra,
    )


def token_docs(
    spark: SparkSession, data_dir: str, datasets: Iterable[str] | None = None, extra: Iterable[str] = ()
) -> DataFrame:
    """``(msg_id, tokens, *extra)`` for all (or some) datasets."""
    base = unique_messages(spark, data_dir, ["text", *extra], datasets)
    return base.select("msg_id", preprocess_tokens("text").alias("tokens"), *extra)


def spam_model(
    spark: SparkSession, data_dir: str, min_frequency: int = 3, alpha: float = 1.0
) -> tuple[NaiveBayesModel, DataFrame]:
    """The spam model trained on the training messages, and those messages."""
    train_docs = labelled_docs(spark, data_dir, [TRAIN])
    return train(train_docs, min_frequency=min_frequency, alpha=alpha), train_docs


def predictions(model: NaiveBayesModel, docs: DataFrame, keep: Iterable[str] = (), keep_scores: bool = False) -> DataFrame:
    """``(msg_id, label, *keep, prediction)`` for labelled documents."""
    return model.predict(docs, keep=["label", *keep], keep_scores=keep_scores)



def small_result(df: DataFrame, *cached) -> DataFrame:
    """Write a report (one row per class or metric) to the shared folder and
    read it back, then release the cached inputs it was computed from, so
    a long-lived session does not keep corpus-sized caches of finished jobs.
    ``cached`` holds DataFrames or models (anything with ``unpersist``)."""
    path = fresh_dir(df.sparkSession, "report")
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    for c in cached:
        c.unpersist()
    return out

# DuckDB SQL shared by the reference queries below each job: messages
# de-duplicated by msg_id, with the binary label and the token list
# (characters other than ASCII letters, digits and ASCII whitespace deleted,
# then case folded, then split at runs of whitespace).
SQL_TOKENS = (
    "regexp_extract_all(lower(regexp_replace(coalesce(text, ''), "
    "'[^A-Za-z0-9\\t\\n\\x0B\\f\\r ]', '', 'g')), '[^\\t\\n\\x0B\\f\\r ]+')"
)
SQL_LABEL = "CASE WHEN raw_label IN ('spam', 'Spam', '1') THEN 1 ELSE 0 END"
SQL_DOCS = f"""
docs AS (
  SELECT msg_id, any_value(dataset) AS dataset, any_value({SQL_LABEL}) AS label,
         any_value({SQL_TOKENS}) AS tokens
  FROM messages GROUP BY msg_id
)"""
# Training vocabulary (min frequency 3) and the dense model over it, from
# a ``docs`` relation of (msg_id, dataset, label, tokens).
SQL_MODEL_CTES = """,
train_tok AS (
  SELECT msg_id, label, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos
  FROM docs WHERE dataset = 'train'
),
word_first AS (
  SELECT word, count(*) AS frequency, min(msg_id) AS first_id FROM train_tok GROUP BY word
),
vocab AS (
  SELECT w.word, w.frequency,
         row_number() OVER (ORDER BY w.first_id, (SELECT min(t.pos) FROM train_tok t
                                                   WHERE t.word = w.word AND t.msg_id = w.first_id)) - 1 AS feature_id
  FROM word_first w WHERE w.frequency >= 3
),
classes AS (
  SELECT label, count(*) AS n_docs FROM docs WHERE dataset = 'train' GROUP BY label
),
counts AS (
  SELECT t.label, v.feature_id, count(*) AS n FROM train_tok t JOIN vocab v USING (word) GROUP BY ALL
),
totals AS (
  SELECT c.label, c.n_docs, coalesce((SELECT sum(n) FROM counts k WHERE k.label = c.label), 0) AS n_tokens
  FROM classes c
),
model AS (
  SELECT t.label, v.feature_id, v.word, t.n_docs, coalesce(k.n, 0) AS n,
         ln(t.n_docs / (SELECT sum(n_docs) FROM classes)) AS log_prior,
         ln((coalesce(k.n, 0) + 1.0) / (t.n_tokens + (SELECT count(*) FROM vocab))) AS log_likelihood
  FROM totals t CROSS JOIN vocab v LEFT JOIN counts k ON k.label = t.label AND k.feature_id = v.feature_id
)"""
SQL_SPAM_MODEL = SQL_DOCS + SQL_MODEL_CTES
# Scores of every message for every class, and test predictions.
SQL_SCORE_CTES = """,
doc_tok AS (SELECT msg_id, unnest(tokens) AS word FROM docs),
known AS (SELECT d.msg_id, v.feature_id FROM doc_tok d JOIN vocab v USING (word)),
sums AS (
  SELECT k.msg_id, m.label, sum(m.log_likelihood) AS s FROM known k JOIN model m USING (feature_id) GROUP BY ALL
),
scores AS (
  SELECT d.msg_id, c.label,
         (SELECT DISTINCT log_prior FROM model m WHERE m.label = c.label) + coalesce(s.s, 0) AS score
  FROM docs d CROSS JOIN classes c LEFT JOIN sums s ON s.msg_id = d.msg_id AND s.label = c.label
),
best AS (SELECT msg_id, max(score) AS best FROM scores GROUP BY msg_id),
predicted AS (
  SELECT s.msg_id, min(s.label) AS prediction FROM scores s JOIN best b USING (msg_id)
  WHERE s.score >= b.best - 1e-11 * greatest(1, abs(b.best)) GROUP BY s.msg_id
),
test_pred AS (
  SELECT d.msg_id, d.label, p.prediction FROM docs d JOIN predicted p USING (msg_id) WHERE d.dataset = 'test'
)"""
SQL_SPAM_SCORES = SQL_SPAM_MODEL + SQL_SCORE_CTES
# Per-class report over the test predictions, every label present in the
# test set taken as positive.
SQL_PER_CLASS_REPORT = """,
per_class AS (
  SELECT c.positive_class,
         (SELECT count(*) FROM test_pred) AS total,
         (SELECT count(*) FROM test_pred WHERE label = prediction) AS correct,
         (SELECT count(*) FROM test_pred WHERE label = c.positive_class AND prediction = c.positive_class) AS tp,
         (SELECT count(*) FROM test_pred WHERE prediction = c.positive_class) AS predicted,
         (SELECT count(*) FROM test_pred WHERE label = c.positive_class) AS actual
  FROM (SELECT DISTINCT label AS positive_class FROM test_pred) c
),
m AS (
  SELECT positive_class, correct::DOUBLE / total AS accuracy,
         CASE WHEN predicted = 0 THEN 'NaN'::DOUBLE ELSE tp::DOUBLE / predicted END AS precision,
         CASE WHEN actual = 0 THEN 'NaN'::DOUBLE ELSE tp::DOUBLE / actual END AS recall
  FROM per_class
)
SELECT positive_class, accuracy, precision, recall,
       CASE WHEN isnan(precision) OR isnan(recall) OR precision + recall = 0 THEN 'NaN'::DOUBLE
            ELSE 2.0 * precision * recall / (precision + recall) END AS f1
FROM m
"""
