"""Spam model jobs: training, model parts, scoring, prediction, evaluation and
reports over the ``messages`` table.

The model is trained on the de-duplicated 'train' messages with the binary
label, a vocabulary of words used at least three times and add-one smoothed
likelihoods, and evaluated on the 'test' messages.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import binary_label, normalized_sender, utc_month
from corpus_bayes.operators import evaluation as ev
from corpus_bayes.operators.features import row_indexed, term_counts, triplets
from corpus_bayes.operators.model import NaiveBayesModel, train, train_from_stats, update
from corpus_bayes.operators.vocabulary import class_word_stats, merge_stats
from corpus_bayes.plans.common import (
    INPUT,
    SQL_PER_CLASS_REPORT,
    SQL_SPAM_MODEL,
    SQL_SPAM_SCORES,
    TEST,
    TRAIN,
    labelled_docs,
    predictions,
    small_result,
    spam_model,
    token_docs,
    unique_messages,
)
from corpus_bayes.session import fresh_dir
from corpus_bayes.sources.model_store import ModelStore
from corpus_bayes.sources.saved import read_features_folder, write_features, write_vocabulary

# First instant of the second quarter of 2026, in UTC: the load time that
# separates base training messages from later ones.
SECOND_QUARTER = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _test_docs(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return labelled_docs(spark, data_dir, [TEST], extra)


def _stored_model(spark: SparkSession, model: NaiveBayesModel, name: str) -> NaiveBayesModel:
    """Write the model tables and parameters, and read them back."""
    path = fresh_dir(spark, name)
    model.save(path)
    return NaiveBayesModel.load(spark, path)


# ------------------------------------------------------------- model parts
def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training messages per class, whatever their text, which is not read."""
    docs = unique_messages(spark, data_dir, ["raw_label"], [TRAIN])
    return docs.groupBy(binary_label("raw_label").alias("label")).agg(F.count("*").alias("n_docs"))


def class_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary word within each class (n >= 1)."""
    model, _ = spam_model(spark, data_dir)
    return model.feature_counts.select("label", "feature_id", "n")


def class_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary-word occurrences per class."""
    model, _ = spam_model(spark, data_dir)
    return model.class_table().select("label", "n_tokens")


def class_log_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed natural-log class priors."""
    everything = Window.partitionBy()  # one row per class
    share = F.col("n_docs") / F.sum("n_docs").over(everything)
    return class_counts(spark, data_dir).select("label", F.log(share).alias("log_prior"))


def feature_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one smoothed log likelihood of every word in every class."""
    model, _ = spam_model(spark, data_dir)
    return model.likelihoods()


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the spam model, store its tables with the parameters, and give
    one row per (class, vocabulary word) of the stored model."""
    model, _ = spam_model(spark, data_dir)
    stored = _stored_model(spark, model, "spam-model")
    model.unpersist()
    return stored.model_table()


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: documents, tokens, log prior and vocabulary size."""
    model, _ = spam_model(spark, data_dir)
    return model.summary()


# ------------------------------------------------------- scoring, prediction
def score_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every message against every class."""
    model, _ = spam_model(spark, data_dir)
    return model.long_scores(model.score(token_docs(spark, data_dir)))


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised posterior class probabilities of every message."""
    model, _ = spam_model(spark, data_dir)
    return model.probabilities(model.score(token_docs(spark, data_dir)))


def test_predictions(spark: SparkSession, data_dir: str, model: NaiveBayesModel | None = None, extra=()) -> DataFrame:
    if model is None:
        model, _ = spam_model(spark, data_dir)
    return predictions(model, _test_docs(spark, data_dir, extra), keep=extra)


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every test message, with its true class."""
    return test_predictions(spark, data_dir).select("msg_id", "label", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test messages counted by true and predicted class."""
    return ev.confusion_matrix(test_predictions(spark, data_dir))


def _spam_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(ev.confusion_matrix(test_predictions(spark, data_dir)), 1)


def eval_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spam_metrics(spark, data_dir).select("accuracy")


def eval_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spam_metrics(spark, data_dir).select("precision")


def eval_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spam_metrics(spark, data_dir).select("recall")


def eval_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spam_metrics(spark, data_dir).select("f1")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 with spam as the positive class."""
    return _spam_metrics(spark, data_dir)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_frequency: int = 3,
    alpha: float = 1.0,
) -> DataFrame:
    """Train on the training messages, save the vocabulary and both feature
    sets as CSV folders, and report test metrics once per class present in
    the test set taken as positive."""
    train_docs = labelled_docs(spark, data_dir, [TRAIN]).persist(StorageLevel.MEMORY_AND_DISK)
    test_docs = _test_docs(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = train(train_docs, min_frequency=min_frequency, alpha=alpha)
    out = output_dir or fresh_dir(spark, "train-and-evaluate")
    write_vocabulary(model.vocabulary, os.path.join(out, "vocabulary"))
    for name, docs in (("features-train", train_docs), ("features-test", test_docs)):
        terms = term_counts(docs, model.vocabulary)
        write_features(triplets(terms, row_indexed(docs)), os.path.join(out, name))
    confusion = ev.confusion_matrix(predictions(model, test_docs))
    return small_result(ev.per_class_report(confusion), model, train_docs, test_docs)


# --------------------------------------------------------------- reports
def misclassified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test messages predicted wrongly, with the winning margin."""
    model, _ = spam_model(spark, data_dir)
    scored = predictions(model, _test_docs(spark, data_dir, ["sender"]), keep=["sender"], keep_scores=True)
    by_label = F.create_map(*[x for i, c in enumerate(model.classes) for x in (F.lit(c.label), F.col(f"score_{i}"))])
    return scored.filter(F.col("prediction") != F.col("label")).select(
        "msg_id",
        "label",
        "prediction",
        (by_label[F.col("prediction")] - by_label[F.col("label")]).alias("margin"),
        "sender",
    )


def evaluate_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy per normalised sender."""
    preds = test_predictions(spark, data_dir, extra=["sender"])
    return ev.grouped_accuracy(preds, normalized_sender("sender"), "sender")


def evaluate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy per UTC month sent."""
    preds = test_predictions(spark, data_dir, extra=["sent_at"])
    return ev.grouped_accuracy(preds, utc_month("sent_at"), "month")


def top_class_words(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty words with the largest log-likelihood ratio per class."""
    model, _ = spam_model(spark, data_dir)
    if len(model.classes) != 2:
        raise ValueError("top_class_words needs a two-class model")
    w = model.word_weights()
    ratios = w.select(
        F.inline(
            F.array(
                F.struct(F.lit(model.classes[0].label).alias("label"), "word", (F.col("w_0") - F.col("w_1")).alias("log_ratio")),
                F.struct(F.lit(model.classes[1].label).alias("label"), "word", (F.col("w_1") - F.col("w_0")).alias("log_ratio")),
            )
        )
    )
    # Top-k per class: each task keeps its own best rows before one small
    # exchange, so no class's full word list is gathered in one place.
    ranked = ratios.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy(F.desc("log_ratio"), F.asc("word")))
    )
    return ranked.filter(F.col("rank") <= top).select("label", F.col("rank").cast("int"), "word", "log_ratio")


def label_input_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Label every unlabelled input message and write the predictions next
    to the model tables that produced them; gives the written rows. With a model
    store its model in use labels them, otherwise one trained on the folder."""
    if store_dir is None:
        model, _ = spam_model(spark, data_dir)
    else:
        store = ModelStore(spark, store_dir)
        model = store.load(store.serving())
    out = output_dir or fresh_dir(spark, "label-input")
    model.save(os.path.join(out, "model"))
    inputs = token_docs(spark, data_dir, [INPUT])
    scored = model.predict(inputs, keep_scores=True).select("msg_id", "score_0", "score_1", "prediction")
    scored.write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "predictions"))


def top_spam_senders(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty senders with most input messages predicted as spam."""
    model, _ = spam_model(spark, data_dir)
    inputs = token_docs(spark, data_dir, [INPUT], extra=["sender"])
    preds = model.predict(inputs, keep=["sender"])
    per_sender = (
        preds.select(normalized_sender("sender").alias("sender"), "prediction")
        .filter(F.col("sender").isNotNull())
        .groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum(F.when(F.col("prediction") == 1, 1).otherwise(0)).cast("bigint").alias("n_spam"),
        )
    )
    # orderBy + limit is a per-task top-k followed by one tiny merge.
    best = per_sender.orderBy(F.desc("n_spam"), F.asc("sender")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_spam"), F.asc("sender"))))
    return ranked.select(
        F.col("rank").cast("int"), "sender", "n_messages", "n_spam", ev.safe_ratio(F.col("n_spam"), F.col("n_messages")).alias("spam_share")
    )


# ------------------------------------------------------ updates, comparisons
def update_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on messages loaded before the second quarter, store the model,
    then add the counts of later training messages under the frozen
    vocabulary and store the new version beside the old one."""
    docs = labelled_docs(spark, data_dir, [TRAIN], extra=["loaded_at"])
    cut = F.lit(SECOND_QUARTER)
    base = docs.filter(F.col("loaded_at") < cut)
    later = docs.filter(F.col("loaded_at") >= cut)
    root = fresh_dir(spark, "model-versions")
    first = train(base, min_frequency=3)
    first.save(os.path.join(root, "v1"))
    first.unpersist()
    stored = NaiveBayesModel.load(spark, os.path.join(root, "v1"))
    updated = update(stored, later)
    updated.save(os.path.join(root, "v2"))
    return NaiveBayesModel.load(spark, os.path.join(root, "v2")).model_table()


def promote_retrained_model(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Retrain on all training messages and put the new model in use if its F1 on
    the test messages is no worse than that of the model in use.

    Both are versions in ``store_dir``, where labelling jobs find the one in use. A
    store without any starts with a model of the messages loaded before the second
    quarter. If there are none, the row of the model in use has zero counts and NaN
    metrics. A NaN F1 counts as 0. Tokens are counted once for both models."""
    store = ModelStore(spark, store_dir or fresh_dir(spark, "model-store"))
    docs = labelled_docs(spark, data_dir, [TRAIN], extra=["loaded_at"])
    part = F.struct((F.col("loaded_at") < F.lit(SECOND_QUARTER)).alias("early"), "label")
    stats = class_word_stats(docs.withColumn("part", part), label_col="part")
    stats = stats.select("label.*", "word", "n", "first_id", "first_pos").persist(StorageLevel.MEMORY_AND_DISK)
    label_type = docs.schema["label"].dataType
    early = stats.where("early").drop("early")
    if store.serving() is None and not early.isEmpty():
        store.promote(store.add(train_from_stats(early, label_type)))
    everything = merge_stats(stats.drop("early")).persist(StorageLevel.MEMORY_AND_DISK)
    versions = {"serving": store.serving(), "candidate": store.add(train_from_stats(everything, label_type))}

    test_docs = _test_docs(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows, f1 = [], {}
    for name, version in versions.items():
        counts, metrics = (0, 0), [float("nan")] * 4
        if version:
            model = store.load(version)
            found = ev.binary_metrics(ev.confusion_matrix(predictions(model, test_docs)), 1).first()
            counts, metrics = (model.n_docs, model.vocabulary_size), [found[m] for m in ev.METRICS]
        rows.append((name, *counts, *metrics))
        f1[name] = 0.0 if math.isnan(metrics[-1]) else metrics[-1]
    chosen = "candidate" if f1["candidate"] >= f1["serving"] or not versions["serving"] else "serving"
    if chosen == "candidate":
        store.promote(versions["candidate"])
    for df in (stats, everything, test_docs):
        df.unpersist()
    metrics = ", ".join(f"{m} double" for m in ev.METRICS)
    schema = f"model string, n_train bigint, vocabulary_size bigint, {metrics}, chosen boolean"
    return spark.createDataFrame([(*row, row[0] == chosen) for row in rows], schema)


def _two_models(spark: SparkSession, data_dir: str):
    """Models with minimum frequencies 3 and 5 from one count of the training
    tokens, and their per-class reports."""
    train_docs = labelled_docs(spark, data_dir, [TRAIN])
    stats = class_word_stats(train_docs).persist(StorageLevel.MEMORY_AND_DISK)
    test_docs = labelled_docs(spark, data_dir, [TEST]).persist(StorageLevel.MEMORY_AND_DISK)
    models = [train_from_stats(stats, train_docs.schema["label"].dataType, mf) for mf in (3, 5)]
    reports = [small_result(ev.per_class_report(ev.confusion_matrix(predictions(m, test_docs)))) for m in models]
    return models, reports, (stats, test_docs)


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric-by-metric comparison of reports with minimum frequencies 3 and 5."""
    models, (a, b), docs = _two_models(spark, data_dir)
    return small_result(ev.compare_metrics(a, b), *models, *docs)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-by-part comparison of models with minimum frequencies 3 and 5."""
    (model_a, model_b), (a, b), docs = _two_models(spark, data_dir)
    return small_result(ev.compare_models(model_a, model_b, ev.compare_metrics(a, b)), model_a, model_b, *docs)


def predict_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw text of every message with the stored spam model: the
    model carries its cleaning rules (stop words) and vocabulary, so only
    text goes in."""
    model, _ = spam_model(spark, data_dir)
    stored = _stored_model(spark, model, "spam-model")
    model.unpersist()
    texts = unique_messages(spark, data_dir, ["text"])
    return stored.predict_text(texts)


def probability_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """How well the model's spam probabilities match reality: test messages
    grouped into equal-width bins of predicted spam probability, with the
    mean predicted probability and the observed share of spam per bin."""
    model, _ = spam_model(spark, data_dir)
    docs = _test_docs(spark, data_dir)
    scored = model.score(docs, keep=["label"])
    best = model.best_score_expr()
    shares = {c.label: F.exp(F.col(f"score_{i}") - best) for i, c in enumerate(model.classes)}
    p_spam = shares.get(1, F.lit(0.0)) / sum(shares.values(), F.lit(0.0))
    scored = scored.select("label", p_spam.alias("p_spam"))
    b = F.least(F.floor(F.col("p_spam") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p_spam").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("spam_share"),
    ).select(
        "bin",
        (F.col("bin") / F.lit(bins)).alias("lower"),
        ((F.col("bin") + 1) / F.lit(bins)).alias("upper"),
        "n",
        "mean_probability",
        "spam_share",
    )


def evaluate_saved_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Evaluate the spam model from saved feature files: train, write the
    test set's feature triplets (row ids = rank of msg_id), read the folder
    back and score the sparse vectors by feature id. Test messages without
    any vocabulary word wrote no line and are scored by the priors. Gives the
    per-class report, which equals train_and_evaluate's."""
    train_docs = labelled_docs(spark, data_dir, [TRAIN]).persist(StorageLevel.MEMORY_AND_DISK)
    test_docs = _test_docs(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = train(train_docs)
    out = output_dir or fresh_dir(spark, "saved-features")
    index = row_indexed(test_docs).persist(StorageLevel.MEMORY_AND_DISK)
    write_features(triplets(term_counts(test_docs, model.vocabulary), index), out)
    saved = read_features_folder(spark, out).select(
        F.col("vectorIndex"), F.col("key").alias("feature_id"), F.col("value").alias("tf")
    )
    labels = test_docs.select("msg_id", "label").join(index, "msg_id").select("vectorIndex", "label")
    scored = model.score_features(labels, saved, id_col="vectorIndex")
    preds = labels.join(scored.withColumn("prediction", model.prediction_expr()), "vectorIndex")
    return small_result(ev.per_class_report(ev.confusion_matrix(preds)), model, train_docs, test_docs, index)

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return, with the dense model over every
# (class, word) pair; the tests compare each job with it.

CLASS_COUNTS_SQL = "WITH " + SQL_SPAM_MODEL + "\nSELECT label, n_docs FROM classes"
CLASS_FEATURE_COUNTS_SQL = "WITH " + SQL_SPAM_MODEL + "\nSELECT label, feature_id, n FROM counts"
CLASS_TOKEN_TOTALS_SQL = "WITH " + SQL_SPAM_MODEL + "\nSELECT label, n_tokens::BIGINT AS n_tokens FROM totals"
CLASS_LOG_PRIORS_SQL = "WITH " + SQL_SPAM_MODEL + "\nSELECT DISTINCT label, log_prior FROM model"
FEATURE_LOG_LIKELIHOODS_SQL = "WITH " + SQL_SPAM_MODEL + "\nSELECT label, feature_id, log_likelihood FROM model"
TRAIN_MODEL_SQL = (
    "WITH " + SQL_SPAM_MODEL + "\nSELECT label, feature_id, word, n_docs, n, log_prior, log_likelihood FROM model"
)
MODEL_SUMMARY_SQL = (
    "WITH "
    + SQL_SPAM_MODEL
    + """
SELECT t.label, t.n_docs, t.n_tokens::BIGINT AS n_tokens, ln(t.n_docs / (SELECT sum(n_docs) FROM classes)) AS log_prior,
       (SELECT count(*) FROM vocab) AS vocabulary_size
FROM totals t
"""
)
SCORE_CLASSES_SQL = "WITH " + SQL_SPAM_SCORES + "\nSELECT msg_id, label, score FROM scores"
PREDICT_BATCH_SQL = "WITH " + SQL_SPAM_SCORES + "\nSELECT msg_id, label, prediction FROM test_pred"
CONFUSION_MATRIX_SQL = "WITH " + SQL_SPAM_SCORES + "\nSELECT label, prediction, count(*) AS n FROM test_pred GROUP BY ALL"

# Metrics with class 1 as positive, from the test predictions.
_SPAM_COUNTS = """,
counts_1 AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE label = prediction) AS correct,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1) AS predicted, count(*) FILTER (WHERE label = 1) AS actual
  FROM test_pred
),
metrics_1 AS (
  SELECT 1 AS positive_class,
         CASE WHEN total = 0 THEN 'NaN'::DOUBLE ELSE correct::DOUBLE / total END AS accuracy,
         CASE WHEN predicted = 0 THEN 'NaN'::DOUBLE ELSE tp::DOUBLE / predicted END AS precision,
         CASE WHEN actual = 0 THEN 'NaN'::DOUBLE ELSE tp::DOUBLE / actual END AS recall
  FROM counts_1
)"""
_F1 = (
    "CASE WHEN isnan(precision) OR isnan(recall) OR precision + recall = 0 THEN 'NaN'::DOUBLE "
    "ELSE 2.0 * precision * recall / (precision + recall) END"
)
EVALUATE_MODEL_SQL = (
    "WITH " + SQL_SPAM_SCORES + _SPAM_COUNTS + f"\nSELECT positive_class, accuracy, precision, recall, {_F1} AS f1 FROM metrics_1"
)
EVAL_ACCURACY_SQL = "WITH " + SQL_SPAM_SCORES + _SPAM_COUNTS + "\nSELECT accuracy FROM metrics_1"
EVAL_PRECISION_SQL = "WITH " + SQL_SPAM_SCORES + _SPAM_COUNTS + "\nSELECT precision FROM metrics_1"
EVAL_RECALL_SQL = "WITH " + SQL_SPAM_SCORES + _SPAM_COUNTS + "\nSELECT recall FROM metrics_1"
EVAL_F1_SQL = "WITH " + SQL_SPAM_SCORES + _SPAM_COUNTS + f"\nSELECT {_F1} AS f1 FROM metrics_1"

TRAIN_AND_EVALUATE_SQL = "WITH " + SQL_SPAM_SCORES + SQL_PER_CLASS_REPORT

_GROUPED = """
SELECT {key} AS {name}, count(*) AS n, count(*) FILTER (WHERE p.label = p.prediction) AS n_correct,
       count(*) FILTER (WHERE p.label = p.prediction)::DOUBLE / count(*) AS accuracy,
       count(*) FILTER (WHERE p.label = 1) AS n_spam, count(*) FILTER (WHERE p.prediction = 1) AS n_predicted_spam
FROM test_pred p JOIN (SELECT msg_id, any_value(sender) AS sender, any_value(sent_at) AS sent_at FROM messages GROUP BY msg_id) m
  USING (msg_id)
GROUP BY 1
"""
EVALUATE_BY_SENDER_SQL = "WITH " + SQL_SPAM_SCORES + _GROUPED.format(
    key="translate(trim(m.sender, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')", name="sender"
)
EVALUATE_BY_MONTH_SQL = "WITH " + SQL_SPAM_SCORES + _GROUPED.format(
    key="strftime(timezone('UTC', m.sent_at), '%Y-%m')", name="month"
)
LABEL_INPUT_MESSAGES_SQL = (
    "WITH "
    + SQL_SPAM_SCORES
    + """
SELECT s.msg_id, max(s.score) FILTER (WHERE s.label = 0) AS score_0, max(s.score) FILTER (WHERE s.label = 1) AS score_1,
       any_value(p.prediction) AS prediction
FROM scores s JOIN predicted p USING (msg_id) JOIN docs d USING (msg_id)
WHERE d.dataset = 'input' GROUP BY s.msg_id
"""
)
