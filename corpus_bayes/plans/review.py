"""Jobs that help people judge the spam model: why a message was flagged, and
how sure the model should be before it flags one."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_bayes.operators.corpus import hash_fold
from corpus_bayes.operators.evaluation import safe_ratio
from corpus_bayes.operators.features import word_counts_per_doc
from corpus_bayes.operators.variants import VariantModels, band_counts, variant_table
from corpus_bayes.plans.common import INPUT, SQL_SPAM_SCORES, TEST, TRAIN, labelled_docs, small_result, spam_model, token_docs


def explain_predictions(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per input message, the words that spoke most for its predicted class.

    A word's contribution is its count times how much likelier it is in the
    predicted class than in the other one, in logarithms. Ranks compare
    contributions rounded to 9 decimals, ties going to the lower word; words
    that do not speak for the class are left out. Scores, predictions and ranks
    are windows over a message's words, so nothing moves after the messages
    are de-duplicated. A model of one class has nothing to compare: no rows."""
    model, _ = spam_model(spark, data_dir)
    words = word_counts_per_doc(token_docs(spark, data_dir, [INPUT]))
    if len(model.classes) != 2:
        nothing = "prediction int, word string, tf bigint, contribution double"
        return spark.createDataFrame([], f"msg_id bigint, rank int, {nothing}")
    words = words.join(model.joinable_weights(), "word")
    message = Window.partitionBy("msg_id")
    for i, c in enumerate(model.classes):
        words = words.withColumn(f"score_{i}", F.lit(model.log_prior(c)) + F.sum(F.col("tf") * F.col(f"w_{i}")).over(message))
    words = words.withColumn("prediction", model.prediction_expr())
    first = F.col("prediction") == F.lit(model.classes[0].label)
    gain = F.when(first, F.col("w_0") - F.col("w_1")).otherwise(F.col("w_1") - F.col("w_0"))
    words = words.withColumn("contribution", F.col("tf") * gain).withColumn("_rounded", F.round("contribution", 9))
    best = F.row_number().over(message.orderBy(F.desc("_rounded"), F.asc("word")))
    ranked = words.where("_rounded > 0").withColumn("rank", best).where(F.col("rank") <= top)
    return ranked.select("msg_id", "rank", F.col("prediction").cast("int"), "word", "tf", "contribution")


def spam_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged messages, precision, recall and wrongly flagged ham at every whole
    threshold of the log odds of spam, over the test messages.

    Messages are counted by the whole part of their log odds first; the running
    totals then see one row per threshold, however many messages there are. A
    zero denominator gives NaN; without test messages there are no rows."""
    model, _ = spam_model(spark, data_dir)
    at = {c.label: i for i, c in enumerate(model.classes)}
    if set(at) != {0, 1}:
        raise ValueError("a threshold needs a model of both spam and ham")
    scored = model.score(labelled_docs(spark, data_dir, [TEST]), keep=["label"])
    odds = F.floor(F.col(f"score_{at[1]}") - F.col(f"score_{at[0]}"))
    counts = scored.groupBy(odds.alias("threshold")).agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("spam"))
    upwards = Window.orderBy(F.desc("threshold"))
    below = F.lead("threshold").over(upwards)
    running = counts.select(
        "threshold",
        F.coalesce(below + 1, F.col("threshold")).alias("lowest"),  # thresholds down to the next count flag the same
        F.sum("n").over(upwards).alias("n_flagged"),
        F.sum("spam").over(upwards).alias("n_spam_flagged"),
        F.sum("n").over(Window.partitionBy()).alias("n"),
        F.sum("spam").over(Window.partitionBy()).alias("spam"),
    )
    return running.select(
        F.explode(F.sequence("lowest", "threshold")).alias("threshold"),
        "n_flagged",
        "n_spam_flagged",
        safe_ratio(F.col("n_spam_flagged"), F.col("n_flagged")).alias("precision"),
        safe_ratio(F.col("n_spam_flagged"), F.col("spam")).alias("recall"),
        safe_ratio(F.col("n_flagged") - F.col("n_spam_flagged"), F.col("n") - F.col("spam")).alias("ham_flagged_share"),
    )


def suspect_labels(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Training messages whose label contradicts a model that never saw them, as
    a written review list: the larger the margin, the likelier a wrong label.

    Folds are those of cross-validation, and so are the models: all are trained and
    applied in one plan. The margin is NULL where the model does not know the label's
    class."""
    docs = labelled_docs(spark, data_dir, [TRAIN], ["raw_label"]).withColumn("band", hash_fold("msg_id", n_folds, 42))
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    others = [(band, fold) for fold in range(n_folds) for band in range(n_folds) if band != fold]
    models = VariantModels(
        band_counts(docs),
        variant_table(spark, others, "band int, variant int"),
        variant_table(spark, [(fold, 3, 1.0) for fold in range(n_folds)], "variant int, min_frequency int, alpha double"),
    )
    if not models.labels:
        docs.unpersist()
        return spark.createDataFrame([], "msg_id bigint, fold int, raw_label string, label int, prediction int, margin double")
    found = models.predictions(docs.withColumn("variant", F.col("band")), keep=["raw_label"]).where("prediction <> label")
    return small_result(found.select("msg_id", F.col("variant").alias("fold"), "raw_label", "label", "prediction", "margin"), models, docs)


# Reference SQL (DuckDB) for the jobs above.
EXPLAIN_PREDICTIONS_SQL = (
    "WITH "
    + SQL_SPAM_SCORES
    + """,
spoken AS (
  SELECT d.msg_id, p.prediction, m.word, count(*) AS tf,
         count(*) * (any_value(m.log_likelihood) - any_value(o.log_likelihood)) AS contribution
  FROM doc_tok d JOIN docs USING (msg_id) JOIN predicted p USING (msg_id)
  JOIN model m ON m.word = d.word AND m.label = p.prediction
  JOIN model o ON o.word = d.word AND o.label <> p.prediction
  WHERE docs.dataset = 'input' GROUP BY ALL
)
SELECT msg_id, row_number() OVER (PARTITION BY msg_id ORDER BY round(contribution, 9) DESC, word)::INT AS rank,
       prediction, word, tf, contribution
FROM spoken WHERE round(contribution, 9) > 0 QUALIFY rank <= 5
"""
)
SPAM_THRESHOLD_CURVE_SQL = (
    "WITH "
    + SQL_SPAM_SCORES
    + """,
odds AS (
  SELECT d.msg_id, d.label, max(s.score) FILTER (WHERE s.label = 1) - max(s.score) FILTER (WHERE s.label = 0) AS o
  FROM docs d JOIN scores s USING (msg_id) WHERE d.dataset = 'test' GROUP BY ALL
),
t AS (SELECT unnest(generate_series((SELECT floor(min(o))::BIGINT FROM odds), (SELECT floor(max(o))::BIGINT FROM odds))) AS threshold)
SELECT threshold, count(*) FILTER (WHERE o >= threshold) AS n_flagged,
       count(*) FILTER (WHERE o >= threshold AND label = 1) AS n_spam_flagged,
       n_spam_flagged / n_flagged AS precision, n_spam_flagged / count(*) FILTER (WHERE label = 1) AS recall,
       (n_flagged - n_spam_flagged) / count(*) FILTER (WHERE label = 0) AS ham_flagged_share
FROM t CROSS JOIN odds GROUP BY threshold
"""
)
