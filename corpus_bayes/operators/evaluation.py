"""Classification metrics from one small confusion table.

Every metric is derived from ``confusion(label, prediction, n)``, whose size
is bounded by the square of the number of classes, so predictions are
aggregated once and reused for every class taken as positive. A zero
denominator gives NaN (configurable), as does any NaN operand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAN = float("nan")


def confusion_matrix(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for every pair that occurs."""
    return predictions.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def safe_ratio(num: Column, den: Column, zero_division: float = NAN) -> Column:
    """``num / den`` as a double, ``zero_division`` when ``den`` is 0."""
    return F.when(den == 0, F.lit(zero_division)).otherwise(num.cast("double") / den.cast("double"))


def f1_expr(precision: Column, recall: Column, zero_division: float = NAN) -> Column:
    """``2PR / (P + R)``; NaN when either is NaN or the sum is 0."""
    s = precision + recall
    return F.when(F.isnan(precision) | F.isnan(recall), F.lit(NAN)).otherwise(
        F.when(s == 0, F.lit(zero_division)).otherwise(F.lit(2.0) * precision * recall / s)
    )


def per_class_report(confusion: DataFrame, zero_division: float = NAN) -> DataFrame:
    """``(positive_class, accuracy, precision, recall, f1)`` for every label
    present among the true labels. No averages are taken."""
    actual = confusion.groupBy(F.col("label").alias("positive_class")).agg(F.sum("n").alias("_actual"))
    predicted = confusion.groupBy(F.col("prediction").alias("positive_class")).agg(F.sum("n").alias("_predicted"))
    hits = confusion.filter(F.col("label") == F.col("prediction")).select(
        F.col("label").alias("positive_class"), F.col("n").alias("_tp")
    )
    everything = Window.partitionBy(F.lit(0))
    table = (
        actual.join(predicted, "positive_class", "left")
        .join(hits, "positive_class", "left")
        .select(
            "positive_class",
            F.col("_actual"),
            F.coalesce("_predicted", F.lit(0)).alias("_predicted"),
            F.coalesce("_tp", F.lit(0)).alias("_tp"),
        )
        .withColumn("_total", F.sum("_actual").over(everything))
        .withColumn("_correct", F.sum("_tp").over(everything))
    )
    precision = safe_ratio(F.col("_tp"), F.col("_predicted"), zero_division)
    recall = safe_ratio(F.col("_tp"), F.col("_actual"), zero_division)
    return table.select(
        "positive_class",
        safe_ratio(F.col("_correct"), F.col("_total"), zero_division).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn("f1", f1_expr(F.col("precision"), F.col("recall"), zero_division))


def binary_metrics(confusion: DataFrame, positive_class=1, zero_division: float = NAN) -> DataFrame:
    """One row ``(positive_class, accuracy, precision, recall, f1)`` for the
    given positive class, whether or not it occurs."""
    pos = F.lit(positive_class)
    agg = confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("_total"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0)).alias("_correct"),
        F.coalesce(F.sum(F.when((F.col("label") == pos) & (F.col("prediction") == pos), F.col("n"))), F.lit(0)).alias("_tp"),
        F.coalesce(F.sum(F.when(F.col("prediction") == pos, F.col("n"))), F.lit(0)).alias("_predicted"),
        F.coalesce(F.sum(F.when(F.col("label") == pos, F.col("n"))), F.lit(0)).alias("_actual"),
    )
    precision = safe_ratio(F.col("_tp"), F.col("_predicted"), zero_division)
    recall = safe_ratio(F.col("_tp"), F.col("_actual"), zero_division)
    return agg.select(
        pos.alias("positive_class"),
        safe_ratio(F.col("_correct"), F.col("_total"), zero_division).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn("f1", f1_expr(F.col("precision"), F.col("recall"), zero_division))


METRICS = ("accuracy", "precision", "recall", "f1")


def _long_metrics(report: DataFrame) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
    return report.select("positive_class", F.inline(entries))


def compare_metrics(report_a: DataFrame, report_b: DataFrame) -> DataFrame:
    """``(positive_class, metric, value_a, value_b, equal)`` over classes of
    either report; equal means both present and exactly equal (NaN equals
    NaN, as in Spark's own equality)."""
    a = _long_metrics(report_a).withColumnRenamed("value", "value_a")
    b = _long_metrics(report_b).withColumnRenamed("value", "value_b")
    joined = a.join(b, ["positive_class", "metric"], "full_outer")
    return joined.select(
        "positive_class",
        "metric",
        "value_a",
        "value_b",
        (F.col("value_a").isNotNull() & F.col("value_b").isNotNull() & (F.col("value_a") == F.col("value_b"))).alias("equal"),
    )


def grouped_accuracy(predictions: DataFrame, key: Column, key_name: str, positive_class=1) -> DataFrame:
    """Per group: ``n, n_correct, accuracy, n_spam, n_predicted_spam``."""
    pos = F.lit(positive_class)
    return (
        predictions.groupBy(key.alias(key_name))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)).cast("bigint").alias("n_correct"),
            F.sum(F.when(F.col("label") == pos, 1).otherwise(0)).cast("bigint").alias("n_spam"),
            F.sum(F.when(F.col("prediction") == pos, 1).otherwise(0)).cast("bigint").alias("n_predicted_spam"),
        )
        .select(
            key_name,
            "n",
            "n_correct",
            safe_ratio(F.col("n_correct"), F.col("n")).alias("accuracy"),
            "n_spam",
            "n_predicted_spam",
        )
    )


# Largest absolute difference at which two log likelihoods count as equal.
LIKELIHOOD_TOLERANCE = 1e-12


def _component(name: str, a: DataFrame, b: DataFrame, keys: list[str], equal) -> DataFrame:
    """``(component, n_compared, n_mismatched)``: keys present on either
    side, and those missing on one side or failing ``equal``."""
    joined = a.alias("a").join(b.alias("b"), keys, "full_outer")
    both = F.col("_in_a") & F.col("_in_b")
    return joined.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(~F.coalesce(both & equal, F.lit(False))).alias("n_mismatched"),
    ).select(F.lit(name).alias("component"), "n_compared", "n_mismatched")


def compare_models(model_a, model_b, metric_comparison: DataFrame) -> DataFrame:
    """Part-by-part comparison of two models: vocabulary, class counts,
    feature counts, priors (exact), likelihoods (within 1e-12) and metrics.
    Feature ids are compared as numbers."""

    def mark(df: DataFrame, side: str) -> DataFrame:
        return df.withColumn(f"_in_{side}", F.lit(True))

    def pair(a: DataFrame, b: DataFrame, value: str) -> tuple[DataFrame, DataFrame]:
        return (
            mark(a.withColumnRenamed(value, "_va"), "a"),
            mark(b.withColumnRenamed(value, "_vb"), "b"),
        )

    parts = []
    va, vb = pair(model_a.vocabulary.select("word", "feature_id"), model_b.vocabulary.select("word", "feature_id"), "feature_id")
    parts.append(_component("vocabulary", va, vb, ["word"], F.col("_va") == F.col("_vb")))
    ca, cb = pair(model_a.class_table().select("label", "n_docs"), model_b.class_table().select("label", "n_docs"), "n_docs")
    parts.append(_component("class_counts", ca, cb, ["label"], F.col("_va") == F.col("_vb")))
    fa, fb = pair(model_a.feature_counts.select("label", "feature_id", "n"), model_b.feature_counts.select("label", "feature_id", "n"), "n")
    parts.append(_component("feature_counts", fa, fb, ["label", "feature_id"], F.col("_va") == F.col("_vb")))
    pa, pb = pair(model_a.class_table().select("label", "log_prior"), model_b.class_table().select("label", "log_prior"), "log_prior")
    parts.append(_component("priors", pa, pb, ["label"], F.col("_va") == F.col("_vb")))
    la, lb = pair(model_a.likelihoods(), model_b.likelihoods(), "log_likelihood")
    parts.append(
        _component(
            "likelihoods", la, lb, ["label", "feature_id"], F.abs(F.col("_va") - F.col("_vb")) < F.lit(LIKELIHOOD_TOLERANCE)
        )
    )
    metrics = metric_comparison.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(~F.col("equal")).alias("n_mismatched"),
    ).select(F.lit("metrics").alias("component"), "n_compared", "n_mismatched")
    parts.append(metrics)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("equal", F.col("n_mismatched") == 0)
