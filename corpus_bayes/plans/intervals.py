"""How sure the test metrics are: confidence intervals by resampling senders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import normalized_sender
from corpus_bayes.operators.evaluation import METRICS
from corpus_bayes.plans.spam import test_predictions
from corpus_bayes.session import stored

RESAMPLES = 4_000
#: Tasks that the senders are dealt to, and numbers that one of them draws at once.
PARTS, DRAWN = 64, 20_000_000
#: What a sender adds to the metrics.
COUNTS = ("n", "correct", "hits", "flagged", "spam")


def _metrics(sums: np.ndarray) -> np.ndarray:
    """Accuracy, precision, recall and F1 from rows of ``COUNTS``; NaN for a zero
    denominator."""
    n, correct, hits, flagged, spam = sums.astype(float).T
    with np.errstate(invalid="ignore", divide="ignore"):
        precision, recall = hits / flagged, hits / spam
        return np.stack([correct / n, precision, recall, 2 * precision * recall / (precision + recall)], axis=1)


def _resampled(groups: DataFrame, resamples: int, seed: int) -> np.ndarray:
    """Sums of ``COUNTS`` over each resample: as many groups as there are, drawn with
    replacement.

    Groups with equal counts are one row with its number ``groups``. They are dealt to
    ``PARTS`` tasks. The driver draws how many groups of each part a resample takes,
    each task draws which, and the tasks' sums are added up: together one multinomial
    draw, of which no task or driver sees all groups."""
    dealt = groups.withColumn("part", F.pmod(F.xxhash64(*COUNTS), F.lit(PARTS)).cast("int"))
    sizes = {r["part"]: r["size"] for r in dealt.groupBy("part").agg(F.sum("groups").alias("size")).collect()}
    parts = sorted(sizes)
    share = np.array([sizes[p] for p in parts], float)
    taken = np.random.default_rng(seed).multinomial(int(share.sum()), share / share.sum(), size=resamples)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        part, rows = int(rows["part"].iloc[0]), rows.sort_values(list(COUNTS))
        rng, chance = np.random.default_rng([seed, part]), rows["groups"].to_numpy(float)
        counts, wanted = rows[list(COUNTS)].to_numpy(), taken[:, parts.index(part)]
        step = max(1, DRAWN // len(rows))
        sums = [rng.multinomial(wanted[i : i + step], chance / chance.sum()) @ counts for i in range(0, resamples, step)]
        return pd.DataFrame(np.concatenate(sums), columns=list(COUNTS)).assign(resample=range(resamples))

    schema = ", ".join(f"{c} long" for c in COUNTS)
    drawn = dealt.groupBy("part").applyInPandas(draw, f"{schema}, resample int")
    total = drawn.groupBy("resample").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return total.orderBy("resample").select(*COUNTS).toPandas().to_numpy()  # ``resamples`` rows


def metric_intervals(spark: SparkSession, data_dir: str, resamples: int = RESAMPLES, seed: int = 1) -> DataFrame:
    """The spam model's test metrics with 95% confidence intervals.

    Messages of one sender resemble each other, so whole senders are resampled. Limits
    are the 2.5th and 97.5th percentile over the resamples in which the metric is
    defined, NaN if it never is."""
    positive, found = F.col("label") == 1, F.col("prediction") == 1
    groups = test_predictions(spark, data_dir, extra=["sender"]).groupBy(normalized_sender("sender").alias("sender")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.count_if(positive & found).alias("hits"), F.count_if(found).alias("flagged"), F.count_if(positive).alias("spam"))
    groups = stored(groups.groupBy(*COUNTS).agg(F.count("*").alias("groups")), "sender-counts")
    total = groups.agg(*[F.coalesce(F.sum(F.col(c) * F.col("groups")), F.lit(0)).alias(c) for c in COUNTS]).first()
    values = _metrics(np.array([total]))[0]
    spread = _metrics(_resampled(groups, resamples, seed)) if total["n"] else np.full((1, len(METRICS)), np.nan)
    rows = []
    for name, value, column in zip(METRICS, values, spread.T, strict=True):
        known = column[~np.isnan(column)]
        low, high = np.quantile(known, [0.025, 0.975], method="inverted_cdf") if len(known) else (np.nan, np.nan)
        rows.append((name, float(value), float(low), float(high)))
    return spark.createDataFrame(rows, "metric string, value double, low double, high double")
