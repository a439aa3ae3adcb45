"""Many Naive Bayes models at once, one per variant, in a single plan.

Model selection trains the same model on different slices of the training
messages (folds, nested subsets, months) or with different parameters
(minimum word frequency, smoothing). Instead of a loop of trainings, every
variant is a key column:

* training messages are grouped into *bands* (a fold, a subset band, a
  month), and tokens are counted once per (band, class, word);
* a small band-to-variant table says which bands each variant trains on,
  so a variant's counts are a sum over the band counts (the join and sum run
  on the aggregated counts, never on the tokens);
* vocabularies, class totals, priors and per-word weights are then
  aggregates keyed by variant, and test messages are scored by joining their
  tokens to the weights on (variant, word).

The result is the same as training each variant on its own: the count of a
word in a class is a sum over messages, and the vocabulary and likelihoods
are functions of those sums. Vocabulary ids are not needed for scoring, so
no numbering is done.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_bayes.operators.model import TIE_TOLERANCE

# Broadcast the (variant, word) weight table only under this measured size.
WEIGHT_BROADCAST_BYTES = 64 * 1024 * 1024


def band_counts(docs: DataFrame, band_col: str = "band", label_col: str = "label", tokens_col: str = "tokens") -> DataFrame:
    """``(band, label, word, n)``: token occurrences per band, class and word,
    plus one row per (band, class) with a NULL word holding its message
    count."""
    marked = F.concat(F.col(tokens_col), F.array(F.lit(None).cast("string")))
    return (
        docs.select(F.col(band_col).alias("band"), F.col(label_col).alias("label"), F.explode(marked).alias("word"))
        .groupBy("band", "label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def variant_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


class VariantModels:
    """The models of all variants, held as keyed tables.

    ``bands``: ``(band, variant)`` rows saying which bands train which
    variant; ``params``: ``(variant, min_frequency, alpha)``."""

    def __init__(self, counts_by_band: DataFrame, bands: DataFrame, params: DataFrame):
        spark = counts_by_band.sparkSession
        counts = (
            counts_by_band.join(F.broadcast(bands), "band")
            .groupBy("variant", "label", "word")
            .agg(F.sum("n").alias("n"))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        p = F.broadcast(params)
        frequencies = counts.filter(F.col("word").isNotNull()).groupBy("variant", "word").agg(F.sum("n").alias("f"))
        vocab = (
            frequencies.join(p, "variant")
            .filter(F.col("f") >= F.col("min_frequency"))
            .select("variant", "word")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        sizes = {
            r["variant"]: (int(r["v"]), int(r["b"]))
            for r in vocab.groupBy("variant").agg(F.count(F.lit(1)).alias("v"), F.sum(F.length("word")).alias("b")).collect()
        }
        in_vocab = counts.filter(F.col("word").isNotNull()).join(vocab, ["variant", "word"])
        totals = {
            (r["variant"], r["label"]): int(r["t"])
            for r in in_vocab.groupBy("variant", "label").agg(F.sum("n").alias("t")).collect()
        }
        docs = {
            (r["variant"], r["label"]): int(r["n"])
            for r in counts.filter(F.col("word").isNull()).select("variant", "label", "n").collect()
        }
        self.labels = sorted({lb for _, lb in docs})
        variants = {r["variant"]: (r["alpha"]) for r in params.collect()}
        self.vocabulary_size = {v: sizes.get(v, (0, 0))[0] for v in variants}
        self.n_train = {v: sum(n for (vv, _), n in docs.items() if vv == v) for v in variants}
        rows = []
        for v, alpha in variants.items():
            size = self.vocabulary_size[v]
            n_total = self.n_train[v]
            row = [v, float(alpha)]
            for lb in self.labels:
                n_c = docs.get((v, lb), 0)
                # A class without training messages in this variant cannot win.
                row.append(math.log(n_c / n_total) if n_c > 0 else None)
                row.append(float(totals.get((v, lb), 0) + alpha * size))
            rows.append(tuple(row))
        fields = [T.StructField("variant", params.schema["variant"].dataType), T.StructField("_alpha", T.DoubleType())]
        for i in range(len(self.labels)):
            fields += [T.StructField(f"_prior_{i}", T.DoubleType()), T.StructField(f"_denominator_{i}", T.DoubleType())]
        self.class_table = spark.createDataFrame(rows, T.StructType(fields))
        k = len(self.labels)
        index = F.create_map(*[x for i, lb in enumerate(self.labels) for x in (F.lit(lb), F.lit(i))])
        wide = in_vocab.select("variant", "word", index[F.col("label")].alias("_cls"), "n").groupBy("variant", "word").agg(
            *[F.sum(F.when(F.col("_cls") == i, F.col("n"))).alias(f"_n_{i}") for i in range(k)]
        )
        self.weights = wide.join(F.broadcast(self.class_table), "variant").select(
            "variant",
            "word",
            *[
                F.log((F.coalesce(F.col(f"_n_{i}"), F.lit(0)) + F.col("_alpha")) / F.col(f"_denominator_{i}")).alias(f"w_{i}")
                for i in range(k)
            ],
        )
        self.weight_bytes = sum(b + v * (48 + 8 * k) for v, b in sizes.values())
        self._persisted = [counts, vocab]

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()

    def predictions(
        self, docs: DataFrame, id_col: str = "msg_id", label_col: str = "label", tokens_col: str = "tokens", keep: Sequence[str] = ()
    ) -> DataFrame:
        """``(variant, id, label, *keep, prediction, margin)`` for test messages
        carrying a ``variant`` column (a message may appear under several variants).

        ``margin`` is how far the prediction's score lies above the label's, NULL where
        the variant does not know the label."""
        k = len(self.labels)
        keys = ["variant", id_col, label_col, *keep]
        exploded = docs.select(*keys, F.explode_outer(tokens_col).alias("word"))
        weights = self.weights
        if self.weight_bytes <= WEIGHT_BROADCAST_BYTES:
            joined = exploded.join(F.broadcast(weights), ["variant", "word"], "left").withColumn("_tf", F.lit(1))
        else:
            per_word = exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("_tf"))
            joined = per_word.join(weights, ["variant", "word"], "left")
        sums = joined.groupBy(*keys).agg(*[F.sum(F.col("_tf") * F.col(f"w_{i}")).alias(f"_s_{i}") for i in range(k)])
        scored = sums.join(F.broadcast(self.class_table), "variant").select(
            *keys,
            *[(F.col(f"_prior_{i}") + F.coalesce(F.col(f"_s_{i}"), F.lit(0.0))).alias(f"score_{i}") for i in range(k)],
        )
        found = scored.withColumn("prediction", self._prediction([F.col(f"score_{i}") for i in range(k)]))
        score = F.create_map(*[x for i, lb in enumerate(self.labels) for x in (F.lit(lb), F.col(f"score_{i}"))])
        return found.select(*keys, "prediction", (score[F.col("prediction")] - score[F.col(label_col)]).alias("margin"))

    def _prediction(self, scores: list[Column]) -> Column:
        """The lowest class within the tie margin of the best; a class absent
        from a variant's training set has a NULL score and is skipped."""
        best = scores[0] if len(scores) == 1 else F.greatest(*scores)
        threshold = best - F.lit(TIE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(best))
        order = sorted(range(len(self.labels)), key=lambda i: self.labels[i])
        return F.coalesce(*[F.when(scores[i] >= threshold, F.lit(self.labels[i])) for i in order])


def metrics_by_variant(predictions: DataFrame, positive_class=1, zero_division: float = float("nan")) -> DataFrame:
    """``(variant, n_test, accuracy, precision, recall, f1)`` with one class
    taken as positive; NaN for a zero denominator."""
    pos = F.lit(positive_class)
    agg = predictions.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") == F.col("prediction")).alias("_correct"),
        F.count_if((F.col("label") == pos) & (F.col("prediction") == pos)).alias("_tp"),
        F.count_if(F.col("prediction") == pos).alias("_predicted"),
        F.count_if(F.col("label") == pos).alias("_actual"),
    )

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) == 0, F.lit(zero_division)).otherwise(F.col(num).cast("double") / F.col(den).cast("double"))

    out = agg.select(
        "variant",
        "n_test",
        ratio("_correct", "n_test").alias("accuracy"),
        ratio("_tp", "_predicted").alias("precision"),
        ratio("_tp", "_actual").alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(F.isnan(p) | F.isnan(r), F.lit(float("nan"))).otherwise(
        F.when(p + r == 0, F.lit(zero_division)).otherwise(F.lit(2.0) * p * r / (p + r))
    )
    return out.withColumn("f1", f1)
