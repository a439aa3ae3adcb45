"""Multinomial Naive Bayes held as tables.

The model is three parts:

* ``vocabulary(word, feature_id, frequency)``, vocabulary-sized, persisted;
* ``feature_counts(label, feature_id, n)`` for pairs with ``n >= 1``, persisted;
* the class table ``(label, n_docs, n_tokens, log_prior)``, one row per class,
  small enough to keep on the driver.

Priors are unsmoothed, ``ln(N_c / N)``; likelihoods are additively smoothed,
``ln((n_cw + alpha) / (T_c + alpha * V))``, so a class without tokens gets
``ln(1 / V)``. With an empty vocabulary every document is scored by its prior.

Scoring looks every token up in one wide row per vocabulary word carrying
every class's log likelihood (a left join, so unknown words add nothing and
documents without any vocabulary word keep their priors) and sums per
document. The wide table is persisted once per model and broadcast only when
its measured size is under a limit; otherwise tokens are first reduced to
(document, word) counts and joined by word in a shuffle join that adaptive
execution can split when a hot word skews it. Sparse vectors saved with
feature ids are scored the same way by id.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_bayes.operators.vocabulary import class_word_stats, vocabulary_from_stats

# Scores within this relative margin of the best count as a tie; ties go to
# the lowest class.
TIE_TOLERANCE = 1e-11
# Default size limit for broadcasting the per-word likelihood table.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


@dataclass(frozen=True)
class ClassStats:
    label: object
    n_docs: int
    n_tokens: int


@dataclass
class NaiveBayesModel:
    vocabulary: DataFrame
    feature_counts: DataFrame
    classes: list[ClassStats]
    vocabulary_size: int
    vocabulary_bytes: int
    label_type: T.DataType
    alpha: float = 1.0
    min_frequency: int = 3
    stop_words: tuple[str, ...] = field(default_factory=tuple)
    # The per-word weight table, persisted on first use and reused by every
    # later scoring (stream micro-batches score against it repeatedly).
    _weights: DataFrame | None = field(default=None, repr=False, compare=False)

    # ----------------------------------------------------------------- parts
    @property
    def spark(self) -> SparkSession:
        return self.vocabulary.sparkSession

    @property
    def n_docs(self) -> int:
        return sum(c.n_docs for c in self.classes)

    @property
    def labels(self) -> list:
        return [c.label for c in self.classes]

    def log_prior(self, c: ClassStats) -> float:
        return math.log(c.n_docs / self.n_docs)

    def log_likelihood_expr(self, n: Column, c: ClassStats) -> Column:
        """ln((n + alpha) / (T_c + alpha * V)) for a count column ``n``."""
        denominator = c.n_tokens + self.alpha * self.vocabulary_size
        return F.log((F.coalesce(n, F.lit(0)).cast("double") + F.lit(float(self.alpha))) / F.lit(float(denominator)))

    def class_table(self) -> DataFrame:
        """``(label, n_docs, n_tokens, log_prior)``, one row per class."""
        schema = T.StructType(
            [
                T.StructField("label", self.label_type),
                T.StructField("n_docs", T.LongType()),
                T.StructField("n_tokens", T.LongType()),
                T.StructField("log_prior", T.DoubleType()),
            ]
        )
        rows = [(c.label, c.n_docs, c.n_tokens, self.log_prior(c)) for c in self.classes]
        return self.spark.createDataFrame(rows, schema)

    def word_counts_wide(self) -> DataFrame:
        """``(word, feature_id, n_0, ..., n_{k-1})``: one row per vocabulary
        word with its count in each class (0 when absent)."""
        k = len(self.classes)
        idx = F.create_map(*[x for i, c in enumerate(self.classes) for x in (F.lit(c.label), F.lit(i))])
        counts = self.feature_counts.select("feature_id", idx[F.col("label")].alias("_cls"), "n")
        pivoted = counts.groupBy("feature_id").agg(
            *[F.sum(F.when(F.col("_cls") == i, F.col("n"))).alias(f"n_{i}") for i in range(k)]
        )
        return self.vocabulary.select("word", "feature_id").join(pivoted, "feature_id", "left").select(
            "word", "feature_id", *[F.coalesce(F.col(f"n_{i}"), F.lit(0)).alias(f"n_{i}") for i in range(k)]
        )

    def word_weights(self) -> DataFrame:
        """``(word, w_0, ..., w_{k-1})``: each class's log likelihood per word."""
        if self._weights is None:
            wide = self.word_counts_wide()
            self._weights = wide.select(
                "word", *[self.log_likelihood_expr(F.col(f"n_{i}"), c).alias(f"w_{i}") for i, c in enumerate(self.classes)]
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._weights

    def likelihoods(self) -> DataFrame:
        """``(label, feature_id, log_likelihood)`` for every class and word."""
        return self.model_table().select("label", "feature_id", "log_likelihood")

    def model_table(self) -> DataFrame:
        """``(label, feature_id, word, n_docs, n, log_prior, log_likelihood)``
        for every class and every vocabulary word."""
        wide = self.word_counts_wide()
        entries = F.array(
            *[
                F.struct(
                    F.lit(c.label).cast(self.label_type).alias("label"),
                    F.lit(c.n_docs).cast("bigint").alias("n_docs"),
                    F.col(f"n_{i}").cast("bigint").alias("n"),
                    F.lit(self.log_prior(c)).alias("log_prior"),
                    self.log_likelihood_expr(F.col(f"n_{i}"), c).alias("log_likelihood"),
                )
                for i, c in enumerate(self.classes)
            ]
        )
        return wide.select("feature_id", "word", F.inline(entries)).select(
            "label", "feature_id", "word", "n_docs", "n", "log_prior", "log_likelihood"
        )

    def summary(self) -> DataFrame:
        """Per class: ``label, n_docs, n_tokens, log_prior, vocabulary_size``."""
        return self.class_table().withColumn("vocabulary_size", F.lit(self.vocabulary_size).cast("bigint"))

    # --------------------------------------------------------------- scoring
    def _broadcast_ok(self, limit: int | None) -> bool:
        limit = DEFAULT_BROADCAST_LIMIT if limit is None else limit
        estimated = self.vocabulary_bytes + self.vocabulary_size * (48 + 8 * len(self.classes))
        return estimated <= limit

    def joinable_weights(self) -> DataFrame:
        """The word weights, marked for broadcasting if their size allows it."""
        weights = self.word_weights()
        return F.broadcast(weights) if self._broadcast_ok(None) else weights

    def score(
        self,
        docs: DataFrame,
        id_col: str = "msg_id",
        tokens_col: str = "tokens",
        keep: tuple[str, ...] | list[str] = (),
        broadcast_limit: int | None = None,
    ) -> DataFrame:
        """``(id, *keep, score_0, ..., score_{k-1})`` in class order, one row
        per document of ``docs`` (which must have one row per id; ``keep``
        columns are carried along and must depend on the id only).

        Tokens are exploded (an empty list gives one NULL word, so the
        document survives), looked up in the per-word weight table with a
        left join and summed per document. With a broadcast weight table no
        row moves before the final sum, whose map-side partial aggregation
        leaves about one row per document to shuffle. A weight table too big
        to broadcast is joined by word after reducing tokens to
        (document, word) counts."""
        k = len(self.classes)
        priors = [self.log_prior(c) for c in self.classes]
        keys = [id_col, *keep]
        if self.vocabulary_size == 0:
            return docs.select(*keys, *[F.lit(p).alias(f"score_{i}") for i, p in enumerate(priors)])
        exploded = docs.select(*keys, F.explode_outer(tokens_col).alias("word"))
        weights = self.word_weights()
        if self._broadcast_ok(broadcast_limit):
            joined = exploded.join(F.broadcast(weights), "word", "left").withColumn("tf", F.lit(1))
        else:
            per_word = exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("tf"))
            joined = per_word.join(weights, "word", "left")
        sums = joined.groupBy(*keys).agg(
            *[F.sum(F.col("tf") * F.col(f"w_{i}")).alias(f"_sum_{i}") for i in range(k)]
        )
        return sums.select(
            *keys,
            *[(F.lit(p) + F.coalesce(F.col(f"_sum_{i}"), F.lit(0.0))).alias(f"score_{i}") for i, p in enumerate(priors)],
        )

    def score_features(
        self, ids: DataFrame, terms: DataFrame, id_col: str = "msg_id", broadcast_limit: int | None = None
    ) -> DataFrame:
        """``(id, score_0, ..., score_{k-1})`` for documents given as sparse
        term counts ``(id, feature_id, tf)``, one row per id of ``ids``.

        A feature id the vocabulary lacks (a vector built with another
        vocabulary) adds ``tf * ln(1 / (V + 1))`` to every class, which moves
        the scores but not the prediction."""
        k = len(self.classes)
        priors = [self.log_prior(c) for c in self.classes]
        unknown = math.log(1.0 / (self.vocabulary_size + 1))
        weights = self.word_counts_wide().select(
            "feature_id", *[self.log_likelihood_expr(F.col(f"n_{i}"), c).alias(f"w_{i}") for i, c in enumerate(self.classes)]
        )
        if self._broadcast_ok(broadcast_limit):
            weights = F.broadcast(weights)
        sums = (
            terms.select(id_col, "feature_id", "tf")
            .join(weights, "feature_id", "left")
            .groupBy(id_col)
            .agg(
                *[
                    F.sum(F.col("tf") * F.coalesce(F.col(f"w_{i}"), F.lit(unknown))).alias(f"_sum_{i}")
                    for i in range(k)
                ]
            )
        )
        return ids.select(id_col).join(sums, id_col, "left").select(
            id_col,
            *[(F.lit(p) + F.coalesce(F.col(f"_sum_{i}"), F.lit(0.0))).alias(f"score_{i}") for i, p in enumerate(priors)],
        )

    def prediction_expr(self, score_cols: list[str] | None = None) -> Column:
        """The lowest class whose score is within the tie margin of the best."""
        k = len(self.classes)
        cols = [F.col(c) for c in (score_cols or [f"score_{i}" for i in range(k)])]
        best = cols[0] if k == 1 else F.greatest(*cols)
        threshold = best - F.lit(TIE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(best))
        order = sorted(range(k), key=lambda i: self.classes[i].label)
        return F.coalesce(
            *[F.when(cols[i] >= threshold, F.lit(self.classes[i].label)) for i in order],
            F.lit(self.classes[order[0]].label),
        ).cast(self.label_type)

    def best_score_expr(self) -> Column:
        cols = [F.col(f"score_{i}") for i in range(len(self.classes))]
        return cols[0] if len(cols) == 1 else F.greatest(*cols)

    def predict(
        self,
        docs: DataFrame,
        id_col: str = "msg_id",
        tokens_col: str = "tokens",
        keep: tuple[str, ...] | list[str] = (),
        keep_scores: bool = False,
    ) -> DataFrame:
        """``(id, *keep, prediction)``, plus the score columns when asked."""
        scored = self.score(docs, id_col, tokens_col, keep)
        out = scored.withColumn("prediction", self.prediction_expr())
        if keep_scores:
            return out
        return out.select(id_col, *keep, "prediction")

    def long_scores(self, scored: DataFrame, id_col: str = "msg_id") -> DataFrame:
        """Wide scores to ``(id, label, score)``."""
        entries = F.array(
            *[
                F.struct(F.lit(c.label).cast(self.label_type).alias("label"), F.col(f"score_{i}").alias("score"))
                for i, c in enumerate(self.classes)
            ]
        )
        return scored.select(id_col, F.inline(entries))

    def probabilities(self, scored: DataFrame, id_col: str = "msg_id") -> DataFrame:
        """``(id, label, probability)``: softmax of the scores, computed after
        subtracting the best score so the largest term never underflows."""
        best = self.best_score_expr()
        shifted = scored.select(
            id_col, *[F.exp(F.col(f"score_{i}") - best).alias(f"e_{i}") for i in range(len(self.classes))]
        )
        total = sum((F.col(f"e_{i}") for i in range(1, len(self.classes))), F.col("e_0"))
        entries = F.array(
            *[
                F.struct(F.lit(c.label).cast(self.label_type).alias("label"), (F.col(f"e_{i}") / total).alias("probability"))
                for i, c in enumerate(self.classes)
            ]
        )
        return shifted.select(id_col, F.inline(entries))

    def predict_text(self, docs: DataFrame, id_col: str = "msg_id", text_col: str = "text") -> DataFrame:
        """``(id, prediction)`` from raw text, cleaned and tokenised with the
        model's own rules and stop words."""
        from corpus_bayes.functions.text import preprocess_tokens

        tokens = docs.select(id_col, preprocess_tokens(text_col, self.stop_words).alias("tokens"))
        return self.predict(tokens, id_col=id_col)

    # ------------------------------------------------------------ lifecycle
    def unpersist(self) -> None:
        if self._weights is not None:
            self._weights.unpersist()
            self._weights = None
        self.vocabulary.unpersist()
        self.feature_counts.unpersist()

    def save(self, path: str) -> None:
        """Write the vocabulary, count and class tables with the parameters."""
        self.vocabulary.write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
        self.feature_counts.write.mode("overwrite").parquet(os.path.join(path, "feature_counts"))
        self.class_table().write.mode("overwrite").parquet(os.path.join(path, "classes"))
        params = {
            "alpha": self.alpha,
            "min_frequency": self.min_frequency,
            "stop_words": list(self.stop_words),
            "vocabulary_size": self.vocabulary_size,
            "vocabulary_bytes": self.vocabulary_bytes,
        }
        self.spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode(
            "overwrite"
        ).text(os.path.join(path, "params"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        params = json.loads(spark.read.text(os.path.join(path, "params")).first()[0])
        classes_df = spark.read.parquet(os.path.join(path, "classes"))
        label_type = classes_df.schema["label"].dataType
        classes = [
            ClassStats(r["label"], int(r["n_docs"]), int(r["n_tokens"]))
            for r in classes_df.orderBy("label").collect()
        ]
        vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
        counts = spark.read.parquet(os.path.join(path, "feature_counts"))
        return NaiveBayesModel(
            vocabulary=vocab,
            feature_counts=counts,
            classes=classes,
            vocabulary_size=int(params["vocabulary_size"]),
            vocabulary_bytes=int(params["vocabulary_bytes"]),
            label_type=label_type,
            alpha=float(params["alpha"]),
            min_frequency=int(params["min_frequency"]),
            stop_words=tuple(params["stop_words"]),
        )


def _classes_from_stats(stats: DataFrame, counts: DataFrame) -> list[ClassStats]:
    doc_counts = stats.filter(F.col("word").isNull()).select("label", F.col("n").alias("n_docs"))
    token_totals = counts.groupBy("label").agg(F.sum("n").alias("n_tokens"))
    rows = (
        doc_counts.join(token_totals, "label", "left")
        .select("label", "n_docs", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"))
        .collect()
    )
    if any(r["label"] is None for r in rows):
        raise ValueError("training labels must not be NULL")
    return sorted((ClassStats(r["label"], int(r["n_docs"]), int(r["n_tokens"])) for r in rows), key=lambda c: c.label)


def _vocabulary_measure(vocab: DataFrame) -> tuple[int, int]:
    """Size and total word length of a vocabulary; taken from the numbering
    step when it measured them, otherwise counted."""
    known = getattr(vocab, "vocabulary_size", None), getattr(vocab, "vocabulary_bytes", None)
    if known[0] is not None and known[1] is not None:
        return int(known[0]), int(known[1])
    r = vocab.agg(F.count(F.lit(1)).alias("v"), F.coalesce(F.sum(F.length("word")), F.lit(0)).alias("b")).first()
    return int(r["v"]), int(r["b"])


def model_from_stats(
    stats: DataFrame,
    vocabulary: DataFrame,
    label_type: T.DataType,
    alpha: float = 1.0,
    min_frequency: int = 3,
    stop_words: tuple[str, ...] = (),
) -> NaiveBayesModel:
    """Assemble a model from class/word statistics and a (frozen) vocabulary."""
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    counts = (
        stats.filter(F.col("word").isNotNull())
        .join(vocabulary.select("word", "feature_id"), "word")
        .groupBy("label", "feature_id")
        .agg(F.sum("n").alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    classes = _classes_from_stats(stats, counts)
    if not classes:
        counts.unpersist()
        raise ValueError("the training set is empty")
    v, vbytes = _vocabulary_measure(vocabulary)
    return NaiveBayesModel(
        vocabulary=vocabulary,
        feature_counts=counts,
        classes=classes,
        vocabulary_size=v,
        vocabulary_bytes=vbytes,
        label_type=label_type,
        alpha=alpha,
        min_frequency=min_frequency,
        stop_words=tuple(stop_words),
    )


def train(
    docs: DataFrame,
    min_frequency: int = 3,
    alpha: float = 1.0,
    id_col: str = "msg_id",
    label_col: str = "label",
    tokens_col: str = "tokens",
    vocabulary: DataFrame | None = None,
    stop_words: tuple[str, ...] = (),
    rows_per_bucket: int = 2_000_000,
) -> NaiveBayesModel:
    """Fit a model on ``docs`` (one row per document with label and tokens).

    The vocabulary is built from ``docs`` unless a frozen one is given."""
    stats = class_word_stats(docs, id_col, label_col, tokens_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return train_from_stats(
            stats, docs.schema[label_col].dataType, min_frequency, alpha, vocabulary, stop_words, rows_per_bucket
        )
    finally:
        stats.unpersist()


def train_from_stats(
    stats: DataFrame,
    label_type: T.DataType,
    min_frequency: int = 3,
    alpha: float = 1.0,
    vocabulary: DataFrame | None = None,
    stop_words: tuple[str, ...] = (),
    rows_per_bucket: int = 2_000_000,
) -> NaiveBayesModel:
    """As :func:`train`, from the persisted statistics of the documents, so that
    several models need only one pass over the text."""
    vocab = vocabulary if vocabulary is not None else vocabulary_from_stats(stats, min_frequency, rows_per_bucket)
    return model_from_stats(stats, vocab, label_type, alpha, min_frequency, stop_words)


def with_alpha(model: NaiveBayesModel, alpha: float) -> NaiveBayesModel:
    """The same counts with another smoothing strength."""
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    return replace(model, alpha=alpha, _weights=None)


def update(model: NaiveBayesModel, docs: DataFrame, id_col: str = "msg_id", label_col: str = "label", tokens_col: str = "tokens") -> NaiveBayesModel:
    """Add the counts of new documents under the model's frozen vocabulary.

    Class document counts and class-word counts are summed; priors use the
    cumulative number of documents, so the result equals training on all
    documents with this vocabulary. The old model stays readable."""
    stats = class_word_stats(docs, id_col, label_col, tokens_col).persist(StorageLevel.MEMORY_AND_DISK)
    new_counts = (
        stats.filter(F.col("word").isNotNull())
        .join(model.vocabulary.select("word", "feature_id"), "word")
        .select("label", "feature_id", "n")
    )
    counts = (
        model.feature_counts.unionByName(new_counts)
        .groupBy("label", "feature_id")
        .agg(F.sum("n").alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    new_docs = {r["label"]: int(r["n"]) for r in stats.filter(F.col("word").isNull()).select("label", "n").collect()}
    token_totals = {r["label"]: int(r["t"]) for r in counts.groupBy("label").agg(F.sum("n").alias("t")).collect()}
    stats.unpersist()
    labels = sorted(set(model.labels) | set(new_docs))
    old = {c.label: c.n_docs for c in model.classes}
    classes = [ClassStats(lb, old.get(lb, 0) + new_docs.get(lb, 0), token_totals.get(lb, 0)) for lb in labels]
    return replace(model, feature_counts=counts, classes=classes, _weights=None)
