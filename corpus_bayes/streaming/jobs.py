"""Streaming jobs over landing folders of message or corpus-line files.

Every job takes the landing folder, a work folder (checkpoint and output
tables live there; reuse it to resume after a stop) and runs over what has
landed, then returns its output table. Running again with the same work
folder after more files land continues from the checkpoint: files already
taken are not read again and de-duplication state carries over.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpus_bayes.functions.labels import binary_label
from corpus_bayes.functions.text import preprocess_tokens
from corpus_bayes.operators.model import NaiveBayesModel, model_from_stats
from corpus_bayes.operators.vocabulary import class_word_stats, merge_stats, vocabulary_from_stats
from corpus_bayes.sources import dialect
from corpus_bayes.streaming.common import (
    CSV_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    file_stream,
    latest_batch,
    latest_per_key,
    read_batches,
    run_available,
    unique_arrivals,
    write_batch,
)

# Weeks are 7-day windows aligned to Thursday 1970-01-01 (and so to
# Thursday 2026-01-01), Spark's default window origin.
WEEK = "7 days"


def _paths(work_dir: str, *names: str) -> list[str]:
    return [os.path.join(work_dir, n) for n in names]


# ------------------------------------------------------------ word counts
def stream_word_counts(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Running token frequencies over all arriving messages, each msg_id once.

    A streaming aggregation keeps the counts in the checkpointed state store;
    every micro-batch writes the words it changed (update mode) to a change
    log, and the current table is the newest row per word."""
    checkpoint, changes = _paths(work_dir, "checkpoint", "changes")
    msgs = unique_arrivals(file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_trigger))
    counts = (
        msgs.select(F.explode(preprocess_tokens("text")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, changes, bid))
    run_available(writer, checkpoint)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())])
    return latest_per_key(read_batches(spark, changes, schema), ["word"], ["frequency"])


def stream_class_word_counts(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Running per-class word occurrence counts over arriving training
    messages, with one NULL-word row per class holding its document count:
    the sufficient statistics of the model."""
    checkpoint, changes = _paths(work_dir, "checkpoint", "changes")
    msgs = unique_arrivals(file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_trigger)).filter(
        F.col("dataset") == "train"
    )
    marked = F.concat(preprocess_tokens("text"), F.array(F.lit(None).cast("string")))
    counts = (
        msgs.select(binary_label("raw_label").alias("label"), F.explode(marked).alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, changes, bid))
    run_available(writer, checkpoint)
    schema = T.StructType(
        [T.StructField("label", T.IntegerType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
    )
    return latest_per_key(read_batches(spark, changes, schema), ["label", "word"], ["n"])


TOP_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("label", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def stream_word_counts_topk(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = 1, top: int = 20
) -> DataFrame:
    """The most frequent words of each class over all labelled messages so far,
    ties going to the lower word; each msg_id counts once.

    The counts of all words stay in the checkpointed state. Since they only grow, a
    word can enter a list only when its count changes, so each micro-batch ranks the
    words it changed together with the lists before it, and writes the new lists."""
    checkpoint, lists = _paths(work_dir, "checkpoint", "top-words")
    msgs = unique_arrivals(file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_trigger)).filter(
        F.col("dataset").isin("train", "test")
    )
    counts = (
        msgs.select(binary_label("raw_label").alias("label"), F.explode(preprocess_tokens("text")).alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def rank(changed: DataFrame, batch_id: int) -> None:
        known = changed.unionByName(latest_batch(spark, lists, TOP_WORDS_SCHEMA, batch_id).drop("rank"))
        known = known.groupBy("label", "word").agg(F.max("n").alias("n"))
        best = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("word"))
        ranked = known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        write_batch(ranked.select("label", "rank", "word", "n"), lists, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(rank), checkpoint)
    return latest_batch(spark, lists, TOP_WORDS_SCHEMA)


# ------------------------------------------------------- scoring streams
def _token_docs(batch: DataFrame, extra=()) -> DataFrame:
    return batch.select("msg_id", preprocess_tokens("text").alias("tokens"), *extra)


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("score_0", T.DoubleType()),
        T.StructField("score_1", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)


def stream_label_messages(
    spark: SparkSession, source_dir: str, model: NaiveBayesModel, work_dir: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Label arriving input messages with a fixed two-class model.

    Each micro-batch is scored with the batch scorer (a join against the
    model's word weights) and written to its own batch folder, so a replayed
    batch replaces its output; seen msg_ids live in the de-duplication
    state, so a later copy adds nothing."""
    checkpoint, out = _paths(work_dir, "checkpoint", "predictions")
    msgs = unique_arrivals(file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_trigger)).filter(
        F.col("dataset") == "input"
    )

    def label(batch: DataFrame, batch_id: int) -> None:
        scored = model.predict(_token_docs(batch), keep_scores=True)
        write_batch(scored.select("msg_id", "score_0", "score_1", "prediction"), out, batch_id)

    run_available(msgs.select("msg_id", "text").writeStream.foreachBatch(label), checkpoint)
    return read_batches(spark, out, PREDICTION_SCHEMA).drop("batch_id")


def weekly_predicted_spam(
    spark: SparkSession, source_dir: str, model: NaiveBayesModel, work_dir: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Messages and predicted spam per week sent, late arrivals included.

    Each micro-batch scores its new messages and writes per-week deltas
    (the weeks it updated); the current table sums the deltas per week."""
    checkpoint, deltas = _paths(work_dir, "checkpoint", "deltas")
    msgs = unique_arrivals(file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_trigger)).filter(
        F.col("sent_at").isNotNull()
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        preds = model.predict(_token_docs(batch, ["sent_at"]), keep=["sent_at"])
        weekly = preds.groupBy(F.window("sent_at", WEEK).start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == 1).alias("n_predicted_spam"),
        )
        write_batch(weekly, deltas, batch_id)

    run_available(msgs.select("msg_id", "text", "sent_at").writeStream.foreachBatch(count), checkpoint)
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("n", T.LongType()),
            T.StructField("n_predicted_spam", T.LongType()),
        ]
    )
    totals = read_batches(spark, deltas, schema).groupBy("window_start").agg(
        F.sum("n").alias("n"), F.sum("n_predicted_spam").alias("n_predicted_spam")
    )
    return totals.select(
        "window_start", "n", "n_predicted_spam", (F.col("n_predicted_spam") / F.col("n")).alias("spam_share")
    )


def stream_spam_rate_watermarked(
    spark: SparkSession,
    source_dir: str,
    model: NaiveBayesModel,
    work_dir: str,
    files_per_trigger: int | None = 1,
    delay: str = "3 days",
) -> DataFrame:
    """Weekly predicted-spam counts that are final once the watermark on
    sent_at passes the week's end plus ``delay``; messages arriving after
    that are dropped.

    Entirely Spark-native: copies are dropped by (msg_id, sent_at), tokens
    are looked up in the broadcast word weights (stream-static join), a
    first windowed aggregation sums each message's scores, and a chained
    second one counts messages and predicted spam per week. Both run in
    append mode under the same watermark, and the file sink commits each
    finalised week exactly once."""
    checkpoint, out = _paths(work_dir, "checkpoint", "weeks")
    msgs = (
        file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_trigger)
        .filter(F.col("sent_at").isNotNull())
        .withWatermark("sent_at", delay)
        .dropDuplicates(["msg_id", "sent_at"])
    )
    k = len(model.classes)
    priors = [model.log_prior(c) for c in model.classes]
    tokens = msgs.select("msg_id", "sent_at", F.explode_outer(preprocess_tokens("text")).alias("word"))
    if model.vocabulary_size > 0:
        joined = tokens.join(model.joinable_weights(), "word", "left")
    else:
        joined = tokens.select("*", *[F.lit(None).cast("double").alias(f"w_{i}") for i in range(k)])
    per_message = joined.groupBy(F.window("sent_at", WEEK).alias("week"), "msg_id").agg(
        *[F.sum(f"w_{i}").alias(f"_s{i}") for i in range(k)]
    )
    scored = per_message.select(
        "week", *[(F.lit(p) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias(f"score_{i}") for i, p in enumerate(priors)]
    ).withColumn("prediction", model.prediction_expr())
    weekly = scored.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("n_predicted_spam")
    )
    final = weekly.select(
        F.col("week.start").alias("window_start"),
        F.col("week.end").alias("window_end"),
        "n",
        "n_predicted_spam",
        (F.col("n_predicted_spam") / F.col("n")).alias("spam_share"),
    )
    run_available(final.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


# ----------------------------------------------------------- corpus files
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw_label", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("n_cells", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


FILE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def stream_ingest_corpus_files(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = 1
) -> tuple[DataFrame, DataFrame]:
    """Ingest landed corpus files as they arrive: valid records are appended
    to the corpus table, rejected lines to the quarantine table.

    Each file arrives whole. The names of ingested files are a table of their own, so
    a file offered again adds nothing, even with other lines or another landing
    time. Returns (corpus, quarantine)."""
    checkpoint, corpus, quarantine, ingested = _paths(work_dir, "checkpoint", "corpus", "quarantine", "files")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        earlier = read_batches(spark, ingested, FILE_SCHEMA).filter(F.col("batch_id") < batch_id)
        first = batch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        first = first.join(earlier, "file_name", "left_anti")
        lines = batch.join(first, ["file_name", "landed_at"]).dropDuplicates(["file_name", "line_no"])
        lines = lines.select("file_name", "line_no", "line")
        write_batch(dialect.labelled_records(lines), corpus, batch_id)
        write_batch(dialect.rejected_lines(lines), quarantine, batch_id)
        write_batch(first.select("file_name"), ingested, batch_id)
        batch.unpersist()

    lines = file_stream(spark, source_dir, CSV_LINE_SCHEMA, files_per_trigger)
    run_available(lines.writeStream.foreachBatch(ingest), checkpoint)
    return (
        read_batches(spark, corpus, RECORD_SCHEMA).drop("batch_id"),
        read_batches(spark, quarantine, REJECT_SCHEMA).drop("batch_id"),
    )


# ------------------------------------------------------ online retraining
STATS_SCHEMA = T.StructType(
    [
        T.StructField("label", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("first_pos", T.IntegerType()),
    ]
)
ONLINE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("score_0", T.DoubleType()),
        T.StructField("score_1", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("n_train_docs", T.LongType()),
    ]
)


def online_spam_filter(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = 1, min_frequency: int = 3
) -> DataFrame:
    """Retrain continuously and label arriving input messages.

    The model's sufficient statistics (per class and word: count and first
    position; per class: documents) are kept as one table version per
    micro-batch. A batch first adds the counts of its labelled training
    messages to the previous version, then labels its input messages with
    the model built from the new version, so each input message is labelled
    by the model current when it arrived. Input messages that arrive before
    any training message wait for the first model. Each version and each batch of labels
    is written to its own folder, so a replayed batch redoes exactly its own
    work."""
    checkpoint, versions, waiting, out = _paths(work_dir, "checkpoint", "stats", "waiting", "labels")
    msgs = unique_arrivals(file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_trigger))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("msg_id", "dataset", "raw_label", "text").persist(StorageLevel.MEMORY_AND_DISK)
        train_docs = batch.filter(F.col("dataset") == "train").select(
            "msg_id", binary_label("raw_label").alias("label"), preprocess_tokens("text").alias("tokens")
        )
        new_stats = class_word_stats(train_docs)
        previous = latest_batch(spark, versions, STATS_SCHEMA, batch_id)
        stats = merge_stats(previous.unionByName(new_stats))
        write_batch(stats, versions, batch_id)
        current = read_batches(spark, versions, STATS_SCHEMA).filter(F.col("batch_id") == batch_id).drop("batch_id")
        inputs = batch.filter(F.col("dataset") == "input").select("msg_id", "text")
        if current.isEmpty():
            write_batch(inputs, waiting, batch_id)
            batch.unpersist()
            return
        if previous.isEmpty():
            early = read_batches(spark, waiting, inputs.schema).filter(F.col("batch_id") < batch_id)
            inputs = inputs.unionByName(early.drop("batch_id"))
        vocab = vocabulary_from_stats(current, min_frequency)
        model = model_from_stats(current, vocab, T.IntegerType(), min_frequency=min_frequency)
        labels = {c.label for c in model.classes}
        scored = model.predict(_token_docs(inputs), keep_scores=True)
        cols = [F.col(f"score_{i}").alias(f"score_{c.label}") for i, c in enumerate(model.classes) if c.label in (0, 1)]
        missing = [F.lit(None).cast("double").alias(f"score_{c}") for c in (0, 1) if c not in labels]
        write_batch(
            scored.select("msg_id", *cols, *missing, "prediction").select(
                "msg_id", "score_0", "score_1", "prediction", F.lit(model.n_docs).cast("bigint").alias("n_train_docs")
            ),
            out,
            batch_id,
        )
        model.unpersist()
        vocab.unpersist()
        batch.unpersist()

    run_available(msgs.writeStream.foreachBatch(step), checkpoint)
    return read_batches(spark, out, ONLINE_SCHEMA).drop("batch_id")
