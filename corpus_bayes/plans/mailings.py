"""Messages that repeat one text: mailings, and what people should label next.

The content of a message is its token list without numbers, since mailings number
their copies. Contents are compared by their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import normalized_sender
from corpus_bayes.plans.common import INPUT, labelled_docs, spam_model, unique_messages
from corpus_bayes.session import fresh_dir


def with_content(docs: DataFrame) -> DataFrame:
    """Documents with a digest of their ``content``; NULL if nothing is left."""
    words = F.filter("tokens", lambda t: ~t.rlike(r"\A[0-9]+\z"))
    return docs.withColumn("content", F.when(F.size(words) > 0, F.sha2(F.array_join(words, " "), 256)))


def repeated_mailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailings of at least two messages: their senders, time span, labels of both
    kinds, and how many unlabelled copies the spam model flags.

    All messages are scored in one pass over the texts; what is left of a message is
    its digest, so a mailing of any size is a partial aggregate in every task."""
    model, _ = spam_model(spark, data_dir)
    docs = with_content(labelled_docs(spark, data_dir, ["train", "test", INPUT], extra=["sender", "sent_at"]))
    docs = docs.where("content is not null")
    found = model.predict(docs, keep=["dataset", "label", "sender", "sent_at", "content"])
    is_input, counted = F.col("dataset") == INPUT, F.col("dataset") != INPUT
    return found.groupBy("content").agg(
        F.min("msg_id").alias("mailing_id"),
        F.count("*").alias("n_messages"),
        F.count_distinct(normalized_sender("sender")).alias("n_senders"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count_if(counted & (F.col("label") == 1)).alias("n_spam"),
        F.count_if(counted & (F.col("label") == 0)).alias("n_ham"),
        F.count_if(is_input).alias("n_input"),
        F.count_if(is_input & (F.col("prediction") == 1)).alias("n_flagged"),
    ).where("n_messages > 1").drop("content")


def labelling_queue(spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 100) -> DataFrame:
    """The unlabelled texts that the spam model is least sure about, as a written
    table: each content once, none that a labelled message has already.

    The margin between the two scores is compared after rounding to 3 decimals, ties
    going to the lower msg_id."""
    model, _ = spam_model(spark, data_dir)
    if len(model.classes) != 2:
        raise ValueError("a margin needs a model of both spam and ham")
    docs = with_content(labelled_docs(spark, data_dir, ["train", "test", INPUT])).where("content is not null")
    scored = model.score(docs, keep=["dataset", "content"])
    margin, is_input = F.abs(F.col("score_1") - F.col("score_0")), F.col("dataset") == INPUT
    unsure = F.struct(F.round(margin, 3).alias("rounded"), "msg_id", margin.alias("margin"))
    contents = scored.groupBy("content").agg(
        F.min(F.when(is_input, unsure)).alias("least"), F.count_if(is_input).alias("n_messages"), F.count_if(~is_input).alias("labelled")
    )
    # a top-k in every task, then one merge of these
    best = contents.where("labelled = 0").select("least.*", "n_messages").orderBy("rounded", "msg_id").limit(size)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy("rounded", "msg_id")))
    texts = unique_messages(spark, data_dir, ["text"], [INPUT])
    queue = texts.join(F.broadcast(ranked), "msg_id").select("rank", "msg_id", "text", "margin", "n_messages")
    path = os.path.join(output_dir or fresh_dir(spark, "labelling"), "queue")
    queue.write.mode("overwrite").parquet(path)
    return spark.read.schema(queue.schema).parquet(path)
