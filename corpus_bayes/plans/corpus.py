"""Corpus preparation jobs over the ``messages`` table: de-duplication,
labels, splits, text cleaning, tokens, vocabularies and term counts.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.functions import text as tx
from corpus_bayes.functions.labels import binary_label
from corpus_bayes.operators.corpus import dedupe_with_copies, hash_split
from corpus_bayes.operators.features import flatten, term_counts, vectorize
from corpus_bayes.operators.vocabulary import build_vocabulary, filter_rare_words, word_frequency
from corpus_bayes.plans.common import (
    SQL_DOCS,
    SQL_SPAM_MODEL,
    SQL_TOKENS,
    TEST,
    TRAIN,
    messages,
    read_table,
    token_docs,
    unique_messages,
)


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The caller-supplied stop words, as stored (no trimming or folding)."""
    rows = read_table(spark, data_dir, "stop_words").select("word").distinct().collect()
    return sorted(r["word"] for r in rows if r["word"] is not None)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per msg_id with every column unchanged, plus ``copies``."""
    return dedupe_with_copies(messages(spark, data_dir))


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary class of every labelled message: 1 for 'spam', 'Spam' or '1'."""
    base = unique_messages(spark, data_dir, ["raw_label", "text"], [TRAIN, TEST])
    return base.select("msg_id", binary_label("raw_label").alias("label"), "text")


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per (dataset, raw label spelling) with the class it maps to."""
    base = unique_messages(spark, data_dir, ["dataset", "raw_label"])
    return base.groupBy("dataset", "raw_label").agg(F.count(F.lit(1)).alias("n")).select(
        "dataset", "raw_label", binary_label("raw_label").alias("label"), "n"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test side of every message by the seeded hash threshold."""
    ids = messages(spark, data_dir).select("msg_id").distinct()
    return hash_split(ids, "msg_id", 0.2, 42).select("msg_id", "side")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_messages(spark, data_dir, ["text"])


def preprocess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered token list of every message: strip, fold case, split."""
    return _texts(spark, data_dir).select("msg_id", tx.preprocess_tokens("text").alias("tokens"))


def lowercase_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text with A-Z folded to a-z and nothing else changed."""
    return _texts(spark, data_dir).select("msg_id", tx.fold_ascii_case("text").alias("text"))


def strip_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text with all but ASCII letters, digits and whitespace deleted."""
    return _texts(spark, data_dir).select("msg_id", tx.strip_special_chars("text").alias("text"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text without its stop words, rejoined with single spaces."""
    stop = stop_word_list(spark, data_dir)
    return _texts(spark, data_dir).select("msg_id", tx.remove_stop_words("text", stop).alias("text"))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text stripped of special characters, then of stop words."""
    stop = stop_word_list(spark, data_dir)
    return _texts(spark, data_dir).select("msg_id", tx.clean_text("text", stop).alias("text"))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text split at runs of ASCII whitespace, uncleaned."""
    return _texts(spark, data_dir).select("msg_id", tx.split_words("text").alias("tokens"))


def word_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every token over all messages."""
    return word_frequency(token_docs(spark, data_dir))


def training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_docs(spark, data_dir, [TRAIN])


def build_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vocabulary: words used at least three times, numbered by
    first appearance (msg_id, then position)."""
    return build_vocabulary(training_tokens(spark, data_dir), min_frequency=3)


def filter_rare_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full training vocabulary without words used fewer than three
    times; kept words keep their ids, leaving gaps."""
    docs = training_tokens(spark, data_dir)
    full = build_vocabulary(docs, min_frequency=1)
    return filter_rare_words(full.select("word", "feature_id"), full.select("word", "frequency"), 3)


def term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse document-term counts of all messages over the training
    vocabulary."""
    vocab = build_vocabulary(training_tokens(spark, data_dir), min_frequency=3)
    return term_counts(token_docs(spark, data_dir), vocab)


def vectorize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse term-count map per message, empty ones included."""
    vocab = build_vocabulary(training_tokens(spark, data_dir), min_frequency=3)
    return vectorize(token_docs(spark, data_dir), vocab)


def flatten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries of the per-message vectors, back as matrix rows."""
    return flatten(vectorize_corpus(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; the tests compare each job with it.

DEDUPE_MESSAGES_SQL = """
SELECT msg_id, any_value(dataset) AS dataset, any_value(raw_label) AS raw_label, any_value(topic) AS topic,
       any_value(sender) AS sender, any_value(text) AS text, any_value(sent_at) AS sent_at,
       any_value(loaded_at) AS loaded_at, count(*) AS copies
FROM messages GROUP BY msg_id
"""

EXTRACT_LABELS_SQL = """
SELECT msg_id, any_value(CASE WHEN raw_label IN ('spam', 'Spam', '1') THEN 1 ELSE 0 END) AS label,
       any_value(text) AS text
FROM messages WHERE dataset IN ('train', 'test') GROUP BY msg_id
"""

LABEL_SPELLING_AUDIT_SQL = """
WITH m AS (SELECT msg_id, any_value(dataset) AS dataset, any_value(raw_label) AS raw_label FROM messages GROUP BY msg_id)
SELECT dataset, raw_label, CASE WHEN raw_label IN ('spam', 'Spam', '1') THEN 1 ELSE 0 END AS label, count(*) AS n
FROM m GROUP BY dataset, raw_label
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT msg_id,
       CASE WHEN ('0x' || substr(md5('42:' || msg_id::VARCHAR), 1, 8))::UBIGINT < 858993459
            THEN 'test' ELSE 'train' END AS side
FROM messages
"""

PREPROCESS_CORPUS_SQL = f"SELECT msg_id, any_value({SQL_TOKENS}) AS tokens FROM messages GROUP BY msg_id"

LOWERCASE_CORPUS_SQL = """
SELECT msg_id, any_value(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text
FROM messages GROUP BY msg_id
"""

STRIP_SPECIAL_CHARS_SQL = """
SELECT msg_id, any_value(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9\\t\\n\\x0B\\f\\r ]', '', 'g')) AS text
FROM messages GROUP BY msg_id
"""

TOKENIZE_CORPUS_SQL = """
SELECT msg_id, any_value(regexp_extract_all(coalesce(text, ''), '[^\\t\\n\\x0B\\f\\r ]+')) AS tokens
FROM messages GROUP BY msg_id
"""

WORD_FREQUENCY_SQL = (
    "WITH " + SQL_DOCS + """
SELECT word, count(*) AS frequency FROM (SELECT unnest(tokens) AS word FROM docs) GROUP BY word
"""
)

BUILD_VOCABULARY_SQL = "WITH " + SQL_SPAM_MODEL + "\nSELECT word, feature_id, frequency FROM vocab"

TERM_COUNTS_SQL = (
    "WITH "
    + SQL_SPAM_MODEL
    + """
SELECT d.msg_id, v.feature_id, count(*) AS tf
FROM (SELECT msg_id, unnest(tokens) AS word FROM docs) d JOIN vocab v USING (word)
GROUP BY ALL
"""
)
