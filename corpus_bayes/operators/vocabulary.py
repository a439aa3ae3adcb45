"""Word statistics and vocabularies.

The training corpus is tokenised and aggregated exactly once, by
``(label, word)``, keeping the occurrence count and the first
``(doc_id, position)``. Word frequencies, the vocabulary and the per-class
word counts are all derived from that one table, which is vocabulary-sized
rather than corpus-sized. Each document also contributes one row with a NULL
word, so the same table carries the per-class document counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_bayes.operators.ordering import dense_index


def class_word_stats(
    docs: DataFrame, id_col: str = "msg_id", label_col: str = "label", tokens_col: str = "tokens"
) -> DataFrame:
    """``(label, word, n, first_id, first_pos)`` over documents with one row each.

    ``n`` counts occurrences; the row with ``word`` NULL holds the number of
    documents of the class. Two hash aggregations, no sort: first per
    (document, word), which needs no exchange when ``docs`` is partitioned
    by id and collapses repeats inside a document, then per (class, word),
    where each document appears once per word, so the first position is the
    one of the smallest id (``min_by``)."""
    marked = F.concat(F.col(tokens_col), F.array(F.lit(None).cast("string")))
    exploded = docs.select(
        F.col(id_col),
        F.col(label_col).alias("label"),
        F.posexplode(marked).alias("pos", "word"),
    )
    per_doc = exploded.groupBy(id_col, "label", "word").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("pos")
    )
    return per_doc.groupBy("label", "word").agg(
        F.sum("n").alias("n"),
        F.min(id_col).alias("first_id"),
        F.min_by("pos", id_col).alias("first_pos"),
    )


def merge_stats(stats: DataFrame) -> DataFrame:
    """Statistics of separate sets of documents, stacked, as those of all of them."""
    return stats.groupBy("label", "word").agg(
        F.sum("n").alias("n"), F.min("first_id").alias("first_id"), F.min_by("first_pos", "first_id").alias("first_pos")
    )


def word_stats(stats: DataFrame) -> DataFrame:
    """``(word, frequency, first_id, first_pos)`` from :func:`class_word_stats`.

    A document has one class, so among a word's classes the smallest
    ``first_id`` is unique and ``min_by`` picks its position."""
    return (
        stats.filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            F.sum("n").alias("frequency"),
            F.min("first_id").alias("first_id"),
            F.min_by("first_pos", "first_id").alias("first_pos"),
        )
    )


def word_frequency(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Total occurrences of every token over all documents."""
    return (
        docs.select(F.explode_outer(tokens_col).alias("word"))
        .where("word is not null")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def number_by_first_appearance(words: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """``(word, feature_id, frequency)``: ids 0, 1, 2, ... without gaps in order
    of first occurrence (document id, then position).

    ``words`` has ``word, frequency, first_id, first_pos``; it is persisted
    while numbering and the result is persisted and materialised. The
    vocabulary's size and total word length are measured in the same pass
    and kept on the result as ``vocabulary_size`` and ``vocabulary_bytes``
    attributes (used for broadcast decisions)."""
    words = words.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        measure = words.agg(
            F.count(F.lit(1)).alias("v"), F.coalesce(F.sum(F.length("word")), F.lit(0)).alias("b")
        ).first()
        n, n_bytes = int(measure["v"]), int(measure["b"])
        numbered = dense_index(words, ["first_id", "first_pos"], "feature_id", rows_per_bucket=rows_per_bucket, n_rows=n)
        vocab = numbered.select("word", "feature_id", "frequency").persist(StorageLevel.MEMORY_AND_DISK)
        vocab.count()
    finally:
        words.unpersist()
    vocab.vocabulary_size = n
    vocab.vocabulary_bytes = n_bytes
    return vocab


def vocabulary_from_stats(stats: DataFrame, min_frequency: int = 3, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Words with at least ``min_frequency`` occurrences (not documents),
    numbered by first appearance. The size ``V`` is the row count."""
    words = word_stats(stats).filter(F.col("frequency") >= min_frequency)
    return number_by_first_appearance(words, rows_per_bucket)


def build_vocabulary(
    docs: DataFrame,
    min_frequency: int = 3,
    id_col: str = "msg_id",
    tokens_col: str = "tokens",
    rows_per_bucket: int = 2_000_000,
) -> DataFrame:
    """Vocabulary of ``docs`` (one row per document) without class labels."""
    exploded = docs.select(F.col(id_col), F.posexplode_outer(tokens_col).alias("pos", "word")).where("word is not null")
    per_doc = exploded.groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("pos"))
    words = (
        per_doc.groupBy("word")
        .agg(
            F.sum("n").alias("frequency"),
            F.min(id_col).alias("first_id"),
            F.min_by("pos", id_col).alias("first_pos"),
        )
        .filter(F.col("frequency") >= min_frequency)
    )
    return number_by_first_appearance(words, rows_per_bucket)


def filter_rare_words(vocab: DataFrame, frequencies: DataFrame, min_frequency: int = 3) -> DataFrame:
    """Keep vocabulary words whose frequency reaches ``min_frequency``, without
    renumbering: the kept words keep their ids and gaps remain.

    A vocabulary word missing from ``frequencies`` is an error, since its
    count is unknown."""
    missing = vocab.join(frequencies.select("word"), "word", "left_anti").limit(1).collect()
    if missing:
        raise ValueError(f"word {missing[0]['word']!r} has no frequency")
    kept = frequencies.filter(F.col("frequency") >= min_frequency).select("word")
    return vocab.join(kept, "word", "left_semi")
