"""Sparse term counts: the document-term matrix as a long table.

Tokens are first reduced to (document, word) counts, so the join with the
vocabulary sees each pair once however often the word repeats. The
vocabulary side is broadcast only when its measured size is under a limit;
larger vocabularies take a shuffle join that adaptive execution can split
when a hot word skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_bayes.operators.ordering import dense_index

# Vocabularies whose words total at most this many bytes are broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-word overhead (ids, hash table entry) added to the word length.
_ROW_OVERHEAD_BYTES = 48


def vocabulary_fits_broadcast(vocab: DataFrame, limit: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the vocabulary's measured size is under ``limit`` bytes
    (the numbering step's measurement is used when the vocabulary has one)."""
    size, n_bytes = getattr(vocab, "vocabulary_size", None), getattr(vocab, "vocabulary_bytes", None)
    if size is None or n_bytes is None:
        r = vocab.agg(F.count(F.lit(1)).alias("v"), F.coalesce(F.sum(F.length("word")), F.lit(0)).alias("b")).first()
        size, n_bytes = int(r["v"]), int(r["b"])
    return n_bytes + _ROW_OVERHEAD_BYTES * size <= limit


def word_counts_per_doc(docs: DataFrame, id_col: str = "msg_id", tokens_col: str = "tokens") -> DataFrame:
    """``(id, word, tf)`` for every word occurring in a document.

    The outer explode keeps Spark from testing the token list for emptiness below
    the shuffle that de-duplicates the documents, which would cut every text twice."""
    return (
        docs.select(F.col(id_col), F.explode_outer(tokens_col).alias("word"))
        .where("word is not null")
        .groupBy(id_col, "word")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def term_counts(
    docs: DataFrame,
    vocab: DataFrame,
    id_col: str = "msg_id",
    tokens_col: str = "tokens",
    broadcast_vocabulary: bool | None = None,
) -> DataFrame:
    """``(id, feature_id, tf)`` for vocabulary words only; a document without
    any vocabulary word has no row."""
    v = vocab.select("word", "feature_id")
    if broadcast_vocabulary is None:
        broadcast_vocabulary = vocabulary_fits_broadcast(vocab)
    if broadcast_vocabulary:
        v = F.broadcast(v)
    return (
        word_counts_per_doc(docs, id_col, tokens_col)
        .join(v, "word")
        .select(id_col, "feature_id", F.col("tf").cast("bigint").alias("tf"))
    )


def vectorize(docs: DataFrame, vocab: DataFrame, id_col: str = "msg_id", tokens_col: str = "tokens") -> DataFrame:
    """``(id, features)``: one map per document of ``docs``, empty when the
    document has no vocabulary word. Entries are sorted by feature id.

    Documents without any word keep one row with a NULL word, so the texts are read
    once for both the documents and their counts."""
    v = vocab.select("word", "feature_id")
    if vocabulary_fits_broadcast(vocab):
        v = F.broadcast(v)
    counts = (
        docs.select(F.col(id_col), F.explode_outer(tokens_col).alias("word"))
        .groupBy(id_col, "word")
        .agg(F.count(F.lit(1)).alias("tf"))
        .join(v, "word", "left")
    )
    # collect_list leaves out the NULL entries of words that the vocabulary lacks
    entry = F.when(F.col("feature_id").isNotNull(), F.struct("feature_id", "tf"))
    return counts.groupBy(id_col).agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("features"))


def flatten(vectors: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Per-document maps back to ``(id, feature_id, tf)`` entries."""
    return vectors.select(id_col, F.explode("features").alias("feature_id", "tf"))


def row_indexed(docs: DataFrame, id_col: str = "msg_id", index_col: str = "vectorIndex") -> DataFrame:
    """``(id, vectorIndex)``: the 0-based rank of each distinct id."""
    return dense_index(docs.select(id_col).distinct(), [id_col], index_col)


def triplets(terms: DataFrame, index: DataFrame, id_col: str = "msg_id", offset: int = 0) -> DataFrame:
    """``(vectorIndex, key, value)`` rows for saving, ids shifted by ``offset``."""
    return terms.join(index, id_col).select(
        (F.col("vectorIndex") + F.lit(offset)).cast("bigint").alias("vectorIndex"),
        F.col("feature_id").cast("bigint").alias("key"),
        F.col("tf").cast("bigint").alias("value"),
    )
