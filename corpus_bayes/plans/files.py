"""File jobs: landed corpus CSV files, saved vocabularies and feature files,
and CSV exports of the message table.

Landed and saved files are tables of physical lines (``csv_lines``,
``vocab_lines``, ``feature_lines``); every parse is a per-line expression,
and per-file outcomes are aggregates, so files of any size split across
tasks.
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.functions.text import preprocess_tokens
from corpus_bayes.operators.corpus import exact_split
from corpus_bayes.operators.evaluation import confusion_matrix, per_class_report
from corpus_bayes.operators.features import row_indexed, term_counts, triplets
from corpus_bayes.operators.model import train
from corpus_bayes.operators.ordering import dense_index
from corpus_bayes.operators.vocabulary import build_vocabulary
from corpus_bayes.plans.common import TEST, TRAIN, labelled_docs, read_table, small_result, unique_messages
from corpus_bayes.session import fresh_dir, stored
from corpus_bayes.sources import dialect, saved
from corpus_bayes.sources.export import export_triplets, read_export
from corpus_bayes.sources.standard_csv import merge_files, read_csv, read_csv_folders, write_csv

log = logging.getLogger(__name__)

MESSAGE_COLUMNS = ("msg_id", "dataset", "raw_label", "topic", "sender", "text", "sent_at", "loaded_at")
# Columns of landed corpus files, in output order; other names follow.
CORPUS_FILE_COLUMNS = ("label", "text", "channel", "id")
# Failed files named in the log; all of them are in failed_input_files.
REPORTED = 20


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------- landed corpus files
def read_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid two-cell records of landed corpus files, cells unchanged."""
    lines = _lines(spark, data_dir, "csv_lines").select("file_name", "line_no", "line")
    return dialect.parse_records(lines)


def validate_rows(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every landed line (header excepted) that is not a two-cell record.
    In strict mode, raise naming the first bad line."""
    lines = _lines(spark, data_dir, "csv_lines").select("file_name", "line_no", "line")
    if strict:
        dialect.require_valid(lines)
    return dialect.rejected_lines(lines)


def ingest_corpus_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse, validate and label landed files; write the rejected lines to a
    quarantine table and the valid records, numbered by (landed_at,
    file_name, line_no), to the corpus table; give the corpus table."""
    lines = _lines(spark, data_dir, "csv_lines").select("file_name", "line_no", "line", "landed_at")
    out = output_dir or fresh_dir(spark, "ingest")
    dialect.rejected_lines(lines).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    records = dialect.labelled_records(lines)
    numbered = dense_index(records, ["landed_at", "file_name", "line_no"], "doc_id")
    corpus = numbered.select("doc_id", "file_name", "line_no", "raw_label", "text", "label")
    if records.isEmpty():  # before the corpus of an earlier delivery is replaced
        raise ValueError("no landed file yields a valid record")
    corpus.write.mode("overwrite").parquet(os.path.join(out, "corpus"))
    return spark.read.parquet(os.path.join(out, "corpus"))


def corpus_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: header, CR line ends, lines, valid, rejected and
    repeated records, landing time.

    A line repeats when it equals the line before it; that neighbour is found
    by a join on (file_name, line_no - 1), which spreads a large file over
    many tasks instead of scanning it in one."""
    lines = _lines(spark, data_dir, "csv_lines").select("file_name", "line_no", "line", "landed_at")
    c = dialect.classify_lines(lines)
    previous = lines.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_previous")
    )
    with_prev = c.join(previous, ["file_name", "line_no"], "left")
    body = ~F.col("is_header")
    return with_prev.groupBy("file_name").agg(
        F.max(F.when(F.col("is_header"), F.col("clean"))).alias("header"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(body & (F.col("n_cells") == 2)).alias("n_valid"),
        F.count_if(body & (F.col("n_cells") != 2)).alias("n_rejected"),
        F.count_if(body & (F.col("line") == F.col("_previous"))).alias("n_repeated"),
        F.min("landed_at").alias("landed_at"),
    )


def merge_corpus_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge every landed file, parsed as standard CSV, into one table
    aligned by header name; write it as a headed CSV folder. Files with a
    record wider than their header or an unclosed quote are reported and
    left out; when no file is readable it fails before anything is written."""
    lines = _lines(spark, data_dir, "csv_lines").select("file_name", "line_no", "line")
    merged, _, faults = merge_files(lines, CORPUS_FILE_COLUMNS)
    for fault in faults.orderBy("file_name").limit(REPORTED).collect():
        log.warning("landed file skipped: %s, line %s: %s", *fault)
    log.warning("landed files skipped: %s", faults.count())
    write_csv(merged, output_dir or fresh_dir(spark, "merged"))
    return merged


def train_on_corpus_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """From landed corpus files to an evaluated spam model: ingest them, split the
    records into a training and a test part of fixed size, train on the one and report
    the metrics of the other, once per class present in it taken as positive.

    Writes the quarantined lines and the corpus, all records and both parts as headed
    CSV folders, and the vocabulary and model tables. Fails when no file yields a
    valid record."""
    out = output_dir or fresh_dir(spark, "corpus-training")
    records = ingest_corpus_files(spark, data_dir, out)
    write_csv(records, os.path.join(out, "records-csv"))
    sided = stored(exact_split(records, "doc_id", 0.2, 42), "sided")
    parts, counts = {}, {r["side"]: r["count"] for r in sided.groupBy("side").count().collect()}
    for side in ("train", "test"):
        part = sided.where(F.col("side") == side).drop("side")
        write_csv(part, os.path.join(out, f"{side}-csv"))
        parts[side] = part.select("doc_id", "label", preprocess_tokens("text").alias("tokens"))
    model = train(parts["train"], id_col="doc_id")
    model.save(os.path.join(out, "model"))
    predicted = model.predict(parts["test"], id_col="doc_id", keep=["label"])
    report = per_class_report(confusion_matrix(predicted))
    sizes = [F.lit(counts[side]).cast("bigint").alias(f"n_{side}") for side in ("train", "test")]
    return small_result(report.select("positive_class", *sizes, "accuracy", "precision", "recall", "f1"), model)


# ----------------------------------------------------------- saved tables
def read_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved vocabularies, strictly: a file with a malformed line gives no
    rows; the last index written for a word wins."""
    return saved.read_vocabulary_strict(_lines(spark, data_dir, "vocab_lines").select("file_name", "line_no", "line"))


def read_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved feature files, strictly, as one sparse vector per document."""
    return saved.read_features_strict(_lines(spark, data_dir, "feature_lines").select("file_name", "line_no", "line"))


def read_features_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved feature files, leniently, as a document-term table."""
    return saved.read_features_lenient(_lines(spark, data_dir, "feature_lines").select("file_name", "line_no", "line"))


def saved_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved feature file: how strict and lenient loading would fare."""
    return saved.saved_feature_audit(_lines(spark, data_dir, "feature_lines").select("file_name", "line_no", "line"))


def _training_vocabulary(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    if docs is None:
        docs = labelled_docs(spark, data_dir, [TRAIN])
    return build_vocabulary(docs, min_frequency=3)


def write_vocabulary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the training vocabulary as a word,index CSV folder; read it back."""
    out = output_dir or fresh_dir(spark, "vocabulary")
    saved.write_vocabulary(_training_vocabulary(spark, data_dir), out)
    return saved.read_vocabulary_folder(spark, out)


def write_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write training triplets, then append test triplets with ids offset by
    the number of training messages; read the file back."""
    train_docs = labelled_docs(spark, data_dir, [TRAIN]).persist(StorageLevel.MEMORY_AND_DISK)
    test_docs = labelled_docs(spark, data_dir, [TEST]).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = _training_vocabulary(spark, data_dir, train_docs)
    out = output_dir or fresh_dir(spark, "features")
    train_index = row_indexed(train_docs)
    saved.write_features(triplets(term_counts(train_docs, vocab), train_index), out)
    offset = train_index.count()
    saved.write_features(triplets(term_counts(test_docs, vocab), row_indexed(test_docs), offset=offset), out, append=True)
    return saved.read_features_folder(spark, out)


def export_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_size: int = 100_000
) -> DataFrame:
    """Vectorise the training messages with the training vocabulary straight
    into a triplet CSV folder, batch by batch with continuous ids; a rerun
    resumes after the last committed batch. Gives the exported rows."""
    docs = labelled_docs(spark, data_dir, [TRAIN]).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = _training_vocabulary(spark, data_dir, docs)
    out = output_dir or fresh_dir(spark, "export")
    export_triplets(triplets(term_counts(docs, vocab), row_indexed(docs)), out, batch_size)
    return read_export(spark, out)


# ------------------------------------------------------ message table CSV
def write_table_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated message table as a headed CSV folder and read
    it back with the same schema."""
    table = unique_messages(spark, data_dir, MESSAGE_COLUMNS[1:])
    out = output_dir or fresh_dir(spark, "messages-csv")
    write_csv(table, out)
    return read_csv(spark, out, table.schema)


def split_corpus(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the training messages into exactly sized, repeatable train and
    test parts and write each as a headed CSV folder."""
    train_msgs = unique_messages(spark, data_dir, MESSAGE_COLUMNS[1:], [TRAIN])
    sided = exact_split(train_msgs.persist(StorageLevel.MEMORY_AND_DISK), "msg_id", 0.2, 42)
    out = output_dir or fresh_dir(spark, "split")
    for side in ("train", "test"):
        write_csv(sided.filter(F.col("side") == side).drop("side"), os.path.join(out, side))
    parts = [
        read_csv(spark, os.path.join(out, side), train_msgs.schema).withColumn("side", F.lit(side))
        for side in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])



def merge_csv_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the training messages into train and test CSV folders, then
    merge the folders (plus one that does not exist, which is skipped) back
    into one table aligned by column name, every column read as a string."""
    out = output_dir or fresh_dir(spark, "split-merge")
    split_corpus(spark, data_dir, out)
    parts = [os.path.join(out, side) for side in ("train", "test", "validation")]
    return read_csv_folders(spark, parts)

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; the tests compare each job with it.
# A line's cells: one more than its commas outside quoted stretches.
_SQL_CLEAN = "regexp_replace(line, '\\r$', '')"
_SQL_CELLS = f"""(length(regexp_replace(regexp_replace({_SQL_CLEAN}, '"[^"]*("|$)', '', 'g'), '[^,]', '', 'g')) + 1)"""

READ_LABELED_CSV_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_SQL_CLEAN} AS clean, {_SQL_CELLS} AS n_cells FROM csv_lines WHERE line_no <> 1)
SELECT file_name, line_no,
       replace(regexp_extract(clean, '^((?:[^",]|"[^"]*(?:"|$))*),', 1), '"', '') AS raw_label,
       replace(regexp_extract(clean, '^(?:[^",]|"[^"]*(?:"|$))*,(.*)$', 1), '"', '') AS text
FROM l WHERE n_cells = 2
"""

VALIDATE_ROWS_SQL = f"""
SELECT file_name, line_no, {_SQL_CELLS}::INTEGER AS n_cells, line
FROM csv_lines WHERE line_no <> 1 AND {_SQL_CELLS} <> 2
"""

CORPUS_FILE_AUDIT_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line, landed_at, {_SQL_CELLS} AS n_cells,
         lag(line) OVER (PARTITION BY file_name ORDER BY line_no) AS previous,
         lag(line_no) OVER (PARTITION BY file_name ORDER BY line_no) AS previous_no
  FROM csv_lines
)
SELECT file_name,
       max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\\r$', '') END) AS header,
       bool_or(suffix(line, chr(13))) AS crlf,
       count(*) AS n_lines,
       count(*) FILTER (WHERE line_no <> 1 AND n_cells = 2) AS n_valid,
       count(*) FILTER (WHERE line_no <> 1 AND n_cells <> 2) AS n_rejected,
       count(*) FILTER (WHERE line_no <> 1 AND previous_no = line_no - 1 AND line = previous) AS n_repeated,
       min(landed_at) AS landed_at
FROM l GROUP BY file_name
"""

READ_FEATURES_LENIENT_SQL = """
WITH l AS (
  SELECT file_name, line_no,
         regexp_extract(regexp_replace(line, '\\r$', ''),
           '^[\\t\\n\\x0B\\f\\r ]*([+-]?[0-9]+)[\\t\\n\\x0B\\f\\r ]*[^\\t\\n\\x0B\\f\\r ][\\t\\n\\x0B\\f\\r ]*([+-]?[0-9]+)[\\t\\n\\x0B\\f\\r ]*[^\\t\\n\\x0B\\f\\r ][\\t\\n\\x0B\\f\\r ]*([+-]?[0-9]+)',
           ['a', 'b', 'c']) AS m
  FROM feature_lines WHERE line_no <> 1
)
SELECT file_name, line_no, m.a::BIGINT AS vectorIndex, m.b::BIGINT AS key, m.c::BIGINT AS value
FROM l WHERE m.a <> ''
"""
