"""Saved vocabularies and feature triplets: writing CSV folders and reading
saved files strictly or leniently.

Saved files arrive as one row per physical line ``(file_name, line_no,
line)``. Lines lose one trailing CR and line 1 (the header) is skipped.
Whether a file passes the strict readers is decided by one aggregate per
file, so a bad line anywhere fails its whole file without collecting lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_bayes.session import fresh_dir
from corpus_bayes.sources.dialect import cell_count, first_of_two, second_of_two, strip_trailing_cr

log = logging.getLogger(__name__)

VOCABULARY_HEADER = ("word", "index")
FEATURE_HEADER = ("vectorIndex", "key", "value")

# Whitespace as the C++ stream extractors skip it: space, tab, LF, VT, FF, CR.
_WS = "[\\t\\n\\x0B\\f\\r ]"
_INT = "([+-]?+[0-9]++)"
_SEP = _WS + "*+[^\\t\\n\\x0B\\f\\r ]"
# Strict triplet: int, any one non-space character, int, comma, int.
STRICT_TRIPLET = "\\A" + _WS + "*+" + _INT + _SEP + _WS + "*+" + _INT + _WS + "*+," + _WS + "*+" + _INT
# Lenient triplet: three ints separated by any one non-space character each.
LENIENT_TRIPLET = "\\A" + _WS + "*+" + _INT + _SEP + _WS + "*+" + _INT + _SEP + _WS + "*+" + _INT
# Leading whitespace, then the word up to the next whitespace.
_LEADING_WORD = "\\A" + _WS + "*+([^\\t\\n\\x0B\\f\\r ]*+)"
# Leading whitespace, then an optional sign and digits.
_LEADING_INT = "\\A" + _WS + "*+([+-]?+[0-9]++)"
# Chunk length when enumerating document ids 0..max of a file.
_RANGE_CHUNK = 1 << 20


def _body(lines: DataFrame) -> DataFrame:
    """Non-header lines with ``clean`` = the line without one trailing CR."""
    return lines.filter(F.col("line_no") != 1).withColumn("clean", strip_trailing_cr("line"))


def _failed_files(bad: DataFrame) -> DataFrame:
    """``(file_name, first_bad_line, n_bad)`` from rows of bad lines."""
    return bad.groupBy("file_name").agg(
        F.min("line_no").alias("first_bad_line"), F.count(F.lit(1)).alias("n_bad")
    )


def _report(failed: DataFrame, what: str) -> str:
    """Write all failed files to a table and log where it is."""
    path = fresh_dir(failed.sparkSession, "failed-files")
    failed.write.parquet(path)
    log.warning("%ss rejected: %s, listed in %s", what, failed.sparkSession.read.parquet(path).count(), path)
    return path


def _int_cell(text_col: str, pattern: str, group: int):
    """The integer captured by ``group`` of ``pattern``; NULL when the line
    does not match (or the number overflows a bigint)."""
    return F.regexp_extract(F.col(text_col), pattern, group).try_cast("bigint")


# -------------------------------------------------------------- vocabulary
def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a ``word,index`` CSV folder (header in each
    part file; line order unspecified)."""
    vocab.select(F.col("word").alias("word"), F.col("feature_id").alias("index")).write.mode("overwrite").option(
        "header", True
    ).csv(path)


def read_vocabulary_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_vocabulary`: ``(word, feature_id)``."""
    return spark.read.option("header", True).schema("word string, index bigint").csv(path).select(
        "word", F.col("index").alias("feature_id")
    )


def vocabulary_file_failures(lines: DataFrame) -> DataFrame:
    """Vocabulary files with a line that is not exactly two cells."""
    body = _body(lines)
    return _failed_files(body.filter(cell_count("clean") != 2))


def read_vocabulary_strict(lines: DataFrame, report: bool = True) -> DataFrame:
    """``(file_name, word, feature_id)`` from saved vocabulary lines.

    A file with any line (after the header) that is not exactly two cells
    gives no rows. Otherwise the word is the first cell's first
    whitespace-delimited run and the index the integer at the start of the
    second cell (0 when there is none); the last line of a repeated word
    wins."""
    body = _body(lines).withColumn("n_cells", cell_count("clean"))
    failed = _failed_files(body.filter(F.col("n_cells") != 2))
    if report:
        _report(failed, "vocabulary file")
    cells = body.join(failed.select("file_name"), "file_name", "left_anti").select(
        "file_name",
        "line_no",
        first_of_two("clean").alias("_c1"),
        second_of_two("clean").alias("_c2"),
    )
    parsed = cells.select(
        "file_name",
        "line_no",
        F.regexp_extract("_c1", _LEADING_WORD, 1).alias("word"),
        F.coalesce(_int_cell("_c2", _LEADING_INT, 1), F.lit(0).cast("bigint")).alias("feature_id"),
    )
    return parsed.groupBy("file_name", "word").agg(
        F.max_by("feature_id", "line_no").alias("feature_id")
    )


# ---------------------------------------------------------------- features
def write_features(triplets: DataFrame, path: str, append: bool = False) -> None:
    """Write ``(vectorIndex, key, value)`` rows to a CSV folder.

    The first batch (``append=False``) overwrites the folder and writes the
    single header line as its own part file; later batches append data
    lines only."""
    spark = triplets.sparkSession
    if not append:
        header = spark.createDataFrame([(",".join(FEATURE_HEADER),)], "value string")
        header.coalesce(1).write.mode("overwrite").text(path)
    triplets.select(*FEATURE_HEADER).write.mode("append").option("header", False).csv(path)


def read_features_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_features` (the header line, in
    whichever part file, is dropped by value)."""
    raw = spark.read.schema("vectorIndex string, key string, value string").option("header", False).csv(path)
    return raw.filter(F.col("vectorIndex") != FEATURE_HEADER[0]).select(
        *[F.col(c).cast("bigint").alias(c) for c in FEATURE_HEADER]
    )


def parse_strict_triplets(lines: DataFrame) -> DataFrame:
    """Non-header feature lines with ``valid`` and the three parsed ints
    under the strict rule."""
    body = _body(lines)
    p = STRICT_TRIPLET
    return body.select(
        "file_name",
        "line_no",
        "line",
        "clean",
        *[_int_cell("clean", p, i).alias(n) for i, n in enumerate(FEATURE_HEADER, start=1)],
    ).withColumn("valid", F.col("vectorIndex").isNotNull() & F.col("key").isNotNull() & F.col("value").isNotNull())


def parse_lenient_triplets(lines: DataFrame) -> DataFrame:
    """Non-header feature lines with ``valid`` and the three parsed ints
    under the lenient rule."""
    body = _body(lines)
    p = LENIENT_TRIPLET
    return body.select(
        "file_name",
        "line_no",
        *[_int_cell("clean", p, i).alias(n) for i, n in enumerate(FEATURE_HEADER, start=1)],
    ).withColumn("valid", F.col("vectorIndex").isNotNull() & F.col("key").isNotNull() & F.col("value").isNotNull())


def read_features_lenient(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, vectorIndex, key, value)`` for every valid
    line; invalid lines are skipped and repeated pairs all kept."""
    return parse_lenient_triplets(lines).filter("valid").select("file_name", "line_no", *FEATURE_HEADER)


def feature_file_failures(lines: DataFrame) -> DataFrame:
    """Feature files with a line that is not a strict triplet."""
    return _failed_files(parse_strict_triplets(lines).filter(~F.col("valid")))


def read_feature_entries(lines: DataFrame, report: bool = True) -> DataFrame:
    """``(file_name, vectorIndex, key, value)`` of files without any invalid line;
    a repeated (vectorIndex, key) keeps the value of its last line."""
    failed = feature_file_failures(lines)
    if report:
        _report(failed, "feature file")
    good = parse_strict_triplets(lines).join(failed.select("file_name"), "file_name", "left_anti")
    return good.groupBy("file_name", "vectorIndex", "key").agg(F.max_by("value", "line_no").alias("value"))


def read_features_strict(lines: DataFrame, report: bool = True) -> DataFrame:
    """``(file_name, vectorIndex, features)``: one sparse vector per document
    id from 0 to the largest seen, for files without any invalid line.

    A repeated (vectorIndex, key) keeps the value of its last line; ids
    without lines get an empty map. The dense id range is generated in
    chunks of about a million ids, so no single array grows with the file."""
    entries = read_feature_entries(lines, report)
    vectors = entries.groupBy("file_name", "vectorIndex").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("features")
    )
    extent = entries.groupBy("file_name").agg(F.max("vectorIndex").alias("_max")).where("_max >= 0")
    chunk = F.lit(_RANGE_CHUNK).cast("bigint")
    # Chunk starts are spread over tasks before each chunk is expanded, so a
    # file with a huge id range is enumerated by many tasks.
    starts = extent.select(
        "file_name", "_max", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_max"), chunk)).alias("_start")
    ).repartition("file_name", "_start")
    ids = starts.select(
        "file_name",
        F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + chunk - 1, F.col("_max")))).alias("vectorIndex"),
    )
    empty = F.create_map().cast("map<bigint,bigint>")
    return ids.join(vectors, ["file_name", "vectorIndex"], "left").select(
        "file_name", "vectorIndex", F.coalesce("features", empty).alias("features")
    )


def saved_feature_audit(lines: DataFrame) -> DataFrame:
    """Per feature file: lines, strict and lenient failures, entries, pairs,
    documents, largest document id and whether strict loading passes."""
    strict = parse_strict_triplets(lines).select("file_name", "line_no", F.col("valid").alias("strict_ok"))
    lenient = parse_lenient_triplets(lines)
    both = lenient.join(strict, ["file_name", "line_no"])
    per_file = both.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("strict_ok")).alias("n_bad_strict"),
        F.count_if(~F.col("valid")).alias("n_bad_lenient"),
        F.count_if(F.col("valid")).alias("n_entries"),
        F.count_distinct(F.when(F.col("valid"), F.col("vectorIndex"))).alias("n_docs"),
        F.max(F.when(F.col("valid"), F.col("vectorIndex"))).alias("max_doc"),
    )
    pairs = (
        lenient.filter("valid")
        .select("file_name", "vectorIndex", "key")
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(per_file, "file_name", "left")
        .join(pairs, "file_name", "left")
        .select(
            "file_name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_bad_strict", "n_bad_lenient", "n_entries", "n_pairs", "n_docs")],
            F.col("max_doc").cast("bigint").alias("max_doc"),
            (F.coalesce(F.col("n_bad_strict"), F.lit(0)) == 0).alias("strict_valid"),
        )
    )


# ------------------------------------------------------------------ labels
def _parse_labels(lines: DataFrame) -> DataFrame:
    """Non-header label lines as ``document`` and ``label``, NULL unless the line is
    two unsigned integers joined by a comma."""
    pattern = "\\A([0-9]++),([0-9]++)\\z"
    cells = [_int_cell("clean", pattern, i).alias(c) for i, c in ((1, "document"), (2, "label"))]
    return _body(lines).select("file_name", "line_no", "line", "clean", *cells)


def label_file_failures(lines: DataFrame) -> DataFrame:
    """Label files with a line that is not a document and its label."""
    return _failed_files(_parse_labels(lines).filter("document is null or label is null"))


def read_labels_strict(lines: DataFrame) -> DataFrame:
    """``(file_name, document, label)`` of files without any invalid line; a
    document's last line wins."""
    good = _parse_labels(lines).join(label_file_failures(lines).select("file_name"), "file_name", "left_anti")
    return good.groupBy("file_name", "document").agg(F.max_by("label", "line_no").alias("label"))


# ------------------------------------------------------------------ repair
def split_faulty(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """``(kept, faulty)`` lines of saved files of one kind, headers left out.

    ``kept (file_name, line_no, line)`` are the lines, without a trailing CR, that the
    strict readers would use once no faulty line is there: of those for one word, one
    document and feature, or one document, the last. A vocabulary line without an
    index is faulty too."""
    if kind == "vocabulary":
        index = _int_cell("second", _LEADING_INT, 1)
        rows = _body(lines).withColumn("second", second_of_two("clean"))
        word = F.regexp_extract(first_of_two("clean"), _LEADING_WORD, 1)
        rows = rows.withColumn("entry", F.when((cell_count("clean") == 2) & index.isNotNull(), F.array(word)))
    else:
        rows = parse_strict_triplets(lines) if kind == "features" else _parse_labels(lines)
        names = ("vectorIndex", "key", "value") if kind == "features" else ("document", "label")
        valid = F.greatest(*[F.col(c).isNull() for c in names]) == F.lit(False)
        rows = rows.withColumn("entry", F.when(valid, F.array(*names[:-1])))
    last = F.max(F.struct("line_no", F.col("clean").alias("line"))).alias("last")
    kept = rows.where("entry is not null").groupBy("file_name", "entry").agg(last)
    return kept.select("file_name", "last.*"), rows.where("entry is null").select("file_name", "line_no", "line")
