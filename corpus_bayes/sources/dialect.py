"""The classifier's own corpus CSV dialect, parsed with built-in expressions.

A landed file arrives as one row per physical line ``(file_name, line_no,
line, ...)``. The dialect:

* one trailing CR is dropped from each line;
* line 1 of every file is a header and is skipped unchecked, whatever its
  names (cells are read by position);
* commas outside quotes separate cells; every double quote toggles quoting
  and is deleted wherever it stands, so a doubled quote is no escape;
* a record ends with its line, even inside an open quote;
* a valid record has exactly two cells: the raw label and the text.

Everything is a per-row regular expression, so parsing is a narrow
projection that runs in parallel over file splits with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import POSITIVE_LABELS, binary_label

# A quoted stretch: from a quote to the next quote, or to the end of the line.
QUOTED = '"[^"]*+(?:"|\\z)'
# One cell: runs of ordinary characters and quoted stretches (possessive, so
# lines of any length match in linear time without backtracking).
CELL = '(?:[^",]++|' + QUOTED + ")*+"
# A whole two-cell record, capturing both cells with their quotes.
TWO_CELLS = "(?s)\\A(" + CELL + "),(" + CELL + ")\\z"


def strip_trailing_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\\r\\z", "")


def cell_count(line: str | Column) -> Column:
    """Number of cells: one more than the commas outside quotes."""
    c = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(c, QUOTED, "")
    return (F.length(F.regexp_replace(unquoted, "[^,]", "")) + F.lit(1)).cast("int")


def unquote(cell: Column) -> Column:
    """Delete every double quote."""
    return F.translate(cell, '"', "")


def first_of_two(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return unquote(F.regexp_extract(c, TWO_CELLS, 1))


def second_of_two(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return unquote(F.regexp_extract(c, TWO_CELLS, 2))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean`` (the line without one trailing CR), ``is_header`` and
    ``n_cells`` to the rows of landed files."""
    return (
        lines.withColumn("clean", strip_trailing_cr("line"))
        .withColumn("is_header", F.col("line_no") == F.lit(1))
        .withColumn("n_cells", cell_count("clean"))
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Valid two-cell records: ``(file_name, line_no, raw_label, text, ...)``
    with every other input column carried along."""
    classified = classify_lines(lines)
    extra = [c for c in lines.columns if c not in ("file_name", "line_no", "line")]
    return classified.filter(~F.col("is_header") & (F.col("n_cells") == 2)).select(
        "file_name",
        "line_no",
        first_of_two("clean").alias("raw_label"),
        second_of_two("clean").alias("text"),
        *extra,
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line whose cell count is not two:
    ``(file_name, line_no, n_cells, line)`` with the line as stored."""
    classified = classify_lines(lines)
    return classified.filter(~F.col("is_header") & (F.col("n_cells") != 2)).select(
        "file_name", "line_no", "n_cells", "line"
    )


def labelled_records(lines: DataFrame, positives=POSITIVE_LABELS) -> DataFrame:
    """Valid records with the binary label added."""
    return parse_records(lines).withColumn("label", binary_label("raw_label", positives))


class InvalidCorpusError(ValueError):
    """Raised in strict mode when a landed file has a malformed record."""


def require_valid(lines: DataFrame) -> None:
    """Raise naming the first bad line (by file and line number) if any."""
    first = rejected_lines(lines).orderBy("file_name", "line_no").limit(1).collect()
    if first:
        r = first[0]
        raise InvalidCorpusError(
            f"{r['file_name']} line {r['line_no']}: expected 2 cells, found {r['n_cells']}"
        )
