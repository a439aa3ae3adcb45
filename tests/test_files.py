"""Landed corpus files, saved vocabularies and feature files, CSV round
trips and batched export. All lines here are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from corpus_bayes.sources import dialect, saved
from corpus_bayes.sources.export import export_triplets, read_export


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_dialect_cells(spark):
    lines = _lines(
        spark,
        {
            "f.csv": [
                "label,text",
                '1,"a, b"',
                '1,"say ""hi"""',
                '1,a"b,c"d',
                '1,"open, quote',
                "1,",
                "1,a,b",
                "1",
                "",
                "spam,text with CR\r",
            ]
        },
    )
    got = {r["line_no"]: (r["raw_label"], r["text"]) for r in dialect.parse_records(lines).collect()}
    assert got == {
        2: ("1", "a, b"),
        3: ("1", "say hi"),
        4: ("1", "ab,cd"),
        5: ("1", "open, quote"),
        6: ("1", ""),
        10: ("spam", "text with CR"),
    }
    rejected = {r["line_no"]: r["n_cells"] for r in dialect.rejected_lines(lines).collect()}
    assert rejected == {7: 3, 8: 1, 9: 1}
    with pytest.raises(dialect.InvalidCorpusError, match="f.csv line 7"):
        dialect.require_valid(lines)


def test_dialect_long_line(spark):
    text = ('word "quoted, part" ' * 5000).strip()
    lines = _lines(spark, {"g.csv": ["h", "1," + text]})
    r = dialect.parse_records(lines).first()
    assert r["text"] == text.replace('"', "")


def test_vocabulary_strict(spark):
    lines = _lines(
        spark,
        {
            "good.csv": ["word,index", "a,0", "b, 1", "a,5\r", " c,+7x", '"d",3', "e,"],
            "bad.csv": ["word,index", "a,0", "oops"],
            "blank.csv": ["word,index", "a,0", ""],
        },
    )
    got = {(r["file_name"], r["word"]): r["feature_id"] for r in saved.read_vocabulary_strict(lines, report=False).collect()}
    assert got == {("good.csv", "a"): 5, ("good.csv", "b"): 1, ("good.csv", "c"): 7, ("good.csv", "d"): 3, ("good.csv", "e"): 0}


def test_features_strict_and_lenient(spark):
    lines = _lines(
        spark,
        {
            "ok.csv": ["vectorIndex,key,value", "0,1,2", "0,1,5", "2,0,1\r", " 3 ; 4 , 5 tail"],
            "bad.csv": ["vectorIndex,key,value", "0,1,2", "oops", "1,2", "1,2,x", "1;2;3"],
        },
    )
    strict = {(r["file_name"], r["vectorIndex"]): r["features"] for r in saved.read_features_strict(lines, report=False).collect()}
    assert strict == {("ok.csv", 0): {1: 5}, ("ok.csv", 1): {}, ("ok.csv", 2): {0: 1}, ("ok.csv", 3): {4: 5}}
    lenient = sorted(tuple(r) for r in saved.read_features_lenient(lines).collect())
    assert lenient == [
        ("bad.csv", 2, 0, 1, 2),
        ("bad.csv", 6, 1, 2, 3),
        ("ok.csv", 2, 0, 1, 2),
        ("ok.csv", 3, 0, 1, 5),
        ("ok.csv", 4, 2, 0, 1),
        ("ok.csv", 5, 3, 4, 5),
    ]
    audit = {r["file_name"]: r for r in saved.saved_feature_audit(lines).collect()}
    assert audit["ok.csv"]["strict_valid"] and not audit["bad.csv"]["strict_valid"]
    assert audit["bad.csv"]["n_bad_strict"] == 4 and audit["bad.csv"]["n_bad_lenient"] == 3
    assert audit["ok.csv"]["n_pairs"] == 3 and audit["ok.csv"]["max_doc"] == 3


def test_vocabulary_and_feature_folders_round_trip(spark, scratch):
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "word string, feature_id bigint")
    saved.write_vocabulary(vocab, os.path.join(scratch, "v"))
    saved.write_vocabulary(vocab, os.path.join(scratch, "v"))
    assert sorted(tuple(r) for r in saved.read_vocabulary_folder(spark, os.path.join(scratch, "v")).collect()) == [("a", 0), ("b", 1)]
    t1 = spark.createDataFrame([(0, 1, 2), (1, 0, 1)], "vectorIndex bigint, key bigint, value bigint")
    t2 = spark.createDataFrame([(0, 1, 3)], "vectorIndex bigint, key bigint, value bigint").withColumn("vectorIndex", F.col("vectorIndex") + 2)
    out = os.path.join(scratch, "f")
    saved.write_features(t1, out)
    saved.write_features(t2, out, append=True)
    assert sorted(tuple(r) for r in saved.read_features_folder(spark, out).collect()) == [(0, 1, 2), (1, 0, 1), (2, 1, 3)]
    headers = 0
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                headers += sum(1 for line in fh if line.startswith("vectorIndex"))
    assert headers == 1


def _standard_csv(lines):
    """Records of a file as (first line, cells), read character by character; the
    last item tells whether the end is inside quotes."""
    records, cells, cell, state, first = [], [], "", "start", 0
    for number, line in enumerate(lines, 1):
        body = line.removesuffix("\r")
        if state == "start" and not cells:
            if not body:
                continue
            first = number
        for i, c in enumerate(body):
            if state == "quote":  # a quote within quotes: doubled or closing
                state = "in" if c == '"' else "plain"
                if state == "in":
                    cell += c
                    continue
            if state == "in":
                if c == '"':
                    state = "quote"
                else:
                    cell += c
            elif c == ",":
                cells, cell, state = [*cells, cell], "", "start"
            elif c == '"' and state == "start":
                state = "in"
            else:
                cell, state = cell + c, "plain"
        if state == "in":
            cell += line[len(body) :] + "\n"
        else:
            records.append((first, [*cells, cell]))
            cells, cell, state = [], "", "start"
    return records, first if state == "in" else None


def test_export_resumes_without_repeats(spark, scratch):
    rows = spark.range(0, 95).select(
        F.col("id").alias("vectorIndex"), (F.col("id") % 7).alias("key"), (F.col("id") + 1).alias("value")
    )
    out = os.path.join(scratch, "export")
    export_triplets(rows, out, batch_size=10, batches_per_job=3, stop_after_jobs=2)
    assert read_export(spark, out).count() == 60
    export_triplets(rows, out, batch_size=10, batches_per_job=3)
    back = sorted(tuple(r) for r in read_export(spark, out).collect())
    assert back == sorted(tuple(r) for r in rows.collect())
