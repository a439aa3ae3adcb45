"""Saved runs against models computed one by one, on made-up files and on the
tables of the test data."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from corpus_bayes.plans import runs
from corpus_bayes.plans.common import read_table

NAMES = list(runs.RUN_FILES)
GOOD = {
    "vocabulary.csv": ["word,index", "win,0", "cash,1", "team,2\r", "rare,3", "team,4"],
    "features-train.csv": ["vectorIndex,key,value", "0,0,2", "0,1,1", "1,4,3", "1,2,9", "1,4,2", "7,0,5"],
    "labels-train.csv": ["vectorIndex,label", "0,1", "1,1", "1,0", "2,0"],
    "features-test.csv": ["vectorIndex,key,value", "0,0,1", "1,4,1", "3,1,1", "3,2,50"],
    "labels-test.csv": ["vectorIndex,label", "0,1", "1,0", "2,1", "3,0\r"],
}


def _write(spark, folder, files):
    tables = {"vocab_lines": [], "feature_lines": [], "label_lines": [], "csv_lines": []}
    for name, lines in files.items():
        kind = runs.RUN_FILES.get(name.rpartition("/")[2], "csv")
        table = {"vocabulary": "vocab", "features": "feature", "labels": "label", "csv": "csv"}[kind]
        tables[f"{table}_lines"] += [(name, i, line) for i, line in enumerate(lines, 1)]
    for table, rows in tables.items():
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))


def _expected(files):
    """The evaluation of one run from its lines, or None if it does not pass."""
    cells, patterns = {}, {"vocabulary": r"([a-z0-9]+),(\d+)", "features": r"(\d+),(\d+),(\d+)", "labels": r"(\d+),(\d+)"}
    for name, kind in runs.RUN_FILES.items():
        found = [re.fullmatch(patterns[kind], line.removesuffix("\r")) for line in files.get(name, [])[1:]]
        if name not in files or None in found:
            return None
        cells[name] = [m.groups() for m in found]
    vocabulary = {w: int(i) for w, i in cells["vocabulary.csv"]}
    train, test = ({int(d): int(c) for d, c in cells[f"labels-{part}.csv"]} for part in ("train", "test"))
    terms = []
    for part in ("train", "test"):
        rows = defaultdict(dict)
        for doc, feature, count in cells[f"features-{part}.csv"]:
            rows[int(doc)][int(feature)] = int(count)
        terms.append(rows)
    if not train:
        return None
    counts, docs = defaultdict(Counter), Counter(train.values())
    for doc, label in train.items():
        counts[label].update(terms[0][doc])
    pairs = []
    for doc, label in test.items():
        scores = {}
        for c, n in docs.items():
            total = counts[c].total() + len(vocabulary)
            scores[c] = math.log(n / len(train)) + sum(tf * math.log((counts[c][f] + 1) / total) for f, tf in terms[1][doc].items() if f in vocabulary.values())
        best = max(scores.values())
        pairs.append((label, min(c for c, s in scores.items() if s >= best - 1e-11 * max(1, abs(best)))))
    hits, flagged, spam = (sum(map(f, pairs)) for f in (lambda p: p == (1, 1), lambda p: p[1] == 1, lambda p: p[0] == 1))
    nan = float("nan")
    precision, recall = hits / flagged if flagged else nan, hits / spam if spam else nan
    f1 = 2 * precision * recall / (precision + recall) if precision + recall > 0 else nan
    return len(vocabulary), len(train), len(pairs), sum(a == b for a, b in pairs) / len(pairs) if pairs else nan, precision, recall, f1


def _compare(spark, folder, files):
    by_run = defaultdict(dict)
    for name, lines in files.items():
        run, _, file = name.rpartition("/")
        by_run[run][file] = lines
    got = {r.run: r for r in runs.evaluate_saved_runs(spark, folder).collect()}
    assert got.keys() == by_run.keys()
    for run, parts in by_run.items():
        want = _expected(parts)
        assert got[run].passed == (want is not None)
        assert list(got[run])[2:] == (pytest.approx(list(want), nan_ok=True) if want else [None] * 7)
    return got


def test_runs_are_evaluated_by_their_own_files(spark, scratch):
    files = {f"runs/{run}/{name}": lines for run in "abcde" for name, lines in GOOD.items()}
    files["runs/b/labels-test.csv"] = [*GOOD["labels-test.csv"], "1;0"]
    del files["runs/c/features-test.csv"]
    files["runs/d/labels-train.csv"] = ["vectorIndex,label"]
    files["runs/e/labels-test.csv"] = ["vectorIndex,label", "0,2"]
    _write(spark, scratch, files)
    got = _compare(spark, scratch, files)
    assert [r for r in sorted(got) if got[r].passed] == ["runs/a", "runs/e"]


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_evaluation_of_the_given_runs(spark, test_data_root, part):
    folder = os.path.join(test_data_root, part)
    if not os.path.isdir(folder):
        pytest.skip(f"no {part} folder")
    files = defaultdict(list)
    for table in ("vocab_lines", "feature_lines", "label_lines"):
        for r in read_table(spark, folder, table).orderBy("line_no").collect():
            files[r.file_name].append(r.line)
    _compare(spark, folder, files)


def test_failed_files_are_added_to_the_table(spark, scratch):
    files = {f"runs/a/{name}": lines for name, lines in GOOD.items()}
    files |= {"runs/b/vocabulary.csv": ["word,index", "a,1", "oops\r", ""], "runs/a/features-test.csv": ["vectorIndex,key,value", "0,0,1", "0,x,1"]}
    files |= {"in/ok.csv": ["label,text", "1,a"], "in/wide.csv": ["label,text", '1,"a', 'b"', "", '1,"b', 'c",d,e'], "in/open.csv": ["label,text", "1,a", '1,"b', "c"]}
    _write(spark, scratch, files)
    table = os.path.join(scratch, "failed")
    found = sorted(map(tuple, runs.failed_input_files(spark, scratch, table).collect()), key=str)
    assert found == sorted([
        ("corpus", "in/open.csv", 3, '1,"b'), ("corpus", "in/wide.csv", 5, '1,"b'),
        ("features", "runs/a/features-test.csv", 3, "0,x,1"), ("vocabulary", "runs/b/vocabulary.csv", 3, "oops\r"),
        *((runs.RUN_FILES[name], f"runs/b/{name}", None, None) for name in NAMES[1:]),
    ], key=str)
    runs.failed_input_files(spark, scratch, table)
    assert spark.read.parquet(table).groupBy("checked").count().count() == 2


def test_repaired_files_load_again(spark, scratch):
    files = {f"runs/a/{name}": lines for name, lines in GOOD.items()}
    files["runs/a/vocabulary.csv"] = ["word,index\r", "win,0", "oops", "cash,x", '"team", 2', "win,5\r", ""]
    files["runs/a/features-train.csv"] = ["vectorIndex,key,value", "0,0,2", "0,x,1", "0,0,3", "1,0,1"]
    files["runs/a/labels-train.csv"] = ["vectorIndex,label", "0,1", "0;1", "0,0", "1, 1"]
    _write(spark, scratch, files)
    out = os.path.join(scratch, "out")
    kept = {(r.file_name, r.line_no): r.line for r in runs.repair_saved_runs(spark, scratch, out).collect()}
    assert {k[1]: v for k, v in kept.items() if k[0] == "runs/a/vocabulary.csv"} == {5: '"team", 2', 6: "win,5"}
    assert {k[1]: v for k, v in kept.items() if k[0] == "runs/a/features-train.csv"} == {4: "0,0,3", 5: "1,0,1"}
    assert {k[1]: v for k, v in kept.items() if k[0] == "runs/a/labels-train.csv"} == {4: "0,0"}
    faulty = {(r.file_name.rpartition("/")[2], r.line_no) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert faulty == {("vocabulary.csv", 3), ("vocabulary.csv", 4), ("vocabulary.csv", 7), ("features-train.csv", 3), ("labels-train.csv", 3), ("labels-train.csv", 5)}
    written = defaultdict(list)
    for r in spark.read.text(os.path.join(out, "files")).collect():
        written[r.file_name].append(r.value)
    assert written["runs/a/vocabulary.csv"] == ["word,index", '"team", 2', "win,5"]
    whole = {name: lines for name, lines in written.items()}
    _write(spark, os.path.join(scratch, "again"), whole)
    assert [r.passed for r in runs.evaluate_saved_runs(spark, os.path.join(scratch, "again")).collect()] == [True]


def test_merged_runs_match_features_by_word(spark, scratch):
    files = {f"runs/a/{name}": lines for name, lines in GOOD.items()}
    files |= {
        "runs/b/vocabulary.csv": ["word,index", "cash,0", "win,1", "prize,1", "bad"],
        "runs/b/features-train.csv": ["vectorIndex,key,value", "0,1,4", "1,0,1", "1,9,7", "2,0,-3", "5,0,8"],
        "runs/b/labels-train.csv": ["vectorIndex,label", "0,1", "1,0", "2,0"],
        "runs/c/vocabulary.csv": ["word,index", "unused,0"],
    }
    _write(spark, scratch, files)
    # by word: run a has win 2 and cash 1 in spam, team 2 in ham (id 2 has no word); run b prize 4 in spam, cash 1 in ham
    want = {(1, "win"): 2, (1, "cash"): 1, (1, "prize"): 4, (0, "team"): 2, (0, "cash"): 1}
    rows = runs.merge_saved_runs(spark, scratch, os.path.join(scratch, "model")).collect()
    words, docs, totals = {"win", "cash", "team", "rare", "prize"}, {0: 4, 1: 2}, {0: 3, 1: 7}
    assert {(r.label, r.word): (r.n_docs, r.n) for r in rows} == {(c, w): (docs[c], want.get((c, w), 0)) for c in docs for w in words}
    for r in rows:
        assert r.log_prior == pytest.approx(math.log(docs[r.label] / 6))
        assert r.log_likelihood == pytest.approx(math.log((r.n + 1) / (totals[r.label] + len(words))))
    ids = spark.read.parquet(os.path.join(scratch, "model", "vocabulary")).collect()
    assert sorted(r.feature_id for r in ids) == list(range(5))
