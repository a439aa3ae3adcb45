"""Mailings and the labelling queue against plain loops over the test data, and
training from landed files against its parts."""

import math
import os
import re
from collections import defaultdict

import pytest

from corpus_bayes.plans import files, mailings, spam
from corpus_bayes.plans.common import unique_messages


@pytest.fixture(scope="module")
def contents(spark, small_dir):
    """Messages by content."""
    out = defaultdict(list)
    for r in unique_messages(spark, small_dir, ["dataset", "raw_label", "text", "sender", "sent_at"]).collect():
        tokens = re.sub(r"[^A-Za-z0-9\t\n\x0B\f\r ]", "", r.text or "").lower().split()
        content = tuple(t for t in tokens if not t.isdigit())
        if content:
            out[content].append(r)
    return out


def test_mailings_equal_a_loop_over_messages(spark, small_dir, contents):
    flagged = {r.msg_id for r in spam.label_input_messages(spark, small_dir).collect() if r.prediction == 1}
    want = {}
    for rows in contents.values():
        if len(rows) > 1:
            labels = [r.raw_label in ("spam", "Spam", "1") for r in rows if r.dataset != "input"]
            times = [r.sent_at for r in rows if r.sent_at]
            senders = {re.sub("[A-Z]", lambda m: m[0].lower(), r.sender.strip(" ")) for r in rows if r.sender is not None}
            want[min(r.msg_id for r in rows)] = (
                len(rows), len(senders), min(times, default=None), max(times, default=None), sum(labels), len(labels) - sum(labels),
                sum(r.dataset == "input" for r in rows), sum(r.msg_id in flagged for r in rows))
    assert want and {r[0]: tuple(r)[1:] for r in mailings.repeated_mailings(spark, small_dir).collect()} == want


def test_queue_holds_the_least_sure_texts(spark, small_dir, contents):
    margins = {r.msg_id: abs(r.score_1 - r.score_0) for r in spam.label_input_messages(spark, small_dir).collect()}
    open_ = []
    for rows in contents.values():
        if all(r.dataset == "input" for r in rows):
            least = min(rows, key=lambda r: (round(margins[r.msg_id], 3), r.msg_id))
            open_.append((round(margins[least.msg_id], 3), least.msg_id, least.text, len(rows)))
    want = [(rank, *row[1:]) for rank, row in enumerate(sorted(open_)[:100], 1)]
    found = sorted(mailings.labelling_queue(spark, small_dir).collect())
    assert [(r.rank, r.msg_id, r.text, r.n_messages) for r in found] == want
    assert all(math.isclose(r.margin, margins[r.msg_id], abs_tol=1e-9) for r in found)


def test_training_on_files_writes_and_evaluates_both_parts(spark, small_dir, scratch):
    report = files.train_on_corpus_files(spark, small_dir, scratch).collect()
    n = spark.read.parquet(os.path.join(scratch, "corpus")).count()
    assert {(r.n_train, r.n_test) for r in report} == {(n - math.ceil(0.2 * n), math.ceil(0.2 * n))}
    parts = [files.read_csv(spark, os.path.join(scratch, f"{side}-csv"), "doc_id bigint, file_name string, line_no bigint, raw_label string, text string, label int") for side in ("train", "test")]
    assert [p.count() for p in parts] == [report[0].n_train, report[0].n_test]
    assert not parts[0].join(parts[1], "doc_id").count()
    assert {r.positive_class for r in report} == {r.label for r in parts[1].select("label").distinct().collect()}
    assert len({r.accuracy for r in report}) == 1 and report[0].accuracy > 0.5
    assert os.path.isdir(os.path.join(scratch, "model", "vocabulary")) and os.path.isdir(os.path.join(scratch, "quarantine"))
