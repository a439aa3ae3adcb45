"""Model versions and the one in use, on made-up messages."""

import datetime as dt
import math
import os

import pytest

from corpus_bayes.plans import spam
from corpus_bayes.plans.common import spam_model
from corpus_bayes.sources.model_store import ModelStore
from corpus_bayes.streaming.common import MESSAGE_SCHEMA

EARLY, LATE = dt.datetime(2026, 3, 31, 12), dt.datetime(2026, 4, 1, 12)


def _folder(spark, scratch, rows):
    rows = [(i, dataset, label, None, None, text, None, loaded) for i, (dataset, label, text, loaded) in enumerate(rows)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(os.path.join(scratch, "messages.parquet"))
    return scratch


GOOD = [("train", "spam", "win win win cash", EARLY), ("train", "ham", "team team team meeting", EARLY)]
TEST = [("test", "spam", "win", LATE), ("test", "ham", "team", LATE), ("input", None, "win", LATE)]


def test_a_worse_model_stays_out_of_use(spark, scratch):
    wrong = [("train", "ham", "win win win win", LATE), ("train", "spam", "team team team team", LATE)] * 3
    data, store = _folder(spark, scratch, GOOD + wrong + TEST), os.path.join(scratch, "store")
    rows = {r.model: r for r in spam.promote_retrained_model(spark, data, store).collect()}
    assert rows["serving"].chosen and not rows["candidate"].chosen
    assert (rows["serving"].n_train, rows["serving"].vocabulary_size, rows["serving"].f1) == (2, 2, 1.0)
    assert rows["candidate"].n_train == 8 and rows["candidate"].accuracy == 0
    found = spam.label_input_messages(spark, data, os.path.join(scratch, "out"), store)
    assert [r.prediction for r in found.collect()] == [1]  # by the model in use


def test_the_first_model_is_put_in_use(spark, scratch):
    late = [(*row[:3], LATE) for row in GOOD]
    data, store = _folder(spark, scratch, late + TEST), os.path.join(scratch, "store")
    rows = {r.model: r for r in spam.promote_retrained_model(spark, data, store).collect()}
    assert rows["candidate"].chosen and rows["serving"].n_train == 0 and math.isnan(rows["serving"].f1)
    again = {r.model: r for r in spam.promote_retrained_model(spark, data, store).collect()}
    assert again["serving"].n_train == 2 and len(ModelStore(spark, store).history()) == 2


def test_a_stop_midway_leaves_the_old_model_in_use(spark, scratch, small_dir):
    store = ModelStore(spark, os.path.join(scratch, "store"))
    assert store.serving() is None
    model, _ = spam_model(spark, small_dir)
    first = store.add(model)
    store.promote(first)
    second = store.add(model)  # stored, but never promoted
    assert store.serving() == first
    with pytest.raises(ValueError, match="not stored completely"):
        store.promote("unfinished")
    store.promote(second)
    store.promote(first)
    assert store.history() == [first, second, first] and store.load(second).n_docs == model.n_docs


def test_the_candidate_scores_as_evaluate_model(spark, small_dir):
    rows = {r.model: r for r in spam.promote_retrained_model(spark, small_dir).collect()}
    assert rows["candidate"][3:7] == tuple(spam.evaluate_model(spark, small_dir).first())[1:]
