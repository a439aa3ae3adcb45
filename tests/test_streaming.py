"""Streaming jobs: results after a stop and restart equal the batch jobs.

Messages here are made up for the tests; each landing file is one arrival."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import binary_label
from corpus_bayes.functions.text import preprocess_tokens
from corpus_bayes.operators.model import train
from corpus_bayes.streaming import jobs
from corpus_bayes.streaming.common import MESSAGE_SCHEMA


def _t(day, hour=0):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=day, hours=hour)


# (msg_id, dataset, raw_label, text, sent day, load day)
ARRIVALS = [
    [
        (1, "train", "spam", "win cash now win", 0, 1),
        (2, "train", "ham", "team meeting now", 1, 1),
        (3, "input", None, "cash prize", 2, 2),
        (1, "train", "spam", "win cash now win", 0, 1),
    ],
    [
        (4, "train", "Spam", "cash cash win", 3, 9),
        (5, "test", "0", "meeting agenda now", 8, 9),
        (3, "input", None, "cash prize", 2, 2),
        (6, "input", "", None, 9, 10),
    ],
    [
        (7, "train", "0", "lunch meeting team", 15, 16),
        (8, "input", None, "win win meeting", 16, 17),
        (9, "train", "1", "", None, 17),
    ],
]


def _rows(batch):
    return [(m, d, r, None, "s@example.test", t, _t(s) if s is not None else None, _t(l, m % 5)) for m, d, r, t, s, l in batch]


def _land(spark, landing, batch):
    spark.createDataFrame(_rows(batch), MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _all(spark):
    rows = [r for batch in ARRIVALS for r in _rows(batch)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).dropDuplicates(["msg_id"])


@pytest.fixture()
def landing(scratch):
    return os.path.join(scratch, "landing")


def _restart_runs(spark, landing, run):
    """Land the arrivals one by one, running the job after each."""
    result = None
    for batch in ARRIVALS:
        _land(spark, landing, batch)
        result = run()
    return result


def test_word_counts_survive_restarts(spark, landing, scratch):
    work = os.path.join(scratch, "work")
    got = _restart_runs(spark, landing, lambda: jobs.stream_word_counts(spark, landing, work))
    expected = (
        _all(spark).select(F.explode(preprocess_tokens("text")).alias("word")).groupBy("word").count()
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_class_word_counts_survive_restarts(spark, landing, scratch):
    work = os.path.join(scratch, "work")
    got = _restart_runs(spark, landing, lambda: jobs.stream_class_word_counts(spark, landing, work))
    train_msgs = _all(spark).filter("dataset = 'train'")
    marked = F.concat(preprocess_tokens("text"), F.array(F.lit(None).cast("string")))
    expected = train_msgs.select(binary_label("raw_label").alias("label"), F.explode(marked).alias("word")).groupBy("label", "word").count()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_top_words_equal_a_batch_ranking_after_every_restart(spark, landing, scratch):
    work = os.path.join(scratch, "work")
    for i, batch in enumerate(ARRIVALS):
        _land(spark, landing, batch)
        got = jobs.stream_word_counts_topk(spark, landing, work, top=2)
        counts = {}
        for r in {r[0]: r for b in ARRIVALS[: i + 1] for r in _rows(b)}.values():
            if r[1] in ("train", "test"):
                for word in (r[5] or "").split():
                    key = int(r[2] in ("spam", "Spam", "1")), word
                    counts[key] = counts.get(key, 0) + 1
        want = []
        for label in {k[0] for k in counts}:
            words = sorted((-n, w) for (lb, w), n in counts.items() if lb == label)[:2]
            want += [(label, rank, w, -n) for rank, (n, w) in enumerate(words, 1)]
        assert sorted(map(tuple, got.collect())) == sorted(want)
    again = jobs.stream_word_counts_topk(spark, landing, work, top=2)  # nothing new has landed
    assert sorted(map(tuple, again.collect())) == sorted(want)


def _model(spark):
    docs = _all(spark).filter("dataset = 'train'").select(
        "msg_id", binary_label("raw_label").alias("label"), preprocess_tokens("text").alias("tokens")
    )
    return train(docs, min_frequency=2)


def test_label_messages_once_each(spark, landing, scratch):
    model = _model(spark)
    work = os.path.join(scratch, "work")
    got = _restart_runs(spark, landing, lambda: jobs.stream_label_messages(spark, landing, model, work))
    inputs = _all(spark).filter("dataset = 'input'").select("msg_id", preprocess_tokens("text").alias("tokens"))
    expected = model.predict(inputs, keep_scores=True).select("msg_id", "score_0", "score_1", "prediction")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_weekly_predicted_spam_counts_late_rows(spark, landing, scratch):
    model = _model(spark)
    work = os.path.join(scratch, "work")
    got = _restart_runs(spark, landing, lambda: jobs.weekly_predicted_spam(spark, landing, model, work))
    msgs = _all(spark).filter(F.col("sent_at").isNotNull())
    preds = model.predict(msgs.select("msg_id", "sent_at", preprocess_tokens("text").alias("tokens")), keep=["sent_at"])
    expected = preds.groupBy(F.window("sent_at", "7 days").start.alias("w")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("s"))
    assert sorted((r["window_start"], r["n"], r["n_predicted_spam"]) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    assert {r["window_start"].weekday() for r in got.collect()} == {3}


def test_watermarked_rate_finalises_weeks(spark, landing, scratch):
    model = _model(spark)
    work = os.path.join(scratch, "work")
    got = _restart_runs(spark, landing, lambda: jobs.stream_spam_rate_watermarked(spark, landing, model, work))
    # The newest sent time seen is day 16, so the watermark is day 13: only
    # the first week (days 0-6, four messages) is final.
    assert [(r["window_start"], r["n"]) for r in got.collect()] == [(_t(0), 4)]


def test_ingest_corpus_files_takes_each_file_once(spark, scratch):
    from corpus_bayes.streaming.common import CSV_LINE_SCHEMA

    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    f1 = [("a.csv", 1, "label,text", _t(1)), ("a.csv", 2, "spam,win", _t(1)), ("a.csv", 3, "bad", _t(1))]
    f2 = [("b.csv", 1, "label,text", _t(2)), ("b.csv", 2, '1,"x, y"', _t(2))]
    again = [(name, line_no, line, _t(3)) for name, line_no, line, _ in f1] + [("a.csv", 4, "spam,late", _t(3))]
    for rows in (f1, f2, f1, again):
        spark.createDataFrame(rows, CSV_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        corpus, quarantine = jobs.stream_ingest_corpus_files(spark, landing, work)
    assert sorted(tuple(r) for r in corpus.collect()) == [("a.csv", 2, "spam", "win", 1), ("b.csv", 2, "1", "x, y", 1)]
    assert [tuple(r) for r in quarantine.collect()] == [("a.csv", 3, 1, "bad")]


def test_early_input_waits_for_the_first_model(spark, landing, scratch):
    work = os.path.join(scratch, "work")
    for batch in ([(20, "input", None, "win cash", 0, 1)], [(21, "input", None, "team", 0, 1)], *ARRIVALS[:1]):
        _land(spark, landing, batch)
        got = jobs.online_spam_filter(spark, landing, work, min_frequency=1)
    assert {r.msg_id: (r.prediction, r.n_train_docs) for r in got.collect()} == {20: (1, 2), 21: (0, 2), 3: (1, 2)}


def test_online_filter_uses_model_of_arrival(spark, landing, scratch):
    work = os.path.join(scratch, "work")
    got = _restart_runs(spark, landing, lambda: jobs.online_spam_filter(spark, landing, work, min_frequency=1))
    by_id = {r["msg_id"]: r for r in got.collect()}
    assert set(by_id) == {3, 6, 8}
    assert by_id[3]["n_train_docs"] == 2 and by_id[8]["n_train_docs"] == 5
    assert by_id[3]["prediction"] == 1
