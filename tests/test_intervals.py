"""Resampled metrics against drawing senders one by one."""

import math

import numpy as np
import pytest

from corpus_bayes.plans import intervals, spam


def test_resamples_are_spread_like_draws_of_single_groups(spark):
    rng = np.random.default_rng(5)
    spam_flags = rng.integers(0, 4, (30, 3))
    counts = [(int(a + b + c), int(a + c), int(a), int(a + b), int(a)) for a, b, c in spam_flags + [0, 0, 1]]
    groups = spark.createDataFrame([(*c, counts.count(c)) for c in set(counts)], ", ".join(f"{c} long" for c in (*intervals.COUNTS, "groups")))
    got = intervals._metrics(intervals._resampled(groups, 4_000, 1))[:, 0]
    own = np.array(counts)[rng.integers(0, 30, (20_000, 30))].sum(axis=1)
    want = np.sort(own[:, 1] / own[:, 0])
    for share in (0.025, 0.975):
        at = np.searchsorted(want, np.quantile(got, share, method="inverted_cdf")) / len(want)
        assert abs(at - share) < 0.015
    assert (intervals._resampled(groups, 50, 1) == intervals._resampled(groups, 50, 1)).all()


def test_intervals_hold_the_metrics_of_the_model(spark, small_dir):
    rows = {r.metric: r for r in intervals.metric_intervals(spark, small_dir).collect()}
    report = spam.evaluate_model(spark, small_dir).first()
    for metric, r in rows.items():
        assert r.value == pytest.approx(report[metric], nan_ok=True)
        assert math.isnan(r.value) or r.low <= r.value <= r.high
