"""Rounds of learning from unlabelled messages against the same sums in Python."""

import math
from collections import Counter

import pytest

from corpus_bayes.plans import spam, unlabelled
from corpus_bayes.plans.common import labelled_docs


def test_rounds_equal_sums_over_messages(spark, small_dir):
    docs = {s: [(r.label, r.tokens) for r in labelled_docs(spark, small_dir, [s]).collect()] for s in ("train", "input", "test")}
    known = {t for t, n in Counter(t for _, tokens in docs["train"] for t in tokens).items() if n >= 3}

    def counted(weighted):
        n, words = [0.0, 0.0], [Counter(), Counter()]
        for shares, tokens in weighted:
            for c in (0, 1):
                n[c] += shares[c]
                for t in tokens:
                    if t in known:
                        words[c][t] += shares[c]
        return n, words, [sum(w.values()) + len(known) for w in words]

    def scores(model, tokens):
        n, words, total = model
        return [math.log(n[c] / sum(n)) + sum(math.log((words[c][t] + 1) / total[c]) for t in tokens if t in known) for c in (0, 1)]

    labelled = [((1 - label, label), tokens) for label, tokens in docs["train"]]
    model, want = counted(labelled), []
    for _ in range(4):
        odds = [b - a for a, b in (scores(model, tokens) for _, tokens in docs["input"])]
        spam_share = [1 / (1 + math.exp(-max(-700, min(700, x)))) for x in odds]
        right = sum((b > a + 1e-11 * max(1, abs(b))) == label for label, tokens in docs["test"] for a, b in [scores(model, tokens)])
        want.append((sum(spam_share) / len(spam_share), right / len(docs["test"])))
        model = counted(labelled + [((1 - p, p), tokens) for p, (_, tokens) in zip(spam_share, docs["input"], strict=True)])
    rows = sorted(unlabelled.train_with_unlabelled(spark, small_dir, rounds=3).collect())
    assert [(r.round, r.spam_share, r.accuracy) for r in rows] == [(i, pytest.approx(s, abs=1e-6), a) for i, (s, a) in enumerate(want)]
    assert tuple(rows[0])[2:] == pytest.approx(tuple(spam.evaluate_model(spark, small_dir).first())[1:], nan_ok=True)
