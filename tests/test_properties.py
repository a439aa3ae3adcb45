"""Random small corpora: vocabulary numbering and predictions equal a plain
Python computation, whatever the partitioning."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corpus_bayes.functions.text import preprocess_tokens
from corpus_bayes.operators.model import TIE_TOLERANCE, train
from corpus_bayes.operators.vocabulary import build_vocabulary

WORDS = ["win", "cash", "now", "team", "meeting", "Prize", "e-mail", "a", "b", "c", "!!", "\xe9t\xe9"]
texts = st.lists(st.sampled_from(WORDS), min_size=0, max_size=8).map(" ".join)
corpora = st.lists(st.tuples(st.integers(0, 1), texts), min_size=2, max_size=14)


def _tokens(text):
    import re

    kept = re.sub(r"[^A-Za-z0-9\t\n\x0b\x0c\r ]", "", text)
    return re.findall(r"[^\t\n\x0b\x0c\r ]+", kept.lower())


def _brute_force(rows, min_frequency=3):
    docs = [(i, lab, _tokens(t)) for i, (lab, t) in enumerate(rows)]
    freq = Counter(w for _, _, toks in docs for w in toks)
    order = []
    for _, _, toks in docs:
        for w in toks:
            if freq[w] >= min_frequency and w not in order:
                order.append(w)
    vocab = {w: i for i, w in enumerate(order)}
    n = Counter(lab for _, lab, _ in docs)
    counts = Counter((lab, w) for _, lab, toks in docs for w in toks if w in vocab)
    totals = Counter(lab for _, lab, toks in docs for w in toks if w in vocab)
    preds = {}
    for i, _, toks in docs:
        scores = {}
        for c in sorted(n):
            s = math.log(n[c] / len(docs))
            for w in toks:
                if w in vocab:
                    s += math.log((counts[(c, w)] + 1) / (totals[c] + len(vocab)))
            scores[c] = s
        best = max(scores.values())
        preds[i] = min(c for c, s in scores.items() if s >= best - TIE_TOLERANCE * max(1.0, abs(best)))
    return vocab, preds


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=corpora, partitions=st.integers(1, 5))
def test_random_corpora(spark, rows, partitions):
    df = spark.createDataFrame([(i, lab, t) for i, (lab, t) in enumerate(rows)], "msg_id bigint, label int, text string")
    docs = df.repartition(partitions).select("msg_id", "label", preprocess_tokens("text").alias("tokens"))
    vocab, preds = _brute_force(rows)
    got_vocab = {r["word"]: r["feature_id"] for r in build_vocabulary(docs).collect()}
    assert got_vocab == vocab
    model = train(docs)
    got = {r["msg_id"]: r["prediction"] for r in model.predict(docs).collect()}
    assert got == preds
