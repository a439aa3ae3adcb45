"""The golden training and test sets: vocabulary, model, scores, metrics."""

import math

import pytest
from pyspark.sql import functions as F

from corpus_bayes.functions.labels import binary_label
from corpus_bayes.functions.text import preprocess_tokens
from corpus_bayes.operators import evaluation as ev
from corpus_bayes.operators.features import term_counts, vectorize, flatten
from corpus_bayes.operators.model import train, update, with_alpha
from corpus_bayes.operators.vocabulary import build_vocabulary, filter_rare_words

TRAIN = [
    ("spam", "Win cash, WIN win!"),
    ("1", "cash prize now"),
    ("ham", None),
    ("0", "team meeting now"),
    ("SPAM", "Meeting: cash now? meeting"),
]
TEST = [
    (1, "WIN cash!!"),
    (0, "meeting now"),
    (1, "unknown words only"),
    (0, "win now"),
    (1, "win win meeting"),
    (0, ""),
    (1, "now"),
    (0, "meeting"),
]


@pytest.fixture(scope="module")
def train_docs(spark):
    rows = [(i, lab, text) for i, (lab, text) in enumerate(TRAIN)]
    df = spark.createDataFrame(rows, "msg_id bigint, raw_label string, text string")
    return df.select("msg_id", binary_label("raw_label").alias("label"), preprocess_tokens("text").alias("tokens"))


@pytest.fixture(scope="module")
def test_docs(spark):
    rows = [(i, lab, text) for i, (lab, text) in enumerate(TEST)]
    df = spark.createDataFrame(rows, "msg_id bigint, label int, text string")
    return df.select("msg_id", "label", preprocess_tokens("text").alias("tokens"))


@pytest.fixture(scope="module")
def model(train_docs):
    return train(train_docs)


def test_labels(train_docs):
    assert [r["label"] for r in train_docs.orderBy("msg_id").collect()] == [1, 1, 0, 0, 0]


def test_vocabulary_by_first_appearance(train_docs):
    vocab = {r["word"]: (r["feature_id"], r["frequency"]) for r in build_vocabulary(train_docs).collect()}
    assert vocab == {"win": (0, 3), "cash": (1, 3), "now": (2, 3), "meeting": (3, 3)}


def test_filter_rare_words_keeps_ids(train_docs):
    full = build_vocabulary(train_docs, min_frequency=1)
    kept = filter_rare_words(full.select("word", "feature_id"), full.select("word", "frequency"), 3)
    ids = {r["word"]: r["feature_id"] for r in kept.collect()}
    assert set(ids) == {"win", "cash", "now", "meeting"}
    assert ids["win"] == 0 and ids["cash"] == 1 and ids["now"] == 3 and ids["meeting"] == 5


def test_term_counts_and_vectors(train_docs, model):
    terms = term_counts(train_docs, model.vocabulary)
    got = sorted((r["msg_id"], r["feature_id"], r["tf"]) for r in terms.collect())
    assert got == [(0, 0, 3), (0, 1, 1), (1, 1, 1), (1, 2, 1), (3, 2, 1), (3, 3, 1), (4, 1, 1), (4, 2, 1), (4, 3, 2)]
    vectors = {r["msg_id"]: r["features"] for r in vectorize(train_docs, model.vocabulary).collect()}
    assert vectors[2] == {} and vectors[4] == {1: 1, 2: 1, 3: 2}
    back = sorted(tuple(r) for r in flatten(vectorize(train_docs, model.vocabulary)).collect())
    assert back == got


def test_model_parts(model):
    classes = {c.label: (c.n_docs, c.n_tokens) for c in model.classes}
    assert classes == {0: (3, 6), 1: (2, 6)}
    priors = {r["label"]: r["log_prior"] for r in model.class_table().collect()}
    assert priors[0] == pytest.approx(math.log(3 / 5)) and priors[1] == pytest.approx(math.log(2 / 5))
    lik = {(r["label"], r["feature_id"]): r["log_likelihood"] for r in model.likelihoods().collect()}
    expected = {0: [1, 2, 3, 4], 1: [4, 3, 2, 1]}
    for label, nums in expected.items():
        for fid, num in enumerate(nums):
            assert lik[(label, fid)] == pytest.approx(math.log(num / 10))
    for label in (0, 1):
        assert sum(math.exp(lik[(label, f)]) for f in range(4)) == pytest.approx(1.0)


JOINT = [(3 / 250, 6 / 125), (9 / 125, 1 / 125), (3 / 5, 2 / 5), (9 / 500, 4 / 125), (3 / 1250, 4 / 625), (3 / 5, 2 / 5), (9 / 50, 2 / 25), (6 / 25, 1 / 25)]
PREDICTIONS = [1, 0, 0, 1, 1, 0, 0, 0]


def test_scores_and_predictions(model, test_docs):
    scored = model.predict(test_docs, keep=["label"], keep_scores=True).orderBy("msg_id").collect()
    for r, (j0, j1), p in zip(scored, JOINT, PREDICTIONS):
        assert r["score_0"] == pytest.approx(math.log(j0), abs=1e-12)
        assert r["score_1"] == pytest.approx(math.log(j1), abs=1e-12)
        assert r["prediction"] == p


def test_tie_goes_to_lowest_class(spark, model):
    docs = spark.createDataFrame([(0, "cash")], "msg_id bigint, text string").select(
        "msg_id", preprocess_tokens("text").alias("tokens")
    )
    r = model.predict(docs, keep_scores=True).first()
    assert r["score_0"] == pytest.approx(math.log(3 / 25)) and r["score_1"] == pytest.approx(math.log(3 / 25))
    assert r["prediction"] == 0


def test_probabilities_sum_to_one(model, test_docs):
    probs = model.probabilities(model.score(test_docs))
    sums = probs.groupBy("msg_id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_report(model, test_docs):
    report = ev.per_class_report(ev.confusion_matrix(model.predict(test_docs, keep=["label"])))
    got = {r["positive_class"]: r for r in report.collect()}
    assert got[0]["accuracy"] == pytest.approx(5 / 8) and got[1]["accuracy"] == pytest.approx(5 / 8)
    assert got[0]["precision"] == pytest.approx(3 / 5) and got[0]["recall"] == pytest.approx(3 / 4)
    assert got[0]["f1"] == pytest.approx(2 / 3)
    assert got[1]["precision"] == pytest.approx(2 / 3) and got[1]["recall"] == pytest.approx(1 / 2)
    assert got[1]["f1"] == pytest.approx(4 / 7)


def test_zero_denominators_give_nan(spark):
    preds = spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")
    r = ev.binary_metrics(ev.confusion_matrix(preds), 1).first()
    assert r["accuracy"] == 0.5 and math.isnan(r["precision"]) and r["recall"] == 0.0 and math.isnan(r["f1"])


def test_empty_class_gets_uniform_likelihoods(spark):
    rows = [(0, 0, "a a a b"), (1, 1, "b b a"), (2, 2, "")]
    docs = spark.createDataFrame(rows, "msg_id bigint, label int, text string").select(
        "msg_id", "label", preprocess_tokens("text").alias("tokens")
    )
    m = train(docs)
    lik = [r["log_likelihood"] for r in m.likelihoods().filter("label = 2").collect()]
    assert len(lik) == 2 and all(v == pytest.approx(math.log(1 / 2)) for v in lik)


def test_empty_vocabulary_scores_by_prior(spark):
    rows = [(0, 0, "alpha beta"), (1, 1, "gamma delta")]
    docs = spark.createDataFrame(rows, "msg_id bigint, label int, text string").select(
        "msg_id", "label", preprocess_tokens("text").alias("tokens")
    )
    m = train(docs)
    assert m.vocabulary_size == 0
    assert {r["prediction"] for r in m.predict(docs).collect()} == {0}


def test_update_equals_training_on_union(train_docs):
    vocab = build_vocabulary(train_docs)
    first = train(train_docs.filter("msg_id < 3"), vocabulary=vocab)
    updated = update(first, train_docs.filter("msg_id >= 3"))
    full = train(train_docs, vocabulary=vocab)
    a = sorted(tuple(r) for r in updated.model_table().collect())
    b = sorted(tuple(r) for r in full.model_table().collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and x[5] == pytest.approx(y[5]) and x[6] == pytest.approx(y[6])


def test_model_compares_equal_to_itself(model, spark):
    metrics = spark.createDataFrame([(1, "accuracy", float("nan"), float("nan"), True)], "positive_class int, metric string, value_a double, value_b double, equal boolean")
    out = {r["component"]: r for r in ev.compare_models(model, model, metrics).collect()}
    assert all(r["equal"] for r in out.values())
    smoother = with_alpha(model, 2.0)
    out = {r["component"]: r for r in ev.compare_models(model, smoother, metrics).collect()}
    assert not out["likelihoods"]["equal"] and out["priors"]["equal"]


def test_scores_from_features_with_unknown_ids(spark, model):
    ids = spark.createDataFrame([(0,), (1,)], "msg_id bigint")
    terms = spark.createDataFrame([(0, 99, 2), (1, 0, 1), (1, 1, 1)], "msg_id bigint, feature_id bigint, tf bigint")
    got = {r["msg_id"]: r for r in model.score_features(ids, terms).collect()}
    assert got[0]["score_0"] == pytest.approx(math.log(3 / 125)) and got[0]["score_1"] == pytest.approx(math.log(2 / 125))
    assert got[1]["score_0"] == pytest.approx(math.log(3 / 250)) and got[1]["score_1"] == pytest.approx(math.log(6 / 125))


def test_likelihoods_agree_with_mllib(spark, train_docs, model):
    """MLlib's multinomial Naive Bayes smooths likelihoods the same way (it
    also smooths the priors, which this model does not)."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizerModel

    words = [r["word"] for r in model.vocabulary.orderBy("feature_id").collect()]
    vectorizer = CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="features")
    data = vectorizer.transform(train_docs).select(F.col("label").cast("double").alias("label"), "features")
    fitted = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(data)
    theta = fitted.theta.toArray()
    ours = {(r["label"], r["feature_id"]): r["log_likelihood"] for r in model.likelihoods().collect()}
    for label in (0, 1):
        for fid in range(len(words)):
            assert theta[label][fid] == pytest.approx(ours[(label, fid)], abs=1e-12)
    priors = {r["label"]: r["log_prior"] for r in model.class_table().collect()}
    assert fitted.pi.toArray()[0] == pytest.approx(math.log(4 / 7))
    assert priors[0] == pytest.approx(math.log(3 / 5))
