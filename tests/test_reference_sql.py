"""Each job compared with its reference SQL run by DuckDB over the same
tables (registered as views under their names)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from corpus_bayes.plans import corpus, files, spam, topics, tuning

TABLES = ("messages", "csv_lines", "vocab_lines", "feature_lines", "stop_words")

# job, reference SQL, key columns
CASES = [
    (corpus.dedupe_messages, corpus.DEDUPE_MESSAGES_SQL, ["msg_id"]),
    (corpus.extract_labels, corpus.EXTRACT_LABELS_SQL, ["msg_id"]),
    (corpus.label_spelling_audit, corpus.LABEL_SPELLING_AUDIT_SQL, ["dataset", "raw_label"]),
    (corpus.train_test_split, corpus.TRAIN_TEST_SPLIT_SQL, ["msg_id"]),
    (corpus.preprocess_corpus, corpus.PREPROCESS_CORPUS_SQL, ["msg_id"]),
    (corpus.lowercase_corpus, corpus.LOWERCASE_CORPUS_SQL, ["msg_id"]),
    (corpus.strip_special_chars, corpus.STRIP_SPECIAL_CHARS_SQL, ["msg_id"]),
    (corpus.tokenize_corpus, corpus.TOKENIZE_CORPUS_SQL, ["msg_id"]),
    (corpus.word_frequency_job, corpus.WORD_FREQUENCY_SQL, ["word"]),
    (corpus.build_vocabulary_job, corpus.BUILD_VOCABULARY_SQL, ["word"]),
    (corpus.term_counts_job, corpus.TERM_COUNTS_SQL, ["msg_id", "feature_id"]),
    (spam.class_counts, spam.CLASS_COUNTS_SQL, ["label"]),
    (spam.class_feature_counts, spam.CLASS_FEATURE_COUNTS_SQL, ["label", "feature_id"]),
    (spam.class_token_totals, spam.CLASS_TOKEN_TOTALS_SQL, ["label"]),
    (spam.class_log_priors, spam.CLASS_LOG_PRIORS_SQL, ["label"]),
    (spam.feature_log_likelihoods, spam.FEATURE_LOG_LIKELIHOODS_SQL, ["label", "feature_id"]),
    (spam.train_model, spam.TRAIN_MODEL_SQL, ["label", "feature_id"]),
    (spam.model_summary, spam.MODEL_SUMMARY_SQL, ["label"]),
    (spam.score_classes, spam.SCORE_CLASSES_SQL, ["msg_id", "label"]),
    (spam.predict_batch, spam.PREDICT_BATCH_SQL, ["msg_id"]),
    (spam.confusion_matrix, spam.CONFUSION_MATRIX_SQL, ["label", "prediction"]),
    (spam.eval_accuracy, spam.EVAL_ACCURACY_SQL, []),
    (spam.eval_precision, spam.EVAL_PRECISION_SQL, []),
    (spam.eval_recall, spam.EVAL_RECALL_SQL, []),
    (spam.eval_f1, spam.EVAL_F1_SQL, []),
    (spam.evaluate_model, spam.EVALUATE_MODEL_SQL, ["positive_class"]),
    (spam.train_and_evaluate, spam.TRAIN_AND_EVALUATE_SQL, ["positive_class"]),
    (spam.evaluate_saved_features, spam.TRAIN_AND_EVALUATE_SQL, ["positive_class"]),
    (spam.evaluate_by_sender, spam.EVALUATE_BY_SENDER_SQL, ["sender"]),
    (spam.evaluate_by_month, spam.EVALUATE_BY_MONTH_SQL, ["month"]),
    (spam.label_input_messages, spam.LABEL_INPUT_MESSAGES_SQL, ["msg_id"]),
    (tuning.vocabulary_drift, tuning.VOCABULARY_DRIFT_SQL, ["word"]),
    (topics.topic_classifier, topics.TOPIC_CLASSIFIER_SQL, ["positive_class"]),
    (files.read_labeled_csv, files.READ_LABELED_CSV_SQL, ["file_name", "line_no"]),
    (files.validate_rows, files.VALIDATE_ROWS_SQL, ["file_name", "line_no"]),
    (files.corpus_file_audit, files.CORPUS_FILE_AUDIT_SQL, ["file_name"]),
    (files.read_features_lenient, files.READ_FEATURES_LENIENT_SQL, ["file_name", "line_no"]),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, tuple):
        return list(v)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def _keyed(rows, columns, keys):
    out = {}
    for r in rows:
        d = dict(zip(columns, r))
        k = tuple(_norm(d[c]) for c in keys)
        assert k not in out, f"repeated key {k}"
        out[k] = d
    return out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def data(request, test_data_root):
    path = os.path.join(test_data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    return path, con


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data, job, sql, keys):
    path, con = data
    df = job(spark, path)
    ref = con.sql(sql)
    assert df.columns == ref.columns
    got = _keyed([tuple(r) for r in df.collect()], df.columns, keys)
    want = _keyed(ref.fetchall(), ref.columns, keys)
    assert got.keys() == want.keys()
    for k, row in want.items():
        for c in df.columns:
            assert _same(got[k][c], row[c]), (k, c, got[k][c], row[c])
