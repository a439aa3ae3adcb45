"""Explanations and threshold curves against their reference SQL."""

import os

import duckdb
import pytest

from corpus_bayes.plans import review, tuning


@pytest.mark.parametrize(
    ("job", "sql", "keys"),
    [
        (review.explain_predictions, review.EXPLAIN_PREDICTIONS_SQL, 2),
        (review.spam_threshold_curve, review.SPAM_THRESHOLD_CURVE_SQL, 1),
    ],
)
def test_equals_reference_sql(spark, small_dir, job, sql, keys):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW messages AS SELECT * FROM '{os.path.join(small_dir, 'messages.parquet')}'")
    want = {r[:keys]: r[keys:] for r in con.execute(sql).fetchall()}
    df = job(spark, small_dir)
    assert df.columns == [c[0] for c in con.execute(sql).description]
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        for a, b in zip(got[key], row, strict=True):
            assert a == (b if isinstance(b, str) else pytest.approx(b, abs=1e-9)), key


def test_suspect_labels_are_the_errors_of_cross_validation(spark, small_dir):
    rows = review.suspect_labels(spark, small_dir).collect()
    folds = tuning.cross_validate(spark, small_dir).collect()
    errors = {r["fold"]: round(r["n_test"] * (1 - r["accuracy"])) for r in folds}
    assert {k: sum(r["fold"] == k for r in rows) for k in errors} == errors
    assert len({r["msg_id"] for r in rows}) == len(rows) > 0
    assert all(r["margin"] > 0 and r["prediction"] != r["label"] for r in rows)
