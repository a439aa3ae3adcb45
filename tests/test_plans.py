"""Plans read and cut each text once."""

import pytest

from corpus_bayes.plans import common, corpus, spam, sketches


@pytest.mark.parametrize("job", [corpus.term_counts_job, corpus.vectorize_corpus, corpus.flatten_vectors, corpus.word_frequency_job, spam.score_classes, sketches.approx_word_frequency])
def test_texts_are_not_cut_below_the_shuffle(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    own = plan.split("InMemoryRelation")[0]  # what follows made the cached model
    below = own[own.index("RepartitionByExpression") :]
    assert "regexp_extract_all" in own and "regexp_extract_all" not in below
    assert own.count("RepartitionByExpression") == 1


def test_more_texts_are_dealt_to_more_tasks(spark, scratch, monkeypatch):
    """A task counts the words of its whole partition, so partitions must not grow."""
    rows = [(i, "train", "spam", f"made up text {i}") for i in range(500)]
    table = spark.createDataFrame(rows + rows[:50], "msg_id long, dataset string, raw_label string, text string")
    table.write.parquet(f"{scratch}/messages.parquet")
    monkeypatch.setattr(common, "TEXT_BYTES_PER_TASK", 500)
    dealt = common.unique_messages(spark, scratch)
    assert dealt.rdd.getNumPartitions() == common.text_partitions(spark, scratch) > 8
    assert sorted(map(tuple, dealt.collect())) == rows
    assert common.unique_messages(spark, scratch, ["dataset"]).rdd.getNumPartitions() <= 8  # no text
