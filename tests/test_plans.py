"""Plan shape of the core batch jobs: no Python evaluation, pruned scans, word lists broadcast."""

import os

import pytest

from lexiscope.plans import posts, sentiment, terms, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    posts.ingest_posts, text.clean_text, text.remove_stopwords, sentiment.weighted_sentiment,
    sentiment.compare_lexicons, sentiment.sentiment_by_segment, terms.document_entropy, terms.top_terms_per_class,
])
def test_core_jobs_stay_in_the_jvm(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_token_jobs_prune_the_feed_and_broadcast_word_lists(spark, data_root):
    plan = plan_of(sentiment.weighted_sentiment(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "author_id" not in plan and "source_app" not in plan and "ingested_at" not in plan
