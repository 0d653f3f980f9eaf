"""The command-line runner writes a job's result, and side outputs where the job has them."""

import os

import pytest

from lexiscope import cli
from lexiscope.plans import sentiment


def test_run_writes_the_result(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    target = cli.run(spark, "weighted_sentiment", data, scratch)
    got, want = spark.read.parquet(target), sentiment.weighted_sentiment(spark, data)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jobs_without_a_result_write_their_tables(spark, data_root, scratch):
    data = os.path.join(data_root, "odd")
    side = cli.run(spark, "ingest_posts_job", data, scratch)
    rows = spark.read.parquet(f"{side}/quarantine").count() + spark.read.parquet(f"{side}/current_posts").count()
    assert 0 < rows <= spark.read.parquet(f"{data}/posts.parquet").count()
    assert spark.read.parquet(f"{cli.run(spark, 'current_labels_job', data, scratch)}/invalid_labels").count() > 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
