"""Run one job over a table folder and write its result as Parquet.

    python -m lexiscope JOB DATA_DIR OUT_DIR [--master URL] [--shuffle-partitions N]

JOB is the name of a job in ``lexiscope.plans`` (``weighted_sentiment``,
``tfidf_by_document``, ``tuned_document_classifier`` ...).  The result goes to
``OUT_DIR/JOB``, replacing an earlier run's output.  Jobs with side outputs
(holdout reports, per-class metrics, test predictions) write them below
``OUT_DIR/JOB_outputs``.  Without ``--master`` the session comes from the
environment (``spark-submit`` settings), as on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lexiscope.plans import insights, models, moderation, posts, sampling, sentiment, term_models, terms, text, text_models

JOB_MODULES = (posts, text, sentiment, insights, terms, moderation, sampling, models, term_models, text_models)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def run(spark: SparkSession, job: str, data_dir: str, out_dir: str) -> str:
    """Run ``job`` over ``data_dir`` and write its result below ``out_dir``; returns the result folder.

    Jobs that return nothing write all their tables as side outputs.
    """
    fn = find_job(job)
    params = inspect.signature(fn).parameters
    extra = {}
    for side in ("out_dir", "search_dir"):
        if side in params:
            extra[side] = f"{out_dir.rstrip('/')}/{job}_outputs"
    target = f"{out_dir.rstrip('/')}/{job}"
    result = fn(spark, data_dir, **extra)
    if result is None:
        return extra["out_dir"]
    result.write.mode("overwrite").parquet(target)
    return target


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lexiscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"lexiscope-{args.job}").config("spark.sql.session.timeZone", "UTC").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if args.master:
        builder = builder.master(args.master)
    if args.shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    spark = builder.getOrCreate()
    print(run(spark, args.job, args.data_dir, args.out_dir))
    return 0


if __name__ == "__main__":
    sys.exit(main())
