"""Every job that ships a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from lexiscope.plans import insights, moderation, posts, sampling, sentiment, terms, text
from lexiscope.sql import oracle_statements
from tests.compare import assert_same

MODULES = (posts, text, sentiment, terms, moderation, sampling, insights)
STATEMENTS = oracle_statements()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(name)(spark, data_dir), STATEMENTS[name], data_dir)
