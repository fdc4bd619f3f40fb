"""Each job against its DuckDB statement of what it returns, on real and odd tables."""

from __future__ import annotations

import os

import pytest

from tagmerge.jobs import JOBS, expected_sql
from tests.compare import assert_same
from tests.conftest import data_root

CHECKED = sorted(name for name in JOBS if expected_sql(name) is not None)


def _folders():
    root = data_root()
    return [p for p in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(p)]


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_expected_sql(spark, name):
    for folder in _folders():
        assert_same(JOBS[name](spark, folder), folder, expected_sql(name))
