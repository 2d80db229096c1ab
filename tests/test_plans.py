"""Physical plans keep the properties the jobs rely on at scale."""

import pytest
from tubeledger.operators.joins import creator_posts
from tubeledger.plans import analytics
from tubeledger.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_are_partially_aggregated_before_the_shuffle(spark, sf001):
    cp = creator_posts(read_table(spark, sf001, "raw_posts"), read_table(spark, sf001, "raw_creators"))
    plan = _plan(analytics.creator_tag_counts(cp))
    assert "partial_count" in plan
