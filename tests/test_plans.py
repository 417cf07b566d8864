"""Plan shape of the jobs: no Cartesian products, no row-at-a-time Python, and Python (Arrow
batches) only where HTML is read."""

import pytest

from shelfmark.plans import feed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_prunes_columns(spark, data_root):
    plan = plan_text(feed.sanitize_titles(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint,title:string>" in plan
