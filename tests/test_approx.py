"""Approximate reports against exact answers computed from the same rows."""

import math

from pyspark.sql import functions as F

from shelfmark.plans import feed


def test_distinct_books_within_ten_percent(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    got = {r.source_file: (r.rows, r.distinct_books)
           for r in feed.approx_distinct_books_per_crawl(spark, sf_dir).collect()}
    exact = {r.source_file: (r.rows, r.n) for r in feed.conformed_feed(spark, sf_dir)
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("ups").alias("n")).collect()}
    assert set(got) == set(exact)
    for name, (rows, estimate) in got.items():
        assert rows == exact[name][0]
        assert abs(estimate - exact[name][1]) <= 0.1 * exact[name][1]


def test_price_quantiles_are_near_rank(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    catalogue = feed.plan_feed_load(spark, sf_dir).catalogue.where(F.col("price").isNotNull())
    prices = {}
    for r in catalogue.select("genre", F.col("price").cast("double").alias("p")).collect():
        prices.setdefault(r.genre, []).append(r.p)
    got = feed.approx_price_quantiles_by_genre(spark, sf_dir).collect()
    assert {r.genre for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.genre])
        assert r.priced == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
