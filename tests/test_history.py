"""Versions, offers and misread prices against plain loops over small random records."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmark.operators.history import genre_price_index, misread_prices, offers, versions
from shelfmark.operators.ordering import with_previous
from shelfmark.session import checkpoint_dir

SCHEMA = ("ups string, title string, genre string, ratings string, price decimal(7,2), started_at timestamp_ntz, "
          "seq bigint, site string")
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """Few values, so that they often return; one book holds half of all records."""
    rng = random.Random(2)
    return [("hot" if rng.random() < 0.5 else f"b{rng.randint(1, 40)}", rng.choice(["A", "B", None]), "g",
             rng.choice(["1", None]), rng.choice([None, Decimal("2.00"), Decimal("2.50"), Decimal("25.00")]),
             START + dt.timedelta(days=rng.randint(0, 60)), seq, rng.choice("xyz")) for seq in range(1500)]


def _by(rows, *places):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[p] for p in places)].append(r)
    return out


def test_versions(spark, rows):
    want = set()
    for (ups,), mine in _by(rows, 0).items():
        days = sorted((day[0], max(some, key=lambda r: r[6])[1:5]) for day, some in _by(mine, 5).items())
        runs = []
        for day, values in days:
            if runs and runs[-1][0] == values:
                runs[-1][2] = day
            else:
                runs.append([values, day, day])
        for run, after in zip(runs, runs[1:] + [None]):
            want.add((ups, *run[0], run[1], run[2], after and after[1]))
    found = [tuple(r) for r in versions(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(want) and set(found) == want
    # A late file changes the history in the middle, whenever it is loaded.
    late = ("hot", "C", "g", "1", None, START + dt.timedelta(days=30), 5000, "x")
    more = [r for r in versions(spark.createDataFrame([late, *rows], SCHEMA)).collect() if r.title == "C"]
    assert [r.valid_from for r in more] == [late[5]]
    assert versions(spark.createDataFrame([], SCHEMA)).collect() == []


def _tables_written(spark):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/materialized")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return len(files.listStatus(folder)) if files.exists(folder) else 0


def test_versions_are_found_in_two_shuffles(spark, rows):
    """One for the records of a crawl, one for the book's history; nothing is written in between."""
    before = _tables_written(spark)
    plan = versions(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2 and "Exchange rangepartitioning(" not in plan
    assert _tables_written(spark) == before


def test_price_index_writes_one_table(spark, rows):
    """The history feeds the index directly: only what holds at a month's end is written."""
    before = _tables_written(spark)
    found = {(r.genre, r.month): r.matched for r in genre_price_index(versions(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert _tables_written(spark) == before + 1
    last = {}
    for r in sorted(rows, key=lambda r: (r[5], r[6])):
        last[r[0], r[5].month] = r[4]
    held = lambda book, month: next((last[book, m] for m in range(month, 0, -1) if (book, m) in last), None)
    for month in (1, 2):
        want = sum(held(b, month) is not None and held(b, month - 1) is not None for b in {r[0] for r in rows})
        assert found["g", dt.date(2024, month, 1)] == want


def test_previous_row_crosses_partitions(spark):
    rows = [(None if i % 3 == 0 else "hot", i) for i in range(600)] + [("alone", 1)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    found = with_previous(df, [F.col("i")], ["g"], ["i"]).collect()
    before, want = {}, set()
    for g, i in sorted(rows, key=lambda r: r[1]):
        want.add((g, i, before.get(g)))
        before[g] = i
    assert {(r.g, r.i, r.previous and r.previous.i) for r in found} == want and len(found) == len(rows)


def test_offers(spark, rows):
    want, best = set(), {}
    for (ups, site), some in _by(rows, 0, 7).items():
        best[ups, site] = max(some, key=lambda r: (r[5], r[6]))
    for (ups, site), r in best.items():
        others = [o[4] for (u, _), o in best.items() if u == ups]
        low = min((p for p in others if p is not None), default=None)
        want.add((ups, site, r[4], r[5], len(others), r[4] is not None and r[4] == low))
    found = [tuple(r) for r in offers(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(want) and set(found) == want


def test_misread_prices(spark, rows):
    """Even counts, single prices and the exact factor of ten."""
    priced = [r for r in rows if r[4] is not None] + [("one", None, None, None, Decimal("9.99"), START, 9001, "x")]
    want = set()
    for (ups,), mine in _by(priced, 0).items():
        usual = sorted(r[4] for r in mine)[(len(mine) - 1) // 2]
        want |= {(r[6], ups, r[4], usual) for r in mine if r[4] >= 10 * usual or r[4] * 10 <= usual}
    found = misread_prices(spark.createDataFrame(priced, SCHEMA)).select("seq", "ups", "price", "usual_price").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want and want
