"""Pages to fetch again, repaired failures and restored values. All books, shops and pages are made up for the tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark
from test_crawl import detail

from shelfmark.operators import repair
from shelfmark.plans import repair as jobs
from shelfmark.plans import repair_sql
from shelfmark.schemas import CATALOGUE, CRAWL_RUNS, DEAD_LETTERS, PAGE_FETCHES

T0 = datetime(2024, 1, 1)
DAY = timedelta(days=1)


def test_unread_pages_equal_a_plain_loop(spark):
    """Two shops, repeated links, crawls that start at the same time, and one page that most crawls link to."""
    rng = random.Random(4)
    crawls = [(c, rng.choice(["http://a.example/", "http://b.example/"]), T0 + DAY * (c // 2), "scheduled") for c in range(1, 25)]
    records, visits = [], {}
    for c, site, start, _ in crawls:
        for url in {"hot", *rng.sample("pqrstuvw", 4)}:
            failed = rng.random() < 0.5
            status = rng.choice([None, 200, 503]) if failed else 200
            records += [(c, url, "extract_failed" if failed else None, status)] * rng.randint(1, 3)
            visits.setdefault((site, url), []).append((start, c, failed, status))
    want = set()
    for (site, url), seen in visits.items():
        seen.sort(key=lambda v: v[:2])
        if seen[-1][2]:
            read = [k for k, v in enumerate(seen) if not v[2]]
            want.add((site, url, seen[-1][1], seen[-1][3], len(seen) - 1 - (read[-1] if read else -1), seen[read[-1]][0] if read else None))
    found = repair.unread_pages(spark.createDataFrame(records, "crawl_id bigint, url string, reason string, fetch_status int"),
                                spark.createDataFrame(crawls, CRAWL_RUNS)).collect()
    assert len(found) == len(want) > 3 and {tuple(r) for r in found} == want


def test_repaired_dead_letters(spark):
    def error(i, message, title="T", genre="G", ups=None):
        return (i, title, genre, "One", Decimal("2.00"), ups, message, T0 + DAY * 10)

    errors = [error(1, "key_null"), error(2, "key_null", "Twice"), error(3, "key_null", None), error(4, "key_null", "Unknown"),
              error(5, "price_not_positive"), error(6, None, ups="old")]
    urls = ["again", "again", "too-early", "free", "half", "never", "newest-is-free"]
    errors += [error(10 + k, f"extract_failed: http://s.example/{u}", None, None) for k, u in enumerate(urls)]
    catalogue = [(1, "T", "G", "1", None, "k1"), (2, "Twice", "G", "1", None, "k2"), (3, "Twice", "G", "1", None, "k3"),
                 (4, "T", "Other", "1", None, "k4")]
    good, free = detail("New\n title!", "Art", "Five", "£3.456", " k9 "), detail("F", "Art", "One", "£0.00", "k8")
    fetches = [("again", 11, 200, detail("Older", "Art", "One", "£1.00", "k9")), ("again", 12, 200, good), ("again", 13, 503, ""),
               ("again", 14, 200, "<h1>No fields</h1>"), ("too-early", 10, 200, good), ("free", 11, 200, free),
               ("half", 12, 200, "<h1>Half</h1>"), ("newest-is-free", 11, 200, good), ("newest-is-free", 12, 200, free)]
    pages = [(i, 1, f"http://s.example/{u}", s, h, T0 + DAY * d) for i, (u, d, s, h) in enumerate(fetches)]
    found = repair.repaired_dead_letters(spark.createDataFrame(errors, DEAD_LETTERS), spark.createDataFrame(catalogue, CATALOGUE),
                                         spark.createDataFrame(pages, PAGE_FETCHES)).collect()
    want = {e[0]: e for e in errors}
    want[1] = (1, "T", "G", "One", Decimal("2.00"), "k1", None, T0 + DAY * 10)
    for i in (10, 11):  # the same failure stored twice
        want[i] = (i, "New title", "Art", "Five", Decimal("3.46"), "k9", None, T0 + DAY * 10)
    assert len(found) == len(errors) and {r.error_id: tuple(r) for r in found} == want


def test_repairing_an_empty_table(spark):
    empty = [spark.createDataFrame([], s) for s in (DEAD_LETTERS, CATALOGUE, PAGE_FETCHES)]
    assert repair.repaired_dead_letters(*empty).collect() == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_restored_values_match_reference_sql(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    found = rows_of_spark(jobs.restore_imputed_values(spark, data_dir))
    problem = diff(found, rows_of_duck(duck(data_dir), repair_sql.RESTORE_IMPUTED_VALUES_SQL))
    assert found and not problem, problem


def test_restore_changes_only_listed_values(spark):
    catalogue = [(1, "Filled", "G", "4", Decimal("9.00"), "k1"), (2, "Own", "G", "4", None, "k2")]
    books = [("k1", [("title", "Filled", "Own title"), ("price", "9.00", "12.50"), ("ratings", "4", None)])]
    books = spark.createDataFrame(books, "ups string, fields array<struct<field:string,stored_value:string,own_value:string>>")
    restored = repair.restore_values(spark.createDataFrame(catalogue, CATALOGUE), books)
    assert {tuple(r) for r in restored.collect()} == {(1, "Own title", "G", None, Decimal("12.50"), "k1"), catalogue[1]}
