"""Listing scan, record extraction and raw snapshots on hand-built fetch logs.

All shop names, titles and codes below are made up for the tests.
"""

import html as htmllib
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from shelfmark.schemas import CRAWL_RUNS, PAGE_FETCHES
from shelfmark.session import checkpoint_dir
from shelfmark.sources import pages as P

BASE = "http://shop.example/"
T0 = datetime(2024, 1, 1)


def listing(hrefs):
    return "".join(f'<h3><a href="{htmllib.escape(h)}">x</a></h3>' for h in hrefs) + \
        '<h3><span><a href="decoy.html">d</a></span></h3>'


def detail(title, genre, rating, price, upc):
    return (f'<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li>'
            f'<li><a>{htmllib.escape(genre)}</a></li></ul><h1>{htmllib.escape(title)}</h1>'
            f'<p class="price_color">{price}</p><p class="star-rating {rating}"></p>'
            f'<table><tr><th>UPC</th><td>{upc}</td></tr></table><p class="price_color">£1.00</p>')


def frames(spark, fetches, crawls):
    rows = [(i + 1, c, u, s, h, T0 + timedelta(minutes=i)) for i, (c, u, s, h) in enumerate(fetches)]
    return (spark.createDataFrame(rows, PAGE_FETCHES),
            spark.createDataFrame([(c, BASE, T0 + timedelta(days=c), "scheduled") for c in crawls],
                                  CRAWL_RUNS))


BOOKS = {
    "a_1/index.html": ("Salt & Stone", "Poetry", "Three", "£51.77", "k001"),
    "b_2/index.html": ('Quote "Me", Later', "Fiction", "One", "£2.00", "k002"),
    "c_3/index.html": ("  Spaced\nOut  ", "Art", "Five", "£3.00", "k003"),
}


def crawl_log():
    fetches = [
        (1, f"{BASE}catalogue/page-1.html", 200, listing(["a_1/index.html", "../../../b_2/index.html"])),
        (1, f"{BASE}catalogue/page-2.html", 200, listing(["c_3/index.html", "a_1/index.html", "gone_9/index.html"])),
        (1, f"{BASE}catalogue/page-3.html", 500, ""),
        (1, f"{BASE}catalogue/page-4.html", 200, listing(["late_4/index.html"])),
        (1, f"{BASE}catalogue/failed_5/index.html", 503, ""),
        (2, f"{BASE}catalogue/page-1.html", 404, ""),
    ]
    for href, fields in BOOKS.items():
        fetches.append((1, f"{BASE}catalogue/{href}", 200, detail(*fields)))
    fetches.insert(1, (1, f"{BASE}catalogue/page-2.html", 503, ""))  # an older failed try
    return fetches


def test_listing_scan_stops_at_first_failure(spark):
    fetches, crawls = frames(spark, crawl_log(), [1, 2])
    used = sorted((r.crawl_id, r.page_num) for r in
                  P.used_listings(P.listing_pages(fetches, crawls)).collect())
    assert used == [(1, 1), (1, 2)]


def test_records_follow_links_in_order(spark):
    fetches, crawls = frames(spark, crawl_log(), [1, 2])
    recs = sorted(P.book_records(fetches, crawls).collect(), key=lambda r: r.seq)
    assert [r.seq for r in recs] == [2**20, 2**20 + 1, 2**21, 2**21 + 1, 2**21 + 2]
    assert [r.url.removeprefix(BASE) for r in recs] == [
        "catalogue/a_1/index.html", "catalogue/b_2/index.html", "catalogue/c_3/index.html",
        "catalogue/a_1/index.html", "catalogue/gone_9/index.html"]
    assert (recs[0].title, recs[0].genre, recs[0].rating, recs[0].price, recs[0].upc) == BOOKS["a_1/index.html"]
    assert recs[2].title == "  Spaced\nOut  "
    assert recs[4].reason == "extract_failed" and recs[4].title is None
    assert all(r.crawl_id == 1 for r in recs)


def test_crawl_without_page_one_does_not_load(spark):
    fetches, crawls = frames(spark, crawl_log(), [1, 2])
    n = {r.crawl_id: r.n_records for r in
         P.book_records(fetches, crawls).groupBy("crawl_id").count()
         .withColumnRenamed("count", "n_records").collect()}
    assert n == {1: 5}


def test_listing_scan_gaps_and_odd_addresses(spark):
    fetches = [
        (1, f"{BASE}catalogue/page-1.html", 200, ""), (1, f"{BASE}catalogue/page-2.html", 200, ""),
        (1, f"{BASE}catalogue/page-3.html", 200, ""), (1, f"{BASE}catalogue/page-5.html", 200, ""),
        (1, f"{BASE}catalogue/page-04.html", 200, ""),   # leading zero: not a listing address
        (2, f"{BASE}catalogue/page-2.html", 200, ""),    # no page 1: nothing used
        (3, f"{BASE}catalogue/page-1.html", 200, ""), (3, f"{BASE}catalogue/page-2.html", 200, ""),
        (3, f"{BASE}catalogue/page-2.html", 500, ""),    # the latest try of page 2 failed
        (3, f"{BASE}catalogue/page-3.html", 200, ""),
    ]
    f, c = frames(spark, fetches, [1, 2, 3])
    used = sorted((r.crawl_id, r.page_num) for r in P.used_listings(P.listing_pages(f, c)).collect())
    assert used == [(1, 1), (1, 2), (1, 3), (3, 1)]


def test_pages_of_one_file_are_read_by_many_tasks(spark):
    """Reading html is the costly step, so neither one file nor small partitions may leave it to a few tasks."""
    fetches, crawls = frames(spark, [(c, f"{BASE}catalogue/page-1.html", 200, listing(["a_1/index.html"]))
                                     for c in range(1, 201)], range(1, 201))
    path = f"{checkpoint_dir(spark)}/one-file-{uuid.uuid4().hex[:8]}"
    fetches.coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = lambda df: df.groupBy(F.spark_partition_id().alias("task")).count().count()
    assert tasks(P.parsed_pages(stored)) == partitions
    assert tasks(P.listing_links(stored, crawls.hint("broadcast"))) == partitions
