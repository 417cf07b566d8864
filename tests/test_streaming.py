"""Stream loads over feed files the test writes itself (made-up books and keys)."""

import uuid
from datetime import datetime, timedelta
from decimal import Decimal

from shelfmark.plans.feed import catalogue_after
from shelfmark.schemas import ARRIVED_PAGES, BOOK_FEED, CATALOGUE
from shelfmark.session import checkpoint_dir
from shelfmark.sources.store import TableStore
from shelfmark.streaming import incremental as S


def land(spark, rows, folder):
    spark.createDataFrame(rows, BOOK_FEED).coalesce(1).write.parquet(folder)


def feed_row(seq, crawl, title, rating, price, upc, arrived):
    return (seq, crawl, title, "Poetry", rating, price, upc, f"crawl={crawl}/books.csv", arrived)


def test_later_arrival_wins_and_restart_adds_nothing(spark):
    work = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    catalogue = spark.createDataFrame([(5, "Old", "Poetry", "3", Decimal("9.00"), "k1")], CATALOGUE)
    store = TableStore(spark, f"{work}/store", {"book_catalogue": catalogue})
    # crawl 2 arrives first; the older crawl 1 arrives late and so overrides it for k1.
    land(spark, [feed_row(2 * 2**20, 2, "New Title", "Four", "£12.00", "k1", datetime(2024, 2, 1)),
                 feed_row(2 * 2**20 + 1, 2, "Other", "One", "£3.00", "k2", datetime(2024, 2, 1))],
         f"{work}/landing/a")
    land(spark, [feed_row(2**20, 1, "Late Title", "Two", "£8.00", "k1", datetime(2024, 3, 1)),
                 feed_row(2**20 + 1, 1, None, "Five", "free", "k3", datetime(2024, 3, 1))],
         f"{work}/landing/b")
    S.start_feed_load(spark, f"{work}/landing", store, f"{work}/cp")
    got = {r.ups: (r.store_id, r.title, r.ratings, r.price) for r in store.read("book_catalogue").collect()}
    assert got == {"k1": (5, "Late Title", "2", Decimal("8.00")),
                   "k2": (6, "Other", "1", Decimal("3.00"))}
    errors = store.read("load_errors").collect()
    assert [(e.ups, e.error_message) for e in errors] == [("k3", "price_unparseable")]
    assert len(store.read("load_audit").collect()) == 2
    commits = len(store.commits())
    S.start_feed_load(spark, f"{work}/landing", store, f"{work}/cp")       # restart
    S.start_feed_load(spark, f"{work}/landing", store, f"{work}/cp-lost")  # progress lost
    assert len(store.commits()) == commits


def test_files_loaded_together_equal_files_loaded_one_by_one(spark):
    """Many files in one micro-batch take one commit, and leave the same trail as one load for each."""
    work, day = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex[:8]}", datetime(2024, 1, 1)
    catalogue = spark.createDataFrame([(5, "Old", "Poetry", "3", Decimal("9.00"), "k1"), (7, "Kept", None, "1", None, "k0")], CATALOGUE)
    one, many = (TableStore(spark, f"{work}/{name}", {"book_catalogue": catalogue}) for name in ("one", "many"))
    files = [[feed_row(10 * n + i, n, f"Title {n}", "Two", price, f"k{key}", day + timedelta(days=(5 * n) % 7))
              for i, (key, price) in enumerate(((1 + n % 2, "£2.00"), (n, f"£{n}.50"), (n, "free"), (3, "£0.00")))]
             for n in range(1, 4)]
    rows = lambda df: sorted(map(tuple, df.drop("insert_time", "error_date").collect()), key=str)
    after = []
    for file in sorted(files, key=lambda f: f[0][-1]):
        land(spark, file, f"{work}/by-one/{file[0][1]}")
        S.start_feed_load(spark, f"{work}/by-one", one, f"{work}/cp-one")
        after.append(rows(one.read("book_catalogue")))
    land(spark, sum(files, []), f"{work}/together/x")
    S.start_feed_load(spark, f"{work}/together", many, f"{work}/cp-many")
    assert len(many.commits()) == 1 and len(one.commits()) == 3
    assert [rows(catalogue_after(many, n)) for n in range(1, 4)] == after == [rows(catalogue_after(one, n)) for n in range(1, 4)]
    for table in ("load_audit", "load_errors"):
        assert rows(many.read(table)) == rows(one.read(table))


def test_reject_counts_per_reason(spark):
    work = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    store = TableStore(spark, f"{work}/store")
    land(spark, [feed_row(1, 1, "A", "One", "£0.00", "k1", datetime(2024, 1, 1)),
                 feed_row(2, 1, "B", "One", "£1.00", " ", datetime(2024, 1, 1))],
         f"{work}/landing/a")
    land(spark, [feed_row(2**20, 2, "C", "One", "£0.00", "k9", datetime(2024, 1, 8))],
         f"{work}/landing/b")
    S.start_reject_counts(spark, f"{work}/landing", store, f"{work}/cp")
    got = {r.reason: (r.rejected, r.files) for r in S.reject_totals(store).collect()}
    assert got == {"price_not_positive": (2, 2), "key_null": (1, 1)}


def test_each_part_is_loaded_once_and_parts_form_one_run(spark):
    """Two landing folders feed one store. One feed file comes in two parts, and in a third one later."""
    work = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    store = TableStore(spark, f"{work}/store")
    day = datetime(2024, 1, 1)
    land(spark, [feed_row(1, 1, "Common", "One", "£1.00", "k1", day), feed_row(2, 1, None, "One", "£2.00", "k2", day)], f"{work}/a/x")
    land(spark, [feed_row(3, 1, "Apart", "One", "£3.00", "k3", day), feed_row(4, 1, "Common", "One", "£4.00", "k4", day)], f"{work}/a/y")
    land(spark, [feed_row(9, 2, "Second", "Two", "£5.00", "k1", day + timedelta(days=7))], f"{work}/b/x")
    S.start_feed_load(spark, f"{work}/a", store, f"{work}/cp-a")
    S.start_feed_load(spark, f"{work}/b", store, f"{work}/cp-b")
    titles = lambda: {r.ups: r.title for r in store.read("book_catalogue").collect()}
    assert titles() == {"k1": "Second", "k2": "Common", "k3": "Apart", "k4": "Common"}
    assert store.read("load_audit").count() == 2
    # One more NULL: the title that fills it is the most frequent of all three parts.
    land(spark, [feed_row(5, 1, None, "One", "£6.00", "k5", day)], f"{work}/a/z")
    S.start_feed_load(spark, f"{work}/a", store, f"{work}/cp-a")
    assert titles()["k5"] == "Common" and titles()["k1"] == "Second"
    assert store.read("load_audit").count() == 3


def listing(*books):
    return "".join(f'<h3><a href="{b}/index.html">{b}</a></h3>' for b in books)


def detail(title, price, key):
    return (f'<ul class="breadcrumb"><li><a>H</a></li><li><a>B</a></li><li><a>Poetry</a></li></ul><h1>{title}</h1>'
            f'<p class="price_color">£{price}</p><p class="star-rating Three"></p><table><tr><th>UPC</th><td>{key}</td></tr></table>')


def test_late_pages_complete_a_loaded_crawl(spark):
    """A page that comes long after its crawl was loaded still reaches the catalogue, but doesn't replace what a
    later crawl wrote. All pages are made up."""
    work = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    start = datetime(2024, 1, 1)
    crawls = spark.createDataFrame([(i, "http://s.example/", start + timedelta(days=7 * i), "scheduled") for i in (1, 2, 3)],
                                   "crawl_id bigint, base_url string, started_at timestamp_ntz, trigger_kind string")
    store, base = TableStore(spark, f"{work}/store"), "http://s.example/catalogue/"

    def arrive(*pages):
        rows = [(n, crawl, base + url, 200, html, start, start + timedelta(days=day)) for n, crawl, url, html, day in pages]
        spark.createDataFrame(rows, ARRIVED_PAGES).write.mode("append").parquet(f"{work}/landing")
        S.start_crawl_load(spark, f"{work}/landing", crawls, store, f"{work}/cp")
        return {r.ups: (r.title, float(r.price)) for r in store.read("book_catalogue").collect()}

    found = arrive(
        (1, 1, "page-1.html", listing("a", "b", "c"), 7), (2, 1, "a/index.html", detail("A", 1, "ka"), 7),
        (3, 2, "page-1.html", listing("b"), 14), (4, 2, "b/index.html", detail("B new", 9, "kb"), 14))
    assert found == {"ka": ("A", 1)}  # the second crawl may still be going on
    found = arrive((5, 1, "b/index.html", detail("B old", 2, "kb"), 15), (6, 1, "c/index.html", detail("C", 3, "kc"), 15),
                   (7, 3, "page-1.html", listing("a"), 21))
    assert found == {"ka": ("A", 1), "kb": ("B new", 9), "kc": ("C", 3)}
    S.flush_crawls(store, f"{work}/landing", crawls)
    messages = sorted(r.error_message.split("/")[-2] for r in store.read("load_errors").collect())
    assert messages == ["a", "b", "c"]  # each failed link is logged once: b and c of the first crawl, a of the third
    commits = len(store.commits())
    S.start_crawl_load(spark, f"{work}/landing", crawls, store, f"{work}/cp-lost")
    S.flush_crawls(store, f"{work}/landing", crawls)
    assert len(store.commits()) == commits
