"""Book records from a log of fetched pages.

The weekly crawl fetched listing pages ``<base>catalogue/page-N.html`` for N = 1, 2, ... until
the first failure, followed every ``h3 > a`` link to a detail page and read five fields from it.
Here the fetch log is a table, and the same walk is a set of joins:

1. ``listing_pages``  - per crawl and N, the listing fetch with the largest id;
2. ``used_listings``  - the prefix N = 1..K of successful pages (anti-join and minimum);
3. ``listing_links``  - links read from each used page (Arrow-batched Python), one row per link;
4. ``detail_lookup``  - per link, the detail fetch of the same crawl and address;
5. ``parsed_pages``   - the five fields of every page that a link leads to, parsed once;
6. ``book_records``   - links joined to their parsed page; a link without a readable page
                        becomes an ``extract_failed`` record.

Only ``html`` crosses into Python, and only for the pages that need it; everything else is
built-in expressions, aggregations and equi-joins.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions import html as H
from shelfmark.session import small_side, spread_evenly

# The page reader travels with the tasks (pickled by value), so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_POS_BITS = 20  # seq = page_num * 2^20 + link position
BOOK_FIELD_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in
                                ("title", "genre", "rating", "price", "upc")])
LISTING_PATH = r"^catalogue/page-([1-9][0-9]*)\.html$"
PARENT_PREFIX = "../../../"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _links_udf(html: pd.Series) -> pd.Series:
    return html.map(lambda h: H.listing_links(H.parse(h)) if h is not None else [])


@F.pandas_udf(BOOK_FIELD_TYPE)
def _book_fields_udf(html: pd.Series) -> pd.DataFrame:
    rows = [H.book_fields(H.parse(h)) for h in html]
    return pd.DataFrame(rows, columns=list(BOOK_FIELD_TYPE.names))


@F.pandas_udf(T.StringType())
def _title_udf(html: pd.Series) -> pd.Series:
    return html.map(lambda h: H.title_of(H.parse(h)))


def listing_pages(fetches: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per crawl and page number, the listing fetch with the largest fetch id:
    (crawl_id, page_num, fetch_id, status)."""
    bases = crawls.select("crawl_id", "base_url")
    f = fetches.select("crawl_id", "fetch_id", "url", "status").join(bases, "crawl_id")
    rest = F.when(F.startswith("url", "base_url"),
                  F.substring("url", F.length("base_url") + 1, 1 << 30))
    num = F.regexp_extract(rest, LISTING_PATH, 1)
    listed = (f.where(rest.rlike(LISTING_PATH))
              .select("crawl_id", num.try_cast("int").alias("page_num"), "fetch_id", "status")
              .where(F.col("page_num").isNotNull()))
    best = listed.groupBy("crawl_id", "page_num").agg(
        F.max_by(F.struct("fetch_id", "status"), "fetch_id").alias("b"))
    return best.select("crawl_id", "page_num", "b.fetch_id", "b.status")


def used_listings(listings: DataFrame) -> DataFrame:
    """Pages 1..K of each crawl, K + 1 being its first absent or failed listing:
    (crawl_id, page_num, fetch_id).

    The first unused page is the smallest N that is not a successful page while N = 1 or page
    N - 1 is successful: an anti-join of successful pages shifted by one against successful
    pages, then a minimum per crawl. Equi-joins and aggregations only, so a crawl with very many
    listing pages is not sorted in one task.
    """
    ok = listings.where(F.col("status") == 200).select("crawl_id", "page_num", "fetch_id")
    ok_pages = ok.select("crawl_id", "page_num")
    after_ok = ok.select("crawl_id", (F.col("page_num") + 1).alias("page_num"))
    crawl_ids = listings.select("crawl_id").distinct()
    candidates = (after_ok.unionByName(crawl_ids.withColumn("page_num", F.lit(1)))
                  .join(ok_pages, ["crawl_id", "page_num"], "left_anti"))
    stops = candidates.groupBy("crawl_id").agg(F.min("page_num").alias("_stop"))
    return (ok.join(stops, "crawl_id")
            .where(F.col("page_num") < F.col("_stop"))
            .select("crawl_id", "page_num", "fetch_id"))


def listing_links(fetches: DataFrame, crawls: DataFrame,
                  listings: DataFrame | None = None) -> DataFrame:
    """One row per ``h3 > a`` link of each used listing page:
    (crawl_id, page_num, link_pos, seq, href, url). ``listings`` may pass in an already computed
    ``listing_pages`` table."""
    used = used_listings(listings if listings is not None else listing_pages(fetches, crawls))
    # Only listing pages' html may cross the join's shuffle: a narrow address filter first.
    listing_html = (fetches.where(F.col("url").rlike(r"catalogue/page-[1-9][0-9]*\.html$"))
                    .select("fetch_id", "html"))
    pages = spread_evenly(used.join(listing_html, "fetch_id"), "fetch_id")
    links = pages.select("crawl_id", "page_num",
                         F.posexplode(_links_udf("html")).alias("link_pos", "href"))
    bases = crawls.select("crawl_id", "base_url")
    return links.join(bases, "crawl_id").select(
        "crawl_id", "page_num", F.col("link_pos").cast("int").alias("link_pos"),
        (F.col("page_num").cast("bigint") * (1 << LINK_POS_BITS) + F.col("link_pos"))
        .alias("seq"),
        "href",
        F.concat("base_url", F.lit("catalogue/"), F.replace("href", F.lit(PARENT_PREFIX), F.lit("")))
        .alias("url"))


def detail_lookup(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each link with the largest successful fetch of its address in the same crawl
    (``fetch_id``, NULL if none), the status of the address's latest fetch (``fetch_status``)
    and ``fetched``, whether the address was fetched at all."""
    per_url = fetches.groupBy("crawl_id", "url").agg(
        F.max(F.when(F.col("status") == 200, F.col("fetch_id"))).alias("fetch_id"),
        F.max_by("status", "fetch_id").alias("fetch_status"))
    return (links.join(per_url, ["crawl_id", "url"], "left")
            .withColumn("fetched", F.col("fetch_status").isNotNull()))


def parsed_pages(fetches: DataFrame, keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """The five book fields of every status-200 page and whether all were found, with the columns ``keep``
    (``fetch_id`` among them)."""
    ok = spread_evenly(fetches.where(F.col("status") == 200).select(*keep, "html"), "fetch_id")
    fields = ok.select(*keep, _book_fields_udf("html").alias("f")).select(*keep, "f.*")
    complete = F.lit(True)
    for c in BOOK_FIELD_TYPE.names:
        complete = complete & F.col(c).isNotNull()
    return fields.withColumn("complete", complete)


def page_titles(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """The first ``h1`` text of every page."""
    return pages.select(id_col, _title_udf("html").alias("title"))


def book_records(fetches: DataFrame, crawls: DataFrame,
                 listings: DataFrame | None = None) -> DataFrame:
    """Raw book records of each crawl in link order:
    (crawl_id, seq, url, title, genre, rating, price, upc, reason, fetch_id, fetch_status).

    A link whose page was never fetched successfully, or lacks a field, gives a record with all
    five fields NULL and reason 'extract_failed'.
    """
    # Links are written once: their page ids then keep every page no link leads to out of the parser.
    # Parsing html costs far more than the shuffle this needs when the ids are too many to broadcast.
    links = small_side(detail_lookup(listing_links(fetches, crawls, listings), fetches))
    linked = fetches.join(links.where("fetch_id is not null").select("fetch_id"), "fetch_id", "left_semi")
    # Links without a page are spread by address, as NULL keys would all fall into one partition.
    spread = F.when(F.col("fetch_id").isNull(), F.xxhash64("crawl_id", "url", "seq")).otherwise(F.lit(0).cast("bigint"))
    pages = parsed_pages(linked).withColumnRenamed("fetch_id", "_page").withColumn("_zero", F.lit(0).cast("bigint"))
    joined = links.withColumn("_spread", spread).join(
        pages, (F.col("fetch_id") == F.col("_page")) & (F.col("_spread") == F.col("_zero")), "left")
    failed = F.col("complete").isNull() | ~F.col("complete")
    fields = [F.when(~failed, F.col(c)).alias(c) for c in BOOK_FIELD_TYPE.names]
    return joined.select("crawl_id", "seq", "url", *fields,
                         F.when(failed, F.lit("extract_failed")).alias("reason"),
                         "fetch_id", "fetch_status", "fetched")
