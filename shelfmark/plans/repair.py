"""Jobs that follow up on loads: pages to fetch again, stored failures that can be repaired, and catalogue values
that came from other books. Each is ``job(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import repair
from shelfmark.operators.cleaning import clean_records, conform_records
from shelfmark.operators.merge import Upsert, with_load_order
from shelfmark.plans.feed import RUN, apply_load, base_store
from shelfmark.session import materialize
from shelfmark.sources.pages import book_records
from shelfmark.sources.tables import read_feed, read_table


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book pages that the latest crawl linking to them couldn't read: the work list for fetching them again."""
    crawls = read_table(spark, data_dir, "crawl_runs")
    return repair.unread_pages(book_records(read_table(spark, data_dir, "page_fetches"), crawls), crawls)


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored failures from the catalogue and from pages fetched since, so that the next retry can load
    them. Replaces the dead-letter table and returns it; nothing is loaded."""
    store = base_store(spark, data_dir, "repair")
    repaired = repair.repaired_dead_letters(store.read("load_errors"), store.read("book_catalogue"),
                                            read_table(spark, data_dir, "page_fetches"))
    store.commit({"load_errors": repaired})
    return store.read("load_errors")


def restore_imputed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then give each book back its own last value wherever the load stored one that was filled in
    from other books. Writes the corrected catalogue and returns what was replaced."""
    feed = repair.mark_imputed(read_feed(spark, data_dir))
    records = materialize(with_load_order(conform_records(clean_records(feed, [RUN])), ["seq"]))
    store = base_store(spark, data_dir, "restore")
    before = store.read("book_catalogue")
    apply_load(store, Upsert(records, before, records_written=True), "seq")
    books = materialize(repair.own_values(records, before))
    store.commit({"book_catalogue": repair.restore_values(store.read("book_catalogue"), books)})
    return books.select("ups", F.inline("fields"))
