"""Declared schemas of the raw inputs and the stored tables, and the stored width limits."""

from __future__ import annotations

from pyspark.sql import types as T

# The five text fields a scraped book record carries, in record order.
RECORD_FIELDS = ("title", "genre", "rating", "price", "upc")

# Header of the raw CSV snapshot, in record order.
SNAPSHOT_HEADER = ("Title", "Genre", "Rating", "Price", "UPC")

# Widths of the load record in UTF-8 bytes (title 4000, genre 75, ratings 15, key 50) and the
# largest storable price of DECIMAL(7,2).
WIDTH_LIMITS = {"title": 4000, "genre": 75, "ratings": 15, "ups": 50}
PRICE_LIMIT = 100000  # a rounded price must stay below this

PRICE_TYPE = T.DecimalType(7, 2)

BOOK_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("upc", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

CATALOGUE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("ratings", T.StringType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("ups", T.StringType()),
])

DEAD_LETTERS = T.StructType([
    T.StructField("error_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("ratings", T.StringType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("ups", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("error_date", T.TimestampNTZType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("insert_time", T.TimestampNTZType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("operator", T.StringType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("last_error_id", T.LongType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("trigger_kind", T.StringType()),
])

PAGE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# A fetched page with the time at which it reached the store.
ARRIVED_PAGES = T.StructType([*PAGE_FETCHES.fields, T.StructField("arrived_at", T.TimestampNTZType())])

TABLE_SCHEMAS = {
    "book_feed": BOOK_FEED,
    "book_catalogue": CATALOGUE,
    "load_errors": DEAD_LETTERS,
    "load_audit": AUDIT_LOG,
    "crawl_runs": CRAWL_RUNS,
    "page_fetches": PAGE_FETCHES,
    "mirror_fetches": PAGE_FETCHES,
}
