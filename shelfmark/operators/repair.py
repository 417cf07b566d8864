"""Finding what a load got wrong or missed, and the values that put it right.

The functions take DataFrames and write nothing but intermediate tables. A page, a book or a genre with a very
large share of the rows is aggregated before it is shuffled, and rows without a key take part in no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.cleaning import clean_values, conform_records, row_reason
from shelfmark.operators.merge import VALUE_COLS
from shelfmark.session import materialize
from shelfmark.sources.pages import parsed_pages

FAILED_PAGE = "extract_failed: "
RAW_FIELDS = {"title": "title", "genre": "genre", "ratings": "rating", "price": "price"}


def unread_pages(records: DataFrame, crawls: DataFrame) -> DataFrame:
    """Book pages that the latest crawl linking to them couldn't read.

    ``records`` come from ``pages.book_records``. One row for each site and url: that crawl, the ``status`` of its
    last fetch of the page (NULL if it made none), how many crawls in a row failed (``failures``) and when the
    page was last read (``last_read``, NULL if never). Status 200 means that the page lacks a field.
    """
    known = crawls.select("crawl_id", "started_at", F.col("base_url").alias("site"))
    visits = materialize(
        records.groupBy("crawl_id", "url").agg(F.max("fetch_status").alias("status"), F.max("reason").alias("reason"))
        .join(known, "crawl_id")
        .select("site", "url", F.struct("started_at", "crawl_id").alias("crawl"), "status", "reason"))
    pages = visits.groupBy("site", "url").agg(
        F.max_by(F.struct("crawl", "status", "reason"), "crawl").alias("last"),
        F.max(F.when(F.col("reason").isNull(), F.col("crawl"))).alias("read"))
    unread = materialize(pages.where("last.reason is not null"))
    since = (visits.join(unread.select("site", "url", "read"), ["site", "url"])
             .where("read is null or crawl > read").groupBy("site", "url").agg(F.count("*").alias("failures")))
    return unread.join(since, ["site", "url"]).select(
        "site", "url", "last.crawl.crawl_id", "last.status", "failures", F.col("read.started_at").alias("last_read"))


def keys_by_title(errors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``errors`` without a key, with the key of the only book of the same title and genre (``found``, else NULL)."""
    wanted = materialize(errors.select("title", "genre").where("title is not null and genre is not null").distinct())
    keys = (catalogue.join(wanted, ["title", "genre"], "left_semi").groupBy("title", "genre")
            .agg(F.min("ups").alias("found"), F.max("ups").alias("_last")).where("found = _last").drop("_last"))
    named = errors.where("title is not null and genre is not null").join(materialize(keys), ["title", "genre"], "left")
    return named.unionByName(errors.where("title is null or genre is null").withColumn("found", F.lit(None).cast("string")))


def records_fetched_since(errors: DataFrame, fetches: DataFrame) -> DataFrame:
    """``errors`` of unread pages, with the load record (``found``) of the page as last fetched after the failure.

    Only complete pages count; ``found`` is NULL without one, or if a load would reject its record. The newest
    complete page of an address is the right one for all failures older than it, so each address keeps one
    record, however often it failed or was fetched.
    """
    failed = errors.withColumn("url", F.substring("error_message", len(FAILED_PAGE) + 1, 1 << 30))
    wanted = materialize(failed.groupBy("url").agg(F.min("error_date").alias("since")))
    tried = fetches.join(wanted, "url").where("fetched_at > since")
    pages = parsed_pages(tried, ("url", "fetch_id", "fetched_at")).where("complete")
    newest = pages.groupBy("url").agg(
        F.max_by(F.struct(*pages.columns[3:8]), F.struct("fetched_at", "fetch_id")).alias("f"),
        F.max("fetched_at").alias("fetched_at"))
    records = conform_records(clean_values(newest.select("url", "fetched_at", "f.*"))).withColumn("submitted", F.col("ratings"))
    good = materialize(row_reason(records)).where("reason is null").select(
        "url", "fetched_at", F.struct("title", "genre", F.col("submitted").alias("ratings"), "price", "ups").alias("found"))
    return (failed.join(good, "url", "left")
            .withColumn("found", F.when(F.col("fetched_at") > F.col("error_date"), F.col("found"))).drop("url", "fetched_at"))


def repaired_dead_letters(errors: DataFrame, catalogue: DataFrame, fetches: DataFrame) -> DataFrame:
    """The dead-letter table with every failure repaired that the catalogue or a later fetch can explain.

    A missing key is taken from the only book with the row's title and genre; an unread page from its newest
    readable fetch after the failure. Repaired rows lose their message, which marks them for the next retry, and
    keep id and date. All others stay as they are.
    """
    message = F.coalesce("error_message", F.lit(""))
    no_key, no_page = message == "key_null", message.startswith(FAILED_PAGE)
    cleared = F.when(F.col("found").isNull(), F.col("error_message")).alias("error_message")
    keyed = keys_by_title(errors.where(no_key), catalogue).select(
        "error_id", "title", "genre", "ratings", "price", F.coalesce("found", "ups").alias("ups"), cleared, "error_date")
    read = records_fetched_since(errors.where(no_page), fetches).select(
        "error_id", *[F.when(F.col("found").isNull(), F.col(c)).otherwise(F.col(f"found.{c}")).alias(c)
                      for c in (*VALUE_COLS, "ups")], cleared, "error_date")
    return errors.where(~no_key & ~no_page).unionByName(keyed).unionByName(read)


def mark_imputed(feed: DataFrame) -> DataFrame:
    """Raw feed rows with ``imputed``: for each catalogue value, whether cleaning will take it from other books.

    A row without a key gets another book's, so none of its values are that book's own.
    """
    return feed.withColumn("imputed", F.struct(*[
        (F.col(raw).isNull() | F.col("upc").isNull()).alias(name) for name, raw in RAW_FIELDS.items()]))


def own_values(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Values that a load of ``records`` stores though they were imputed, with the book's own last value.

    ``records`` are load records with ``imputed`` (``mark_imputed``) and ``seq``; ``catalogue`` is that before the
    load. One row for each book with a wrong value: ``ups`` and ``fields``, an array of (field, stored_value,
    own_value) as text. The own value is that of the book's last accepted row that delivered the field (even if
    cleaning emptied it), else the catalogue's, else NULL.
    """
    order = F.when(F.col("reason").isNull(), F.col("seq"))
    books = row_reason(records).groupBy("ups").agg(
        F.max_by(F.struct(*VALUE_COLS, "imputed"), order).alias("stored"), F.max(order).alias("_seq"),
        *[F.max_by(F.struct(c), F.when(~F.col(f"imputed.{c}"), order)).alias(f"own_{c}") for c in VALUE_COLS])
    filled = " or ".join(f"stored.imputed.{c}" for c in VALUE_COLS)
    books = materialize(books.where("_seq is not null")).where(filled)
    old = catalogue.select("ups", *[F.col(c).alias(f"old_{c}") for c in VALUE_COLS])
    fields = []
    for c in VALUE_COLS:
        own = F.when(F.col(f"own_{c}").isNotNull(), F.col(f"own_{c}.{c}")).otherwise(F.col(f"old_{c}"))
        wrong = F.col(f"stored.imputed.{c}") & ~F.col(f"stored.{c}").eqNullSafe(own)
        fields.append(F.when(wrong, F.struct(F.lit(c).alias("field"), F.col(f"stored.{c}").cast("string").alias("stored_value"),
                                             own.cast("string").alias("own_value"))))
    found = books.join(old, "ups", "left").select("ups", F.array_compact(F.array(*fields)).alias("fields"))
    return found.where(F.size("fields") > 0)


def restore_values(catalogue: DataFrame, books: DataFrame) -> DataFrame:
    """``catalogue`` with every value that ``books`` (``own_values``) lists replaced by the book's own."""
    own = books.select(F.col("ups").alias("_ups"), F.map_from_entries(
        F.transform("fields", lambda f: F.struct(f.field, f.own_value))).alias("_own"))
    listed = lambda c: F.coalesce(F.map_contains_key("_own", F.lit(c)), F.lit(False))
    types = dict(catalogue.dtypes)
    return catalogue.join(own, F.col("ups") == F.col("_ups"), "left").select(*[
        F.when(listed(c), F.col("_own")[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in VALUE_COLS else F.col(c)
        for c in catalogue.columns])
