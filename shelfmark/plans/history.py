"""Jobs that look at the feed over time: book histories, shop offers, misread prices and failures that later
deliveries have overtaken. Each is ``job(spark, data_dir) -> DataFrame``.

They use the feed rows that a load would accept. Rows are dated by the start of their crawl, not by the
arrival of their file, so late files don't change the picture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import text as tx
from shelfmark.operators import history
from shelfmark.operators.cleaning import clean_records, clean_values, conform_records, impute_modes, row_reason
from shelfmark.operators.merge import VALUE_COLS
from shelfmark.session import materialize
from shelfmark.sources.tables import read_table

RUN = "source_file"


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed rows as load records with their stored rating, and the price text as delivered.

    Rows are written with their verdict and filtered when read: a filter on the verdict before that would
    clean every row twice.
    """
    raw = read_table(spark, data_dir, "book_feed").withColumn("raw_price", F.col("price"))
    judged = row_reason(conform_records(clean_records(raw, [RUN])))
    return materialize(judged.drop("arrived_at")).where("reason is null")


def dated(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """The records of known crawls with the crawl's start (``started_at``) and site."""
    crawls = read_table(spark, data_dir, "crawl_runs").select("crawl_id", "started_at", F.col("base_url").alias("site"))
    return records.join(crawls, "crawl_id")


def misread(records: DataFrame, *kept: str) -> DataFrame:
    """Accepted records whose price is far from their book's usual price, with the columns ``kept``; copies of a
    row count once."""
    priced = records.where("price is not null").select("seq", "ups", "price", *kept)
    return history.misread_prices(materialize(priced.dropDuplicates(["seq"])))


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every book's record with the time for which it was valid."""
    return history.versions(dated(spark, data_dir, accepted_records(spark, data_dir))).select(
        "ups", *VALUE_COLS, "valid_from", "last_seen", "valid_to")


def offers_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's latest price at every site, and where it is cheapest."""
    return history.offers(dated(spark, data_dir, accepted_records(spark, data_dir)))


def misread_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted prices at least ten times above or below the book's usual price. Cleaning keeps only digits and
    dots, so '12,50' is read as 1250."""
    return misread(accepted_records(spark, data_dir), RUN, "raw_price").select("seq", RUN, "ups", "raw_price", "price", "usual_price")


def genre_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month how prices develop in each genre, over the same books and without misread prices."""
    records = accepted_records(spark, data_dir)
    fine = records.join(materialize(misread(records).select("seq")), "seq", "left_anti")
    return history.genre_price_index(history.versions(dated(spark, data_dir, fine)))


def superseded_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored failures with the latest crawl that delivered their book successfully. Retrying a failure older
    than that would put old values over newer ones.

    The keys of the failures cut the feed down before its other fields are cleaned and before it is grouped.
    """
    errors = read_table(spark, data_dir, "load_errors").select("error_id", "ups", "error_date")
    keys = materialize(errors.select(F.col("ups").alias("_key")).where("_key is not null").distinct())
    feed = impute_modes(read_table(spark, data_dir, "book_feed"), [RUN])
    feed = feed.join(keys, tx.normalize_whitespace("upc") == F.col("_key"), "left_semi")
    crawls = read_table(spark, data_dir, "crawl_runs").select("crawl_id", "started_at")
    judged = row_reason(conform_records(clean_values(feed))).join(crawls, "crawl_id")
    newest = judged.groupBy(F.col("ups").alias("_key")).agg(
        F.max(F.when(F.col("reason").isNull(), F.col("started_at"))).alias("newest_crawl"))
    # Failures without a key match nothing; they take no part in the join, where they would share one task.
    found = errors.where("ups is not null").join(newest, F.col("ups") == F.col("_key"), "left").drop("_key")
    found = found.unionByName(errors.where("ups is null").withColumn("newest_crawl", F.lit(None).cast("timestamp_ntz")))
    return found.withColumn("superseded", F.coalesce(F.col("newest_crawl") > F.col("error_date"), F.lit(False))).select(
        "error_id", "ups", "error_date", "newest_crawl", "superseded")
