"""Jobs over the raw feed, the catalogue, the dead-letter table and the audit log.

Every job is a function of ``(spark, data_dir)``: it reads the tables under ``data_dir`` and
returns a DataFrame. Jobs that change tables write them through a ``TableStore`` in a fresh
folder under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import text as tx
from shelfmark.operators import quality, reports
from shelfmark.operators.audit import audit_row, audit_rows_per_run, batch_counts
from shelfmark.operators.cleaning import (clean_records, column_modes, conform_records,
                                          impute_modes, row_reason)
from shelfmark.operators.dominance import count_overtaking
from shelfmark.operators.dead_letters import (append_dead_letters, clear_summary,
                                              new_dead_letters, read_dead_letters as _read_dl,
                                              replayable)
from shelfmark.operators.merge import ORDER, VALUE_COLS, Upsert, with_load_order
from shelfmark.operators.ordering import assign_batches as _assign_batches
from shelfmark.operators.ordering import number_rows
from shelfmark.schemas import CATALOGUE, RECORD_FIELDS, WIDTH_LIMITS
from shelfmark.session import materialize, new_work_dir
from shelfmark.sources import jdbc
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_feed, read_table, with_row_id

RUN = "source_file"


# -- building blocks ------------------------------------------------------------------------------

def cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed cleaned per run (one source file), with row ids."""
    return clean_records(read_feed(spark, data_dir), [RUN])


def conformed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as load records (see ``conform_records``), with row ids."""
    return conform_records(cleaned_feed(spark, data_dir))


def validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records with the fixed-policy verdict and stored rating code."""
    return row_reason(conformed_feed(spark, data_dir))


def plan_feed_load(spark: SparkSession, data_dir: str, policy: str = "fixed") -> Upsert:
    """The whole feed merged into the catalogue in seq order.

    The load records are written once (reliable checkpoint): the merge reads them for the per-key
    facts and again for the per-row verdicts, and Spark does not share the cleaning (scan, mode
    shuffle, regular expressions) between the two branches of a plan.
    """
    records = materialize(with_load_order(conformed_feed(spark, data_dir), ["seq"]))
    return Upsert(records, read_table(spark, data_dir, "book_catalogue"), policy,
                  records_written=True)


def base_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    """A fresh store whose base tables are the catalogue, dead letters and audit log under
    ``data_dir``."""
    base = {name: read_table(spark, data_dir, name)
            for name in ("book_catalogue", "load_errors", "load_audit")}
    return TableStore(spark, new_work_dir(spark, label), base)


def apply_load(store: TableStore, upsert: Upsert, order_col: str, now: datetime | None = None,
               operator: str | None = None, extra_rejects: DataFrame | None = None,
               meta: dict | None = None) -> dict | None:
    """Run a planned upsert against ``store``; commit catalogue, dead letters and audit row.

    ``extra_rejects`` are rows set aside before the merge (such as failed extractions), in the
    dead-letter layout of ``new_dead_letters``. Returns the counts, or None when the input was
    empty: then nothing is written or logged.
    """
    spark = store.spark
    settled = upsert.settled()
    counts = settled.counts()
    rejects = settled.rejected
    rejected = rejects.select(
        order_col, "title", "genre", F.col("submitted_ratings").alias("ratings"), "price", "ups",
        "reason", *(["detail"] if "detail" in rejects.columns else []))
    if extra_rejects is not None:
        extra = materialize(extra_rejects)
        n_extra = extra.count()
        counts["rejected"] += n_extra
        counts["total"] += n_extra
        rejected = rejected.unionByName(extra, allowMissingColumns=True)
    if counts["total"] == 0:
        return None
    errors = store.read("load_errors")
    floor = store.highest_error_id()
    new_errors = new_dead_letters(rejected, errors, order_col, now, floor)
    # New dead-letter ids are dense above the largest id, so the last one follows by arithmetic.
    current = errors.agg(F.max("error_id")).first()[0]
    base_error = max((v for v in (current, floor) if v is not None), default=None)
    last_error = (base_error or 0) + counts["rejected"] if counts["rejected"] else base_error
    total = store.catalogue_rows(upsert.target) + counts["inserted"]
    audit = audit_row(spark, store.read("load_audit"), counts, total, last_error, now, operator)
    # New dead letters are appended; the stored ones are not rewritten.
    store.commit({"book_catalogue": settled.catalogue,
                  "load_errors": new_errors,
                  "load_audit": audit},
                 meta={**counts, **(meta or {}), "catalogue_rows": total},
                 appends=("load_errors",))
    return counts


def apply_runs(store: TableStore, upsert: Upsert, runs: range, extra_tables: dict[str, DataFrame]) -> None:
    """Apply several runs one after another, as one merge and one commit.

    The records' load order begins with ``log_id``, the id that their run gets in the audit log; ``runs`` are
    these ids. The result is that of one load for each run: its own audit row, dead letters in order, and the
    catalogue after it (``catalogue_after``), kept as the rows that the run changed. ``extra_tables`` are
    committed with them.
    """
    settled = upsert.settled()
    errors, floor = store.read("load_errors"), store.highest_error_id()
    rejected = settled.rejected.select(
        ORDER, "title", "genre", F.col("submitted_ratings").alias("ratings"), "price", "ups", "reason")
    audit = audit_rows_per_run(store.spark, store.read("load_audit"), settled.counts_per_run(["log_id"]), ["log_id"],
                               upsert.target, errors, error_floor=floor)
    store.commit({"book_catalogue": settled.catalogue,
                  "catalogue_changes": settled.changes_per_run("log_id"),
                  "load_errors": new_dead_letters(rejected, errors, ORDER, floor=floor),
                  "load_audit": audit, **extra_tables},
                 meta={"first_run": runs[0], "last_run": runs[-1]}, appends=("load_errors",))


def catalogue_after(store: TableStore, log_id: int) -> DataFrame:
    """The catalogue as it stood after one run of ``apply_runs``, named by its id in the audit log."""
    for n, commit in enumerate(store.commits()):
        if commit["meta"].get("first_run", log_id + 1) <= log_id <= commit["meta"].get("last_run", log_id):
            break
    else:
        raise ValueError(f"no run {log_id}")
    changed = (store.spark.read.parquet(f"{store.root}/catalogue_changes/{commit['run']}").where(F.col("log_id") <= log_id)
               .groupBy("ups").agg(F.max_by(F.struct(*VALUE_COLS), "log_id").alias("_v")).select("ups", "_v.*"))
    before, after = store.read("book_catalogue", after=n), store.read("book_catalogue", after=n + 1)
    untouched = before.join(changed, "ups", "left_anti")
    return untouched.unionByName(after.select("store_id", "ups").join(changed, "ups")).select(*CATALOGUE.names)


def run_feed_load(spark: SparkSession, data_dir: str, policy: str = "fixed",
                  now: datetime | None = None, operator: str | None = None) -> TableStore:
    """Clean, validate and upsert the whole feed; write the three tables as one run."""
    store = base_store(spark, data_dir, f"feed-load-{policy}")
    apply_load(store, plan_feed_load(spark, data_dir, policy), "seq", now, operator)
    return store


# -- registered jobs: checks and cleaning steps ---------------------------------------------------

def check_rating_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings tested against the fixed and the legacy allowed codes."""
    return quality.check_rating_domain(read_table(spark, data_dir, "book_catalogue"))


def check_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load record's rounded price against the positive-price rule."""
    return quality.check_positive_price(conformed_feed(spark, data_dir))


def check_catalogue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue keys that are NULL or repeated."""
    return quality.check_primary_key(read_table(spark, data_dir, "book_catalogue"))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned values too wide for the load record, and prices too large."""
    return quality.check_widths(cleaned_feed(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-NULL count and row count of every raw feed column."""
    return reports.profile_columns(read_table(spark, data_dir, "book_feed"))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each feed row within its file and its batch of 100."""
    feed = read_table(spark, data_dir, "book_feed").select(RUN, "seq")
    return _assign_batches(feed).select(RUN, "seq", "position", "batch_id")


def feed_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch, per file and in total."""
    return batch_counts(read_table(spark, data_dir, "book_feed").select(RUN))


def dedupe_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct feed row."""
    return read_table(spark, data_dir, "book_feed").distinct()


def clean_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row cleaned as its run cleans it."""
    return cleaned_feed(spark, data_dir).select(
        "seq", "crawl_id", RUN, *RECORD_FIELDS, "reason")


def conform_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed rows as load records."""
    return conformed_feed(spark, data_dir).select(
        "seq", RUN, "title", "genre", "ratings", "price", "ups", "reason")


def map_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted ratings and their stored codes under both policies."""
    return conformed_feed(spark, data_dir).select(
        "seq", "ratings", tx.map_rating_fixed("ratings").alias("ratings_fixed"),
        tx.map_rating_reference("ratings").alias("ratings_reference"))


def validate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-policy verdict of every feed row."""
    return validated_feed(spark, data_dir).select("seq", RUN, "ups", "ratings", "reason")


def impute_feed_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed values with NULLs filled by their run's mode."""
    feed = read_table(spark, data_dir, "book_feed")
    return impute_modes(feed, [RUN]).select("seq", RUN, *RECORD_FIELDS)


def feed_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode and its count of each text column per run."""
    return column_modes(read_table(spark, data_dir, "book_feed"), [RUN])


def sanitize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw titles stripped to the characters a stored title keeps."""
    feed = read_table(spark, data_dir, "book_feed")
    return feed.select("seq", "title", tx.sanitize_title("title").alias("title_sanitized"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text fields with whitespace runs collapsed and ends trimmed."""
    feed = read_table(spark, data_dir, "book_feed")
    return feed.select("seq", *[tx.normalize_whitespace(c).alias(c) for c in RECORD_FIELDS])


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price texts read as numbers from their digits and dots."""
    feed = read_table(spark, data_dir, "book_feed")
    value = tx.parse_price("price")
    return feed.select("seq", "price", value.alias("price_value"),
                       F.when(F.col("price").isNotNull(), value.isNotNull()).alias("parseable"))


def round_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed prices rounded as the loader rounds them, with the too-large flag."""
    clean = cleaned_feed(spark, data_dir).where(F.col("price").isNotNull())
    return clean.select("seq", "price", tx.round_price("price").alias("price_rounded"),
                        tx.price_too_large("price").alias("too_large"))


# -- registered jobs: loads and merge views -------------------------------------------------------

def feed_to_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed under the fixed policy; the catalogue as written."""
    return run_feed_load(spark, data_dir, "fixed").read("book_catalogue")


def feed_to_catalogue_load_reference_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed under the legacy rating rules; the catalogue as written."""
    return run_feed_load(spark, data_dir, "reference").read("book_catalogue")


def upsert_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update or reject (with reason) for every feed row."""
    return plan_feed_load(spark, data_dir).rows.select("seq", "ups", "outcome", "reason")


def merge_update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing catalogue rows overwritten by their key's last accepted feed row."""
    return plan_feed_load(spark, data_dir).updated.select("store_id", *VALUE_COLS, "ups")


def merge_insert_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """New catalogue rows with fresh ids in order of first appearance."""
    return plan_feed_load(spark, data_dir).inserted.select(
        "store_id", F.col("first_ord.seq").alias("first_seq"), *VALUE_COLS, "ups")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last accepted feed row per key and the key's accepted row count."""
    return plan_feed_load(spark, data_dir).winners.select(
        "ups", F.col("last_ord.seq").alias("seq"), *VALUE_COLS, "n_accepted")


def append_dead_letters_job(spark: SparkSession, data_dir: str, now: datetime | None = None
                            ) -> DataFrame:
    """The dead-letter table with this load's rejects appended, as submitted (rating not yet
    converted); written to a store and read back."""
    errors = read_table(spark, data_dir, "load_errors")
    conformed = conformed_feed(spark, data_dir).withColumn("_submitted", F.col("ratings"))
    rejected = (row_reason(conformed).where(F.col("reason").isNotNull())
                .withColumn("ratings", F.col("_submitted")))
    store = TableStore(spark, new_work_dir(spark, "dead-letters"), {"load_errors": errors})
    new_rows = new_dead_letters(rejected, errors, "seq", now)
    store.commit({"load_errors": append_dead_letters(errors, new_rows)})
    return store.read("load_errors")


def read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored failed records in logging order."""
    return _read_dl(read_table(spark, data_dir, "load_errors"))


def clear_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the dead-letter table; report rows removed and the highest id, kept for numbering."""
    errors = read_table(spark, data_dir, "load_errors")
    summary = materialize(clear_summary(errors))
    store = TableStore(spark, new_work_dir(spark, "clear-dead-letters"), {"load_errors": errors})
    store.commit({"load_errors": errors.limit(0)},
                 meta={"max_error_id": summary.first()["max_error_id"]})
    return summary


def audit_load(spark: SparkSession, data_dir: str, now: datetime | None = None,
               operator: str | None = None) -> DataFrame:
    """The audit row appended by one fixed-policy load of the whole feed."""
    store = run_feed_load(spark, data_dir, "fixed", now, operator)
    commits = store.commits()
    if not commits:
        return spark.createDataFrame([], read_table(spark, data_dir, "load_audit").schema)
    return store.read_run("load_audit", commits[-1]["run"])


def last_error_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy relabelling of rejects: constraint failures in a batch of 100 get its last reason."""
    upsert = plan_feed_load(spark, data_dir, "reference")
    rows = upsert.rows
    batches = _assign_batches(rows.select(RUN, "seq", "_rid", "reason", "outcome"),
                              order_cols=["seq", "_rid"])
    rejects = batches.where(F.col("outcome") == "reject")
    constraint = F.col("reason").isin("key_null", "rating_domain", "price_not_positive")
    last = (rejects.where(constraint).groupBy(RUN, "batch_id")
            .agg(F.max_by("reason", F.struct("seq", "_rid")).alias("_last")))
    out = rejects.join(last, [RUN, "batch_id"], "left")
    return out.select(RUN, "seq", "batch_id", "reason",
                      F.when(constraint, F.col("_last")).otherwise(F.col("reason"))
                      .alias("batch_reason"))


def retry_dead_letters(spark: SparkSession, data_dir: str, now: datetime | None = None
                       ) -> DataFrame:
    """Replay repaired rows and constraint failures; failures stay with their new reason."""
    errors = read_table(spark, data_dir, "load_errors")
    store = base_store(spark, data_dir, "retry")
    replay = errors.where(replayable(errors))
    upsert = Upsert(with_load_order(_replay_records(replay), ["error_id"]),
                    read_table(spark, data_dir, "book_catalogue"), "fixed")
    settled = upsert.settled()
    counts = settled.counts()
    kept = errors.where(~replayable(errors))
    failed = settled.rejected.select(
        "error_id", "stored.title", "stored.genre", "stored.ratings", "price", "stored.ups",
        F.col("reason").alias("error_message"), "error_date")
    new_errors = append_dead_letters(kept, failed)
    if counts["total"] == 0:
        return errors
    total = upsert.target.count() + counts["inserted"]
    audit = audit_row(spark, store.read("load_audit"), counts, total,
                      new_errors.agg(F.max("error_id")).first()[0], now)
    store.commit({"book_catalogue": settled.catalogue, "load_errors": new_errors,
                  "load_audit": audit})
    return store.read("load_errors")


def retry_dead_letters_reference_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stored failure by the legacy rules; return rows failing again and empty
    the dead-letter table."""
    errors = read_table(spark, data_dir, "load_errors")
    store = base_store(spark, data_dir, "retry-reference")
    upsert = Upsert(with_load_order(_replay_records(errors), ["error_id"]),
                    read_table(spark, data_dir, "book_catalogue"), "reference")
    settled = upsert.settled()
    failed = settled.rows.where(F.col("outcome") == "reject").select(
        "error_id", "stored.title", "stored.genre", "stored.ratings", "price", "stored.ups",
        "reason")
    if settled.rows.isEmpty():
        return failed
    highest = errors.agg(F.max("error_id")).first()[0]
    store.commit({"book_catalogue": settled.catalogue, "load_errors": errors.limit(0)},
                 meta={"max_error_id": highest})
    return failed


def _replay_records(errors: DataFrame) -> DataFrame:
    """Dead letters as load records: stored values, no cleaning, load-record width rule. ``stored`` keeps
    the text as it was, for rows that fail again."""
    title, genre = tx.empty_to_null("title"), tx.empty_to_null("genre")
    ratings, ups = tx.empty_to_null("ratings"), tx.empty_to_null("ups")
    too_wide = ((tx.byte_length(title) > WIDTH_LIMITS["title"])
                | (tx.byte_length(genre) > WIDTH_LIMITS["genre"])
                | (tx.byte_length(ratings) > WIDTH_LIMITS["ratings"])
                | (tx.byte_length(ups) > WIDTH_LIMITS["ups"]))
    return errors.select("error_id", "error_date", title.alias("title"), genre.alias("genre"),
                         ratings.alias("ratings"), F.col("price"), ups.alias("ups"),
                         F.struct("title", "genre", "ratings", "ups").alias("stored"),
                         F.when(too_wide, F.lit("value_too_large")).alias("reason"))


# -- registered jobs: reports ---------------------------------------------------------------------

def catalogue_kpis_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre figures of the current catalogue."""
    return reports.catalogue_kpis(read_table(spark, data_dir, "book_catalogue"))


def loaded_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre figures of the catalogue after the fixed-policy load of the feed."""
    return reports.catalogue_kpis(plan_feed_load(spark, data_dir).catalogue)


def approx_price_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile prices per genre after the load."""
    return reports.price_quantiles(plan_feed_load(spark, data_dir).catalogue)


def genre_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per genre and rating code with each rating's share of its genre."""
    return reports.genre_rating_distribution(read_table(spark, data_dir, "book_catalogue"))


def load_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log summarised per month."""
    return reports.load_history(read_table(spark, data_dir, "load_audit"))


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per failure reason."""
    return reports.dead_letter_backlog(read_table(spark, data_dir, "load_errors"))


def cleaning_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and text column: values imputed, altered and emptied by cleaning."""
    raw = read_feed(spark, data_dir)
    texts = ("title", "genre", "rating", "upc")
    kept = raw.withColumns({f"_raw_{c}": F.col(c) for c in texts})
    return reports.cleaning_changes(clean_records(kept, [RUN]), RUN, texts)


def approx_distinct_books_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an approximate count of distinct keys per feed file (HyperLogLog++, 2% rsd)."""
    return conformed_feed(spark, data_dir).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ups", 0.02).cast("double").alias("distinct_books"))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per file and reason, with the file's accepted rows."""
    v = validated_feed(spark, data_dir)
    per = materialize(v.groupBy(RUN, "reason").agg(F.count(F.lit(1)).alias("n")))
    accepted = per.where(F.col("reason").isNull()).select(RUN, F.col("n").alias("_acc"))
    rejected = per.where(F.col("reason").isNotNull())
    return rejected.join(accepted, RUN, "left").select(
        RUN, "reason", F.col("n").alias("rejected"),
        F.coalesce("_acc", F.lit(0)).cast("bigint").alias("accepted_in_file"))


def _accepted() -> Column:
    """The verdict as a condition for conditional aggregates. Aggregating with it, rather than
    filtering first, keeps Catalyst from pushing the filter under the cleaning projection, where
    it would evaluate the cleaning expressions a second time."""
    return F.col("reason").isNull()


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once by accepted rows, with files, prices and seq span."""
    v, ok = validated_feed(spark, data_dir), _accepted()
    return (v.groupBy("ups").agg(
        F.count_if(ok).alias("n_accepted"),
        F.count_distinct(F.when(ok, F.col(RUN))).alias("n_files"),
        F.count_distinct(F.when(ok, F.col("price"))).alias("n_prices"),
        F.min(F.when(ok, F.col("price"))).alias("min_price"),
        F.max(F.when(ok, F.col("price"))).alias("max_price"),
        F.min(F.when(ok, F.col("seq"))).alias("first_seq"),
        F.max(F.when(ok, F.col("seq"))).alias("last_seq"))
        .where(F.col("n_accepted") >= 2))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes of each key from one file to the next, as stored by the load.

    Rows are first reduced to one per (key, file); a key's files are then numbered in order and
    each is paired with the one before by an equi-join, so a key present in every file needs no
    window over all its files.
    """
    v, ok = validated_feed(spark, data_dir), _accepted()
    per_file = (v.groupBy("ups", RUN).agg(
        F.max_by("price", F.when(ok, F.struct("seq", "_rid"))).alias("new_price"),
        F.min(F.when(ok, F.col("seq"))).alias("_first"),
        F.count_if(ok).alias("_n"))
        .where(F.col("_n") > 0))
    numbered = number_rows(per_file, ["_first"], ["ups"], "_k")
    before = numbered.select(F.col("ups").alias("_pups"), (F.col("_k") + 1).alias("_pk"),
                             F.col("new_price").alias("old_price"))
    paired = numbered.join(before, (F.col("ups") == F.col("_pups")) & (F.col("_k") == F.col("_pk")))
    return (paired.where(~F.col("old_price").eqNullSafe(F.col("new_price")))
            .select("ups", RUN, "old_price", "new_price"))


def new_books_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows and keys new to the catalogue per feed file."""
    v = materialize(validated_feed(spark, data_dir).select(RUN, "crawl_id", "ups", "seq", "reason"))
    ok = _accepted()
    files = v.groupBy(RUN).agg(F.min("crawl_id").alias("crawl_id"),
                               F.count_if(ok).alias("accepted_rows"))
    cat = read_table(spark, data_dir, "book_catalogue").select("ups")
    firsts = (v.groupBy("ups").agg(F.min_by(RUN, F.when(ok, F.col("seq"))).alias(RUN),
                                   F.count_if(ok).alias("_n"))
              .where(F.col("_n") > 0))
    new = firsts.join(cat, "ups", "left_anti").groupBy(RUN).agg(
        F.count(F.lit(1)).alias("new_keys"))
    return files.join(new, RUN, "left").select(
        RUN, "crawl_id", "accepted_rows",
        F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"))


def books_absent_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue books that no accepted feed row mentions."""
    keys = (validated_feed(spark, data_dir).groupBy("ups")
            .agg(F.count_if(_accepted()).alias("_n")).where(F.col("_n") > 0).select("ups"))
    cat = read_table(spark, data_dir, "book_catalogue")
    return cat.join(keys, "ups", "left_anti").select("store_id", "ups", "title")


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key after the load: inserted, changed, rewritten unchanged or untouched."""
    upsert = plan_feed_load(spark, data_dir)
    before = read_table(spark, data_dir, "book_catalogue").select(
        "ups", F.lit(True).alias("_existed"), *[F.col(c).alias(f"_old_{c}") for c in VALUE_COLS])
    touched = upsert.winners.select(F.col("ups").alias("_wkey"))
    after = upsert.catalogue
    joined = (after.join(before, "ups", "left")
              .join(touched, F.col("ups") == F.col("_wkey"), "left"))
    same = None
    for c in VALUE_COLS:
        cond = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = cond if same is None else (same & cond)
    change = (F.when(F.col("_existed").isNull(), F.lit("inserted"))
              .when(F.col("_wkey").isNull(), F.lit("untouched"))
              .when(same, F.lit("rewritten"))
              .otherwise(F.lit("changed")))
    return joined.select("ups", "store_id", change.alias("change"))


def write_catalogue_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load written as three typed tables committed together; the catalogue read back."""
    store = run_feed_load(spark, data_dir, "fixed")
    return store.read("book_catalogue")


def publish_catalogue_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Publish the loaded catalogue to a relational table in batches of 100 and read it back.

    Without ``url``, an in-memory Derby database inside the driver's JVM stands in for the
    database server (local runs only; executors on other machines cannot reach it).
    """
    catalogue = run_feed_load(spark, data_dir, "fixed").read("book_catalogue")
    url, properties = _database(url, properties)
    jdbc.publish_table(spark, catalogue, url, "BOOK_STORE", properties)
    return jdbc.read_table(spark, url, "BOOK_STORE", properties)


def _database(url: str | None, properties: dict[str, str] | None) -> tuple[str, dict[str, str] | None]:
    """The given database, or a new in-memory one in the driver's JVM."""
    if url is not None:
        return url, properties
    return (f"jdbc:derby:memory:shelfmark_{uuid.uuid4().hex[:8]};create=true",
            {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(properties or {})})


def publish_dead_letters_and_audit(spark: SparkSession, data_dir: str, url: str | None = None,
                                   properties: dict[str, str] | None = None) -> DataFrame:
    """Publish the dead-letter table and the audit log to relational tables and read both back.

    One row for each stored row: ``table_name``, ``id``, and the other columns of both tables. For ``url`` see
    ``publish_catalogue_jdbc``.
    """
    url, properties = _database(url, properties)
    parts = []
    for name, table, definition in (("load_errors", "BOOK_STORE_ERRORS", jdbc.BOOK_STORE_ERRORS),
                                    ("load_audit", "BOOK_STORE_INSERT_LOG", jdbc.BOOK_STORE_INSERT_LOG)):
        jdbc.publish_table(spark, read_table(spark, data_dir, name), url, table, properties, definition=definition)
        stored = jdbc.read_table(spark, url, table, properties, definition)
        parts.append(stored.withColumnRenamed(definition.id_column, "id").withColumn("table_name", F.lit(name)))
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.select("table_name", "id", *[c for c in both.columns if c not in ("table_name", "id")])


def genre_kpis_after_load(feed_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Clean a raw feed (each ``source_file`` one run), load it into ``catalogue`` under the
    fixed policy, and report genre figures of the result."""
    records = with_load_order(conform_records(clean_records(with_row_id(feed_rows), [RUN])),
                              ["seq"])
    return reports.catalogue_kpis(Upsert(records, catalogue, "fixed").catalogue)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files that arrived after a file of a later crawl, with how many such files."""
    feed_rows = read_table(spark, data_dir, "book_feed")
    crawls = read_table(spark, data_dir, "crawl_runs").select("crawl_id", "started_at")
    files = (feed_rows.groupBy(RUN).agg(F.min("crawl_id").alias("crawl_id"),
                                        F.max("arrived_at").alias("arrived_at"))
             .join(crawls, "crawl_id"))
    overtaken = count_overtaking(files, RUN, "arrived_at", "started_at")
    return (files.join(overtaken, RUN).where(F.col("n") > 0)
            .select(RUN, "crawl_id", "arrived_at", F.col("n").alias("overtaken_by")))


def retry_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a retry of the dead-letter table would do, without writing anything: per replayable
    stored failure, whether it would insert, update or fail again (and why)."""
    errors = read_table(spark, data_dir, "load_errors")
    replay = errors.where(replayable(errors))
    upsert = Upsert(with_load_order(_replay_records(replay), ["error_id"]),
                    read_table(spark, data_dir, "book_catalogue"), "fixed")
    return upsert.rows.select("error_id", "ups", "outcome", "reason")


def catalogue_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored catalogue that break each storage rule, one row per rule (zeros
    included): rating codes under both policies, positive price, text widths, and the key."""
    return quality.rule_violations(read_table(spark, data_dir, "book_catalogue"))
