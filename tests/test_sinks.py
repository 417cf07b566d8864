"""Sinks: the relational publish replaces contents atomically, and a load whose table writes fail
midway leaves nothing visible and can simply run again."""

import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmark.plans.feed import apply_load, base_store, plan_feed_load
from shelfmark.schemas import AUDIT_LOG, DEAD_LETTERS
from shelfmark.sources.store import TableStore

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url():
    # An in-memory database inside this JVM: nothing listens on a port.
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"


def test_dead_letters_and_audit_come_back_exactly(spark, data_root, tmp_path):
    from shelfmark.plans.feed import publish_dead_letters_and_audit

    when = datetime(2024, 3, 31, 2, 30, 0, 123456)
    errors = [(1, "x" * 9000, "", None, Decimal("0.00"), "k", "free", when), (2, None, None, None, None, None, None, when)]
    audit = [(7, when, 3, "o'neil", None, None, None, None)]
    spark.createDataFrame(errors, DEAD_LETTERS).write.parquet(f"{tmp_path}/load_errors.parquet")
    spark.createDataFrame(audit, AUDIT_LOG).write.parquet(f"{tmp_path}/load_audit.parquet")
    url = derby_url()
    for _ in range(2):  # the second time replaces the contents
        found = publish_dead_letters_and_audit(spark, str(tmp_path), url, DERBY).collect()
    none = (None,) * 7
    assert sorted(map(tuple, found)) == [("load_audit", 7, *none[:6], None, *audit[0][1:]),
                                         ("load_errors", 1, *errors[0][1:], *none), ("load_errors", 2, *errors[1][1:], *none)]


class FailingStore(TableStore):
    """Fails after writing the first table of a run, before the commit record."""

    def commit(self, tables, meta=None, appends=()):
        name, df = next(iter(tables.items()))
        df.write.parquet(f"{self.root}/{name}/unfinished-{uuid.uuid4().hex[:8]}")
        raise RuntimeError("simulated failure between table writes")


def test_rerun_after_failed_write_gives_same_tables(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    clean = base_store(spark, sf_dir, "clean-run")
    apply_load(clean, plan_feed_load(spark, sf_dir), "seq")

    flaky = base_store(spark, sf_dir, "flaky-run")
    failing = FailingStore(spark, flaky.root, flaky.base)
    with pytest.raises(RuntimeError):
        apply_load(failing, plan_feed_load(spark, sf_dir), "seq")
    assert TableStore(spark, flaky.root, flaky.base).commits() == []
    retry = TableStore(spark, flaky.root, flaky.base)
    apply_load(retry, plan_feed_load(spark, sf_dir), "seq")

    for table, drop in (("book_catalogue", ()), ("load_errors", ("error_date",)),
                        ("load_audit", ("insert_time",))):
        a = sorted(tuple(r) for r in clean.read(table).drop(*drop).collect())
        b = sorted(tuple(r) for r in retry.read(table).drop(*drop).collect())
        assert a == b, table


def test_audit_row_laws(spark, data_root):
    from datetime import datetime

    from pyspark.sql import functions as F

    from shelfmark.plans import feed
    from shelfmark.sources.tables import read_table

    sf_dir = f"{data_root}/sf0.001"
    now = datetime(2025, 6, 1, 12, 30, 45, 999)
    row = feed.audit_load(spark, sf_dir, now=now, operator="loader").first()
    feed_rows = read_table(spark, sf_dir, "book_feed").count()
    catalogue_rows = read_table(spark, sf_dir, "book_catalogue").count()
    max_log = read_table(spark, sf_dir, "load_audit").agg(F.max("log_id")).first()[0]
    max_error = read_table(spark, sf_dir, "load_errors").agg(F.max("error_id")).first()[0]
    assert row.rows_inserted + row.rows_updated + row.rows_rejected == feed_rows
    assert row.total_rows == catalogue_rows + row.rows_inserted
    assert row.log_id > max_log
    assert row.insert_time == datetime(2025, 6, 1, 12, 30, 45) and row.operator == "loader"
    assert row.last_error_id == max_error + row.rows_rejected


def test_retry_preview_matches_retry(spark, data_root):
    """The dry run names exactly the rows a real retry keeps, with the same reasons."""
    from pyspark.sql import functions as F

    from shelfmark.plans import feed
    from shelfmark.sources.tables import read_table

    sf_dir = f"{data_root}/sf0.001"
    preview = feed.retry_preview(spark, sf_dir)
    failing = {(r.error_id, r.reason) for r in preview.where(F.col("outcome") == "reject").collect()}
    replayed = {r.error_id for r in preview.collect()}
    after = feed.retry_dead_letters(spark, sf_dir)
    kept = {(r.error_id, r.error_message) for r in after.collect() if r.error_id in replayed}
    assert kept == failing
    stored = read_table(spark, sf_dir, "load_errors").count()
    assert after.count() == stored - (len(replayed) - len(failing))
