"""Distributed numbering and the all-or-nothing table store."""

import uuid
from decimal import Decimal

from pyspark.sql import functions as F
from shelfmark.operators.ordering import assign_batches, number_rows
from shelfmark.session import checkpoint_dir
from shelfmark.sources.store import TableStore


def test_order_columns_may_have_any_name(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 1, 2), ("b", 2, 3)], "_pid string, _first int, _n int")
    got = number_rows(df, ["_first", "_n"], ["_pid"], "_before").collect()
    assert {tuple(r) for r in got} == {("a", 3, 1, 2), ("a", 1, 2, 1), ("b", 2, 3, 1)}


def test_numbering_ignores_partitioning(spark):
    rows = [("f1" if i % 3 else "f2", (i * 7919) % 1000) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k long")
    want = {}
    for g in ("f1", "f2"):
        ks = sorted(k for gg, k in rows if gg == g)
        for pos, k in enumerate(ks, 1):
            want.setdefault((g, k), set()).add(pos)
    for parts in (1, 5, 13):
        got = number_rows(df.repartition(parts), ["k"], ["g"]).collect()
        seen = {}
        for r in got:
            seen.setdefault((r.g, r.k), set()).add(r.position)
        assert seen == want


def _store(spark):
    return TableStore(spark, f"{checkpoint_dir(spark)}/store-{uuid.uuid4().hex[:8]}")


def test_store_commits_tables_together(spark):
    store = _store(spark)
    cat = spark.createDataFrame([(1, "t", "g", "3", Decimal("1.00"), "k")],
                                "store_id long, title string, genre string, ratings string, "
                                "price decimal(7,2), ups string")
    assert store.read("book_catalogue").count() == 0
    # A write that never reaches its commit record stays invisible.
    cat.write.parquet(f"{store.root}/book_catalogue/orphan-run")
    assert store.read("book_catalogue").count() == 0
    store.commit({"book_catalogue": cat})
    assert [tuple(r) for r in store.read("book_catalogue").collect()] == [
        (1, "t", "g", "3", Decimal("1.00"), "k")]
    store.commit({"book_catalogue": cat.limit(0)})
    assert store.read("book_catalogue").count() == 0
    assert len(TableStore(spark, store.root).commits()) == 2


def test_ids_never_restart_after_clearing(spark, data_root):
    from shelfmark.plans.feed import apply_load, base_store, plan_feed_load

    sf_dir = f"{data_root}/sf0.001"
    store = base_store(spark, sf_dir, "clear-then-load")
    errors = store.read("load_errors")
    highest = errors.agg(F.max("error_id")).first()[0]
    store.commit({"load_errors": errors.limit(0)}, meta={"max_error_id": highest})
    apply_load(store, plan_feed_load(spark, sf_dir), "seq")
    new_ids = [r.error_id for r in store.read("load_errors").collect()]
    assert new_ids and min(new_ids) > highest


def test_store_appends_after_a_snapshot(spark):
    from datetime import datetime

    from shelfmark.schemas import DEAD_LETTERS

    store = _store(spark)

    def rows(*ids):
        return spark.createDataFrame(
            [(i, None, None, None, None, f"k{i}", "key_null", datetime(2024, 1, 1)) for i in ids],
            DEAD_LETTERS)

    store.commit({"load_errors": rows(1, 2)})
    store.commit({"load_errors": rows(3)}, appends=("load_errors",))
    store.commit({"load_errors": rows(4)}, appends=("load_errors",))
    assert sorted(r.error_id for r in store.read("load_errors").collect()) == [1, 2, 3, 4]
    store.commit({"load_errors": rows(9)})  # a full write replaces everything before it
    store.commit({"load_errors": rows(10)}, appends=("load_errors",))
    assert sorted(r.error_id for r in store.read("load_errors").collect()) == [9, 10]
    assert sorted(r.error_id for r in TableStore(spark, store.root).read("load_errors").collect()) == [9, 10]
