"""The keyed upsert of load records into the catalogue, as one set-based plan.

A load merges as if row by row, in load order: a matched key is overwritten (NULLs too), an
unmatched key is inserted with a new identity, and a failing row is set aside without stopping the
others. Row order decides which row of a key wins, and, under the legacy rating rules, whether a
row takes the insert or the update path. Both reduce to per-key facts in load order:

* ``first`` - the first row of a key that is accepted as an insert (for a key new to the catalogue);
* ``last``  - the last accepted row of a key, whose values end up stored.

Both are partial aggregations (``min``/``max_by`` over a unique order struct), so a key that holds a
large share of all rows is combined map-side instead of landing whole in one task. Under the fixed
policy a row's verdict depends on the row alone, so the catalogue, the rejects and the counts need
no row-to-key join at all; only per-row outcomes (and the legacy policy, whose verdicts depend on a
key's history) join each row to its key's facts. That sort-merge join is split by AQE when one key
is skewed, rows without a key are spread instead of hashed to one partition, and the key table is
broadcast only when Spark measures it below its broadcast threshold.

Policies:
    ``fixed``      ratings are converted on both paths; '0' to '9' are allowed.
    ``reference``  the legacy rules: only inserts convert rating words, and '6' is not allowed,
                   so 'Six' fails on insert and every rating word fails on update.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import text as tx
from shelfmark.operators.ordering import number_rows
from shelfmark.session import materialize
from shelfmark.sources.tables import ROW_ID

ORDER = "_ord"
VALUE_COLS = ("title", "genre", "ratings", "price")
POLICIES = ("fixed", "reference")


def with_load_order(records: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``_ord``, a struct that totally orders the rows of one load.

    The order columns come first; the row id (when present) separates identical copies, so exactly
    one copy of a repeated row is first.
    """
    parts = [F.col(c) for c in order_cols]
    if ROW_ID in records.columns:
        parts.append(F.col(ROW_ID))
    return records.withColumn(ORDER, F.struct(*parts))


def _attach_key_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join per-key facts (keyed by ``_fkey``) to rows on ``ups``.

    Rows without a key never match, but NULL join keys would all hash into one shuffle partition;
    the second join column spreads them by row order instead (keyed rows use 0 on both sides).
    """
    salted = rows.withColumn("_spread", F.when(F.col("ups").isNull(), F.xxhash64(ORDER))
                             .otherwise(F.lit(0).cast("bigint")))
    keyed = facts.withColumn("_fspread", F.lit(0).cast("bigint"))
    joined = salted.join(keyed, (F.col("ups") == F.col("_fkey"))
                         & (F.col("_spread") == F.col("_fspread")), "left")
    return joined.drop("_spread", "_fspread")


def _pre_reason() -> Column:
    """Reasons that do not depend on the merge path: earlier reasons, then a missing key."""
    return F.coalesce(F.col("reason"), F.when(F.col("ups").isNull(), F.lit("key_null")))


@dataclass
class Upsert:
    """Lazily planned results of merging ``records`` into ``target`` under ``policy``.

    ``records`` are load records (``ups``, ``title``, ``genre``, ``ratings`` as submitted,
    ``price`` DECIMAL(7,2), ``reason`` set by earlier steps) with an ``_ord`` column
    (``with_load_order``). ``target`` is a catalogue (``store_id``, values, ``ups``).
    """

    records: DataFrame
    target: DataFrame
    policy: str = "fixed"
    records_written: bool = False  # records already read from a written copy

    def __post_init__(self) -> None:
        if self.policy not in POLICIES:
            raise ValueError(f"unknown policy {self.policy!r}; use one of {POLICIES}")

    def settled(self) -> "Upsert":
        """The same upsert with its inputs written once.

        Catalogue, rejects and counts are then all derived from one evaluation of the input,
        instead of re-reading and re-cleaning it for each output. Under the fixed policy a
        verdict depends on its row alone, so the records suffice; under the reference policy the
        per-row verdicts (which need each key's history) are written.
        """
        if self.policy == "fixed":
            if self.records_written:
                return self
            return Upsert(materialize(self.records), self.target, self.policy, True)
        rows = materialize(self.rows)
        done = Upsert(self.records, self.target, self.policy)
        done.__dict__["rows"] = rows
        done.__dict__["_accepted"] = (rows, F.col("reason").isNull())
        return done

    # -- per-row verdicts -------------------------------------------------------------------------

    @cached_property
    def _target_keys(self) -> DataFrame:
        return self.target.select(F.col("ups").alias("_tkey"), F.lit(True).alias("_existed"))

    @cached_property
    def rows(self) -> DataFrame:
        """Every record with ``reason`` (NULL = accepted), the stored ``ratings``, ``outcome``
        ('insert', 'update' or 'reject') and ``submitted_ratings`` (the rating as submitted)."""
        recs = self.records.withColumn("submitted_ratings", F.col("ratings"))
        if self.policy == "fixed":
            judged = self._fixed_verdicts()
            # Conditional aggregation instead of filter-then-aggregate: a filter on the verdict
            # would be pushed under the cleaning projection and re-evaluate it inline.
            first = (judged.groupBy("ups")
                     .agg(F.min(F.when(F.col("reason").isNull(), F.col(ORDER))).alias("_first"))
                     .where(F.col("_first").isNotNull()))
            facts = (first.join(self._target_keys, first["ups"] == F.col("_tkey"), "left")
                     .select(F.col("ups").alias("_fkey"), "_first", "_existed"))
            joined = _attach_key_facts(judged, facts)
            outcome = (F.when(F.col("reason").isNotNull(), F.lit("reject"))
                       .when(F.col("_existed").isNull() & (F.col(ORDER) == F.col("_first")),
                             F.lit("insert"))
                       .otherwise(F.lit("update")))
            return joined.withColumn("outcome", outcome).drop("_fkey", "_first", "_existed")

        # Reference policy: whether a row takes the insert path depends on the key's history.
        pre = recs.withColumn("_pre", _pre_reason())
        insert_ok = (F.col("_pre").isNull()
                     & tx.rating_in_domain(tx.map_rating_reference("submitted_ratings"), "reference")
                     & tx.price_positive("price"))
        first = pre.groupBy("ups").agg(F.min(F.when(insert_ok, F.col(ORDER))).alias("_first"))
        facts = (first.join(self._target_keys, F.col("ups") == F.col("_tkey"), "left")
                 .select(F.col("ups").alias("_fkey"), "_first", "_existed"))
        joined = _attach_key_facts(pre, facts)
        is_update = (F.col("_existed").isNotNull()
                     | (F.col("_first").isNotNull() & (F.col(ORDER) > F.col("_first"))))
        stored = F.when(is_update, F.col("submitted_ratings")).otherwise(
            tx.map_rating_reference("submitted_ratings"))
        judged = (joined.withColumn("_is_update", is_update)
                  .withColumn("ratings", stored))
        reason = F.coalesce(
            F.col("_pre"),
            F.when(~tx.rating_in_domain("ratings", "reference"), F.lit("rating_domain")),
            F.when(~tx.price_positive("price"), F.lit("price_not_positive")))
        judged = judged.withColumn("reason", reason)
        outcome = (F.when(F.col("reason").isNotNull(), F.lit("reject"))
                   .when(F.col("_is_update"), F.lit("update"))
                   .otherwise(F.lit("insert")))
        return (judged.withColumn("outcome", outcome)
                .drop("_pre", "_fkey", "_first", "_existed", "_is_update"))

    def _fixed_verdicts(self) -> DataFrame:
        """Records with the fixed-policy reason and stored rating; no other row is needed."""
        reason = F.coalesce(_pre_reason(),
                            F.when(~tx.price_positive("price"), F.lit("price_not_positive")))
        return (self.records.withColumn("submitted_ratings", F.col("ratings"))
                .withColumn("reason", reason)
                .withColumn("ratings", tx.map_rating_fixed("submitted_ratings")))

    @cached_property
    def rejected(self) -> DataFrame:
        """Rejected records with their reason and the rating as submitted."""
        if self.policy == "fixed" and "rows" not in self.__dict__:
            return (self._fixed_verdicts().where(F.col("reason").isNotNull())
                    .withColumn("outcome", F.lit("reject")))
        return self.rows.where(F.col("outcome") == "reject")

    # -- per-key results --------------------------------------------------------------------------

    @cached_property
    def _accepted(self) -> tuple[DataFrame, Column]:
        """Rows to summarise per key, and the condition that a row is accepted."""
        if self.policy == "fixed":
            # Acceptance depends on the row alone under the fixed policy: no join needed.
            return self._fixed_verdicts(), F.col("reason").isNull()
        return self.rows, F.col("reason").isNull()

    @cached_property
    def winners(self) -> DataFrame:
        """One row per key with accepted rows: its values from the last accepted row,
        ``first_ord``/``last_ord`` and ``n_accepted`` (repeats counted).

        Conditional aggregates (``max_by`` and ``min`` skip NULL orderings) keep the verdict out
        of a filter. The result is one row per key, far smaller than the rows, and is written
        once since the catalogue reads it three times (untouched, updated and new keys).
        """
        rows, ok = self._accepted
        order = F.when(ok, F.col(ORDER))
        per_key = rows.groupBy("ups").agg(
            F.max_by(F.struct(*VALUE_COLS), order).alias("_v"),
            F.min(order).alias("first_ord"),
            F.max(order).alias("last_ord"),
            F.count_if(ok).alias("n_accepted"))
        return materialize(
            per_key.where(F.col("n_accepted") > 0)  # implies a key: key_null rows are rejected
            .select("ups", *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLS],
                    "first_ord", "last_ord", "n_accepted"))

    @cached_property
    def updated(self) -> DataFrame:
        """Catalogue rows whose key had accepted rows, with their new values and old id."""
        t = self.target.select("store_id", F.col("ups").alias("_tkey"))
        w = self.winners
        return (w.join(t, w["ups"] == F.col("_tkey"), "inner")
                .select("store_id", *VALUE_COLS, "ups"))

    @cached_property
    def inserted(self) -> DataFrame:
        """New catalogue rows, numbered above the current largest id in order of first row."""
        w = self.winners.join(self._target_keys, F.col("ups") == F.col("_tkey"), "left_anti")
        base = self.target.agg(F.coalesce(F.max("store_id"), F.lit(0)).alias("_base"))
        return assign_rising_ids(w, "first_ord", base, "store_id")

    @cached_property
    def catalogue(self) -> DataFrame:
        """The whole catalogue after the load, one row per key, in the catalogue's columns."""
        w = self.winners.select(F.col("ups").alias("_wkey"))
        untouched = (self.target.join(w, self.target["ups"] == F.col("_wkey"), "left_anti")
                     .select("store_id", *VALUE_COLS, "ups"))
        new = self.inserted.select("store_id", *VALUE_COLS, "ups")
        return untouched.unionByName(self.updated).unionByName(new)

    # -- counts -----------------------------------------------------------------------------------

    def counts(self) -> dict[str, int]:
        """Inserted, updated and rejected rows and total input rows.

        Under the fixed policy these follow from aggregates: inserts are the accepted keys new to
        the catalogue, updates the other accepted rows. No row is joined to its key's facts.
        """
        if self.policy == "fixed" and "rows" not in self.__dict__:
            verdicts = self._fixed_verdicts()
            row = verdicts.agg(F.count(F.lit(1)).alias("total"),
                               F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
            inserted = (self.winners.join(self._target_keys, F.col("ups") == F.col("_tkey"),
                                          "left_anti").count())
            total, rejected = int(row["total"]), int(row["rejected"])
            return {"total": total, "inserted": inserted, "rejected": rejected,
                    "updated": total - rejected - inserted}
        row = (self.rows.agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("outcome") == "insert").alias("inserted"),
            F.count_if(F.col("outcome") == "update").alias("updated"),
            F.count_if(F.col("outcome") == "reject").alias("rejected")).first())
        return {k: int(row[k]) for k in ("total", "inserted", "updated", "rejected")}

    # -- several runs merged at once --------------------------------------------------------------

    def counts_per_run(self, run_cols: Sequence[str]) -> DataFrame:
        """Inserted, updated and rejected rows of each run. ``run_cols`` come first in the load order.

        Under the fixed policy these follow from aggregates: a run's inserts are the new keys whose first
        accepted row lies in it.
        """
        if self.policy != "fixed":
            return self.rows.groupBy(*run_cols).agg(
                *[F.count_if(F.col("outcome") == o).alias(n) for o, n in
                  (("insert", "rows_inserted"), ("update", "rows_updated"), ("reject", "rows_rejected"))])
        verdicts, ok = self._accepted
        per_run = verdicts.groupBy(*run_cols).agg(F.count_if(ok).alias("_accepted"), F.count_if(~ok).alias("_rejected"))
        firsts = (self.inserted.select(*[F.col(f"first_ord.{c}").alias(c) for c in run_cols])
                  .groupBy(*run_cols).agg(F.count(F.lit(1)).alias("_inserted")))
        inserted = F.coalesce("_inserted", F.lit(0))
        return per_run.join(firsts, list(run_cols), "left").select(
            *run_cols, inserted.alias("rows_inserted"), (F.col("_accepted") - inserted).alias("rows_updated"),
            F.col("_rejected").alias("rows_rejected"))

    def changes_per_run(self, run_col: str) -> DataFrame:
        """What each run left in the catalogue: for each run and key, the values of its last accepted row."""
        rows, ok = self._accepted
        changes = rows.groupBy(run_col, "ups").agg(
            F.max_by(F.struct(*VALUE_COLS), F.when(ok, F.col(ORDER))).alias("_v"), F.count_if(ok).alias("_n"))
        return changes.where("_n > 0").select(run_col, "ups", "_v.*")


def assign_rising_ids(df: DataFrame, order_col: str, base: DataFrame, name: str) -> DataFrame:
    """Number rows ``base + 1``, ``base + 2``, ... in ``order_col`` order (``base`` is a one-row,
    one-column frame, such as the largest id in use).

    Uses the distributed numbering of ``number_rows``, so no single task sorts all rows.
    """
    base_col = base.columns[0]
    numbered = number_rows(df, [order_col], (), "_rank")
    return (numbered.crossJoin(F.broadcast(base))  # one row
            .withColumn(name, (F.col(base_col) + F.col("_rank")).cast("bigint"))
            .drop("_rank", base_col))
