"""The dead-letter table: rejected rows as submitted, with id, reason and time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.merge import assign_rising_ids
from shelfmark.operators.ordering import number_rows
from shelfmark.schemas import DEAD_LETTERS

RECORD_COLS = ("title", "genre", "ratings", "price", "ups")
# Reasons found before the merge; such rows are not replayed until repaired by hand.
PRE_MERGE_REASONS = ("extract_failed", "price_unparseable", "value_too_large")


def run_time(now: datetime | None = None) -> Column:
    """The run-time parameter as a TIMESTAMP_NTZ literal, truncated to whole seconds."""
    if now is None:
        now = datetime.now()
    return F.lit(now.replace(microsecond=0, tzinfo=None)).cast("timestamp_ntz")


def new_dead_letters(rejected: DataFrame, errors: DataFrame, order_col: str,
                     now: datetime | None = None, floor: int | None = None) -> DataFrame:
    """Dead-letter rows for ``rejected`` records, numbered above ``errors``' largest id in
    ``order_col`` order.

    ``rejected`` carries the record fields as submitted and ``reason``; an optional ``detail``
    column (the offending text or address) is appended to the message as ``<reason>: <detail>``.
    ``floor`` is the highest id used before (kept when the table was cleared); new ids stay above
    it too.
    """
    base = errors.agg(F.greatest(F.coalesce(F.max("error_id"), F.lit(0)),
                                 F.lit(floor or 0).cast("bigint")).alias("_base"))
    msg = F.col("reason")
    if "detail" in rejected.columns:
        msg = F.when(F.col("detail").isNotNull(), F.concat(msg, F.lit(": "), F.col("detail"))
                     ).otherwise(msg)
    rows = rejected.select(order_col, *RECORD_COLS, msg.alias("error_message"))
    numbered = assign_rising_ids(rows, order_col, base, "error_id")
    return numbered.select("error_id", *RECORD_COLS, "error_message",
                           run_time(now).alias("error_date"))


def append_dead_letters(errors: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The table with new rows appended, no deduplication."""
    cols = [f.name for f in DEAD_LETTERS.fields]
    return errors.select(*cols).unionByName(new_rows.select(*cols))


def read_dead_letters(errors: DataFrame) -> DataFrame:
    """Stored failed records in logging order (rank of error_id from 1), without id, message
    or date."""
    return number_rows(errors, ["error_id"], (), "position").select("position", *RECORD_COLS)


def replayable(errors: DataFrame) -> Column:
    """Rows to replay: repaired rows (NULL message) and constraint failures. Rows that failed
    before the merge wait until someone repairs them and clears the message."""
    msg = F.col("error_message")
    starts = None
    for reason in PRE_MERGE_REASONS:
        cond = msg.startswith(reason)
        starts = cond if starts is None else (starts | cond)
    return msg.isNull() | ~starts


def clear_summary(errors: DataFrame) -> DataFrame:
    """What clearing removes: row count and the highest id used (kept for later numbering)."""
    return errors.agg(F.count(F.lit(1)).alias("rows_removed"),
                      F.max("error_id").alias("max_error_id"))
