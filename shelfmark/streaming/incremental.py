"""Incremental loads with Structured Streaming.

Feed files and fetched pages land in a folder as they arrive. File streams pick them up, and ``foreachBatch``
runs the batch jobs on them:

* ``start_feed_load``     - clean each feed file as one run and merge it into the catalogue left by the
                            files before it; a later arrival wins;
* ``start_reject_counts`` - validate the feed files and add their reject counts per reason;
* ``start_crawl_load``    - load each crawl once its pages have stopped arriving, and again if more arrive.

Every commit of a ``TableStore`` records which feed files it holds, by the path of the landed part and the
name of the feed file. A part is therefore loaded once, whichever folder or stream brings it and even if the
stream's own progress is lost. Per-file modes and the keyed merge need whole-batch operations (aggregations
and joins), which a streaming plan cannot express, hence ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmark.operators.cleaning import clean_values, conform_records, impute_modes, row_reason
from shelfmark.operators.merge import Upsert, with_load_order
from shelfmark.operators.ordering import number_rows
from shelfmark.plans.crawl import load_crawls
from shelfmark.plans.feed import apply_runs
from shelfmark.schemas import ARRIVED_PAGES, BOOK_FEED
from shelfmark.session import materialize, small_side
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import with_row_id

RUN = "source_file"
PART = "_part"  # path of the landed file that a row came in
LANDED = "source_file string, _part string"
REJECT_COUNTS = "source_file string, reason string, rejected bigint"
CRAWL_PAGES = "crawl_id bigint, pages bigint"


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType) -> DataFrame:
    """Parquet files under ``landing_dir``; a micro-batch holds all that arrived since the last one."""
    return (spark.readStream.schema(schema)
            .option("maxFileAge", "36500d")  # a file is new however old its time stamp
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def _run(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str, wait: bool) -> StreamingQuery:
    query = (stream.writeStream.foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query


# -- feed files -----------------------------------------------------------------------------------

def _feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return file_stream(spark, landing_dir, BOOK_FEED).select("*", F.col("_metadata.file_path").alias(PART))


def _unseen(store: TableStore, batch: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of parts not yet listed in ``table``, and earlier parts of the same feed files."""
    seen = small_side(store.read(table, LANDED))
    rows = materialize(batch.join(seen, [RUN, PART], "left_anti"))
    return rows, seen.join(rows.select(RUN).distinct(), RUN, "left_semi")


def _load_records(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Feed rows as load records. Modes count the whole feed file, also parts that were loaded earlier."""
    rows, counted = with_row_id(rows), None
    paths = sorted({r[PART] for r in earlier.select(PART).distinct().collect()})  # parts of the files in hand
    if paths:
        before = rows.sparkSession.read.schema(BOOK_FEED).parquet(*paths).join(rows.select(RUN).distinct(), RUN, "left_semi")
        counted = rows.select(BOOK_FEED.names).unionByName(before)
    return conform_records(clean_values(impute_modes(rows, [RUN], counted=counted)))


def start_feed_load(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                    policy: str = "fixed", wait: bool = True) -> StreamingQuery:
    """Merge the arriving feed files into the catalogue in ``store``, one after another.

    All parts of a feed file in a micro-batch form one run. Files are taken in order of their rows'
    ``arrived_at``, then name. A part that comes later is merged then, cleaned with the whole file's modes.

    The files of a micro-batch are merged and committed together, so many small files cost no more than one
    large file. Each still gets its audit row, and ``catalogue_after`` reads the catalogue it left.
    """
    def load_files(batch: DataFrame, _: int) -> None:
        rows, earlier = _unseen(store, batch, "loaded_files")
        rows = rows.where(F.col(RUN).isNotNull())
        done = store.read("load_audit").agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
        arrived = rows.groupBy(RUN).agg(F.max("arrived_at").alias("at"))
        files = small_side(number_rows(arrived, ["at", RUN], (), "n").select(RUN, (F.col("n") + done).alias("log_id")))
        count = files.count()
        if not count:
            return
        records = with_load_order(_load_records(rows, earlier).join(files, RUN), ["log_id", "seq"])
        apply_runs(store, Upsert(records.drop(PART, RUN, "arrived_at"), store.read("book_catalogue"), policy),
                   range(done + 1, done + count + 1), {"loaded_files": rows.select(RUN, PART).distinct()})

    return _run(_feed_stream(spark, landing_dir), load_files, checkpoint, wait)


def start_reject_counts(spark: SparkSession, landing_dir: str, store: TableStore,
                        checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Add the arriving feed files' reject counts per reason to the ``reject_counts`` table."""
    def count_files(batch: DataFrame, _: int) -> None:
        rows, earlier = _unseen(store, batch, "counted_files")
        if rows.isEmpty():
            return
        judged = row_reason(_load_records(rows, earlier))
        counts = (judged.where(F.col("reason").isNotNull())
                  .groupBy(RUN, "reason").agg(F.count(F.lit(1)).alias("rejected")))
        store.commit({"reject_counts": counts, "counted_files": rows.select(RUN, PART).distinct()})

    return _run(_feed_stream(spark, landing_dir), count_files, checkpoint, wait)


def reject_totals(store: TableStore) -> DataFrame:
    """Running totals so far: rejected rows and files with rejects, per reason."""
    parts = store.read("reject_counts", REJECT_COUNTS)
    return parts.groupBy("reason").agg(F.sum("rejected").cast("bigint").alias("rejected"),
                                       F.count_distinct(RUN).alias("files"))


# -- crawls ---------------------------------------------------------------------------------------

def quiet_crawls(pages: DataFrame, idle_gap: timedelta) -> DataFrame:
    """A stream of the crawls whose last page arrived more than ``idle_gap`` ago, in event time.

    ``pages`` is a stream of (crawl_id, arrived_at) with a watermark on the arrival time. Each crawl keeps only
    the time of its latest page; a timer fires when the watermark has passed it by the gap. A page that
    comes after that starts a new timer, so its crawl is reported again.
    """
    gap = int(idle_gap.total_seconds() * 1000)

    def watch(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"crawl_id": [key[0]]})
            return
        latest = max(int(some["at"].max()) for some in arrivals)
        if state.exists:
            latest = max(latest, state.get[0])
        state.update((latest,))
        state.setTimeoutTimestamp(max(latest + gap, state.getCurrentWatermarkMs() + 1))

    # The time as a number as well: pandas would read the timestamp in the local time zone.
    timed = pages.select("crawl_id", "arrived_at", F.unix_millis("arrived_at").alias("at"))
    return timed.groupBy("crawl_id").applyInPandasWithState(
        watch, "crawl_id bigint", "latest bigint", "append", GroupStateTimeout.EventTimeTimeout)


def start_crawl_load(spark: SparkSession, landing_dir: str, crawls: DataFrame, store: TableStore,
                     checkpoint: str, idle_gap: timedelta = timedelta(hours=6),
                     policy: str = "fixed", wait: bool = True) -> StreamingQuery:
    """Load crawls from a stream of fetched pages with their arrival times.

    A crawl is loaded when no page of it has arrived for ``idle_gap`` of event time, and loaded again, with all
    its pages, when late ones have arrived. Older records never replace those of a later crawl. The pages
    are read from ``landing_dir``, which must keep them. ``flush_crawls`` loads what is left at the end.
    """
    pages = file_stream(spark, landing_dir, ARRIVED_PAGES).select(
        "crawl_id", F.col("arrived_at").cast("timestamp").alias("arrived_at")).withWatermark("arrived_at", "0 seconds")

    def load(batch: DataFrame, _: int) -> None:
        _load_pages(store, landing_dir, crawls, policy, materialize(batch.distinct()))

    return _run(quiet_crawls(pages, idle_gap), load, checkpoint, wait)


def _load_pages(store: TableStore, landing_dir: str, crawls: DataFrame, policy: str, ready: DataFrame | None = None) -> None:
    """Load the ``ready`` crawls (default: all) that have more pages now than when they were last loaded."""
    pages = store.spark.read.schema(ARRIVED_PAGES).option("recursiveFileLookup", "true").parquet(landing_dir).drop("arrived_at")
    counts = pages.groupBy("crawl_id").agg(F.count("*").alias("pages"))
    if ready is not None:
        counts = counts.join(ready, "crawl_id", "left_semi")
    grown = materialize(counts.join(store.read("loaded_crawls", CRAWL_PAGES), ["crawl_id", "pages"], "left_anti"))
    if not grown.isEmpty():
        load_crawls(store, pages.join(grown, "crawl_id", "left_semi"), crawls.join(grown, "crawl_id", "left_semi"), policy,
                    extra_tables={"loaded_crawls": grown}, in_parts=True)


def flush_crawls(store: TableStore, landing_dir: str, crawls: DataFrame, policy: str = "fixed") -> None:
    """Load every crawl with pages that aren't loaded yet (end of stream)."""
    _load_pages(store, landing_dir, crawls, policy)
