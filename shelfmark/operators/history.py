"""Books over time: versions of a book's record, each shop's latest offer, and prices out of line.

All functions take accepted load records, one row for each delivery of a book. A book with a very large
share of the rows is aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.merge import VALUE_COLS
from shelfmark.operators.ordering import running_count_before
from shelfmark.session import materialize


def versions(records: DataFrame) -> DataFrame:
    """The history of each book: one row for each unbroken run of equal values.

    ``records`` hold ``ups``, the values, ``started_at`` and ``seq``. Of a book's records with one start
    time, that with the largest seq counts. NULL equals NULL. A version is valid from its first start time to
    that of the next version (``valid_to``, NULL for the newest); ``last_seen`` is its last start time.

    After the first aggregation a book has at most one row for each crawl, so a window holds all of them. The
    windows share one shuffle by book.
    """
    states = records.groupBy("ups", "started_at").agg(F.max_by(F.struct(*VALUE_COLS), "seq").alias("record"))
    book = Window.partitionBy("ups").orderBy("started_at")
    compared = states.select(
        "*", F.lag(F.struct("started_at", "record")).over(book).alias("previous"),
        F.max("started_at").over(book.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("end"))
    changes = compared.where(F.col("previous").isNull() | ~F.col("record").eqNullSafe(F.col("previous.record"))).select(
        "ups", "record", "started_at", F.col("previous.started_at").alias("seen_before"), "end")
    followed = changes.withColumn("next", F.lead(F.struct("started_at", "seen_before")).over(book))
    return followed.select(
        "ups", "record.*", F.col("started_at").alias("valid_from"),
        F.coalesce("next.seen_before", "end").alias("last_seen"), F.col("next.started_at").alias("valid_to"))


def offers(records: DataFrame) -> DataFrame:
    """Each book's latest price at every site, how many sites offer it and whether this is the cheapest.

    ``records`` hold ``ups``, ``site``, ``price``, ``started_at`` and ``seq``. The latest record counts even
    if its price is NULL; such an offer is never the cheapest. Sites that tie are all cheapest.
    """
    latest = materialize(records.groupBy("ups", "site").agg(
        F.max_by("price", F.struct("started_at", "seq")).alias("price"), F.max("started_at").alias("seen_at")))
    books = latest.groupBy("ups").agg(F.count("*").alias("sites"), F.min("price").alias("_lowest"))
    return latest.join(books, "ups").select(
        "ups", "site", "price", "seen_at", "sites",
        F.coalesce(F.col("price") == F.col("_lowest"), F.lit(False)).alias("cheapest"))


def usual_prices(prices: DataFrame) -> DataFrame:
    """(ups, usual_price): the median of each book's prices, of an even number the lower middle one.

    ``prices`` holds (ups, price, n), with n the number of records of that price. The n are added up in
    price order over all partitions, so no task needs all prices of a book.
    """
    totals = prices.groupBy("ups").agg(F.sum("n").alias("_total"))
    ranked = running_count_before(prices, [F.col("price")], ["ups"], "n", "_before")
    middle = F.floor((F.col("_total") + 1) / 2)
    return (ranked.join(totals, "ups").where((F.col("_before") < middle) & (middle <= F.col("_before") + F.col("n")))
            .select("ups", F.col("price").alias("usual_price")))


def misread_prices(records: DataFrame, factor: int = 10) -> DataFrame:
    """Records whose price is at least ``factor`` times their book's usual price, or at most that part of it.

    ``records`` hold ``seq``, ``ups`` and ``price`` (not NULL) and come from a written table; each seq once.
    Only books whose prices lie that far apart are ranked. Adds ``usual_price``.
    """
    prices = materialize(records.groupBy("ups", "price").agg(F.count("*").alias("n")))
    apart = (prices.groupBy("ups").agg(F.min("price").alias("low"), F.max("price").alias("high"))
             .where(F.col("high") >= F.col("low") * factor).select("ups"))
    some = prices.join(apart, "ups", "left_semi")
    far = (F.col("price") >= F.col("usual_price") * factor) | (F.col("price") * factor <= F.col("usual_price"))
    odd = materialize(some.join(usual_prices(some), "ups").where(far).select("ups", "price", "usual_price"))
    return records.join(odd, ["ups", "price"])


def genre_price_index(history: DataFrame) -> DataFrame:
    """Monthly price index of each genre over the same books.

    ``history`` comes from ``versions``. A book's genre and price in a month are those of its newest version
    that began before the month's end. A book counts in a month's genre if its price is known then and the
    month before. ``price_change`` is the geometric mean of new by old price (1 without such books); the index
    is 100 in a genre's first month and follows the changes.

    A version adds one row where it begins to hold and one where it ends, not one for each month.
    """
    month = lambda c: F.months_between(F.trunc(c, "month"), F.lit("1970-01-01")).cast("int")
    # Versions that hold at a month's end, each with the price held before; a book's versions leave no gaps.
    book = Window.partitionBy("ups").orderBy("valid_from")
    held = materialize(
        history.select("ups", "valid_from", "genre", "price", month("valid_from").alias("start"), month("valid_to").alias("stop"))
        .where("stop is null or stop > start").withColumn("old", F.lag("price").over(book))
        .select("genre", "price", "old", "start", "stop"))
    last = held.agg(F.max("start").alias("last"))  # one row
    both = F.col("price").isNotNull() & F.col("old").isNotNull()
    known = F.col("price").isNotNull().cast("int")
    # Each event changes the number of books held unchanged from then on (``more``), or counts once.
    event = lambda at, more, once, log: F.struct(at.alias("at"), more.alias("more"), once.alias("once"), log.alias("log"))
    none = F.lit(0)
    events = held.select("genre", F.inline(F.array(
        event(F.col("start"), none, both.cast("int"), F.when(both, F.log(F.col("price").cast("double") / F.col("old").cast("double"))).otherwise(F.lit(0.0))),
        event(F.col("start") + 1, known, none, F.lit(0.0)),
        event(F.col("stop"), -known, none, F.lit(0.0))))).where("at is not null")
    monthly = events.groupBy("genre", "at").agg(*[F.sum(c).alias(c) for c in ("more", "once", "log")])
    # From here on there is one row for each genre and month.
    grid = (held.groupBy("genre").agg(F.min("start").alias("first")).join(F.broadcast(last))
            .select("genre", "first", F.explode(F.sequence("first", "last")).alias("at")))
    so_far = Window.partitionBy("genre").orderBy("at")
    joined = grid.alias("g").join(monthly.alias("m"), F.col("g.genre").eqNullSafe(F.col("m.genre")) & (F.col("g.at") == F.col("m.at")), "left")
    counted = joined.select("g.genre", "g.at", "first", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("more", "once", "log")])
    counted = counted.withColumn("matched", (F.sum("more").over(so_far) + F.col("once")).cast("bigint"))
    change = F.when(F.col("matched") > 0, F.col("log") / F.col("matched")).otherwise(F.lit(0.0))
    rows = counted.withColumn("change", change)
    followed = F.sum(F.when(F.col("at") > F.col("first"), F.col("change")).otherwise(F.lit(0.0))).over(so_far)
    return rows.select("genre", F.add_months(F.lit("1970-01-01").cast("date"), F.col("at")).alias("month"), "matched",
                       F.exp("change").alias("price_change"), (100 * F.exp(followed)).alias("price_index"))
