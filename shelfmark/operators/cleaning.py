"""Cleaning of raw book records: per-run modes, imputation, text cleaning, price parsing and the
conversion into load records.

A run is the unit the weekly job cleaned at once (one feed file, or one crawl). Modes are exact:
values are counted per (run, column, value) with map-side partial aggregation, so a value that
fills a large share of a run never lands in a single task, and the chosen mode per (run, column)
is a second, small aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import text as tx
from shelfmark.session import small_side
from shelfmark.schemas import RECORD_FIELDS, WIDTH_LIMITS

RUN_COL = "source_file"


def _best_values(df: DataFrame, run_cols: list[str], columns: Sequence[str]) -> DataFrame:
    """(run, column_name, mode_value, mode_count) for every run and column that has a value."""
    long = (df.select(*run_cols, *[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot(run_cols, list(columns), "column_name", "value")
            .where(F.col("value").isNotNull()))
    counts = long.groupBy(*run_cols, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy(*run_cols, "column_name")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("m"))
            .select(*run_cols, "column_name", F.col("m.v").alias("mode_value"),
                    (-F.col("m.neg")).alias("mode_count")))


def column_modes(df: DataFrame, run_cols: Sequence[str] = (RUN_COL,),
                 columns: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Most frequent non-NULL value of each column per run, ties to the smallest value.

    One row per run and column: ``mode_value`` (NULL when the run has no value in the column)
    and ``mode_count`` (0 then). Repeated rows count. Strings compare by code point.
    """
    run_cols = list(run_cols)
    best = _best_values(df, run_cols, columns)
    runs = df.select(*run_cols).distinct()
    grid = runs.select(*run_cols, F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return (grid.join(best, [*run_cols, "column_name"], "left")
            .select(*run_cols, "column_name", "mode_value",
                    F.coalesce("mode_count", F.lit(0)).cast("bigint").alias("mode_count")))


def run_modes_wide(df: DataFrame, run_cols: Sequence[str] = (RUN_COL,),
                   columns: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """One row per run with a ``_mode_<column>`` value per column (NULL when none)."""
    run_cols = list(run_cols)
    best = _best_values(df, run_cols, columns)
    return best.groupBy(*run_cols).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("mode_value"))).alias(f"_mode_{c}")
          for c in columns])


def impute_modes(df: DataFrame, run_cols: Sequence[str] = (RUN_COL,),
                 columns: Sequence[str] = RECORD_FIELDS, counted: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of each column with its run's mode; every other value and column is kept.

    Modes are those of ``counted`` (default: ``df`` itself), for rows that are only a part of their run.

    The mode table has one row per run. It is written once and measured: within the broadcast
    bound it is broadcast, so the rows are never shuffled; beyond it both sides are shuffled and
    AQE splits a run that holds a large share of the rows.
    """
    run_cols = list(run_cols)
    modes = small_side(run_modes_wide(df if counted is None else counted, run_cols, columns))
    joined = df.join(modes, run_cols, "left")
    out = []
    for name in df.columns:
        if name in columns:
            out.append(F.coalesce(F.col(name), F.col(f"_mode_{name}")).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def clean_records(df: DataFrame, run_cols: Sequence[str] = (RUN_COL,),
                  columns: Sequence[str] = RECORD_FIELDS, title_col: str = "title",
                  price_col: str = "price") -> DataFrame:
    """Clean raw records as one run of the weekly job does.

    Per column: NULL takes the run's mode; the title keeps only the characters a stored title
    allows; every value has whitespace runs collapsed and is trimmed; the price is read as a
    double from its digits and dots. ``reason`` is 'price_unparseable' when a price is present
    but unreadable (the price becomes NULL), else NULL. Empty strings stay empty.
    """
    return clean_values(impute_modes(df, run_cols, columns), columns, title_col, price_col)


def clean_values(imputed: DataFrame, columns: Sequence[str] = RECORD_FIELDS, title_col: str = "title",
                 price_col: str = "price") -> DataFrame:
    """The part of ``clean_records`` that follows imputation and looks at one row only."""
    out = []
    for name in imputed.columns:
        c = F.col(name)
        if name not in columns:
            out.append(c)
        elif name == title_col:
            out.append(tx.normalize_whitespace(tx.sanitize_title(c)).alias(name))
        elif name == price_col:
            out.append(tx.parse_price(c).alias(name))
        else:
            out.append(tx.normalize_whitespace(c).alias(name))
    reason = (F.when(F.col(price_col).isNotNull() & tx.parse_price(price_col).isNull(),
                     F.lit("price_unparseable")).cast("string").alias("reason"))
    return imputed.select(*out, reason)


def conform_records(clean: DataFrame) -> DataFrame:
    """Turn cleaned rows into load records.

    ``rating`` becomes ``ratings`` and ``upc`` becomes ``ups``; empty text becomes NULL; the price
    becomes DECIMAL(7,2) rounded half to even on its binary value. A row keeps an earlier reason,
    else gets 'value_too_large' when its price does not fit or a text is wider (in UTF-8 bytes)
    than the load record allows. A price too large becomes NULL.
    """
    title = tx.empty_to_null("title")
    genre = tx.empty_to_null("genre")
    ratings = tx.empty_to_null("rating")
    ups = tx.empty_to_null("upc")
    too_wide = (tx.price_too_large("price")
                | (tx.byte_length(title) > WIDTH_LIMITS["title"])
                | (tx.byte_length(genre) > WIDTH_LIMITS["genre"])
                | (tx.byte_length(ratings) > WIDTH_LIMITS["ratings"])
                | (tx.byte_length(ups) > WIDTH_LIMITS["ups"]))
    reason = F.coalesce(F.col("reason"), F.when(too_wide, F.lit("value_too_large")))
    rest = [c for c in clean.columns
            if c not in ("title", "genre", "rating", "price", "upc", "reason")]
    return clean.select(*rest, title.alias("title"), genre.alias("genre"),
                        ratings.alias("ratings"), tx.round_price("price").alias("price"),
                        ups.alias("ups"), reason.alias("reason"))


def row_reason(conformed: DataFrame) -> DataFrame:
    """Add the fixed-policy verdict of each load record: ``reason`` and stored ``ratings``.

    The reason is the conform reason if set, else 'key_null' without a key, else
    'price_not_positive' for a price that is present and not above zero; NULL means accepted.
    ``ratings`` becomes the stored code (``map_rating_fixed``), always in '0' to '9'.
    """
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("ups").isNull(), F.lit("key_null")),
        F.when(~tx.price_positive("price"), F.lit("price_not_positive")))
    return conformed.withColumn("reason", reason).withColumn("ratings", tx.map_rating_fixed("ratings"))
