"""Reports over the catalogue, the feed, the dead-letter table and the audit log.

Every report is a grouped aggregation (partial aggregation before the shuffle) or a join of
per-key aggregates; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalogue_kpis(catalogue: DataFrame, by: str = "genre") -> DataFrame:
    """Per group: books, min/max/total price over non-NULL prices, books rated '4' or '5'."""
    return catalogue.groupBy(by).agg(
        F.count(F.lit(1)).alias("books"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").cast("decimal(17,2)").alias("total_price"),
        F.count_if(F.col("ratings").isin("4", "5")).alias("rated_4_or_5"))


def genre_rating_distribution(catalogue: DataFrame) -> DataFrame:
    """Books per (genre, rating) and each rating's share of its genre."""
    cells = catalogue.groupBy("genre", "ratings").agg(F.count(F.lit(1)).alias("books"))
    totals = cells.groupBy(F.col("genre").alias("_g")).agg(F.sum("books").alias("_genre_books"))
    return (cells.join(totals, F.col("genre").eqNullSafe(F.col("_g")), "inner")
            .select("genre", "ratings", "books",
                    (F.col("books") / F.col("_genre_books")).alias("share")))


def price_quantiles(catalogue: DataFrame, by: str = "genre", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per group (Greenwald-Khanna sketches,
    merged across partitions; rank error about 1/accuracy)."""
    priced = catalogue.where(F.col("price").isNotNull())
    return priced.groupBy(by).agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy).alias("_q")
    ).select(by, "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def load_history(audit: DataFrame) -> DataFrame:
    """Audit rows per calendar month; legacy rows (no total_rows) hold a catalogue size."""
    legacy = F.col("total_rows").isNull()
    month = F.date_format("insert_time", "yyyy-MM")

    def modern_sum(c: str):
        return F.coalesce(F.sum(F.when(~legacy, F.col(c))), F.lit(0)).cast("bigint")

    return audit.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(legacy).alias("legacy_loads"),
        modern_sum("rows_inserted").alias("rows_inserted"),
        modern_sum("rows_updated").alias("rows_updated"),
        modern_sum("rows_rejected").alias("rows_rejected"),
        F.max(F.when(legacy, F.col("rows_inserted")).otherwise(F.col("total_rows")))
        .alias("max_total_rows"))


def dead_letter_backlog(errors: DataFrame) -> DataFrame:
    """Dead letters per reason: rows, distinct keys, oldest and newest failure."""
    reason = F.when(F.col("error_message").isNull(), F.lit("repaired")).otherwise(
        F.trim(F.substring_index("error_message", ":", 1)))
    return errors.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ups").alias("distinct_keys"),
        F.min("error_date").alias("oldest"),
        F.max("error_date").alias("newest"))


def cleaning_changes(clean: DataFrame, run_col: str = "source_file",
                     columns=("title", "genre", "rating", "upc")) -> DataFrame:
    """Per run and text column: values imputed, altered and emptied by cleaning.

    ``clean`` carries each column's text before cleaning as ``_raw_<column>``.
    """
    stacked = clean.select(run_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw"),
                 F.col(c).alias("cleaned")) for c in columns])).alias("v")
    ).select(run_col, "v.*")
    per = stacked.groupBy(run_col, "column_name").agg(
        F.count_if(F.col("raw").isNull() & F.col("cleaned").isNotNull()).alias("imputed"),
        F.count_if(F.col("raw").isNotNull() & (F.col("raw") != F.col("cleaned"))).alias("altered"),
        F.count_if(F.col("raw").isNotNull() & (F.col("cleaned") == "")).alias("emptied"))
    return per


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, Spark SQL type name, non-NULL values, total rows.

    One aggregation pass computes every count.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_n{i}").alias("non_null"),
                              F.col("_total").alias("total_rows"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


