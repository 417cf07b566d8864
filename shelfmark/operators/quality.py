"""Data-quality rules of the stored tables and of load records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import text as tx
from shelfmark.schemas import WIDTH_LIMITS


def check_rating_domain(catalogue: DataFrame) -> DataFrame:
    """Each stored rating tested against both policies' allowed codes."""
    return catalogue.select(
        "store_id", "ups", "ratings",
        tx.rating_in_domain("ratings", "fixed").alias("ok_fixed"),
        tx.rating_in_domain("ratings", "reference").alias("ok_reference"))


def check_positive_price(records: DataFrame) -> DataFrame:
    """Each load record's rounded price: NULL or above zero passes."""
    return records.select("seq", "price", tx.price_positive("price").alias("ok"))


def check_primary_key(catalogue: DataFrame, key: str = "ups") -> DataFrame:
    """Keys that are NULL or held by more than one row, with their row counts."""
    counts = catalogue.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))


def check_widths(clean: DataFrame) -> DataFrame:
    """One row per cleaned value wider than the load record allows (UTF-8 bytes), and per price
    that does not fit DECIMAL(7,2) after rounding; empty text counts as NULL."""
    limits = {"title": ("title", WIDTH_LIMITS["title"]), "genre": ("genre", WIDTH_LIMITS["genre"]),
              "rating": ("rating", WIDTH_LIMITS["ratings"]), "upc": ("upc", WIDTH_LIMITS["ups"])}
    checks = []
    for name, (column, limit) in limits.items():
        length = tx.byte_length(tx.empty_to_null(column)).cast("bigint")
        checks.append(F.when(length > limit, F.struct(F.lit(name).alias("column_name"),
                                                      length.alias("byte_length"))))
    checks.append(F.when(tx.price_too_large("price"),
                         F.struct(F.lit("price").alias("column_name"),
                                  F.lit(None).cast("bigint").alias("byte_length"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (clean.select("seq", F.explode(found).alias("v"))
            .select("seq", "v.column_name", "v.byte_length"))


def rule_violations(catalogue: DataFrame) -> DataFrame:
    """(rule, rows): how many catalogue rows break each storage rule. One pass for the row rules
    and one grouped count for repeated keys."""
    title, genre = tx.byte_length("title"), tx.byte_length("genre")
    ratings, ups = tx.byte_length("ratings"), tx.byte_length("ups")
    rules = {
        "rating_fixed": ~tx.rating_in_domain("ratings", "fixed"),
        "rating_reference": ~tx.rating_in_domain("ratings", "reference"),
        "price_not_positive": ~tx.price_positive("price"),
        "title_width": title > WIDTH_LIMITS["title"],
        "genre_width": genre > WIDTH_LIMITS["genre"],
        "ratings_width": ratings > WIDTH_LIMITS["ratings"],
        "ups_width": ups > WIDTH_LIMITS["ups"],
        "key_null": F.col("ups").isNull(),
    }
    counts = catalogue.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                             for name, cond in rules.items()])
    per_rule = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in rules])))
    repeated = (catalogue.where(F.col("ups").isNotNull()).groupBy("ups")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"))
                .select(F.lit("key_repeated").alias("rule"), "rows"))
    return per_rule.unionByName(repeated)
