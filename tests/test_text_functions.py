"""Scalar cleaning rules on hand-made values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import text as tx


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,title,other", [
    ("It's Late: Part #2 (Vol. 1)", "Its Late Part #2 (Vol. 1)", "It's Late: Part #2 (Vol. 1)"),
    (" Café  Noir ", "Caf Noir", "Café Noir"),
    ("Salt & Stone", "Salt Stone", "Salt & Stone"),
    ("A\tB", "AB", "A B"),
    ("Well-Known", "WellKnown", "Well-Known"),
    ("日本語", "", "日本語"),
    (" x y　\x1c", "xy", "x y"),
    ("٣ kings", "٣ kings", "٣ kings"),
])
def test_title_and_whitespace(spark, raw, title, other):
    assert one(spark, lambda c: tx.normalize_whitespace(tx.sanitize_title(c)), raw) == title
    assert one(spark, tx.normalize_whitespace, raw) == other


@pytest.mark.parametrize("raw,price,reason", [
    ("£51.77", 51.77, None), ("Â£51.77", 51.77, None), ("-£5.00", 5.00, None),
    ("£1,234.50", 1234.50, None), ("12,50 €", 1250.00, None), ("Rs. 5", 0.50, None),
    ("£2.675", 2.67, None), ("£0.004", 0.00, None), ("£100000", None, "too_large"),
    ("free", None, "unparseable"), ("1.2.3", None, "unparseable"), ("", None, "unparseable"),
    ("£١٢.٥٠", 12.50, None), ("£0.125", 0.12, None), ("£99999.995", 99999.99, None),
])
def test_price_parse_and_round(spark, raw, price, reason):
    parsed = one(spark, tx.parse_price, raw)
    if reason == "unparseable":
        assert parsed is None
        return
    rounded = one(spark, tx.round_price, parsed, "double")
    too_large = one(spark, tx.price_too_large, parsed, "double")
    if reason == "too_large":
        assert rounded is None and too_large
    else:
        assert float(rounded) == pytest.approx(price) and not too_large


@pytest.mark.parametrize("raw,fixed,ref", [
    ("Zero", "0", "0"), ("Three", "3", "3"), ("Six", "6", "6"), ("Seven", "7", "7"),
    ("three", "8", "8"), ("FIVE", "8", "8"), ("3", "3", "8"), ("9", "9", "8"), (None, "8", "8"),
    ("Nine", "8", "8"), ("12", "8", "8"), (" 4", "8", "8"),
])
def test_rating_maps(spark, raw, fixed, ref):
    assert one(spark, tx.map_rating_fixed, raw) == fixed
    assert one(spark, tx.map_rating_reference, raw) == ref


def test_rating_domains(spark):
    assert one(spark, lambda c: tx.rating_in_domain(c, "reference"), "6") is False
    assert one(spark, lambda c: tx.rating_in_domain(c, "fixed"), "6") is True
    assert one(spark, lambda c: tx.rating_in_domain(c, "fixed"), None) is True


def test_byte_widths(spark):
    assert one(spark, tx.byte_length, "a" * 75) == 75
    assert one(spark, tx.byte_length, "é" * 38) == 76
