"""Prepare a training corpus: drop poor texts, near duplicates, repeated passages and benchmark
leaks, then mix the sources.

Every stage takes (spark, docs, data_dir). All but the last return the columns of ``docs``, whatever they are
called. Empty tables stay empty. NULL and empty texts are no duplicates, hold no passages and leak nothing.
A row goes by its id and text together, as ids may be missing or shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import decontaminate, mixing, near_duplicates, quality, repeated_text
from shelfmark.llm.common import table
from shelfmark.session import materialize

MIN_REPEAT_BYTES = 250  # about 45 words


def row_key() -> Column:
    """One number for a row's id and text."""
    return F.xxhash64("doc_id", "text")


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one (``others``), where no name can clash with a stage's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(0).alias("none")])).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` as they were before ``packed``."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. NULL and empty texts get its fixed score; repeated rows
    share their fate."""
    model = quality.train_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return unpacked(quality.score_quality(packed(docs), model).where("quality_score >= 0.5"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class, that with the smallest doc_id. Documents without a
    doc_id are kept. Of repeated rows, one stays.

    Only the keys of documents with duplicates are joined to the texts, and only one text of each class is
    looked through for repeated rows.
    """
    keyed = packed(docs).where("doc_id is not null").withColumn("_key", row_key())
    classes = near_duplicates.duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"))
    grouped = materialize(classes.where("class_size > 1").select(F.col("doc_id").alias("_key"), "class_id").distinct())
    first = materialize(keyed.select("doc_id", "_key").join(grouped, "_key").groupBy("class_id")
                        .agg(F.min(F.struct("doc_id", "_key")).alias("one")).select("one._key"))
    alone = keyed.join(grouped.select("_key"), "_key", "left_anti")
    chosen = keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"])
    return unpacked(alone.unionByName(chosen), docs.columns).unionByName(docs.where("doc_id is null"))


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they repeat or share. Repeated rows repeat each other."""
    cut = repeated_text.cut_repeats(packed(docs), MIN_REPEAT_BYTES)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.text")).otherwise(F.col("text"))
    return unpacked(cut.withColumn("text", text), docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage. Others with the id of a leaking document stay."""
    keyed = packed(docs).withColumn("_key", row_key())
    leaks = decontaminate.find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    found = materialize(leaks.select(F.col("doc_id").alias("_key")).distinct())
    return unpacked(keyed.join(found, "_key", "left_anti"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with their text and how many words it takes of each (``taken``, up to
    three times ``size``). Documents without words are never taken; repeated rows count each."""
    mixed = mixing.mix(docs).where("taken > 0")
    texts = docs.select(row_key().alias("text_key"), "text").dropDuplicates(["text_key"])
    return mixed.join(texts, "text_key").drop("text_key")


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each), ("repeated passages", cut_passages),
          ("benchmark leaks", drop_leaks), ("mixing", mix_sources)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
