"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash. A document's virtual finish time is the number of
words its source has sent by then, divided by the source's target. All documents are put in order
of finish time and taken until the budget is used. A source that is short of its target sends its
documents again, up to three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.common import table
from shelfmark.session import materialize

MAX_REPEATS = 3
SLICES = 4096  # parts of each running total; every part is summed on its own


def source_targets(sizes: DataFrame, weights=(1, 2, 3)) -> DataFrame:
    """source, source_size and target; ``sizes`` has source and size.

    Sources in code-point order (NULL last) weigh 1, 2, 3, repeating. They share all words, but none
    gets more than three times its own size; the excess goes to the others by weight.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                      % len(weights) + 1).cast("int"))
    sources = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                          .withColumn("weight", w))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.col("source_size") * MAX_REPEATS
    while total:
        over = full <= F.col("weight") * level
        used, rest = sources.agg(F.sum(F.when(over, full).otherwise(0)),
                                 F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        new = (total - used) / rest if rest else level
        if new <= level:
            break
        level = new
    return sources.select("source", "source_size",
                          F.least(full.cast("double"), F.col("weight") * level).alias("target"))


def running_total(df: DataFrame, group: list[str], part: str, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row. ``part`` numbers slices that rise with
    ``order``, so a large group is summed in many tasks."""
    totals = df.groupBy(*group, part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in [*group, part]],
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(*group, part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = df.withColumn("_within", F.sum(value).over(within))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, part]]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return (rows.join(totals, cond).withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_before", "_within", *[f"_{c}" for c in [*group, part]]))


def mix(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target, taken and text_key of every document.

    ``taken`` counts words with repeats: 0 to 3 times the document's size. A NULL or empty text has
    size 0 and takes nothing. Repeated rows count each. The order depends only on the rows, so a
    rerun takes the same documents. An empty table gives an empty result.
    """
    sizes = materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("bigint").alias("size"), F.xxhash64("doc_id", "text").alias("text_key")))
    targets = materialize(source_targets(sizes))
    one = (sizes.withColumn("turn", F.xxhash64("text_key", F.lit(17)))
           .withColumn("slice", F.pmod(F.shiftrightunsigned("turn", 40), F.lit(1 << 24)) % SLICES)
           .withColumn("turn", F.struct("slice", "turn")))
    summed = running_total(one, ["source"], "slice", ["turn", "doc_id", "size"], "size", "sent")
    summed = summed.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    finish = ((F.col("sent") + F.col("round") * F.col("source_size")) / F.col("target"))
    copies = (summed.where("size > 0 and target > 0")
              .select("text_key", "doc_id", "source", "size", "sent", "source_size", "target",
                      F.explode(F.array(*[F.lit(i) for i in range(MAX_REPEATS)])).alias("round"))
              .withColumn("finish", finish).withColumn("part", F.floor(F.col("finish") * SLICES)))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    queue = running_total(copies.withColumn("all", F.lit(0)), ["all"], "part",
                          ["finish", "source", "text_key", "round"], "size", "used")
    taken = (queue.where(F.col("used") <= budget + 0.5)
             .groupBy("text_key", "doc_id", "source", "size", "sent").agg(F.sum("size").alias("taken"))
             .select(*[F.col(c).alias(f"t_{c}") for c in ("text_key", "source", "sent")], "taken"))
    return (summed.join(taken, (F.col("text_key") == F.col("t_text_key")) & (F.col("sent") == F.col("t_sent"))
                        & F.col("source").eqNullSafe(F.col("t_source")) & (F.col("size") > 0), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "text_key"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
