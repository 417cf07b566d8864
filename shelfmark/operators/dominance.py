"""Counting, for every point, the points that come earlier on one axis but later on another.

Example: a feed file is late when files of later crawls arrived before it; the number of such
files is ``count_overtaking(files, arrival, start)``. A self-join on two inequalities would
compare every pair. Instead the points sorted by the first axis are cut into dyadic blocks (sizes
1, 2, 4, ...): the points before position m are the union of at most log2(m) blocks, one per set
bit of m. Each point joins its blocks by an equi-join on (level, block), and within a block the
number of points with a larger second coordinate is a running count in descending order of that
coordinate. Work is O(n log n) and every step is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.ordering import number_rows, running_count_before


def _shr(value, bits):
    return F.call_function("shiftright", value, bits)


def count_overtaking(points: DataFrame, id_col: str, first: str, second: str) -> DataFrame:
    """(``id_col``, ``n``): per point p, the points q with first_q < first_p and
    second_q > second_p (both strict). NULL coordinates are not compared."""
    pts = points.select(id_col, first, second).where(
        F.col(first).isNotNull() & F.col(second).isNotNull())
    numbered = number_rows(pts, [first, id_col], (), "_pos")
    # m: how many points have a strictly smaller first coordinate (ties share the first slot).
    lows = numbered.groupBy(first).agg((F.min("_pos") - 1).alias("_m"))
    numbered = numbered.join(lows, first)
    levels = numbered.agg(F.max("_pos")).first()[0] or 0
    top = max(1, int(levels).bit_length())
    level = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("_lvl")
    members = numbered.select(
        F.lit(None).cast(points.schema[id_col].dataType).alias("_qid"), second, level, "_pos"
    ).select("_qid", second, "_lvl",
             _shr(F.col("_pos") - 1, F.col("_lvl")).alias("_blk"),
             F.lit(True).alias("_member"))
    queries = numbered.select(F.col(id_col).alias("_qid"), second, "_m", level).where(
        _shr(F.col("_m"), F.col("_lvl")).bitwiseAND(F.lit(1)) == 1
    ).select("_qid", second, "_lvl",
             (_shr(F.col("_m"), F.col("_lvl")) - 1).alias("_blk"),
             F.lit(False).alias("_member"))
    both = members.unionByName(queries)
    # Descending second coordinate; at a tie the query comes first, so only strictly larger count.
    counted = running_count_before(both, [F.col(second).desc(), F.col("_member").asc()],
                                   ["_lvl", "_blk"], "_member", "_above")
    per_query = (counted.where(~F.col("_member")).groupBy("_qid")
                 .agg(F.sum("_above").cast("bigint").alias("n")))
    return (pts.select(id_col).join(per_query, pts[id_col] == per_query["_qid"], "left")
            .select(id_col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
