"""Readers for the input tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.schemas import TABLE_SCHEMAS

ROW_ID = "_rid"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; declared tables are read with their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each physical row with an id that tells identical copies apart.

    Must be applied right on top of a scan: file splits are fixed for a given input, so the ids
    are the same whenever a branch of the plan, or a retried task, reads the input again.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with a per-row id (see ``with_row_id``)."""
    return with_row_id(read_table(spark, data_dir, "book_feed"))
