import os

import pytest


@pytest.fixture()
def make(spark):
    """Build a small table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.01")
