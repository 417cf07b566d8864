"""Dead-letter replay on rows written by the test."""

from datetime import datetime

import pytest

from shelfmark.plans import feed
from shelfmark.schemas import DEAD_LETTERS


@pytest.mark.parametrize("job", [feed.retry_dead_letters, feed.retry_dead_letters_reference_policy])
def test_rows_that_fail_again_keep_their_stored_text(spark, data_root, tmp_path, job):
    for name in ("book_catalogue", "load_audit"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    row = {"error_id": 7, "title": "", "genre": "Poetry", "ratings": "", "price": None, "ups": "",
           "error_message": "key_null", "error_date": datetime(2024, 1, 2)}
    spark.createDataFrame([tuple(row[f.name] for f in DEAD_LETTERS.fields)], DEAD_LETTERS).write.parquet(
        f"{tmp_path}/load_errors.parquet")
    found = job(spark, str(tmp_path)).collect()
    assert [(r.error_id, r.title, r.genre, r.ratings, r.ups) for r in found] == [(7, "", "Poetry", "", "")]
