"""The jobs over feed history compared with their reference SQL."""

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from shelfmark.plans import history, history_sql

PAIRS = {
    "catalogue_history": (history.catalogue_history, history_sql.CATALOGUE_HISTORY_SQL),
    "offers_by_site": (history.offers_by_site, history_sql.OFFERS_BY_SITE_SQL),
    "misread_price_report": (history.misread_price_report, history_sql.MISREAD_PRICE_REPORT_SQL),
    "superseded_dead_letters": (history.superseded_dead_letters, history_sql.SUPERSEDED_DEAD_LETTERS_SQL),
    "genre_price_index": (history.genre_price_index, history_sql.GENRE_PRICE_INDEX_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, name):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/sf0.01"
    found = rows_of_spark(job(spark, data_dir))
    problem = diff(found, rows_of_duck(duck(data_dir), sql))
    assert found and not problem, problem
