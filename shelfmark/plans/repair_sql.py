"""Reference SQL (DuckDB) for the jobs of ``repair`` that need no page parsing; used by the tests."""

from shelfmark.plans.feed_sql import PIPELINE

_FIELD = """
SELECT l.ups, '{c}' AS field, l.{c}::VARCHAR AS stored_value,
  CASE WHEN o.ups IS NOT NULL THEN o.{c} ELSE c.{c} END::VARCHAR AS own_value
FROM stored l LEFT JOIN (
  SELECT ups, {c} FROM delivered WHERE {raw} IS NOT NULL AND raw_upc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ups ORDER BY seq DESC) = 1) o ON o.ups = l.ups
LEFT JOIN book_catalogue c ON c.ups = l.ups
WHERE (l.{raw} IS NULL OR l.raw_upc IS NULL)
  AND l.{c} IS DISTINCT FROM CASE WHEN o.ups IS NOT NULL THEN o.{c} ELSE c.{c} END"""

RESTORE_IMPUTED_VALUES_SQL = f"""WITH {PIPELINE},
delivered AS (
  SELECT v.seq, v.ups, v.title, v.genre, v.ratings, v.price, f.title AS raw_title, f.genre AS raw_genre,
    f.rating AS raw_rating, f.price AS raw_price, f.upc AS raw_upc
  FROM validated v JOIN feed_rows f USING (_rid) WHERE v.reason IS NULL),
stored AS (
  SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY ups ORDER BY seq DESC) = 1)""" + " UNION ALL ".join(
    _FIELD.format(c=c, raw=raw) for c, raw in
    (("title", "raw_title"), ("genre", "raw_genre"), ("ratings", "raw_rating"), ("price", "raw_price")))
