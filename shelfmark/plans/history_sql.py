"""Reference SQL (DuckDB) for the jobs of ``history``; used by the tests."""

from shelfmark.plans.feed_sql import PIPELINE

_DATED = f"""WITH {PIPELINE},
dated AS (
  SELECT v.*, c.started_at, c.base_url AS site
  FROM validated v JOIN crawl_runs c USING (crawl_id) WHERE v.reason IS NULL)"""

_VERSIONS = """
states AS (
  SELECT ups, title, genre, ratings, price, started_at FROM {rows}
  QUALIFY row_number() OVER (PARTITION BY ups, started_at ORDER BY seq DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w AS k, (title, genre, ratings, price) IS DISTINCT FROM lag((title, genre, ratings, price)) OVER w
      AS changed
  FROM states WINDOW w AS (PARTITION BY ups ORDER BY started_at)),
numbered AS (
  SELECT *, sum((changed OR k = 1)::int) OVER (PARTITION BY ups ORDER BY started_at) AS version FROM marked),
versions AS (
  SELECT ups, any_value(title) AS title, any_value(genre) AS genre, any_value(ratings) AS ratings,
    any_value(price) AS price, min(started_at) AS valid_from, max(started_at) AS last_seen,
    lead(min(started_at)) OVER (PARTITION BY ups ORDER BY min(started_at)) AS valid_to
  FROM numbered GROUP BY ups, version)"""

_MISREAD = """
priced AS (
  SELECT DISTINCT ON (v.seq) v.seq, v.source_file, v.ups, f.price AS raw_price, v.price
  FROM validated v JOIN feed_rows f USING (_rid) WHERE v.reason IS NULL AND v.price IS NOT NULL),
usual AS (
  SELECT ups, price AS usual_price FROM (
    SELECT ups, price, row_number() OVER (PARTITION BY ups ORDER BY price) AS k, count(*) OVER (PARTITION BY ups) AS n FROM priced)
  WHERE k = (n + 1) // 2),
misread AS (
  SELECT seq, source_file, ups, raw_price, price, usual_price FROM priced JOIN usual USING (ups)
  WHERE price >= 10 * usual_price OR 10 * price <= usual_price)"""

CATALOGUE_HISTORY_SQL = _DATED + "," + _VERSIONS.format(rows="dated") + """
SELECT ups, title, genre, ratings, price, valid_from, last_seen, valid_to FROM versions"""

OFFERS_BY_SITE_SQL = _DATED + """,
offers AS (
  SELECT ups, site, price, started_at AS seen_at FROM dated
  QUALIFY row_number() OVER (PARTITION BY ups, site ORDER BY started_at DESC, seq DESC) = 1)
SELECT ups, site, price, seen_at, count(*) OVER w AS sites, coalesce(price = min(price) OVER w, false) AS cheapest
FROM offers WINDOW w AS (PARTITION BY ups)"""

MISREAD_PRICE_REPORT_SQL = f"WITH {PIPELINE}," + _MISREAD + " SELECT * FROM misread"

SUPERSEDED_DEAD_LETTERS_SQL = _DATED + """,
newest AS (SELECT ups, max(started_at) AS newest_crawl FROM dated GROUP BY ups)
SELECT e.error_id, e.ups, e.error_date, n.newest_crawl, coalesce(n.newest_crawl > e.error_date, false) AS superseded
FROM load_errors e LEFT JOIN newest n ON e.ups = n.ups"""

# One row for each book and month, which only suits small data.
GENRE_PRICE_INDEX_SQL = _DATED + "," + _MISREAD + """,
fine AS (SELECT * FROM dated WHERE seq NOT IN (SELECT seq FROM misread)),""" + _VERSIONS.format(rows="fine") + """,
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH)) AS month
  FROM versions),
held AS (
  SELECT ups, month, genre, price FROM months JOIN versions ON valid_from < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY ups, month ORDER BY valid_from DESC) = 1),
compared AS (
  SELECT *, lag(price) OVER (PARTITION BY ups ORDER BY month) AS old FROM held),
monthly AS (
  SELECT genre, month, count(*) FILTER (WHERE price IS NOT NULL AND old IS NOT NULL) AS matched,
    coalesce(exp(avg(ln(price::DOUBLE / old::DOUBLE)) FILTER (WHERE price IS NOT NULL AND old IS NOT NULL)), 1) AS price_change
  FROM compared GROUP BY genre, month),
grid AS (
  SELECT genre, months.month FROM (SELECT genre, min(month) AS first FROM held GROUP BY genre) g JOIN months ON months.month >= g.first),
filled AS (
  SELECT g.genre, g.month, coalesce(m.matched, 0) AS matched, coalesce(m.price_change, 1) AS price_change
  FROM grid g LEFT JOIN monthly m ON g.genre IS NOT DISTINCT FROM m.genre AND g.month = m.month)
SELECT genre, month::DATE AS month, matched, price_change,
  100 * exp(sum(CASE WHEN k > 1 THEN ln(price_change) ELSE 0 END) OVER (PARTITION BY genre ORDER BY month)) AS price_index
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY month) AS k FROM filled)"""
