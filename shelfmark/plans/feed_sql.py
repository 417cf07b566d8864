"""Reference SQL (DuckDB dialect) stating what the feed jobs in ``feed.py`` return.

Each constant is a complete query over the input tables registered as views under their names;
the tests run it next to the Spark job and compare the results. The SQL is written row-by-row
in spirit (windows over whole tables, correlated lookups), which is fine for small test data
and independent of the Spark plans it checks.
"""

from __future__ import annotations

from shelfmark.functions.text import (PRICE_DROP_PATTERN, TITLE_DROP_PATTERN,
                                      WHITESPACE_RUN_PATTERN, non_ascii_digit_table)

_SRC, _DST = non_ascii_digit_table()


def _ws(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{WHITESPACE_RUN_PATTERN}', ' ', 'g'), ' ')"


def _price(expr: str) -> str:
    return (f"TRY_CAST(translate(regexp_replace({expr}, '{PRICE_DROP_PATTERN}', '', 'g'), "
            f"'{_SRC}', '{_DST}') AS DOUBLE)")


def _round(expr: str) -> str:
    return f"TRY_CAST(printf('%.2f', {expr}) AS DECIMAL(7,2))"


_RATING_FIXED = """CASE {c} WHEN 'Zero' THEN '0' WHEN 'One' THEN '1' WHEN 'Two' THEN '2'
    WHEN 'Three' THEN '3' WHEN 'Four' THEN '4' WHEN 'Five' THEN '5' WHEN 'Six' THEN '6'
    WHEN 'Seven' THEN '7' ELSE CASE WHEN regexp_full_match({c}, '[0-9]') THEN {c} ELSE '8' END END"""
_RATING_REFERENCE = """CASE {c} WHEN 'Zero' THEN '0' WHEN 'One' THEN '1' WHEN 'Two' THEN '2'
    WHEN 'Three' THEN '3' WHEN 'Four' THEN '4' WHEN 'Five' THEN '5' WHEN 'Six' THEN '6'
    WHEN 'Seven' THEN '7' ELSE '8' END"""

# Feed rows with a row number that tells identical copies apart.
FEED_ROWS = """feed_rows AS MATERIALIZED (
  SELECT *, row_number() OVER () AS _rid FROM book_feed
)"""

MODES = """mode_values AS (
  SELECT source_file, 'title' AS column_name, title AS value FROM feed_rows
  UNION ALL SELECT source_file, 'genre', genre FROM feed_rows
  UNION ALL SELECT source_file, 'rating', rating FROM feed_rows
  UNION ALL SELECT source_file, 'price', price FROM feed_rows
  UNION ALL SELECT source_file, 'upc', upc FROM feed_rows
),
mode_counts AS (
  SELECT source_file, column_name, value, count(*) AS n
  FROM mode_values WHERE value IS NOT NULL GROUP BY ALL
),
modes AS (
  SELECT source_file, column_name, value AS mode_value, n AS mode_count FROM mode_counts
  QUALIFY row_number() OVER (PARTITION BY source_file, column_name ORDER BY n DESC, value) = 1
),
modes_wide AS (
  SELECT source_file,
    max(mode_value) FILTER (WHERE column_name = 'title') AS m_title,
    max(mode_value) FILTER (WHERE column_name = 'genre') AS m_genre,
    max(mode_value) FILTER (WHERE column_name = 'rating') AS m_rating,
    max(mode_value) FILTER (WHERE column_name = 'price') AS m_price,
    max(mode_value) FILTER (WHERE column_name = 'upc') AS m_upc
  FROM modes GROUP BY source_file
),
imputed AS (
  SELECT f.seq, f.crawl_id, f.source_file, f.arrived_at, f._rid,
    coalesce(f.title, w.m_title) AS title, coalesce(f.genre, w.m_genre) AS genre,
    coalesce(f.rating, w.m_rating) AS rating, coalesce(f.price, w.m_price) AS price,
    coalesce(f.upc, w.m_upc) AS upc
  FROM feed_rows f LEFT JOIN modes_wide w USING (source_file)
)"""

CLEANED = f"""cleaned AS (
  SELECT seq, crawl_id, source_file, arrived_at, _rid,
    {_ws(f"regexp_replace(title, '{TITLE_DROP_PATTERN}', '', 'g')")} AS title,
    {_ws("genre")} AS genre,
    {_ws("rating")} AS rating,
    {_price("price")} AS price,
    {_ws("upc")} AS upc,
    CASE WHEN price IS NOT NULL AND {_price("price")} IS NULL THEN 'price_unparseable' END AS reason
  FROM imputed
)"""

CONFORMED = f"""conformed AS (
  SELECT seq, crawl_id, source_file, arrived_at, _rid,
    nullif(title, '') AS title, nullif(genre, '') AS genre, nullif(rating, '') AS ratings,
    CASE WHEN {_round("price")} IS NOT NULL THEN {_round("price")} END AS price,
    nullif(upc, '') AS ups,
    coalesce(reason, CASE WHEN (price IS NOT NULL AND {_round("price")} IS NULL)
        OR strlen(nullif(title, '')) > 4000 OR strlen(nullif(genre, '')) > 75
        OR strlen(nullif(rating, '')) > 15 OR strlen(nullif(upc, '')) > 50
      THEN 'value_too_large' END) AS reason
  FROM cleaned
)"""

VALIDATED = f"""validated AS (
  SELECT seq, crawl_id, source_file, arrived_at, _rid, title, genre, ratings AS submitted,
    {_RATING_FIXED.format(c="ratings")} AS ratings, price, ups,
    coalesce(reason, CASE WHEN ups IS NULL THEN 'key_null' END,
             CASE WHEN price IS NOT NULL AND price <= 0 THEN 'price_not_positive' END) AS reason
  FROM conformed
)"""

PIPELINE = ",\n".join([FEED_ROWS, MODES, CLEANED, CONFORMED, VALIDATED])

# Fixed-policy outcome of each validated row, and the final catalogue.
OUTCOMES = """first_accepted AS (
  SELECT ups, min(seq) AS first_seq FROM validated WHERE reason IS NULL GROUP BY ups
),
outcomes AS (
  SELECT v.*, CASE
      WHEN v.reason IS NOT NULL THEN 'reject'
      WHEN c.ups IS NULL AND v.seq = fa.first_seq
           AND row_number() OVER (PARTITION BY v.seq, v.reason IS NULL ORDER BY v._rid) = 1
        THEN 'insert'
      ELSE 'update' END AS outcome
  FROM validated v
  LEFT JOIN first_accepted fa ON v.ups = fa.ups
  LEFT JOIN book_catalogue c ON v.ups = c.ups
),
winners AS (
  SELECT ups, arg_max_null(title, seq) AS title, arg_max_null(genre, seq) AS genre,
    arg_max_null(ratings, seq) AS ratings, arg_max_null(price, seq) AS price,
    min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_accepted
  FROM validated WHERE reason IS NULL GROUP BY ups
),
new_keys AS (
  SELECT w.*, (SELECT coalesce(max(store_id), 0) FROM book_catalogue)
      + row_number() OVER (ORDER BY w.first_seq) AS store_id
  FROM winners w WHERE w.ups NOT IN (SELECT ups FROM book_catalogue)
),
final_catalogue AS (
  SELECT c.store_id,
    CASE WHEN w.ups IS NULL THEN c.title ELSE w.title END AS title,
    CASE WHEN w.ups IS NULL THEN c.genre ELSE w.genre END AS genre,
    CASE WHEN w.ups IS NULL THEN c.ratings ELSE w.ratings END AS ratings,
    CASE WHEN w.ups IS NULL THEN c.price ELSE w.price END AS price,
    c.ups
  FROM book_catalogue c LEFT JOIN winners w ON c.ups = w.ups
  UNION ALL
  SELECT store_id, title, genre, ratings, price, ups FROM new_keys
)"""

# Legacy rating rules: the insert path converts words, the update path keeps them.
REFERENCE_OUTCOMES = f"""ref_pre AS (
  SELECT seq, _rid, source_file, title, genre, submitted, price, ups,
    coalesce(CASE WHEN reason IN ('price_unparseable', 'value_too_large') THEN reason END,
             CASE WHEN ups IS NULL THEN 'key_null' END) AS pre
  FROM validated
),
ref_first AS (
  SELECT ups, min((seq, _rid)) AS first_ord FROM ref_pre
  WHERE pre IS NULL AND ({_RATING_REFERENCE.format(c="submitted")}) <> '6'
    AND (price IS NULL OR price > 0)
  GROUP BY ups
),
ref_rows AS (
  SELECT p.*, (c.ups IS NOT NULL OR (f.first_ord IS NOT NULL AND (p.seq, p._rid) > f.first_ord))
      AS is_update
  FROM ref_pre p LEFT JOIN ref_first f ON p.ups = f.ups LEFT JOIN book_catalogue c ON p.ups = c.ups
),
ref_judged AS (
  SELECT *, CASE WHEN is_update THEN submitted
                 ELSE {_RATING_REFERENCE.format(c="submitted")} END AS ratings
  FROM ref_rows
),
ref_outcomes AS (
  SELECT *, coalesce(pre,
      CASE WHEN ratings IS NOT NULL AND ratings NOT IN ('0','1','2','3','4','5','7','8','9')
           THEN 'rating_domain' END,
      CASE WHEN price IS NOT NULL AND price <= 0 THEN 'price_not_positive' END) AS reason
  FROM ref_judged
),
ref_winners AS (
  SELECT ups, arg_max_null(title, (seq, _rid)) AS title, arg_max_null(genre, (seq, _rid)) AS genre,
    arg_max_null(ratings, (seq, _rid)) AS ratings, arg_max_null(price, (seq, _rid)) AS price,
    min((seq, _rid)) AS first_ord
  FROM ref_outcomes WHERE reason IS NULL GROUP BY ups
),
ref_catalogue AS (
  SELECT c.store_id,
    CASE WHEN w.ups IS NULL THEN c.title ELSE w.title END AS title,
    CASE WHEN w.ups IS NULL THEN c.genre ELSE w.genre END AS genre,
    CASE WHEN w.ups IS NULL THEN c.ratings ELSE w.ratings END AS ratings,
    CASE WHEN w.ups IS NULL THEN c.price ELSE w.price END AS price,
    c.ups
  FROM book_catalogue c LEFT JOIN ref_winners w ON c.ups = w.ups
  UNION ALL
  SELECT (SELECT coalesce(max(store_id), 0) FROM book_catalogue)
      + row_number() OVER (ORDER BY w.first_ord), w.title, w.genre, w.ratings, w.price, w.ups
  FROM ref_winners w WHERE w.ups NOT IN (SELECT ups FROM book_catalogue)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


CLEAN_FEED_RECORDS_SQL = _with(FEED_ROWS, MODES, CLEANED) + """
SELECT seq, crawl_id, source_file, title, genre, rating, price, upc, reason FROM cleaned"""

CONFORM_FEED_RECORDS_SQL = _with(FEED_ROWS, MODES, CLEANED, CONFORMED) + """
SELECT seq, source_file, title, genre, ratings, price, ups, reason FROM conformed"""

MAP_RATINGS_SQL = _with(FEED_ROWS, MODES, CLEANED, CONFORMED) + f"""
SELECT seq, ratings, {_RATING_FIXED.format(c="ratings")} AS ratings_fixed,
  {_RATING_REFERENCE.format(c="ratings")} AS ratings_reference FROM conformed"""

VALIDATE_FEED_RECORDS_SQL = _with(PIPELINE) + """
SELECT seq, source_file, ups, ratings, reason FROM validated"""

IMPUTE_MODES_SQL = _with(FEED_ROWS, MODES) + """
SELECT seq, source_file, title, genre, rating, price, upc FROM imputed"""

COLUMN_MODES_SQL = _with(FEED_ROWS, MODES) + """,
grid AS (SELECT DISTINCT source_file, c AS column_name FROM feed_rows,
         (VALUES ('title'), ('genre'), ('rating'), ('price'), ('upc')) t(c))
SELECT g.source_file, g.column_name, m.mode_value, coalesce(m.mode_count, 0) AS mode_count
FROM grid g LEFT JOIN modes m USING (source_file, column_name)"""

SANITIZE_TITLES_SQL = f"""
SELECT seq, title, regexp_replace(title, '{TITLE_DROP_PATTERN}', '', 'g') AS title_sanitized
FROM book_feed"""

NORMALIZE_WHITESPACE_SQL = f"""
SELECT seq, {_ws("title")} AS title, {_ws("genre")} AS genre, {_ws("rating")} AS rating,
  {_ws("price")} AS price, {_ws("upc")} AS upc FROM book_feed"""

PARSE_PRICES_SQL = f"""
SELECT seq, price, {_price("price")} AS price_value,
  CASE WHEN price IS NOT NULL THEN {_price("price")} IS NOT NULL END AS parseable
FROM book_feed"""

ROUND_PRICES_SQL = _with(FEED_ROWS, MODES, CLEANED) + f"""
SELECT seq, price, {_round("price")} AS price_rounded, {_round("price")} IS NULL AS too_large
FROM cleaned WHERE price IS NOT NULL"""

CHECK_POSITIVE_PRICE_SQL = _with(FEED_ROWS, MODES, CLEANED, CONFORMED) + """
SELECT seq, price, (price IS NULL OR price > 0) AS ok FROM conformed"""

CHECK_WIDTHS_SQL = _with(FEED_ROWS, MODES, CLEANED) + f"""
SELECT seq, 'title' AS column_name, strlen(title) AS byte_length FROM cleaned
  WHERE strlen(nullif(title, '')) > 4000
UNION ALL SELECT seq, 'genre', strlen(genre) FROM cleaned WHERE strlen(nullif(genre, '')) > 75
UNION ALL SELECT seq, 'rating', strlen(rating) FROM cleaned WHERE strlen(nullif(rating, '')) > 15
UNION ALL SELECT seq, 'upc', strlen(upc) FROM cleaned WHERE strlen(nullif(upc, '')) > 50
UNION ALL SELECT seq, 'price', NULL FROM cleaned WHERE price IS NOT NULL AND {_round("price")} IS NULL"""

CHECK_RATING_DOMAIN_SQL = """
SELECT store_id, ups, ratings,
  (ratings IS NULL OR ratings IN ('0','1','2','3','4','5','6','7','8','9')) AS ok_fixed,
  (ratings IS NULL OR ratings IN ('0','1','2','3','4','5','7','8','9')) AS ok_reference
FROM book_catalogue"""

CHECK_CATALOGUE_KEYS_SQL = """
SELECT ups, count(*) AS n_rows FROM book_catalogue GROUP BY ups
HAVING ups IS NULL OR count(*) > 1"""

PROFILE_FEED_COLUMNS_SQL = """
SELECT 1 AS position, 'seq' AS column_name, 'bigint' AS data_type, count(seq) AS non_null, count(*) AS total_rows FROM book_feed
UNION ALL SELECT 2, 'crawl_id', 'bigint', count(crawl_id), count(*) FROM book_feed
UNION ALL SELECT 3, 'title', 'string', count(title), count(*) FROM book_feed
UNION ALL SELECT 4, 'genre', 'string', count(genre), count(*) FROM book_feed
UNION ALL SELECT 5, 'rating', 'string', count(rating), count(*) FROM book_feed
UNION ALL SELECT 6, 'price', 'string', count(price), count(*) FROM book_feed
UNION ALL SELECT 7, 'upc', 'string', count(upc), count(*) FROM book_feed
UNION ALL SELECT 8, 'source_file', 'string', count(source_file), count(*) FROM book_feed
UNION ALL SELECT 9, 'arrived_at', 'timestamp_ntz', count(arrived_at), count(*) FROM book_feed"""

ASSIGN_BATCHES_SQL = """
WITH numbered AS (
  SELECT source_file, seq, row_number() OVER (PARTITION BY source_file ORDER BY seq) AS position
  FROM book_feed)
SELECT source_file, seq, position, (position - 1) // 100 AS batch_id FROM numbered"""

BATCH_COUNTS_SQL = """
WITH numbered AS (
  SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY seq) - 1) // 100
    AS batch_id FROM book_feed)
SELECT source_file, batch_id, count(*) AS rows FROM numbered
GROUP BY ROLLUP (source_file, batch_id)"""

DEDUPE_FEED_ROWS_SQL = "SELECT DISTINCT * FROM book_feed"

UPSERT_ROW_OUTCOMES_SQL = _with(PIPELINE, OUTCOMES) + """
SELECT seq, ups, outcome, reason FROM outcomes"""

LATEST_PER_KEY_SQL = _with(PIPELINE, OUTCOMES) + """
SELECT ups, last_seq AS seq, title, genre, ratings, price, n_accepted FROM winners"""

MERGE_UPDATE_MATCHED_SQL = _with(PIPELINE, OUTCOMES) + """
SELECT c.store_id, w.title, w.genre, w.ratings, w.price, w.ups
FROM winners w JOIN book_catalogue c ON w.ups = c.ups"""

MERGE_INSERT_UNMATCHED_SQL = _with(PIPELINE, OUTCOMES) + """
SELECT store_id, first_seq, title, genre, ratings, price, ups FROM new_keys"""

FEED_TO_CATALOGUE_LOAD_SQL = _with(PIPELINE, OUTCOMES) + """
SELECT store_id, title, genre, ratings, price, ups FROM final_catalogue"""

FEED_TO_CATALOGUE_LOAD_REFERENCE_POLICY_SQL = _with(PIPELINE, REFERENCE_OUTCOMES) + """
SELECT store_id, title, genre, ratings, price, ups FROM ref_catalogue"""

LAST_ERROR_PER_BATCH_SQL = _with(PIPELINE, REFERENCE_OUTCOMES) + """,
batched AS (
  SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY seq, _rid) - 1) // 100
    AS batch_id FROM ref_outcomes),
last_reason AS (
  SELECT source_file, batch_id, arg_max_null(reason, (seq, _rid)) AS last_reason FROM batched
  WHERE reason IN ('key_null', 'rating_domain', 'price_not_positive') GROUP BY ALL)
SELECT b.source_file, b.seq, b.batch_id, b.reason,
  CASE WHEN b.reason IN ('key_null', 'rating_domain', 'price_not_positive') THEN l.last_reason
       ELSE b.reason END AS batch_reason
FROM batched b LEFT JOIN last_reason l USING (source_file, batch_id)
WHERE b.reason IS NOT NULL"""

CATALOGUE_KPIS_BY_GENRE_SQL = """
SELECT genre, count(*) AS books, min(price) AS min_price, max(price) AS max_price,
  CAST(sum(price) AS DECIMAL(17,2)) AS total_price,
  count(*) FILTER (WHERE ratings IN ('4', '5')) AS rated_4_or_5
FROM book_catalogue GROUP BY genre"""

LOADED_GENRE_KPIS_SQL = _with(PIPELINE, OUTCOMES) + """
SELECT genre, count(*) AS books, min(price) AS min_price, max(price) AS max_price,
  CAST(sum(price) AS DECIMAL(17,2)) AS total_price,
  count(*) FILTER (WHERE ratings IN ('4', '5')) AS rated_4_or_5
FROM final_catalogue GROUP BY genre"""

GENRE_RATING_DISTRIBUTION_SQL = """
SELECT genre, ratings, count(*) AS books,
  count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share
FROM book_catalogue GROUP BY genre, ratings"""

LOAD_HISTORY_REPORT_SQL = """
SELECT strftime(insert_time, '%Y-%m') AS month, count(*) AS loads,
  count(*) FILTER (WHERE total_rows IS NULL) AS legacy_loads,
  coalesce(sum(rows_inserted) FILTER (WHERE total_rows IS NOT NULL), 0) AS rows_inserted,
  coalesce(sum(rows_updated) FILTER (WHERE total_rows IS NOT NULL), 0) AS rows_updated,
  coalesce(sum(rows_rejected) FILTER (WHERE total_rows IS NOT NULL), 0) AS rows_rejected,
  max(CASE WHEN total_rows IS NULL THEN rows_inserted ELSE total_rows END) AS max_total_rows
FROM load_audit GROUP BY 1"""

DEAD_LETTER_BACKLOG_SQL = """
SELECT CASE WHEN error_message IS NULL THEN 'repaired'
            ELSE trim(split_part(error_message, ':', 1)) END AS reason,
  count(*) AS rows, count(DISTINCT ups) AS distinct_keys,
  min(error_date) AS oldest, max(error_date) AS newest
FROM load_errors GROUP BY 1"""

READ_DEAD_LETTERS_SQL = """
SELECT row_number() OVER (ORDER BY error_id) AS position, title, genre, ratings, price, ups
FROM load_errors"""

CLEAR_DEAD_LETTERS_SQL = """
SELECT count(*) AS rows_removed, max(error_id) AS max_error_id FROM load_errors"""

REJECT_REASON_SUMMARY_SQL = _with(PIPELINE) + """
SELECT source_file, reason, count(*) AS rejected,
  (SELECT count(*) FROM validated a WHERE a.source_file = v.source_file AND a.reason IS NULL)
    AS accepted_in_file
FROM validated v WHERE reason IS NOT NULL GROUP BY source_file, reason"""

DUPLICATE_KEY_REPORT_SQL = _with(PIPELINE) + """
SELECT ups, count(*) AS n_accepted, count(DISTINCT source_file) AS n_files,
  count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM validated WHERE reason IS NULL GROUP BY ups HAVING count(*) >= 2"""

PRICE_CHANGES_SQL = _with(PIPELINE) + """,
per_file AS (
  SELECT ups, source_file, arg_max_null(price, seq) AS new_price, min(seq) AS first_seq
  FROM validated WHERE reason IS NULL GROUP BY ups, source_file),
chained AS (
  SELECT *, lag(new_price) OVER (PARTITION BY ups ORDER BY first_seq) AS old_price,
    row_number() OVER (PARTITION BY ups ORDER BY first_seq) AS n
  FROM per_file)
SELECT ups, source_file, old_price, new_price FROM chained
WHERE n > 1 AND old_price IS DISTINCT FROM new_price"""

NEW_BOOKS_PER_CRAWL_SQL = _with(PIPELINE) + """,
firsts AS (
  SELECT ups, arg_min_null(source_file, seq) AS source_file FROM validated
  WHERE reason IS NULL GROUP BY ups),
new_keys AS (
  SELECT source_file, count(*) AS new_keys FROM firsts
  WHERE ups NOT IN (SELECT ups FROM book_catalogue) GROUP BY source_file)
SELECT v.source_file, min(v.crawl_id) AS crawl_id,
  count(*) FILTER (WHERE v.reason IS NULL) AS accepted_rows,
  coalesce(any_value(n.new_keys), 0) AS new_keys
FROM validated v LEFT JOIN new_keys n USING (source_file) GROUP BY v.source_file"""

BOOKS_ABSENT_FROM_FEED_SQL = _with(PIPELINE) + """
SELECT store_id, ups, title FROM book_catalogue
WHERE ups NOT IN (SELECT ups FROM validated WHERE reason IS NULL AND ups IS NOT NULL)"""

CATALOGUE_CHANGES_SQL = _with(PIPELINE, OUTCOMES) + """
SELECT f.ups, f.store_id, CASE
    WHEN c.ups IS NULL THEN 'inserted'
    WHEN w.ups IS NULL THEN 'untouched'
    WHEN f.title IS NOT DISTINCT FROM c.title AND f.genre IS NOT DISTINCT FROM c.genre
     AND f.ratings IS NOT DISTINCT FROM c.ratings AND f.price IS NOT DISTINCT FROM c.price
      THEN 'rewritten'
    ELSE 'changed' END AS change
FROM final_catalogue f LEFT JOIN book_catalogue c ON f.ups = c.ups
LEFT JOIN winners w ON f.ups = w.ups"""

CLEANING_CHANGES_REPORT_SQL = _with(FEED_ROWS, MODES, CLEANED) + """,
pairs AS (
  SELECT f.source_file, 'title' AS column_name, f.title AS raw, c.title AS cleaned
    FROM feed_rows f JOIN cleaned c USING (_rid)
  UNION ALL SELECT f.source_file, 'genre', f.genre, c.genre FROM feed_rows f JOIN cleaned c USING (_rid)
  UNION ALL SELECT f.source_file, 'rating', f.rating, c.rating FROM feed_rows f JOIN cleaned c USING (_rid)
  UNION ALL SELECT f.source_file, 'upc', f.upc, c.upc FROM feed_rows f JOIN cleaned c USING (_rid))
SELECT source_file, column_name,
  count(*) FILTER (WHERE raw IS NULL AND cleaned IS NOT NULL) AS imputed,
  count(*) FILTER (WHERE raw IS NOT NULL AND raw <> cleaned) AS altered,
  count(*) FILTER (WHERE raw IS NOT NULL AND cleaned = '') AS emptied
FROM pairs GROUP BY source_file, column_name"""

LATE_FILE_REPORT_SQL = """
WITH files AS (
  SELECT f.source_file, min(f.crawl_id) AS crawl_id, max(f.arrived_at) AS arrived_at,
    any_value(c.started_at) AS started_at
  FROM book_feed f JOIN crawl_runs c ON c.crawl_id = f.crawl_id
  GROUP BY f.source_file)
SELECT a.source_file, a.crawl_id, a.arrived_at, count(*) AS overtaken_by
FROM files a JOIN files b ON b.started_at > a.started_at AND b.arrived_at < a.arrived_at
GROUP BY a.source_file, a.crawl_id, a.arrived_at"""

RETRY_DEAD_LETTERS_SQL = """
WITH replay AS (
  SELECT *, nullif(title, '') AS t, nullif(genre, '') AS g, nullif(ratings, '') AS r,
    nullif(ups, '') AS k
  FROM load_errors
  WHERE error_message IS NULL OR NOT (starts_with(error_message, 'extract_failed')
    OR starts_with(error_message, 'price_unparseable') OR starts_with(error_message, 'value_too_large'))),
judged AS (
  SELECT *, coalesce(
      CASE WHEN strlen(t) > 4000 OR strlen(g) > 75 OR strlen(r) > 15 OR strlen(k) > 50
           THEN 'value_too_large' END,
      CASE WHEN k IS NULL THEN 'key_null' END,
      CASE WHEN price IS NOT NULL AND price <= 0 THEN 'price_not_positive' END) AS reason
  FROM replay)
SELECT error_id, title, genre, ratings, price, ups, error_message, error_date FROM load_errors
WHERE error_id NOT IN (SELECT error_id FROM replay)
UNION ALL
SELECT error_id, t, g, r, price, k, reason, error_date FROM judged WHERE reason IS NOT NULL"""

SCAN_LISTING_PAGES_SQL = r"""
WITH listed AS (
  SELECT f.crawl_id, f.fetch_id, f.status,
    TRY_CAST(regexp_extract(substr(f.url, length(c.base_url) + 1),
                            '^catalogue/page-([1-9][0-9]*)\.html$', 1) AS INTEGER) AS page_num
  FROM page_fetches f JOIN crawl_runs c USING (crawl_id)
  WHERE starts_with(f.url, c.base_url)
    AND regexp_matches(substr(f.url, length(c.base_url) + 1), '^catalogue/page-[1-9][0-9]*\.html$')),
best AS (
  SELECT crawl_id, page_num, max(fetch_id) AS fetch_id, arg_max(status, fetch_id) AS status
  FROM listed WHERE page_num IS NOT NULL GROUP BY crawl_id, page_num),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY page_num) AS rn
  FROM best WHERE status = 200)
SELECT crawl_id, page_num, fetch_id FROM ok WHERE rn = page_num"""

# Every stored failure replayed by the legacy rules, in error_id order: the rows rejected again.
RETRY_DEAD_LETTERS_REFERENCE_POLICY_SQL = f"""
WITH replay AS (
  SELECT error_id, nullif(title, '') AS title, nullif(genre, '') AS genre,
    nullif(ratings, '') AS submitted, price, nullif(ups, '') AS ups
  FROM load_errors),
pre AS (
  SELECT *, coalesce(
      CASE WHEN strlen(title) > 4000 OR strlen(genre) > 75 OR strlen(submitted) > 15
                OR strlen(ups) > 50 THEN 'value_too_large' END,
      CASE WHEN ups IS NULL THEN 'key_null' END) AS pre
  FROM replay),
first_insert AS (
  SELECT ups, min(error_id) AS first_id FROM pre
  WHERE pre IS NULL AND ({_RATING_REFERENCE.format(c="submitted")}) <> '6'
    AND (price IS NULL OR price > 0)
  GROUP BY ups),
judged AS (
  SELECT p.*, CASE WHEN c.ups IS NOT NULL OR (f.first_id IS NOT NULL AND p.error_id > f.first_id)
                   THEN submitted ELSE {_RATING_REFERENCE.format(c="submitted")} END AS stored
  FROM pre p LEFT JOIN first_insert f ON p.ups = f.ups LEFT JOIN book_catalogue c ON p.ups = c.ups)
SELECT error_id, title, genre, submitted AS ratings, price, ups, reason FROM (
  SELECT *, coalesce(pre,
      CASE WHEN stored IS NOT NULL AND stored NOT IN ('0','1','2','3','4','5','7','8','9')
           THEN 'rating_domain' END,
      CASE WHEN price IS NOT NULL AND price <= 0 THEN 'price_not_positive' END) AS reason
  FROM judged)
WHERE reason IS NOT NULL"""

CATALOGUE_RULE_VIOLATIONS_SQL = """
SELECT 'rating_fixed' AS rule, count(*) FILTER (WHERE ratings IS NOT NULL
    AND ratings NOT IN ('0','1','2','3','4','5','6','7','8','9')) AS rows FROM book_catalogue
UNION ALL SELECT 'rating_reference', count(*) FILTER (WHERE ratings IS NOT NULL
    AND ratings NOT IN ('0','1','2','3','4','5','7','8','9')) FROM book_catalogue
UNION ALL SELECT 'price_not_positive', count(*) FILTER (WHERE price <= 0) FROM book_catalogue
UNION ALL SELECT 'title_width', count(*) FILTER (WHERE strlen(title) > 4000) FROM book_catalogue
UNION ALL SELECT 'genre_width', count(*) FILTER (WHERE strlen(genre) > 75) FROM book_catalogue
UNION ALL SELECT 'ratings_width', count(*) FILTER (WHERE strlen(ratings) > 15) FROM book_catalogue
UNION ALL SELECT 'ups_width', count(*) FILTER (WHERE strlen(ups) > 50) FROM book_catalogue
UNION ALL SELECT 'key_null', count(*) FILTER (WHERE ups IS NULL) FROM book_catalogue
UNION ALL SELECT 'key_repeated', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM book_catalogue WHERE ups IS NOT NULL GROUP BY ups HAVING count(*) > 1)"""
