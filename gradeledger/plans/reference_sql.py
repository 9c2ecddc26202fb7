"""Reference SQL (DuckDB dialect) stating what the sales jobs return.

Each constant is a complete query over views named after the tables
(``watchlist``, ``search_pages``, ``stored_sales``).  The tests run them in
DuckDB over the same Parquet files and compare with the Spark jobs.
"""

# Unicode white space, as a dynamic language's str.split() sees it.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

SCAN_CTES = rf"""
WITH usable AS (
  SELECT *, row_number() OVER (PARTITION BY query_idx, page ORDER BY fetched_at, body) AS rn
  FROM search_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
best AS (
  SELECT query_idx, page, url, query, fetched_at, body,
         coalesce(json_array_length(body, '$.hits'), 0) AS n_hits,
         coalesce(TRY_CAST(json_extract_string(body, '$.totalHits') AS BIGINT), 0) AS total_hits
  FROM usable WHERE rn = 1
),
keys AS (
  SELECT sheet_row AS query_idx, Queries AS raw_query,
         coalesce(regexp_replace(regexp_replace(Queries, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', '_', 'g'), '') AS query_key,
         coalesce(Tier, '') AS tier
  FROM watchlist
),
keyed AS (SELECT * FROM keys WHERE query_key <> ''),
gaps AS (
  SELECT c.query_idx, min(c.page) AS gap
  FROM (SELECT query_idx, page + 1 AS page FROM best UNION SELECT query_idx, 0 FROM best) c
  LEFT JOIN best b ON b.query_idx = c.query_idx AND b.page = c.page
  WHERE b.page IS NULL GROUP BY c.query_idx
),
terminal AS (
  SELECT query_idx, min(page) AS tpage FROM best
  WHERE n_hits < 50 OR page >= ceil(total_hits / 50.0) GROUP BY query_idx
),
stops AS (
  SELECT g.query_idx, least(g.gap, coalesce(t.tpage, g.gap)) AS stop_page
  FROM gaps g LEFT JOIN terminal t USING (query_idx)
),
kept AS (
  SELECT b.* FROM best b JOIN stops s USING (query_idx) WHERE b.page <= s.stop_page
),
hits_raw AS (
  SELECT k.query_idx, k.page, k.url, k.fetched_at, p.pos,
         json_extract(k.body, '$.hits[' || p.pos || ']') AS hit
  FROM kept k, LATERAL (SELECT unnest(range(k.n_hits::BIGINT)) AS pos) p
),
hits AS (
  SELECT *, page * 50 + pos AS seq,
         json_type(hit, '$.itemId') AS id_type,
         json_extract_string(hit, '$.itemId') AS id_text
  FROM hits_raw WHERE json_type(hit) = 'OBJECT'
),
keyed_hits AS (
  SELECT h.*, kq.query_key, kq.tier,
         CASE WHEN id_type IS NULL OR id_type = 'NULL' THEN NULL
              WHEN id_type = 'VARCHAR' AND id_text = '' THEN NULL
              WHEN id_type = 'BOOLEAN' AND id_text = 'false' THEN NULL
              WHEN id_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(id_text AS DOUBLE) = 0 THEN NULL
              ELSE id_text END AS item_id
  FROM hits h JOIN keyed kq USING (query_idx)
),
stored_counts AS (
  SELECT lower(search_query) AS fold, count(*) AS n FROM stored_sales GROUP BY 1
),
gate AS (
  SELECT kq.query_idx, kq.query_key, kq.tier, b.total_hits, coalesce(c.n, 0) AS stored_count,
         coalesce(c.n, 0) < b.total_hits AS stale
  FROM keyed kq JOIN best b ON b.query_idx = kq.query_idx AND b.page = 0
  LEFT JOIN stored_counts c ON c.fold = lower(kq.query_key)
),
stored_keys AS (SELECT DISTINCT lower(itemId) AS key FROM stored_sales),
cand AS (
  SELECT h.*, lower(h.item_id) AS key FROM keyed_hits h JOIN gate g USING (query_idx) WHERE g.stale
),
known_stop AS (
  SELECT c.query_idx, min(c.seq) AS stop_seq FROM cand c JOIN stored_keys s USING (key) GROUP BY 1
),
daily_cand AS (
  SELECT c.* FROM cand c LEFT JOIN known_stop k USING (query_idx)
  WHERE k.stop_seq IS NULL OR c.seq < k.stop_seq
)
"""

BACKFILL_APPENDS = SCAN_CTES + """
SELECT item_id AS itemId, query_idx, page, pos, query_key AS search_query, tier
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.key ORDER BY c.query_idx, c.seq) AS w
  FROM cand c WHERE c.key IS NOT NULL AND c.key NOT IN (SELECT key FROM stored_keys)
) WHERE w = 1
"""

DAILY_APPENDS = SCAN_CTES + """
SELECT item_id AS itemId, query_idx, page, pos, query_key AS search_query, tier
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.key ORDER BY c.query_idx, c.seq) AS w
  FROM daily_cand c WHERE c.key IS NOT NULL AND c.key NOT IN (SELECT key FROM stored_keys)
) WHERE w = 1
"""

BACKFILL_OUTCOMES_PER_QUERY = SCAN_CTES + """
, classified AS (
  SELECT c.query_idx,
         CASE WHEN c.key IS NULL THEN 'error'
              WHEN c.key IN (SELECT key FROM stored_keys) THEN 'duplicate'
              WHEN row_number() OVER (PARTITION BY c.key ORDER BY c.query_idx, c.seq) = 1 THEN 'inserted'
              ELSE 'duplicate' END AS outcome
  FROM cand c
)
SELECT g.query_idx,
       count(c.outcome) AS fetched,
       count(CASE WHEN c.outcome = 'inserted' THEN 1 END) AS inserted,
       count(CASE WHEN c.outcome = 'duplicate' THEN 1 END) AS duplicates,
       count(CASE WHEN c.outcome = 'error' THEN 1 END) AS errors
FROM gate g LEFT JOIN classified c USING (query_idx)
WHERE g.stale GROUP BY g.query_idx
"""

STALE_QUERIES = SCAN_CTES + """
SELECT query_idx, query_key, total_hits, stored_count, stale FROM gate
"""

QUERY_COUNTS = SCAN_CTES + """
SELECT k.query_idx, k.query_key, coalesce(c.n, 0) AS stored_count
FROM keyed k LEFT JOIN stored_counts c ON c.fold = lower(k.query_key)
"""

QUERY_KEYS = SCAN_CTES + """
SELECT query_idx, query_key FROM keys
"""

FIRST_WINS = SCAN_CTES + """
SELECT key AS item_key, item_id, query_idx, page, pos, copies FROM (
  SELECT lower(item_id) AS key, item_id, query_idx, page, pos,
         row_number() OVER (PARTITION BY lower(item_id) ORDER BY query_idx, seq) AS w,
         count(*) OVER (PARTITION BY lower(item_id)) AS copies
  FROM keyed_hits WHERE item_id IS NOT NULL
) WHERE w = 1
"""

LATE_SALES = SCAN_CTES + """
, back AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.key ORDER BY c.query_idx, c.seq) AS w
    FROM cand c WHERE c.key IS NOT NULL AND c.key NOT IN (SELECT key FROM stored_keys)) WHERE w = 1
),
daily AS (
  SELECT DISTINCT key FROM daily_cand WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM stored_keys)
)
SELECT item_id, query_idx, page, pos FROM back WHERE key NOT IN (SELECT key FROM daily)
"""

PAGED_SEARCH_SCAN = SCAN_CTES + """
SELECT h.query_idx, h.page, h.pos, h.seq,
       CASE WHEN h.id_type = 'VARCHAR' OR h.id_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN h.id_text END AS item_id,
       b.total_hits
FROM hits h JOIN keyed USING (query_idx) JOIN best b ON b.query_idx = h.query_idx AND b.page = h.page
"""

AUDIT_COLUMNS = SCAN_CTES + """
SELECT item_id AS itemId,
       (SELECT max(serialNumber) FROM stored_sales) + row_number() OVER (ORDER BY query_idx, seq) AS serialNumber,
       TIMESTAMPTZ '2025-01-03 00:00:00+00' AS created_at,
       TIMESTAMPTZ '2025-01-03 00:00:00+00' AS updated_at
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.key ORDER BY c.query_idx, c.seq) AS w
  FROM cand c WHERE c.key IS NOT NULL AND c.key NOT IN (SELECT key FROM stored_keys)
) WHERE w = 1
"""

# Hits of the best landing of every page (no cut-off).
_ALL_HITS = """
, all_hits AS (
  SELECT b.query_idx, b.page, p.pos, json_extract(b.body, '$.hits[' || p.pos || ']') AS hit
  FROM best b, LATERAL (SELECT unnest(range(b.n_hits::BIGINT)) AS pos) p
),
all_keyed AS (
  SELECT query_idx, page, pos,
         CASE WHEN json_type(hit, '$.itemId') IS NULL OR json_type(hit, '$.itemId') = 'NULL' THEN NULL
              WHEN json_type(hit, '$.itemId') = 'VARCHAR' AND json_extract_string(hit, '$.itemId') = '' THEN NULL
              WHEN json_type(hit, '$.itemId') = 'BOOLEAN' AND json_extract_string(hit, '$.itemId') = 'false' THEN NULL
              WHEN json_type(hit, '$.itemId') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND TRY_CAST(json_extract_string(hit, '$.itemId') AS DOUBLE) = 0 THEN NULL
              ELSE json_extract_string(hit, '$.itemId') END AS item_id
  FROM all_hits WHERE json_type(hit) = 'OBJECT'
)
"""

PAGE_CUTOFF = SCAN_CTES + """
, page_stop AS (
  SELECT k.query_idx, coalesce(s.stop_page, 0) AS stop_page FROM keyed k LEFT JOIN stops s USING (query_idx)
),
landed AS (SELECT DISTINCT query_idx, page FROM search_pages)
SELECT p.query_idx, CAST(p.stop_page AS INTEGER) AS stop_page,
       CASE WHEN b.page IS NULL THEN (CASE WHEN l.page IS NULL THEN 'missing' ELSE 'failed' END)
            WHEN b.n_hits = 0 THEN 'empty' WHEN b.n_hits < 50 THEN 'short' ELSE 'bound' END AS reason,
       (SELECT count(*) FROM hits h WHERE h.query_idx = p.query_idx) AS hits_kept
FROM page_stop p
LEFT JOIN best b ON b.query_idx = p.query_idx AND b.page = p.stop_page
LEFT JOIN landed l ON l.query_idx = p.query_idx AND l.page = p.stop_page
"""

SOURCE_TOTALS = SCAN_CTES + """
SELECT k.query_idx, coalesce(b.total_hits, -1) AS total_hits
FROM keyed k LEFT JOIN best b ON b.query_idx = k.query_idx AND b.page = 0
"""

FETCH_HEALTH = """
SELECT query_idx, count(*) AS landings,
       count(CASE WHEN ok THEN 1 END) AS usable, count(CASE WHEN NOT ok THEN 1 END) AS failed,
       count(DISTINCT page) AS pages, max(attempts) AS max_attempts,
       count(CASE WHEN attempts > 1 THEN 1 END) AS retried,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM (SELECT *, coalesce(status = 200 AND body IS NOT NULL AND json_valid(body)
                         AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS ok
      FROM search_pages)
GROUP BY query_idx
"""

QUERY_KEY_COLLISIONS = SCAN_CTES + """
SELECT lower(query_key) AS query_key, count(DISTINCT raw_query) AS variants, count(*) AS rows
FROM keys WHERE query_key <> '' GROUP BY lower(query_key) HAVING count(DISTINCT raw_query) >= 2
"""

WATCHLIST_DUPLICATES = SCAN_CTES + """
SELECT query_idx, first_query_idx, query_key FROM (
  SELECT query_idx, lower(query_key) AS query_key,
         min(query_idx) OVER (PARTITION BY lower(query_key)) AS first_query_idx
  FROM keys WHERE query_key <> '')
WHERE query_idx > first_query_idx
"""

KNOWN_ITEMS = SCAN_CTES + _ALL_HITS + """
SELECT a.query_idx, a.page, a.pos, coalesce(lower(a.item_id) IN (SELECT key FROM stored_keys), false) AS known
FROM all_keyed a
"""

NEW_ITEMS = SCAN_CTES + _ALL_HITS + """
SELECT query_idx, page, pos, item_id FROM all_keyed
WHERE item_id IS NOT NULL AND lower(item_id) NOT IN (SELECT key FROM stored_keys)
"""

TAKE_UNTIL_KNOWN = SCAN_CTES + """
, all_stop AS (
  SELECT h.query_idx, min(h.seq) AS stop_seq FROM keyed_hits h
  WHERE lower(h.item_id) IN (SELECT key FROM stored_keys) GROUP BY 1
)
SELECT h.query_idx, h.page, h.pos, h.item_id
FROM keyed_hits h LEFT JOIN all_stop s USING (query_idx)
WHERE s.stop_seq IS NULL OR h.seq < s.stop_seq
"""

CROSS_QUERY_ITEMS = SCAN_CTES + """
, multi AS (
  SELECT lower(item_id) AS item_key, count(DISTINCT query_idx) AS queries, min(query_idx) AS first_query_idx
  FROM keyed_hits WHERE item_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT query_idx) >= 2
)
SELECT m.item_key, m.queries, m.first_query_idx, s.search_query AS stored_under
FROM multi m LEFT JOIN stored_sales s ON lower(s.itemId) = m.item_key
"""

GATE_BLIND_SPOTS = SCAN_CTES + """
SELECT g.query_idx, g.stored_count, g.total_hits, count(DISTINCT lower(h.item_id)) AS unseen
FROM gate g JOIN keyed_hits h USING (query_idx)
WHERE NOT g.stale AND h.item_id IS NOT NULL AND lower(h.item_id) NOT IN (SELECT key FROM stored_keys)
GROUP BY g.query_idx, g.stored_count, g.total_hits
"""

QUERY_FRESHNESS = SCAN_CTES + """
SELECT k.query_idx, count(s.itemId) AS stored_count, max(s.date) AS newest, min(s.date) AS oldest
FROM keyed k LEFT JOIN stored_sales s ON lower(s.search_query) = lower(k.query_key)
GROUP BY k.query_idx
"""

NEWEST_FIRST_PAGES = """
SELECT search_query, itemId, CAST(r // 50 AS INTEGER) AS page, CAST(r % 50 AS INTEGER) AS pos FROM (
  SELECT search_query, itemId,
         row_number() OVER (PARTITION BY search_query ORDER BY date DESC NULLS LAST, itemId) - 1 AS r
  FROM stored_sales)
"""

POPULATION_TARGETS = """
SELECT DISTINCT universalGemRateId AS gemrate_id, search_query FROM stored_sales
WHERE universalGemRateId IS NOT NULL AND universalGemRateId <> '' AND lower(universalGemRateId) <> 'null'
"""

POPULATION_PENDING = """
SELECT DISTINCT universalGemRateId AS gemrate_id FROM stored_sales
WHERE universalGemRateId IS NOT NULL AND universalGemRateId <> '' AND lower(universalGemRateId) <> 'null'
  AND lower(universalGemRateId) NOT IN (SELECT lower(gemrate_id) FROM population)
"""

TOP_CARDS_BY_SALES = """
SELECT CAST(row_number() OVER (ORDER BY sales DESC, gemrate_id) AS INTEGER) AS rank, gemrate_id, sales, total_price
FROM (
  SELECT universalGemRateId AS gemrate_id, count(*) AS sales, sum(price) AS total_price FROM stored_sales
  WHERE universalGemRateId IS NOT NULL AND universalGemRateId <> '' AND lower(universalGemRateId) <> 'null'
  GROUP BY 1 ORDER BY sales DESC, gemrate_id LIMIT 20)
"""

CARD_GRADE_DAILY_PRICES = """
SELECT universalGemRateId AS gemrate_id, upper(trim(gradingCompany)) AS company, condition_numeric AS grade,
       date_normal AS day, count(*) AS sales, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price
FROM stored_sales
WHERE universalGemRateId IS NOT NULL AND universalGemRateId <> '' AND lower(universalGemRateId) <> 'null'
  AND condition_numeric IS NOT NULL AND date_normal IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TOTAL_RECORDS = """
SELECT (SELECT count(*) FROM stored_sales) AS sales_rows, (SELECT count(*) FROM population) AS population_rows
"""

SALES_WITH_POPULATION = """
WITH pop AS (
  SELECT lower(gemrate_id) AS card, grading_company, grade_value, sum(grade_count) AS n
  FROM population GROUP BY 1, 2, 3
),
sales AS (
  SELECT itemId, lower(universalGemRateId) AS card, condition_numeric AS grade,
         CASE lower(trim(gradingCompany)) WHEN 'psa' THEN 'PSA' WHEN 'beckett' THEN 'BGS' WHEN 'bgs' THEN 'BGS'
              WHEN 'sgc' THEN 'SGC' ELSE upper(trim(gradingCompany)) END AS company
  FROM stored_sales
)
SELECT s.itemId, CASE WHEN s.card IS NULL OR s.card = '' OR s.company = '' THEN NULL ELSE p.n END AS population_at_grade
FROM sales s LEFT JOIN pop p ON p.card = s.card AND p.grading_company = s.company AND p.grade_value = s.grade
"""

DAILY_APPENDS_WITH_ROUND = SCAN_CTES + """
SELECT item_id AS itemId, query_idx, page, pos,
       CAST(floor(log2(page + 1)) AS INTEGER) AS round
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.key ORDER BY c.query_idx, c.seq) AS w
  FROM daily_cand c WHERE c.key IS NOT NULL AND c.key NOT IN (SELECT key FROM stored_keys)
) WHERE w = 1
"""

SYNC_SUMMARY = BACKFILL_OUTCOMES_PER_QUERY.replace("""SELECT g.query_idx,
       count(c.outcome) AS fetched,""", """, per_query AS (SELECT g.query_idx,
       count(c.outcome) AS fetched,""").replace("""WHERE g.stale GROUP BY g.query_idx
""", """WHERE g.stale GROUP BY g.query_idx),
rows_ AS (
  SELECT k.query_idx, (row_number() OVER (ORDER BY k.query_idx) - 1) // 50 AS batch,
         CASE WHEN k.query_key = '' THEN 'skipped' WHEN g.query_idx IS NULL THEN 'failed'
              WHEN NOT g.stale THEN 'up_to_date' WHEN coalesce(p.inserted, 0) > 0 THEN 'updated'
              ELSE 'no_new' END AS outcome,
         coalesce(p.fetched, 0) AS fetched, coalesce(p.inserted, 0) AS inserted,
         coalesce(p.duplicates, 0) AS duplicates, coalesce(p.errors, 0) AS errors
  FROM keys k LEFT JOIN gate g USING (query_idx) LEFT JOIN per_query p USING (query_idx)
),
rolled AS (
  SELECT batch, count(*) AS queries, count(CASE WHEN outcome = 'failed' THEN 1 END) AS failed,
         count(CASE WHEN outcome = 'up_to_date' THEN 1 END) AS up_to_date,
         count(CASE WHEN outcome = 'updated' THEN 1 END) AS updated,
         count(CASE WHEN outcome IN ('updated', 'no_new') THEN 1 END) AS stale,
         sum(fetched) AS fetched, sum(inserted) AS inserted, sum(duplicates) AS duplicates, sum(errors) AS errors,
         grouping(batch) AS is_total
  FROM rows_ GROUP BY ROLLUP (batch)
)
SELECT CASE WHEN is_total = 0 THEN batch END AS batch, queries, failed, up_to_date, updated,
       fetched, inserted, duplicates, errors,
       CASE WHEN is_total = 1 THEN (CASE WHEN inserted > 0 THEN 'updated' WHEN stale = 0 THEN 'all up to date'
                                          ELSE 'completed' END) END AS status
FROM rolled
""")

UPDATE_BY_TIER = SCAN_CTES + """
, fresh AS (
  SELECT c.*, CASE WHEN c.key IS NULL THEN NULL
                   ELSE row_number() OVER (PARTITION BY c.key ORDER BY c.query_idx, c.seq) END AS rn,
         c.key IN (SELECT key FROM stored_keys) AS stored
  FROM daily_cand c
)
SELECT tier, count(DISTINCT query_idx) AS queries_updated, count(*) AS fetched,
       count(CASE WHEN key IS NOT NULL AND NOT stored AND rn = 1 THEN 1 END) AS inserted,
       count(CASE WHEN key IS NOT NULL AND (stored OR rn > 1) THEN 1 END) AS duplicates,
       count(CASE WHEN key IS NULL THEN 1 END) AS errors
FROM fresh GROUP BY tier
"""

INCOMPLETE_QUERIES = SCAN_CTES + """
, page_stop AS (
  SELECT k.query_idx, coalesce(s.stop_page, 0) AS stop_page FROM keyed k LEFT JOIN stops s USING (query_idx)
),
landings AS (SELECT DISTINCT query_idx, page FROM search_pages),
cut AS (
  SELECT p.query_idx, p.stop_page, b.page IS NULL AS bad, l.page IS NOT NULL AS was_landed,
         (SELECT count(*) FROM hits h WHERE h.query_idx = p.query_idx) AS hits_kept
  FROM page_stop p
  LEFT JOIN best b ON b.query_idx = p.query_idx AND b.page = p.stop_page
  LEFT JOIN landings l ON l.query_idx = p.query_idx AND l.page = p.stop_page
)
SELECT c.query_idx, CAST(c.stop_page AS INTEGER) AS bad_page, c.was_landed AS landed, b0.total_hits, c.hits_kept
FROM cut c JOIN best b0 ON b0.query_idx = c.query_idx AND b0.page = 0
WHERE c.bad
"""

PAGE_QUARANTINE = """
SELECT query_idx, page, fetched_at, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM search_pages
WHERE status IS NULL OR status <> 200 OR body IS NULL OR NOT json_valid(body)
   OR CASE WHEN json_valid(body) THEN json_type(body) <> 'OBJECT' ELSE true END
"""

HIT_ENRICH = SCAN_CTES + """
, page_hits_all AS (
  SELECT b.query_idx, b.page, p.pos, b.url, b.query, json_extract(b.body, '$.hits[' || p.pos || ']') AS hit
  FROM best b, LATERAL (SELECT unnest(range(b.n_hits::BIGINT)) AS pos) p
)
SELECT e.query_idx, e.page, e.pos, e.url AS search_url, e.query AS search_query, coalesce(w.Tier, '') AS tier,
       CASE WHEN json_type(e.hit, '$.date') = 'VARCHAR'
            THEN split_part(json_extract_string(e.hit, '$.date'), 'T', 1) END AS date_normal
FROM page_hits_all e LEFT JOIN watchlist w ON w.sheet_row = e.query_idx
WHERE json_type(e.hit) = 'OBJECT'
"""

VERIFIED_FLAG = SCAN_CTES + _ALL_HITS + """
SELECT query_idx, page, pos,
       NOT (json_type(hit, '$.cardId') IS NULL OR json_type(hit, '$.cardId') = 'NULL'
            OR (json_type(hit, '$.cardId') = 'VARCHAR' AND json_extract_string(hit, '$.cardId') = '')) AS verified
FROM all_hits WHERE json_type(hit) = 'OBJECT'
"""

KEY_QUARANTINE = SCAN_CTES + _ALL_HITS + """
SELECT query_idx, page, pos, reason FROM (
  SELECT query_idx, page, pos,
         CASE WHEN json_type(hit, '$.itemId') IS NULL THEN 'absent'
              WHEN json_type(hit, '$.itemId') = 'NULL' THEN 'null'
              WHEN json_type(hit, '$.itemId') = 'VARCHAR' AND json_extract_string(hit, '$.itemId') = '' THEN 'empty'
              WHEN json_type(hit, '$.itemId') = 'BOOLEAN' AND json_extract_string(hit, '$.itemId') = 'false' THEN 'empty'
              WHEN json_type(hit, '$.itemId') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND TRY_CAST(json_extract_string(hit, '$.itemId') AS DOUBLE) = 0 THEN 'empty' END AS reason
  FROM all_hits WHERE json_type(hit) = 'OBJECT')
WHERE reason IS NOT NULL
"""

CASE_VARIANT_ITEMS = SCAN_CTES + """
, landed_hits AS (
  SELECT json_extract(u.body, '$.hits[' || p.pos || ']') AS hit
  FROM usable u, LATERAL (SELECT unnest(range(coalesce(json_array_length(u.body, '$.hits'), 0)::BIGINT)) AS pos) p
),
ids AS (
  SELECT DISTINCT json_extract_string(hit, '$.itemId') AS item_id FROM landed_hits
  WHERE json_type(hit) = 'OBJECT' AND json_type(hit, '$.itemId') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT DISTINCT i.item_id, s.itemId AS stored_item_id, s.serialNumber
FROM ids i JOIN stored_sales s ON lower(s.itemId) = lower(i.item_id)
WHERE s.itemId <> i.item_id AND i.item_id <> ''
"""

PAGE_HITS = SCAN_CTES + """
, landed_hits AS (
  SELECT u.query_idx, u.page, u.fetched_at, p.pos,
         coalesce(TRY_CAST(json_extract_string(u.body, '$.totalHits') AS BIGINT), 0) AS total_hits,
         json_extract(u.body, '$.hits[' || p.pos || ']') AS hit
  FROM usable u, LATERAL (SELECT unnest(range(coalesce(json_array_length(u.body, '$.hits'), 0)::BIGINT)) AS pos) p
)
SELECT query_idx, page, fetched_at, CAST(pos AS INTEGER) AS pos, total_hits,
       CASE WHEN json_type(hit, '$.itemId') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(hit, '$.itemId') END AS item_id
FROM landed_hits WHERE json_type(hit) = 'OBJECT'
"""

ACCENT_GATE = SCAN_CTES + r""",
counted AS (
  SELECT k.query_idx, b.total_hits,
         count(s.itemId) FILTER (lower(s.search_query) = lower(k.query_key)) AS plain_count,
         count(s.itemId) AS stored_count
  FROM keyed k JOIN best b ON b.query_idx = k.query_idx AND b.page = 0
  LEFT JOIN stored_sales s ON lower(strip_accents(s.search_query)) = lower(strip_accents(k.query_key))
  GROUP BY k.query_idx, b.total_hits
)
SELECT query_idx, stored_count, total_hits, stored_count < total_hits AS stale,
       (stored_count < total_hits) <> (plain_count < total_hits) AS differs
FROM counted
"""

CARD_ID_REPAIR = """
WITH sales AS (
  SELECT itemId, nullif(cardId, '') AS card,
         CASE WHEN lower(universalGemRateId) NOT IN ('', 'null') THEN universalGemRateId END AS id
  FROM stored_sales
),
known AS (SELECT card, count(DISTINCT lower(id)) AS n, min(id) AS first_id FROM sales WHERE card IS NOT NULL GROUP BY card)
SELECT s.itemId, coalesce(k.n, 0) AS candidates, CASE WHEN k.n = 1 THEN k.first_id END AS gemrate_id
FROM sales s LEFT JOIN known k USING (card) WHERE s.id IS NULL
"""

CARD_MARKET_VALUE = """
WITH sales AS (
  SELECT lower(universalGemRateId) AS card, condition_numeric AS grade, price, date, serialNumber,
         CASE lower(trim(gradingCompany)) WHEN 'psa' THEN 'PSA' WHEN 'beckett' THEN 'BGS' WHEN 'bgs' THEN 'BGS'
              WHEN 'sgc' THEN 'SGC' ELSE upper(trim(gradingCompany)) END AS company
  FROM stored_sales WHERE date IS NOT NULL AND price IS NOT NULL
),
latest AS (
  SELECT * FROM sales WHERE card <> '' AND company <> '' AND grade IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card, company, grade ORDER BY date DESC, serialNumber DESC) = 1
),
copies AS (
  SELECT lower(gemrate_id) AS card, grading_company AS company, grade_value AS grade, sum(grade_count)::BIGINT AS n
  FROM population GROUP BY 1, 2, 3
)
SELECT c.card AS gemrate_id, sum(c.n)::BIGINT AS copies, coalesce(sum(c.n) FILTER (l.price IS NOT NULL), 0)::BIGINT AS valued_copies,
       sum(c.n * l.price)::DECIMAL(28, 2) AS market_value
FROM copies c LEFT JOIN latest l USING (card, company, grade) GROUP BY 1
"""
