"""Reference SQL (DuckDB dialect) for the landing-zone jobs, used to test them."""

QUOTA_DEFERRALS_SQL = """
WITH e AS (
  SELECT 'search_pages' AS source, request_id, page_no, fetched_at FROM search_pages WHERE regexp_matches(error, '(?i)quota')
  UNION ALL
  SELECT 'metadata_pages', request_id, CAST(NULL AS INTEGER), fetched_at FROM metadata_pages WHERE regexp_matches(error, '(?i)quota')
  UNION ALL
  SELECT 'comment_pages', request_id, page_no, fetched_at FROM comment_pages WHERE regexp_matches(error, '(?i)quota')),
f AS (SELECT source, request_id, page_no, min(fetched_at) AS failed_at FROM e GROUP BY ALL)
SELECT source, request_id, page_no, failed_at,
       CASE WHEN failed_at < date_trunc('day', failed_at) + INTERVAL 7 HOUR
            THEN date_trunc('day', failed_at) + INTERVAL 7 HOUR
            ELSE date_trunc('day', failed_at) + INTERVAL 31 HOUR END AS resume_at
FROM f
"""

LANDING_ZONE_HEALTH_SQL = """
WITH sp AS (SELECT CAST(fetched_at AS DATE) AS day, request_id, page_no, fetched_at, error FROM search_pages),
mp AS (SELECT CAST(fetched_at AS DATE) AS day, request_id, error FROM metadata_pages),
cp AS (SELECT CAST(fetched_at AS DATE) AS day, request_id, page_no, error FROM comment_pages),
im AS (SELECT CAST(fetched_at AS DATE) AS day, fetch_id, status FROM image_fetches)
SELECT 'search_pages' AS source, day, count(*) AS rows,
       count(*) - count(DISTINCT (request_id, page_no, fetched_at)) AS repeated_rows,
       count(DISTINCT (request_id, page_no, fetched_at)) FILTER (WHERE error IS NOT NULL) AS error_rows,
       count(DISTINCT (request_id, page_no, fetched_at)) FILTER (WHERE regexp_matches(error, '(?i)quota')) AS quota_rows
FROM sp GROUP BY day
UNION ALL
SELECT 'metadata_pages', day, count(*), count(*) - count(DISTINCT request_id),
       count(DISTINCT request_id) FILTER (WHERE error IS NOT NULL),
       count(DISTINCT request_id) FILTER (WHERE regexp_matches(error, '(?i)quota'))
FROM mp GROUP BY day
UNION ALL
SELECT 'comment_pages', day, count(*), count(*) - count(DISTINCT (request_id, page_no)),
       count(DISTINCT (request_id, page_no)) FILTER (WHERE error IS NOT NULL),
       count(DISTINCT (request_id, page_no)) FILTER (WHERE regexp_matches(error, '(?i)quota'))
FROM cp GROUP BY day
UNION ALL
SELECT 'image_fetches', day, count(*), count(*) - count(DISTINCT fetch_id),
       count(DISTINCT fetch_id) FILTER (WHERE status IS NULL OR status <> 200), 0
FROM im GROUP BY day
"""

ENRICHMENT_COVERAGE_SQL = """
WITH txt AS (SELECT CAST(key AS VARCHAR) AS key_text, "offset", "partition", "timestamp", decode(value) AS v
             FROM video_events WHERE value IS NOT NULL),
dec AS (SELECT * FROM txt WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
once AS (SELECT * FROM dec QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY "offset", "partition") = 1),
s AS (SELECT json_extract_string(v, '$.id') AS id, CAST("timestamp" AS DATE) AS day FROM once
      WHERE json_extract_string(v, '$.id') IS NOT NULL)
SELECT day, count(*) AS sightings,
       count(*) FILTER (WHERE id IN (SELECT content_id FROM metadata_pages WHERE payload IS NOT NULL)) AS with_metadata,
       count(*) FILTER (WHERE id IN (SELECT content_id FROM comment_pages)) AS with_comments,
       count(*) FILTER (WHERE id IN (SELECT content_id FROM image_fetches WHERE status = 200)) AS with_image
FROM s GROUP BY day
"""

PAYLOAD_KEY_INVENTORY_SQL = """
WITH sp AS (SELECT * FROM search_pages QUALIFY row_number() OVER (
              PARTITION BY request_id, page_no ORDER BY fetched_at, error IS NOT NULL OR payload IS NULL) = 1),
mp AS (SELECT * FROM metadata_pages QUALIFY row_number() OVER (
              PARTITION BY request_id ORDER BY fetched_at, error IS NOT NULL OR payload IS NULL) = 1),
cp AS (SELECT * FROM comment_pages QUALIFY row_number() OVER (
              PARTITION BY request_id, page_no ORDER BY fetched_at, error IS NOT NULL OR payload IS NULL) = 1),
si AS (SELECT unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item FROM sp
       WHERE payload IS NOT NULL AND json_type(payload, '$.items') = 'ARRAY'),
mi AS (SELECT unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item FROM mp
       WHERE payload IS NOT NULL AND json_type(payload, '$.items') = 'ARRAY'),
th AS (SELECT unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS thread FROM cp
       WHERE payload IS NOT NULL AND json_type(payload, '$.items') = 'ARRAY'),
cm AS (SELECT json_extract(thread, '$.snippet.topLevelComment') AS c FROM th
       UNION ALL
       SELECT unnest(CAST(json_extract(thread, '$.replies.comments') AS JSON[])) FROM th
       WHERE json_type(thread, '$.replies.comments') = 'ARRAY'),
parts AS (SELECT * FROM (VALUES ('contentDetails'), ('localizations'), ('snippet'), ('statistics'),
                                ('status'), ('topicDetails')) t(p)),
objs AS (
  SELECT 'search_pages' AS src, 'item' AS obj, item AS j FROM si
  UNION ALL SELECT 'search_pages', 'item.snippet', json_extract(item, '$.snippet') FROM si
  UNION ALL SELECT 'metadata_pages', 'item', item FROM mi
  UNION ALL SELECT 'metadata_pages', 'item.' || p, json_extract(item, '$.' || p) FROM mi, parts
  UNION ALL SELECT 'comment_pages', 'thread', thread FROM th
  UNION ALL SELECT 'comment_pages', 'thread.snippet', json_extract(thread, '$.snippet') FROM th
  UNION ALL SELECT 'comment_pages', 'comment.snippet', json_extract(c, '$.snippet') FROM cm
  WHERE c IS NOT NULL AND json_type(c) = 'OBJECT'),
keys AS (SELECT src, obj, j, unnest(json_keys(j)) AS k FROM objs WHERE json_type(j) = 'OBJECT')
SELECT src AS source, obj AS object, k AS field, count(*) AS objects,
       count(*) FILTER (WHERE json_type(j, '$."' || k || '"') = 'NULL') AS null_values
FROM keys GROUP BY ALL
"""

ENRICHMENT_BACKLOG_SQL = """
WITH txt AS (SELECT CAST(key AS VARCHAR) AS key_text, "offset", "partition", decode(value) AS v
             FROM video_events WHERE value IS NOT NULL),
dec AS (SELECT * FROM txt WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
once AS (SELECT json_extract_string(v, '$.id') AS content_id, json_extract_string(v, '$.search_id') AS search_id,
                json_extract_string(v, '$.video_id') AS video_id
         FROM dec QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY "offset", "partition") = 1),
s AS (SELECT once.*, unnest(['metadata', 'comments', 'image']) AS kind FROM once
      WHERE content_id IS NOT NULL AND search_id IS NOT NULL AND video_id IS NOT NULL),
l AS (SELECT content_id, 'metadata' AS kind, request_id AS attempt, fetched_at, 0 AS page_no, error,
             error IS NOT NULL OR payload IS NULL AS failed FROM metadata_pages
      UNION ALL
      SELECT content_id, 'comments', request_id, fetched_at, page_no, error, error IS NOT NULL OR payload IS NULL
      FROM comment_pages
      UNION ALL
      SELECT content_id, 'image', fetch_id, fetched_at, 0, CAST(status AS VARCHAR),
             status IS DISTINCT FROM 200 OR content IS NULL FROM image_fetches),
good AS (SELECT content_id, kind, attempt FROM l GROUP BY ALL HAVING NOT bool_or(failed)),
tries AS (SELECT content_id, kind, count(DISTINCT attempt) AS attempts FROM l GROUP BY ALL),
last AS (SELECT * FROM l WHERE failed QUALIFY row_number() OVER (
           PARTITION BY content_id, kind ORDER BY fetched_at DESC, attempt DESC, page_no DESC) = 1)
SELECT s.content_id, s.kind, s.search_id, s.video_id, COALESCE(attempts, 0) AS attempts, error AS last_error,
       CASE WHEN error ILIKE '%quota%' THEN date_trunc('day', fetched_at - INTERVAL 7 HOUR) + INTERVAL 31 HOUR END AS resume_at
FROM s LEFT JOIN tries USING (content_id, kind) LEFT JOIN last USING (content_id, kind)
WHERE (s.content_id, s.kind) NOT IN (SELECT (content_id, kind) FROM good)
"""
