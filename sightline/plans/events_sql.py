"""Reference SQL (DuckDB dialect) for the sighting-topic and thumbnail jobs, used to test them."""

# Decodable records: the value is a complete JSON object.
DECODED_CTE = """
txt AS (SELECT *, CAST(key AS VARCHAR) AS key_text, decode(value) AS v FROM video_events WHERE value IS NOT NULL),
dec AS (SELECT * FROM txt WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
once AS (SELECT * FROM dec QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY "offset", "partition") = 1)
"""


def _f(name: str) -> str:
    return f"json_extract_string(v, '$.{name}')"


DECODE_VIDEO_EVENTS_SQL = f"""
WITH {DECODED_CTE}
SELECT "partition", "offset", "timestamp" AS event_time,
       {_f('video_id')} AS video_id, {_f('search_id')} AS search_id, {_f('id')} AS id,
       {_f('created_at')} AS created_at, {_f('keyword')} AS keyword, {_f('keyword_id')} AS keyword_id,
       {_f('topic')} AS topic, {_f('title')} AS title, {_f('description')} AS description,
       {_f('published_at')} AS published_at, {_f('image_url')} AS image_url, {_f('video_url')} AS video_url,
       {_f('relevance_language')} AS relevance_language, {_f('region_code')} AS region_code,
       {_f('channel_id')} AS channel_id,
       row_number() OVER (PARTITION BY "partition", key_text ORDER BY "offset") > 1 AS is_repeat
FROM dec
"""

ENRICHMENT_PLAN_SQL = f"""
WITH {DECODED_CTE},
s AS (SELECT {_f('search_id')} AS search_id, {_f('id')} AS content_id, {_f('video_id')} AS video_id FROM once)
SELECT search_id, content_id, video_id, 'metadata' AS kind,
       'contentDetails,localizations,snippet,statistics,status,topicDetails' AS parts,
       CAST(NULL AS INTEGER) AS page_size, CAST(NULL AS VARCHAR) AS order_by, CAST(NULL AS VARCHAR) AS text_format
FROM s WHERE search_id IS NOT NULL AND content_id IS NOT NULL AND video_id IS NOT NULL
UNION ALL
SELECT search_id, content_id, video_id, 'comments', 'id,snippet,replies', 100, 'time', 'plainText'
FROM s WHERE search_id IS NOT NULL AND content_id IS NOT NULL AND video_id IS NOT NULL
"""

THUMBNAIL_PLAN_SQL = f"""
WITH {DECODED_CTE},
s AS (SELECT {_f('search_id')} AS search_id, {_f('id')} AS content_id, {_f('video_id')} AS video_id,
             {_f('image_url')} AS image_url FROM once)
SELECT search_id, content_id, video_id, 'snippethq' AS image_type, image_url FROM s
WHERE image_url IS NOT NULL AND image_url <> ''
UNION ALL
SELECT search_id, content_id, video_id, 'default', 'https://img.example.net/vi/' || video_id || '/default.jpg'
FROM s WHERE image_url IS NULL OR image_url = ''
"""

SUCCESS_CTE = """
ok AS (SELECT *, lower(sha256(content)) AS image_hash, octet_length(content) AS size_bytes
       FROM image_fetches WHERE status = 200 AND content IS NOT NULL)
"""

CONTENT_ADDRESSES_SQL = f"""
WITH {SUCCESS_CTE}
SELECT fetch_id, image_hash,
       'thumbnails/' || substr(image_hash, 1, 4) || '/' || substr(image_hash, 5, 4) || '/' ||
       substr(image_hash, 9, 4) || '/' || image_hash AS image_path,
       'sha256:' || image_hash AS content_digest, to_base64(unhex(image_hash)) AS checksum,
       CAST(size_bytes AS BIGINT) AS size_bytes
FROM ok
"""

NEW_ASSETS_SQL = f"""
WITH {SUCCESS_CTE},
firsts AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY image_hash ORDER BY fetched_at, fetch_id) = 1),
counts AS (SELECT image_hash, count(*) AS fetches FROM ok GROUP BY 1)
SELECT f.image_hash, f.fetch_id AS first_fetch_id, f.content_type, CAST(f.size_bytes AS BIGINT) AS size_bytes,
       c.fetches
FROM firsts f JOIN counts c USING (image_hash)
WHERE f.image_hash NOT IN (SELECT image_hash FROM stored_assets)
"""

DUPLICATE_THUMBNAIL_GROUPS_SQL = f"""
WITH {SUCCESS_CTE}
SELECT image_hash, count(DISTINCT video_id) AS videos, count(*) AS fetches, CAST(max(size_bytes) AS BIGINT) AS bytes
FROM ok GROUP BY 1 HAVING count(DISTINCT video_id) >= 2
"""

THUMBNAIL_INGEST_SQL = f"""
WITH {SUCCESS_CTE},
h AS (SELECT *, sha256(concat_ws(chr(31), 'thumbnail', fetch_id)) AS mh FROM ok)
SELECT fetch_id,
       substr(mh, 1, 8) || '-' || substr(mh, 9, 4) || '-' || substr(mh, 13, 4) || '-' || substr(mh, 17, 4) || '-' ||
       substr(mh, 21, 12) AS id,
       search_id, content_id, video_id, 'LAB' AS data_owner, strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       image_type, image_url,
       'thumbnails/' || substr(image_hash, 1, 4) || '/' || substr(image_hash, 5, 4) || '/' ||
       substr(image_hash, 9, 4) || '/' || image_hash AS image_path,
       image_hash
FROM h
"""

THUMBNAIL_CHANGES_SQL = f"""
WITH {SUCCESS_CTE},
seq AS (SELECT video_id, fetched_at, image_hash,
               lag(image_hash) OVER (PARTITION BY video_id ORDER BY fetched_at, fetch_id) AS prev
        FROM ok WHERE image_type = 'snippethq'),
flagged AS (SELECT *, prev IS NOT NULL AND prev <> image_hash AS changed FROM seq)
SELECT video_id, count(DISTINCT image_hash) AS versions, count(*) FILTER (WHERE changed) AS changes,
       min(fetched_at) FILTER (WHERE changed) AS first_change_at
FROM flagged GROUP BY 1 HAVING count(*) FILTER (WHERE changed) > 0
"""
