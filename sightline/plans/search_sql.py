"""Reference SQL (DuckDB dialect) for the keyword-search jobs, used to test them.

Payloads are read with DuckDB's JSON path functions rather than a declared
schema, and items are addressed by position, so page order and item
positions are checked independently of Spark's ``posexplode``.
"""

# Landed pages once per (request_id, page_no), before each run's first error page,
# and one row per item with its 0-based position.
USED_ITEMS_CTE = """
once AS (SELECT * FROM search_pages
         QUALIFY row_number() OVER (PARTITION BY request_id, page_no
                                    ORDER BY fetched_at, error IS NOT NULL, payload IS NULL) = 1),
fe AS (SELECT request_id, min(page_no) AS fe FROM once WHERE error IS NOT NULL OR payload IS NULL GROUP BY 1),
used AS (SELECT once.* FROM once LEFT JOIN fe USING (request_id) WHERE fe.fe IS NULL OR once.page_no < fe.fe),
idx AS (SELECT *, unnest(range(CAST(COALESCE(json_array_length(payload, '$.items'), 0) AS BIGINT))) AS item_index FROM used),
items AS (SELECT request_id, keyword_id, requested_at, page_no, item_index,
                 json_extract(payload, '$.items[' || item_index || ']') AS item FROM idx)
"""

KEYWORD_SELECTION_SQL = """
SELECT keyword_id, keyword, relevance_language, region_code, max_results, safe_search, topic FROM search_keywords
"""

SEARCH_ITEMS_SQL = f"""
WITH {USED_ITEMS_CTE}
SELECT request_id, keyword_id, page_no, CAST(item_index AS INTEGER) AS item_index,
       json_extract_string(item, '$.id.videoId') AS video_id,
       COALESCE(json_type(item, '$.snippet.thumbnails') = 'OBJECT', false) AS has_thumbnails,
       json_extract_string(item, '$.snippet.title') AS title
FROM items
"""

REJECTED_HITS_SQL = f"""
WITH {USED_ITEMS_CTE},
r AS (SELECT request_id, page_no, CAST(item_index AS INTEGER) AS item_index,
             CASE WHEN json_extract_string(item, '$.id.videoId') IS NULL THEN 'no_video_id'
                  WHEN COALESCE(json_type(item, '$.snippet.thumbnails'), 'NULL') <> 'OBJECT' THEN 'no_thumbnails'
             END AS reason,
             json_extract_string(item, '$.id.channelId') AS channel_id
      FROM items)
SELECT * FROM r WHERE reason IS NOT NULL
"""

SEARCH_SUMMARY_SQL = f"""
WITH {USED_ITEMS_CTE},
runs AS (SELECT request_id, max(keyword_id) AS keyword_id, min(requested_at) AS requested_at, count(*) AS pages,
                sum(COALESCE(json_array_length(payload, '$.items'), 0)) AS responses
         FROM used GROUP BY 1)
SELECT r.request_id AS id, 'LAB' AS data_owner, strftime(r.requested_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       k.keyword, r.keyword_id, k.topic, k.max_results, 'viewCount' AS "order", k.safe_search,
       k.relevance_language, 'video' AS type, k.region_code, r.pages, CAST(r.responses AS BIGINT) AS responses
FROM runs r LEFT JOIN search_keywords k USING (keyword_id)
WHERE r.responses > 0
"""

# Sighting ids are SHA-256 of ('sighting', request_id, page_no, item_index), unit-separated,
# in 8-4-4-4-12 text form.
SIGHTING_ID_EXPR = """(SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' ||
        substr(h, 17, 4) || '-' || substr(h, 21, 12)
 FROM (SELECT sha256(concat_ws(chr(31), 'sighting', request_id, CAST(page_no AS VARCHAR),
                               CAST(item_index AS VARCHAR))) AS h))"""

KEYWORD_SEARCH_INGEST_SQL = f"""
WITH {USED_ITEMS_CTE}
SELECT json_extract_string(item, '$.id.videoId') AS video_id, request_id AS search_id,
       {SIGHTING_ID_EXPR} AS id, page_no, CAST(item_index AS INTEGER) AS item_index, 'LAB' AS data_owner,
       strftime(requested_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       k.keyword, items.keyword_id, k.topic, k.relevance_language, k.region_code,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.description') AS description,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.publishTime') AS publish_time,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.channelTitle') AS channel_title,
       json_extract_string(item, '$.snippet.thumbnails.high.url') AS image_url,
       'https://watch.example.net/v/' || json_extract_string(item, '$.id.videoId') AS video_url
FROM items LEFT JOIN search_keywords k USING (keyword_id)
WHERE json_extract_string(item, '$.id.videoId') IS NOT NULL
  AND json_type(item, '$.snippet.thumbnails') = 'OBJECT'
"""

KEYED_MESSAGES_SQL = f"""
WITH s AS ({SEARCH_SUMMARY_SQL})
SELECT 'searches' AS topic, id || '|' || keyword_id AS key,
       CAST(json_object('id', id, 'data_owner', data_owner, 'created_at', created_at, 'keyword', keyword,
                        'keyword_id', keyword_id, 'topic', topic, 'max_results', max_results, 'order', "order",
                        'safe_search', safe_search, 'relevance_language', relevance_language, 'type', type,
                        'region_code', region_code, 'pages', pages, 'responses', responses) AS VARCHAR) AS value
FROM s WHERE id IS NOT NULL AND keyword_id IS NOT NULL
"""

SEARCH_RANK_POSITIONS_SQL = f"""
WITH {USED_ITEMS_CTE},
sizes AS (SELECT request_id, page_no, COALESCE(json_array_length(payload, '$.items'), 0) AS n FROM used),
offs AS (SELECT request_id, page_no,
                COALESCE(sum(n) OVER (PARTITION BY request_id ORDER BY page_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes),
placed AS (SELECT items.keyword_id, CAST(items.requested_at AS DATE) AS day,
                  json_extract_string(item, '$.id.videoId') AS video_id, items.request_id,
                  offs.off + items.item_index + 1 AS position
           FROM items JOIN offs USING (request_id, page_no)
           WHERE json_extract_string(item, '$.id.videoId') IS NOT NULL)
SELECT keyword_id, day, video_id, CAST(min(position) AS BIGINT) AS best_position, count(*) AS appearances,
       count(DISTINCT request_id) AS runs
FROM placed GROUP BY 1, 2, 3
"""
