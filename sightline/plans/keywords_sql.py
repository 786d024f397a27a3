"""Reference SQL (DuckDB dialect) for the keyword-planning jobs, used to test them."""

KEYWORD_SUGGESTIONS_SQL = """
WITH latest AS (SELECT video_id, json_extract(payload, '$.items[0].snippet') AS s FROM metadata_pages
                WHERE error IS NULL AND json_array_length(payload, '$.items') > 0
                QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, request_id DESC) = 1),
t AS (SELECT video_id, json_extract_string(s, '$.channelId') AS channel_id,
             unnest(CAST(json_extract(s, '$.tags') AS VARCHAR[])) AS raw FROM latest)
SELECT lower(trim(raw)) AS tag, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels
FROM t WHERE trim(raw) <> '' AND lower(trim(raw)) NOT IN (SELECT lower(trim(replace(keyword, '*', ''))) FROM search_keywords)
GROUP BY 1
"""
