"""Reference SQL (DuckDB dialect) for the results of the continuous jobs, used to test them.

A stream run over everything landed must end with the same rows as the
batch job; these statements state those rows where no batch statement does.
"""

from sightline.plans.comments_sql import COMMENT_INGEST_SQL
from sightline.plans.events_sql import DECODED_CTE, THUMBNAIL_INGEST_SQL
from sightline.plans.history_sql import coerce_sql
from sightline.plans.metadata_sql import METADATA_INGEST_SQL
from sightline.plans.search_sql import KEYWORD_SEARCH_INGEST_SQL

SEARCH_INGEST_STREAM_SQL = KEYWORD_SEARCH_INGEST_SQL
METADATA_STREAM_SQL = METADATA_INGEST_SQL
COMMENT_STREAM_SQL = COMMENT_INGEST_SQL
THUMBNAIL_STREAM_SQL = THUMBNAIL_INGEST_SQL

LATEST_STATISTICS_STREAM_SQL = f"""
SELECT video_id, id, created_at, _timestamp, {coerce_sql('view_count')} AS view_count,
       {coerce_sql('like_count')} AS like_count, {coerce_sql('comment_count')} AS comment_count
FROM statistics_history WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY _timestamp DESC, created_at DESC, id DESC) = 1
"""

VIDEO_FORWARD_STREAM_SQL = f"""
WITH {DECODED_CTE}
SELECT json_extract_string(v, '$.search_id') || '|' || json_extract_string(v, '$.id') AS id,
       json_extract_string(v, '$.video_id') AS video_id, json_extract_string(v, '$.data_owner') AS data_owner,
       json_extract_string(v, '$.relevance_language') AS relevance_language,
       json_extract_string(v, '$.title') AS title, json_extract_string(v, '$.description') AS description,
       json_extract_string(v, '$.image_url') AS image_url, json_extract_string(v, '$.video_url') AS video_url,
       json_extract_string(v, '$.publish_time') AS publish_time, json_extract_string(v, '$.keyword') AS keyword,
       json_extract_string(v, '$.keyword_id') AS keyword_id
FROM once WHERE json_extract_string(v, '$.keyword_id') = '1'
"""

HOURLY_KEYWORD_SIGHTINGS_STREAM_SQL = f"""
WITH {DECODED_CTE},
r AS (SELECT json_extract_string(v, '$.keyword_id') AS keyword_id,
             date_trunc('hour', try_strptime(json_extract_string(v, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ'))
               AS window_start, key_text FROM dec)
SELECT keyword_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT key_text) AS sightings
FROM r WHERE keyword_id IS NOT NULL AND window_start IS NOT NULL GROUP BY 1, 2
"""
