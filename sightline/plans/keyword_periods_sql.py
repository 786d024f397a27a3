"""The exact answer of the keyword period comparison in DuckDB SQL, for the default date ranges.

The job's estimates equal it while no keyword has more videos than a summary holds.
"""

KEYWORD_PERIOD_OVERLAP_SQL = """
WITH sightings AS (
    SELECT keyword_id, video_id, CAST(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day
    FROM video_history
), ranged AS (
    SELECT keyword_id, video_id, day > last_day - 7 AS is_later
    FROM sightings, (SELECT max(day) AS last_day FROM sightings)
    WHERE day > last_day - 14
), found AS (
    SELECT keyword_id, video_id, bool_or(NOT is_later) AS earlier, bool_or(is_later) AS later
    FROM ranged GROUP BY ALL
)
SELECT keyword_id,
       CAST(count(video_id) FILTER (earlier) AS DOUBLE) AS earlier_videos,
       CAST(count(video_id) FILTER (later) AS DOUBLE) AS later_videos,
       CAST(count(video_id) FILTER (earlier AND later) AS DOUBLE) AS kept,
       CAST(count(video_id) FILTER (later AND NOT earlier) AS DOUBLE) AS gained,
       CAST(count(video_id) FILTER (earlier AND NOT later) AS DOUBLE) AS lost,
       CAST(count(video_id) AS DOUBLE) AS all_videos
FROM found GROUP BY keyword_id
"""
