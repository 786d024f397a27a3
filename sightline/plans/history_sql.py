"""Reference SQL (DuckDB dialect) for the history jobs, used to test them.

Each constant states what the job of the same name returns, over views named
after the landed tables.  The SQL is written independently of the Spark
plans: latest rows come from a grouped self-join rather than windows or
``max_by``, so a test comparing both checks the plan's strategy too.
"""

from sightline.functions.columns import NON_RELEVANT_TOPICS, TOPIC_URL_PREFIX

# Denylist as a DuckDB list literal of category URLs.
DENYLIST_SQL = "[" + ", ".join(f"'{TOPIC_URL_PREFIX}{x}'" for x in NON_RELEVANT_TOPICS) + "]"

# Coerced count of a text column, as the digest reads it.
COERCE_SQL = """(CASE
  WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT)
  WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT)
  ELSE 0 END)"""


def coerce_sql(col: str) -> str:
    return "COALESCE(" + COERCE_SQL.format(c=col) + ", 0)"


LAST_SEEN_SQL = """
WITH v AS (SELECT video_id, max(_timestamp) AS m FROM video_history WHERE video_id IS NOT NULL GROUP BY 1),
     s AS (SELECT video_id, max(_timestamp) AS m FROM statistics_history WHERE video_id IS NOT NULL GROUP BY 1),
     t AS (SELECT video_id, max(_timestamp) AS m FROM topic_history WHERE video_id IS NOT NULL GROUP BY 1),
     ids AS (SELECT video_id FROM v UNION SELECT video_id FROM s UNION SELECT video_id FROM t)
SELECT ids.video_id, v.m AS last_video_ms, s.m AS last_statistics_ms, t.m AS last_topic_ms
FROM ids LEFT JOIN v USING (video_id) LEFT JOIN s USING (video_id) LEFT JOIN t USING (video_id)
"""

LATEST_SNAPSHOT_SQL = """
SELECT h.* FROM statistics_history h
JOIN (SELECT video_id, max(_timestamp) AS m FROM statistics_history
      WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL GROUP BY 1) x
  ON h.video_id = x.video_id AND h._timestamp = x.m
"""

LATEST_STATISTICS_SQL = """
SELECT DISTINCT h.* FROM statistics_history h
JOIN (SELECT video_id, max(_timestamp) AS m FROM statistics_history
      WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL GROUP BY 1) x
  ON h.video_id = x.video_id AND h._timestamp = x.m
QUALIFY row_number() OVER (PARTITION BY h.video_id ORDER BY h.created_at DESC, h.id DESC) = 1
"""

RELEVANT_TOPICS_SQL = f"""
WITH latest AS (
  SELECT h.* FROM topic_history h
  JOIN (SELECT video_id, max(_timestamp) AS m FROM topic_history
        WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL GROUP BY 1) x
    ON h.video_id = x.video_id AND h._timestamp = x.m)
SELECT video_id,
       bool_or(COALESCE(len(list_filter(topic_categories, lambda c: NOT list_contains({DENYLIST_SQL}, c))) > 0, false)) AS relevant,
       max(_timestamp) AS last_ms
FROM latest GROUP BY video_id
"""

TOPIC_LABELS_SQL = """
WITH latest AS (
  SELECT h.* FROM topic_history h
  JOIN (SELECT video_id, max(_timestamp) AS m FROM topic_history
        WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL GROUP BY 1) x
    ON h.video_id = x.video_id AND h._timestamp = x.m),
urls AS (SELECT video_id, unnest(topic_categories) AS url FROM latest)
SELECT DISTINCT video_id, regexp_extract(rtrim(url, '/'), '[^/]*$') AS label FROM urls
"""

ENGAGEMENT_SCORES_SQL = f"""
WITH cur AS ({LATEST_STATISTICS_SQL})
SELECT video_id, {coerce_sql('view_count')} AS view_count, {coerce_sql('like_count')} AS like_count,
       {coerce_sql('comment_count')} AS comment_count, {coerce_sql('favorite_count')} AS favorite_count,
       {coerce_sql('view_count')} + {coerce_sql('like_count')} + {coerce_sql('comment_count')} AS score,
       _timestamp
FROM cur
"""

VIDEO_CURRENT_STATE_SQL = f"""
WITH v AS (
  SELECT DISTINCT h.* FROM video_history h
  JOIN (SELECT video_id, max(_timestamp) AS m FROM video_history
        WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL GROUP BY 1) x
    ON h.video_id = x.video_id AND h._timestamp = x.m
  QUALIFY row_number() OVER (PARTITION BY h.video_id ORDER BY h.created_at DESC, h.id DESC) = 1),
s AS ({ENGAGEMENT_SCORES_SQL}),
t AS ({RELEVANT_TOPICS_SQL})
SELECT v.video_id, v.id, v.search_id, v.title, v.channel_id, v.keyword_id, v._timestamp AS last_seen_ms,
       s.view_count, s.like_count, s.comment_count, s.score, t.relevant
FROM v LEFT JOIN s USING (video_id) LEFT JOIN t USING (video_id)
"""

HISTORY_COMPACTION_SQL = """
SELECT 'video_history' AS table_name, (SELECT count(*) FROM video_history) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM video_history)) AS rows_after
UNION ALL
SELECT 'statistics_history', (SELECT count(*) FROM statistics_history),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM statistics_history))
UNION ALL
SELECT 'topic_history', (SELECT count(*) FROM topic_history),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM topic_history))
"""

COUNT_PARSE_QUALITY_SQL = """
WITH v AS (
  SELECT 'view_count' AS column_name, view_count AS x FROM statistics_history
  UNION ALL SELECT 'like_count', like_count FROM statistics_history
  UNION ALL SELECT 'comment_count', comment_count FROM statistics_history
  UNION ALL SELECT 'favorite_count', favorite_count FROM statistics_history)
SELECT column_name,
       CASE WHEN x IS NULL THEN 'null'
            WHEN trim(x) = '' THEN 'empty'
            WHEN regexp_full_match(trim(x), '-?[0-9]+') THEN 'integer'
            WHEN regexp_full_match(trim(x), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric'
            ELSE 'junk' END AS class,
       count(*) AS rows
FROM v GROUP BY ALL
"""

LINEAGE_ORPHANS_SQL = """
SELECT 'statistics_history' AS source, id, min(video_id) AS video_id, min(search_id) AS search_id, count(*) AS rows
FROM statistics_history WHERE id NOT IN (SELECT id FROM video_history WHERE id IS NOT NULL) GROUP BY id
UNION ALL
SELECT 'topic_history', id, min(video_id), min(search_id), count(*)
FROM topic_history WHERE id NOT IN (SELECT id FROM video_history WHERE id IS NOT NULL) GROUP BY id
"""

DAILY_ENGAGEMENT_GROWTH_SQL = f"""
WITH h AS (
  SELECT video_id, CAST(to_timestamp(_timestamp / 1000.0) AS DATE) AS day, _timestamp, created_at, id, view_count
  FROM statistics_history WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL),
cur AS (
  SELECT video_id, day, {coerce_sql('view_count')} AS view_count FROM h
  QUALIFY row_number() OVER (PARTITION BY video_id, day ORDER BY _timestamp DESC, created_at DESC, id DESC) = 1)
SELECT video_id, day, view_count,
       lag(day) OVER (PARTITION BY video_id ORDER BY day) AS previous_day,
       view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY day) AS views_gained
FROM cur
"""

TOPIC_CATEGORY_TRENDS_SQL = """
WITH h AS (
  SELECT video_id, CAST(to_timestamp(_timestamp / 1000.0) AS DATE) AS day, _timestamp, topic_categories
  FROM topic_history WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL),
latest AS (
  SELECT h.* FROM h JOIN (SELECT video_id, day, max(_timestamp) AS m FROM h GROUP BY 1, 2) x
    ON h.video_id = x.video_id AND h.day = x.day AND h._timestamp = x.m),
labels AS (SELECT day, video_id, regexp_extract(rtrim(unnest(topic_categories), '/'), '[^/]*$') AS label FROM latest)
SELECT day, label, count(DISTINCT video_id) AS videos FROM labels GROUP BY day, label
"""

KEYWORD_TOP_VIDEOS_SQL = f"""
WITH pairs AS (SELECT DISTINCT keyword_id, video_id FROM video_history
               WHERE keyword_id IS NOT NULL AND video_id IS NOT NULL),
s AS ({ENGAGEMENT_SCORES_SQL})
SELECT keyword_id, CAST(row_number() OVER (PARTITION BY keyword_id ORDER BY score DESC, video_id) AS INTEGER) AS rank,
       video_id, score
FROM pairs JOIN s USING (video_id)
QUALIFY rank <= 10
"""

KEYWORD_YIELD_SQL = """
WITH s AS (SELECT keyword_id, search_id, id, video_id,
                  CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day,
                  strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM video_history),
first AS (SELECT video_id, CAST(min(ts) AS DATE) AS first_day FROM s GROUP BY 1),
kv AS (SELECT DISTINCT keyword_id, day, video_id FROM s)
SELECT c.keyword_id, c.day, c.runs, c.sightings, c.videos, COALESCE(n.new_videos, 0) AS new_videos
FROM (SELECT keyword_id, day, count(DISTINCT search_id) AS runs, count(DISTINCT id) AS sightings,
             count(DISTINCT video_id) AS videos FROM s GROUP BY 1, 2) c
LEFT JOIN (SELECT kv.keyword_id, kv.day, count(*) FILTER (WHERE first.first_day = kv.day) AS new_videos
           FROM kv JOIN first USING (video_id) GROUP BY 1, 2) n
  ON c.keyword_id IS NOT DISTINCT FROM n.keyword_id AND c.day IS NOT DISTINCT FROM n.day
"""

KEYWORD_OVERLAP_SQL = """
WITH kv AS (SELECT DISTINCT keyword_id, video_id FROM video_history
            WHERE keyword_id IS NOT NULL AND video_id IS NOT NULL),
n AS (SELECT keyword_id, count(*) AS n FROM kv GROUP BY 1),
shared AS (SELECT a.keyword_id AS keyword_a, b.keyword_id AS keyword_b, count(*) AS shared
           FROM kv a JOIN kv b ON a.video_id = b.video_id AND a.keyword_id < b.keyword_id GROUP BY 1, 2)
SELECT keyword_a, keyword_b, shared, na.n + nb.n - shared AS combined,
       shared / (na.n + nb.n - shared) AS jaccard
FROM shared JOIN n na ON na.keyword_id = keyword_a JOIN n nb ON nb.keyword_id = keyword_b
"""

VIDEO_DISCOVERY_SQL = """
WITH s AS (SELECT video_id, id, keyword_id, published_at,
                  strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS c FROM video_history WHERE video_id IS NOT NULL),
first AS (SELECT video_id, published_at FROM s
          QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY c, id) = 1)
SELECT a.video_id, a.first_seen, a.last_seen, a.sightings, a.keywords,
       CAST(epoch(a.first_seen) - epoch(try_strptime(first.published_at, '%Y-%m-%dT%H:%M:%SZ')) AS BIGINT) AS discovery_lag_s
FROM (SELECT video_id, min(c) AS first_seen, max(c) AS last_seen, count(DISTINCT id) AS sightings,
             count(DISTINCT keyword_id) AS keywords FROM s GROUP BY 1) a
JOIN first USING (video_id)
"""

CHANNEL_DAILY_REACH_SQL = """
SELECT channel_id, CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day,
       count(DISTINCT video_id) AS videos, count(DISTINCT id) AS sightings, count(DISTINCT keyword_id) AS keywords
FROM video_history WHERE channel_id IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_KEYWORD_REACH_SQL = """
SELECT channel_id, count(DISTINCT keyword_id) AS keywords, count(DISTINCT search_id) AS runs
FROM video_history WHERE channel_id IS NOT NULL GROUP BY 1
"""
