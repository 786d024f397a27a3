"""Reference SQL (DuckDB dialect) for the comment jobs, used to test them."""

THREADS_CTE = """
once AS (SELECT * FROM comment_pages
         QUALIFY row_number() OVER (PARTITION BY request_id, page_no
                                    ORDER BY fetched_at, error IS NOT NULL, payload IS NULL) = 1),
fe AS (SELECT request_id, min(page_no) AS fe FROM once WHERE error IS NOT NULL OR payload IS NULL GROUP BY 1),
used AS (SELECT once.* FROM once LEFT JOIN fe USING (request_id) WHERE fe.fe IS NULL OR once.page_no < fe.fe),
idx AS (SELECT *, unnest(range(CAST(COALESCE(json_array_length(payload, '$.items'), 0) AS BIGINT))) AS thread_index
        FROM used),
threads AS (SELECT request_id, search_id, content_id, video_id AS page_video_id, page_no, fetched_at, thread_index,
                   json_extract(payload, '$.items[' || thread_index || ']') AS thread FROM idx),
kept AS (SELECT *, json_extract_string(thread, '$.id') AS thread_id FROM threads
         WHERE json_extract_string(thread, '$.etag') IS NOT NULL),
cm AS (
  SELECT kept.*, json_extract(thread, '$.snippet.topLevelComment') AS c, true AS top_level FROM kept
  WHERE json_extract(thread, '$.snippet.topLevelComment') IS NOT NULL
    AND json_type(thread, '$.snippet.topLevelComment') <> 'NULL'
  UNION ALL
  SELECT kept.*, unnest(CAST(json_extract(thread, '$.replies.comments') AS JSON[])) AS c, false AS top_level FROM kept
  WHERE json_type(thread, '$.replies.comments') = 'ARRAY')
"""


def _uuid(expr: str) -> str:
    h = f"sha256({expr})"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


COMMENT_THREADS_SQL = f"""
WITH {THREADS_CTE},
t AS (SELECT * FROM kept
      QUALIFY row_number() OVER (PARTITION BY content_id, thread_id
                                 ORDER BY fetched_at, request_id, page_no, thread_index) = 1)
SELECT search_id, content_id, json_extract_string(thread, '$.snippet.videoId') AS video_id, 'LAB' AS data_owner,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       {_uuid("concat_ws(chr(31), 'comment-thread', content_id, thread_id)")} AS id,
       json_extract_string(thread, '$.etag') AS etag, thread_id,
       json_extract_string(thread, '$.snippet.channelId') AS channel_id,
       CAST(json_extract(thread, '$.snippet.canReply') AS BOOLEAN) AS can_reply,
       CAST(json_extract(thread, '$.snippet.totalReplyCount') AS BIGINT) AS total_reply_count,
       CAST(json_extract(thread, '$.snippet.isPublic') AS BOOLEAN) AS is_public
FROM t
"""


def _s(field: str) -> str:
    return f"json_extract_string(c, '$.snippet.{field}')"


COMMENT_INGEST_SQL = f"""
WITH {THREADS_CTE},
one AS (SELECT *, json_extract_string(c, '$.id') AS comment_id FROM cm
        QUALIFY row_number() OVER (PARTITION BY content_id, json_extract_string(c, '$.id')
                                   ORDER BY fetched_at, request_id, page_no, thread_index) = 1)
SELECT search_id, content_id, {_s('videoId')} AS video_id, 'LAB' AS data_owner,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
       {_uuid("concat_ws(chr(31), 'comment', content_id, comment_id)")} AS id,
       json_extract_string(c, '$.etag') AS etag, comment_id, thread_id,
       {_s('channelId')} AS channel_id, {_s('textDisplay')} AS text_display, {_s('textOriginal')} AS text_original,
       {_s('authorDisplayName')} AS author_display_name, {_s('authorProfileImageUrl')} AS author_profile_image_url,
       {_s('authorChannelUrl')} AS author_channel_url,
       CAST(json_extract(c, '$.snippet.canRate') AS BOOLEAN) AS can_rate, {_s('viewerRating')} AS viewer_rating,
       CAST(json_extract(c, '$.snippet.likeCount') AS BIGINT) AS like_count, {_s('publishedAt')} AS published_at,
       {_s('updatedAt')} AS updated_at, CASE WHEN NOT top_level THEN {_s('parentId')} END AS parent_id
FROM one
"""

COMMENT_CRAWL_STATUS_SQL = f"""
WITH {THREADS_CTE},
runs AS (SELECT request_id, min(content_id) AS content_id, min(video_id) AS video_id,
                count(*) FILTER (WHERE error IS NOT NULL OR payload IS NULL) = 0 AS ok FROM once GROUP BY 1),
rd AS (SELECT request_id, count(*) AS pages_read, sum(COALESCE(json_array_length(payload, '$.items'), 0)) AS threads
       FROM used GROUP BY 1)
SELECT request_id, content_id, video_id, COALESCE(pages_read, 0) AS pages_read,
       CAST(COALESCE(threads, 0) AS BIGINT) AS threads, ok
FROM runs LEFT JOIN rd USING (request_id)
"""

REPLY_COVERAGE_SQL = f"""
WITH {THREADS_CTE},
t AS (SELECT * FROM kept
      QUALIFY row_number() OVER (PARTITION BY content_id, thread_id
                                 ORDER BY fetched_at, request_id, page_no, thread_index) = 1),
c AS (SELECT content_id, thread_id, page_video_id AS video_id,
             CAST(json_extract(thread, '$.snippet.totalReplyCount') AS BIGINT) AS total_reply_count,
             CAST(COALESCE(json_array_length(thread, '$.replies.comments'), 0) AS BIGINT) AS inline_replies FROM t)
SELECT content_id, thread_id, video_id, total_reply_count, inline_replies,
       greatest(total_reply_count - inline_replies, 0) AS missing_replies
FROM c WHERE total_reply_count > 0
"""

COMMENT_ACTIVITY_DAILY_SQL = f"""
WITH {THREADS_CTE},
x AS (SELECT page_video_id AS video_id, json_extract_string(c, '$.id') AS comment_id, top_level,
             {_s('authorDisplayName')} AS author,
             CAST(try_strptime({_s('publishedAt')}, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day FROM cm)
SELECT video_id, day, count(DISTINCT comment_id) AS comments,
       count(DISTINCT comment_id) FILTER (WHERE top_level) AS top_level,
       count(DISTINCT comment_id) FILTER (WHERE NOT top_level) AS replies,
       count(DISTINCT author) AS authors
FROM x GROUP BY 1, 2
"""

COMMENT_EMAIL_SCAN_SQL = f"""
WITH {THREADS_CTE},
x AS (SELECT json_extract_string(c, '$.id') AS comment_id, page_video_id AS video_id,
             len(list_distinct(list_transform(
                 regexp_extract_all({_s('textOriginal')}, '(?i)[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{{2,}}'),
                 lambda m: lower(m)))) AS n
      FROM cm)
SELECT comment_id, min(video_id) AS video_id, CAST(max(n) AS BIGINT) AS addresses FROM x WHERE n > 0 GROUP BY 1
"""

COMMENTER_VIDEO_COMPONENTS_SQL = f"""
WITH RECURSIVE {THREADS_CTE},
e AS (SELECT DISTINCT page_video_id AS video_id, {_s('authorDisplayName')} AS author FROM cm
      WHERE {_s('authorDisplayName')} IS NOT NULL),
vids AS (SELECT DISTINCT page_video_id AS video_id FROM cm),
link AS (SELECT DISTINCT a.video_id AS v1, b.video_id AS v2 FROM e a JOIN e b ON a.author = b.author),
reach(video_id, label) AS (
  SELECT video_id, video_id FROM vids
  UNION
  SELECT link.v2, reach.label FROM reach JOIN link ON reach.video_id = link.v1),
comp AS (SELECT video_id, min(label) AS component FROM reach GROUP BY 1)
SELECT video_id, component, count(*) OVER (PARTITION BY component) AS component_videos FROM comp
"""

COMMENT_REPLY_LATENCY_SQL = f"""
WITH {THREADS_CTE},
x AS (SELECT thread_id, page_video_id AS video_id, top_level,
             try_strptime({_s('publishedAt')}, '%Y-%m-%dT%H:%M:%SZ') AS published FROM cm),
t AS (SELECT thread_id, min(video_id) AS video_id,
             min(published) FILTER (WHERE top_level) AS top_published_at,
             min(published) FILTER (WHERE NOT top_level) AS first_reply_at,
             count(*) FILTER (WHERE NOT top_level) AS replies
      FROM x GROUP BY 1)
SELECT thread_id, video_id, top_published_at, first_reply_at,
       CAST(epoch(first_reply_at) - epoch(top_published_at) AS BIGINT) AS first_reply_s
FROM t WHERE replies > 0
"""
