"""Reference SQL (DuckDB dialect) for a collection round that the landed tables answer, used to test it."""

COLLECTION_RUN_SQL = """
WITH run AS (SELECT keyword_id, request_id FROM search_pages SEMI JOIN search_keywords USING (keyword_id)
             QUALIFY row_number() OVER (PARTITION BY keyword_id ORDER BY requested_at DESC, request_id DESC) = 1),
sp AS (SELECT * FROM search_pages SEMI JOIN run USING (keyword_id, request_id)
       QUALIFY row_number() OVER (PARTITION BY request_id, page_no
                                  ORDER BY fetched_at, error IS NOT NULL OR payload IS NULL) = 1),
used AS (SELECT *, min(page_no) FILTER (WHERE error IS NOT NULL OR payload IS NULL)
                     OVER (PARTITION BY request_id) AS stop FROM sp),
items AS (SELECT keyword_id, page_no, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
                 unnest(range(CAST(json_array_length(payload, '$.items') AS BIGINT))) AS item_index
          FROM used WHERE stop IS NULL OR page_no < stop),
hits AS (SELECT keyword_id, page_no, CAST(item_index AS INTEGER) AS item_index,
                json_extract_string(item, '$.id.videoId') AS video_id,
                json_extract_string(item, '$.snippet.title') AS title,
                json_extract_string(item, '$.snippet.thumbnails.high.url') AS high
         FROM items WHERE json_extract_string(item, '$.id.videoId') IS NOT NULL
           AND json_type(item, '$.snippet.thumbnails') = 'OBJECT'),
views AS (SELECT video_id, CASE WHEN error IS NULL THEN json_extract_string(payload, '$.items[0].statistics.viewCount') END
                 AS view_count FROM metadata_pages
          QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, request_id DESC) = 1),
crawl AS (SELECT video_id, request_id FROM comment_pages
          QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, request_id DESC) = 1),
cp AS (SELECT *, min(page_no) FILTER (WHERE error IS NOT NULL OR payload IS NULL) OVER (PARTITION BY request_id) AS stop
       FROM comment_pages SEMI JOIN crawl USING (video_id, request_id)),
th AS (SELECT video_id, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS t FROM cp
       WHERE stop IS NULL OR page_no < stop),
cm AS (SELECT video_id, json_extract_string(t, '$.snippet.topLevelComment.id') AS id FROM th
       WHERE json_extract_string(t, '$.etag') IS NOT NULL
       UNION ALL
       SELECT video_id, json_extract_string(unnest(CAST(json_extract(t, '$.replies.comments') AS JSON[])), '$.id') FROM th
       WHERE json_extract_string(t, '$.etag') IS NOT NULL),
said AS (SELECT video_id, count(DISTINCT id) AS comments FROM cm GROUP BY 1),
img AS (SELECT image_url, CASE WHEN status = 200 THEN lower(sha256(content)) END AS image_hash FROM image_fetches
        QUALIFY row_number() OVER (PARTITION BY image_url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT h.keyword_id, h.page_no, h.item_index, h.video_id, h.title, v.view_count, COALESCE(s.comments, 0) AS comments,
       i.image_hash
FROM hits h LEFT JOIN views v USING (video_id) LEFT JOIN said s USING (video_id)
LEFT JOIN img i ON i.image_url = CASE WHEN h.high <> '' THEN h.high
                                      ELSE 'https://img.example.net/vi/' || h.video_id || '/default.jpg' END
"""
