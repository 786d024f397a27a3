"""Reference SQL (DuckDB dialect) for the metadata jobs, used to test them.

Duration validity is stated without look-ahead (DuckDB's regular
expressions have none): the general shape must match, and the text must not
be a bare ``P`` or end in ``T``.
"""

RESPONSES_CTE = """
once AS (SELECT * FROM metadata_pages
         QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, error IS NOT NULL, payload IS NULL) = 1),
resp AS (SELECT *, CASE WHEN error IS NULL AND payload IS NOT NULL THEN json_extract(payload, '$.items[0]') END AS item
         FROM once),
latest AS (SELECT * FROM resp WHERE error IS NULL AND payload IS NOT NULL AND item IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY fetched_at DESC, request_id DESC) = 1),
base AS (SELECT content_id AS id, search_id, video_id, 'LAB' AS data_owner,
                strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at, item FROM latest)
"""

_N = "([0-9]+([.][0-9]+)?)"
DURATION_SHAPE = f"P({_N}W)?({_N}D)?(T({_N}H)?({_N}M)?({_N}S)?)?"


def valid_duration(d: str) -> str:
    return (f"COALESCE(regexp_full_match({d}, '{DURATION_SHAPE}') AND {d} <> 'P' "
            f"AND NOT suffix({d}, 'T'), false)")


def _duration_seconds(d: str) -> str:
    parts = []
    for unit, weight in (("W", 604800), ("D", 86400), ("H", 3600), ("M", 60), ("S", 1)):
        pattern = f"([0-9]+([.][0-9]+)?){unit}"
        scope = f"regexp_extract({d}, 'T.*$')" if unit in ("H", "M", "S") else f"regexp_extract({d}, '^[^T]*')"
        parts.append(f"COALESCE(TRY_CAST(regexp_extract({scope}, '{pattern}', 1) AS DOUBLE), 0) * {weight}")
    return " + ".join(parts)


def _present(path: str) -> str:
    return f"COALESCE(json_type(item, '$.{path}') = 'OBJECT', false)"


COUNT_KEYS = ("viewCount", "likeCount", "commentCount", "favoriteCount")


def _count_ok(key: str) -> str:
    j = f"json_extract(item, '$.statistics.{key}')"
    return (f"({j} IS NOT NULL AND (json_type({j}) = 'NULL' OR "
            f"regexp_full_match(json_extract_string(item, '$.statistics.{key}'), '-?[0-9]+')))")


STATISTICS_OK = " AND ".join(_count_ok(k) for k in COUNT_KEYS)

METADATA_INGEST_SQL = f"""
WITH {RESPONSES_CTE},
parts AS (
  SELECT request_id, content_id, video_id, error, payload, item, unnest([
    CASE WHEN {_present('contentDetails')} THEN {{'part': 'content_details',
      'outcome': CASE WHEN {valid_duration("json_extract_string(item, '$.contentDetails.duration')")}
                      THEN 'written' ELSE 'bad_duration' END}} END,
    CASE WHEN {_present('localizations')} THEN {{'part': 'localizations', 'outcome': 'written'}} END,
    CASE WHEN {_present('snippet')} THEN {{'part': 'snippet', 'outcome': 'written'}} END,
    CASE WHEN {_present('statistics')} THEN {{'part': 'statistics',
      'outcome': CASE WHEN {STATISTICS_OK} THEN 'written' ELSE 'bad_count' END}} END,
    CASE WHEN {_present('status')} THEN {{'part': 'status', 'outcome': 'written'}} END,
    CASE WHEN {_present('topicDetails')} THEN {{'part': 'topic_details', 'outcome': 'written'}} END
  ]) AS p FROM resp WHERE error IS NULL AND payload IS NOT NULL AND item IS NOT NULL)
SELECT request_id, content_id, video_id, CAST(NULL AS VARCHAR) AS part, 'fetch_error' AS outcome
FROM resp WHERE error IS NOT NULL OR payload IS NULL
UNION ALL
SELECT request_id, content_id, video_id, NULL, 'no_items' FROM resp
WHERE error IS NULL AND payload IS NOT NULL AND item IS NULL
UNION ALL
SELECT request_id, content_id, video_id, p.part, p.outcome FROM parts WHERE p IS NOT NULL
"""

CONTENT_DETAILS_SQL = f"""
WITH {RESPONSES_CTE},
cd AS (SELECT *, json_extract_string(item, '$.contentDetails.duration') AS d FROM base
       WHERE {_present('contentDetails')})
SELECT id, search_id, video_id, data_owner, created_at, d AS duration, {_duration_seconds('d')} AS duration_s,
       json_extract_string(item, '$.contentDetails.dimension') AS dimension,
       json_extract_string(item, '$.contentDetails.definition') AS definition,
       json_extract_string(item, '$.contentDetails.caption') AS caption,
       json_extract_string(item, '$.contentDetails.projection') AS projection,
       CAST(json_extract(item, '$.contentDetails.licensedContent') AS BOOLEAN) AS licensed_content
FROM cd WHERE {valid_duration('d')}
"""


def _statistics(strict: bool) -> str:
    def raw(k: str) -> str:
        return f"json_extract_string(item, '$.statistics.{k}')"

    def num(k: str) -> str:
        return f"CASE WHEN regexp_full_match({raw(k)}, '-?[0-9]+') THEN TRY_CAST({raw(k)} AS BIGINT) END"

    where = f"{_present('statistics')}" + (f" AND {STATISTICS_OK}" if strict else "")
    return f"""
WITH {RESPONSES_CTE}
SELECT id, search_id, video_id, data_owner, created_at,
       {raw('viewCount')} AS view_count, {raw('likeCount')} AS like_count,
       {raw('commentCount')} AS comment_count, {raw('favoriteCount')} AS favorite_count,
       {num('viewCount')} AS view_count_num, {num('likeCount')} AS like_count_num,
       {num('commentCount')} AS comment_count_num, {num('favoriteCount')} AS favorite_count_num
FROM base WHERE {where}
"""


STATISTICS_STRICT_SQL = _statistics(strict=True)
STATISTICS_LENIENT_SQL = _statistics(strict=False)

VIDEO_LOCALIZATIONS_SQL = f"""
WITH {RESPONSES_CTE},
loc AS (SELECT *, unnest(json_keys(item, '$.localizations')) AS language FROM base
        WHERE {_present('localizations')})
SELECT id, search_id, video_id, data_owner, created_at, language,
       json_extract_string(json_extract(item, '$.localizations'), '$."' || language || '".title') AS title,
       json_extract_string(json_extract(item, '$.localizations'), '$."' || language || '".description') AS description
FROM loc
"""

TOPIC_DETAILS_PART_SQL = f"""
WITH {RESPONSES_CTE}
SELECT id, search_id, video_id, data_owner, created_at,
       CAST(json_extract(item, '$.topicDetails.topicCategories') AS VARCHAR[]) AS topic_categories
FROM base WHERE {_present('topicDetails')}
"""


def _open_part(part: str, known: dict[str, str]) -> str:
    """Known fields by name and type; every other field as JSON text under its snake-case name."""
    def snake(key: str) -> str:
        return f"lower(regexp_replace({key}, '(.)([A-Z])', '\\1_\\2', 'g'))"

    def column(key: str, kind: str) -> str:
        j = f"json_extract(part, '$.{key}')"
        if kind.startswith("{"):
            return f"json_transform({j}, '{kind}')"
        return f"json_extract_string(part, '$.{key}')" if kind == "VARCHAR" else f"CAST({j} AS {kind})"

    names = ", ".join(f"'{k}'" for k in known)
    columns = ", ".join(f"{column(k, kind)} AS {''.join('_' + c.lower() if c.isupper() else c for c in k)}"
                        for k, kind in known.items())
    return f"""
WITH {RESPONSES_CTE},
p AS (SELECT *, json_extract(item, '$.{part}') AS part FROM base WHERE {_present(part)})
SELECT id, search_id, video_id, data_owner, created_at, {columns},
       map_from_entries(list_transform(list_filter(json_keys(part), lambda k: k NOT IN ({names})),
           lambda k: {{'k': {snake('k')}, 'v': CAST(json_extract(part, '$."' || k || '"') AS VARCHAR)}})) AS other_fields
FROM p
"""


SNIPPET_PART_SQL = _open_part("snippet", {
    "publishedAt": "VARCHAR", "channelId": "VARCHAR", "title": "VARCHAR", "description": "VARCHAR",
    "channelTitle": "VARCHAR", "categoryId": "VARCHAR", "liveBroadcastContent": "VARCHAR",
    "defaultAudioLanguage": "VARCHAR", "tags": "VARCHAR[]",
    "thumbnails": "MAP(VARCHAR, STRUCT(url VARCHAR, width BIGINT, height BIGINT))",
    "localized": '{"title": "VARCHAR", "description": "VARCHAR"}'})

STATUS_PART_SQL = _open_part("status", {
    "uploadStatus": "VARCHAR", "privacyStatus": "VARCHAR", "license": "VARCHAR", "embeddable": "BOOLEAN",
    "publicStatsViewable": "BOOLEAN", "madeForKids": "BOOLEAN"})

UNAVAILABLE_VIDEOS_SQL = """
WITH a AS (SELECT DISTINCT request_id, video_id, fetched_at,
                  COALESCE(json_array_length(payload, '$.items'), 0) > 0 AS found
           FROM metadata_pages WHERE error IS NULL AND payload IS NOT NULL),
l AS (SELECT *, max(fetched_at) FILTER (WHERE found) OVER (PARTITION BY video_id) AS last_available_at FROM a)
SELECT video_id, last_available_at, min(fetched_at) AS unavailable_since, count(*) AS checks
FROM l WHERE last_available_at IS NULL OR fetched_at > last_available_at GROUP BY ALL
"""
