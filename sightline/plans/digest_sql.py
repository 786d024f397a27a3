"""Reference SQL (DuckDB dialect) for the digest jobs, used to test them.

The digest SQL follows the grouped self-join formulation: a history's
latest rows are the rows joined to its per-video maximum landing time.  The
backfill SQL cuts history at every day's window end with a range join, so
it checks the single-pass per-day plan independently.
"""

from sightline.plans.history_sql import DENYLIST_SQL, coerce_sql

LANGUAGE_SQL = """CASE lower(relevance_language)
  WHEN 'en' THEN 'EN' WHEN 'fr' THEN 'FR' WHEN 'es' THEN 'ES' WHEN 'de' THEN 'DE'
  WHEN 'el' THEN 'EL' WHEN 'it' THEN 'IT' WHEN 'pl' THEN 'PL' WHEN 'ro' THEN 'RO' END"""

RELEVANT_SQL = f"COALESCE(len(list_filter(topic_categories, lambda c: NOT list_contains({DENYLIST_SQL}, c))) > 0, false)"


def _latest(table: str, as_of: bool) -> str:
    bound = "AND _timestamp <= (SELECT hi FROM p)" if as_of else ""
    return f"""(SELECT h.* FROM {table} h
    JOIN (SELECT video_id, max(_timestamp) AS m FROM {table}
          WHERE video_id IS NOT NULL AND _timestamp IS NOT NULL {bound} GROUP BY 1) x
      ON h.video_id = x.video_id AND h._timestamp = x.m
    WHERE h._timestamp BETWEEN (SELECT lo FROM p) AND (SELECT hi FROM p))"""


def candidates_sql(run_date: str = "current_date", as_of: bool = False) -> str:
    """Scored digest candidates for a run date given as a DuckDB date expression."""
    return f"""
WITH p AS (SELECT epoch_ms(CAST({run_date} AS TIMESTAMP) - INTERVAL 1 DAY) AS lo,
                  epoch_ms(CAST({run_date} AS TIMESTAMP)) - 1000 AS hi),
lt AS {_latest('topic_history', as_of)},
rel AS (SELECT DISTINCT video_id FROM lt WHERE {RELEVANT_SQL}),
ls AS (SELECT * FROM {_latest('statistics_history', as_of)}
       QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY created_at DESC, id DESC) = 1),
lv AS (SELECT * FROM {_latest('video_history', as_of)}
       QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY created_at DESC, id DESC) = 1)
SELECT lv.video_id, lv.id, lv.search_id, lv.relevance_language, lv.data_owner, lv.title, lv.description,
       lv.image_url, lv.video_url, lv.publish_time, lv.created_at, lv.keyword, lv.keyword_id, lv.topic,
       {coerce_sql('ls.comment_count')} AS comment_count, {coerce_sql('ls.like_count')} AS like_count,
       {coerce_sql('ls.view_count')} AS view_count, {coerce_sql('ls.favorite_count')} AS favorite_count,
       {coerce_sql('ls.view_count')} + {coerce_sql('ls.like_count')} + {coerce_sql('ls.comment_count')} AS score
FROM rel JOIN ls USING (video_id) JOIN lv USING (video_id)
"""


def digest_sql(run_date: str = "current_date", top_n: int = 100, as_of: bool = False) -> str:
    return f"""
WITH c AS ({candidates_sql(run_date, as_of)}),
top AS (SELECT * FROM c ORDER BY score DESC, video_id LIMIT {top_n})
SELECT video_id, id, search_id, {LANGUAGE_SQL} AS relevance_language, data_owner, title, description,
       image_url, video_url, publish_time, created_at, keyword, keyword_id, replace(topic, ' ', '_') AS topic,
       comment_count, like_count, view_count, favorite_count
FROM top
"""


def digest_candidates_sql(run_date: str = "current_date") -> str:
    return f"""
SELECT video_id, id, search_id, view_count, like_count, comment_count, score,
       CAST(row_number() OVER (ORDER BY score DESC, video_id) AS INTEGER) AS rank
FROM ({candidates_sql(run_date)})
"""


def digest_funnel_sql(run_date: str = "current_date", top_n: int = 100) -> str:
    return f"""
WITH p AS (SELECT epoch_ms(CAST({run_date} AS TIMESTAMP) - INTERVAL 1 DAY) AS lo,
                  epoch_ms(CAST({run_date} AS TIMESTAMP)) - 1000 AS hi),
lt AS {_latest('topic_history', False)},
rel AS (SELECT DISTINCT video_id FROM lt WHERE {RELEVANT_SQL}),
ls AS (SELECT DISTINCT video_id FROM {_latest('statistics_history', False)}),
lv AS (SELECT DISTINCT video_id FROM {_latest('video_history', False)}),
eng AS (SELECT video_id FROM rel JOIN ls USING (video_id)),
j AS (SELECT video_id FROM eng JOIN lv USING (video_id))
SELECT 'relevant' AS stage, (SELECT count(*) FROM rel) AS rows
UNION ALL SELECT 'engaged', (SELECT count(*) FROM eng)
UNION ALL SELECT 'joined', (SELECT count(*) FROM j)
UNION ALL SELECT 'sent', least((SELECT count(*) FROM j), {top_n})
"""


def _per_day_latest(table: str) -> str:
    return f"""(SELECT b.day, h.* FROM {table} h
    JOIN (SELECT b.day, t.video_id, max(t._timestamp) AS m FROM {table} t JOIN bounds b ON t._timestamp <= b.hi
          WHERE t.video_id IS NOT NULL AND t._timestamp IS NOT NULL GROUP BY 1, 2) x
      ON h.video_id = x.video_id AND h._timestamp = x.m
    JOIN bounds b ON b.day = x.day
    WHERE x.m BETWEEN b.lo AND b.hi)"""


def digest_backfill_sql(top_n: int = 100, with_topic: bool = False) -> str:
    extra = ", topic" if with_topic else ""
    return f"""
WITH allts AS (SELECT _timestamp FROM video_history UNION ALL SELECT _timestamp FROM statistics_history
               UNION ALL SELECT _timestamp FROM topic_history),
span AS (SELECT CAST(to_timestamp(min(_timestamp) / 1000.0) AS DATE) AS first_day,
                CAST(to_timestamp(max(_timestamp) / 1000.0) AS DATE) AS last_day FROM allts),
days AS (SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM span),
bounds AS (SELECT day, epoch_ms(CAST(day AS TIMESTAMP)) AS lo, epoch_ms(CAST(day AS TIMESTAMP)) + 86399000 AS hi
           FROM days),
lt AS {_per_day_latest('topic_history')},
rel AS (SELECT DISTINCT day, video_id FROM lt WHERE {RELEVANT_SQL}),
ls AS (SELECT * FROM {_per_day_latest('statistics_history')}
       QUALIFY row_number() OVER (PARTITION BY day, video_id ORDER BY created_at DESC, id DESC) = 1),
lv AS (SELECT * FROM {_per_day_latest('video_history')}
       QUALIFY row_number() OVER (PARTITION BY day, video_id ORDER BY created_at DESC, id DESC) = 1),
c AS (SELECT day, video_id, lv.id, lv.search_id, lv.topic,
             {coerce_sql('ls.view_count')} + {coerce_sql('ls.like_count')} + {coerce_sql('ls.comment_count')} AS score
      FROM rel JOIN ls USING (day, video_id) JOIN lv USING (day, video_id))
SELECT day AS digest_date, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, video_id) AS INTEGER) AS rank,
       video_id, score, id, search_id{extra}
FROM c QUALIFY rank <= {top_n}
"""


def digest_day_over_day_sql(top_n: int = 100) -> str:
    return f"""
WITH bf AS ({digest_backfill_sql(top_n)}),
allts AS (SELECT _timestamp FROM video_history UNION ALL SELECT _timestamp FROM statistics_history
          UNION ALL SELECT _timestamp FROM topic_history),
span AS (SELECT CAST(to_timestamp(min(_timestamp) / 1000.0) AS DATE) AS first_day,
                CAST(to_timestamp(max(_timestamp) / 1000.0) AS DATE) AS last_day FROM allts),
cur AS (SELECT digest_date, video_id, rank FROM bf),
prev AS (SELECT CAST(digest_date + INTERVAL 1 DAY AS DATE) AS digest_date, video_id, rank AS previous_rank FROM bf)
SELECT digest_date, video_id,
       CASE WHEN rank IS NOT NULL AND previous_rank IS NOT NULL THEN 'stayed'
            WHEN rank IS NOT NULL THEN 'new' ELSE 'dropped' END AS status,
       rank, previous_rank
FROM cur FULL OUTER JOIN prev USING (digest_date, video_id), span
WHERE digest_date > span.first_day AND digest_date <= span.last_day
"""


def digest_topic_mix_sql(top_n: int = 100) -> str:
    return f"""
WITH bf AS ({digest_backfill_sql(top_n, with_topic=True)}),
t AS (SELECT digest_date, replace(topic, ' ', '_') AS topic, count(*) AS rows FROM bf GROUP BY 1, 2)
SELECT digest_date, topic, rows, rows / sum(rows) OVER (PARTITION BY digest_date) AS share FROM t
"""


DAILY_DIGEST_SQL = digest_sql()
DAILY_DIGEST_AS_OF_SQL = digest_sql(as_of=True)
DIGEST_CANDIDATES_SQL = digest_candidates_sql()
DIGEST_FUNNEL_SQL = digest_funnel_sql()
DIGEST_BACKFILL_SQL = digest_backfill_sql()
DIGEST_DAY_OVER_DAY_SQL = digest_day_over_day_sql()
DIGEST_TOPIC_MIX_SQL = digest_topic_mix_sql()
