"""DuckDB SQL equivalents of the viewership jobs. The regexes assume the site's standard markup."""

from statline.functions.sql import extract_first_group, count, to_utc, whole
from statline.plans.sql import RESULTS

_FEEDS = """(
    SELECT feed_id, league_id, fetched_at, days
    FROM (
        SELECT *, string_split(body, chr(10))[1] AS line,
               TRY_CAST(if(json_valid(line), line, NULL)::JSON AS MAP(DATE, JSON[])) AS days
        FROM schedule_feeds
    )
    WHERE days IS NOT NULL
)"""

_LATEST_FEEDS = f"""(
    SELECT feed_id FROM {_FEEDS}
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, feed_id DESC) = 1
)"""

_ENTRIES = f"""(
    SELECT * EXCLUDE (entry), entry ->> 'mid' AS mid, entry ->> 'matchType' AS match_type,
           entry ->> 'visit' AS visit, entry ->> 'home' AS home,
           {whole("(entry ->> 'visit_score')")} AS visit_score,
           {whole("(entry ->> 'home_score')")} AS home_score
    FROM (
        SELECT feed_id, league_id, fetched_at, listed.key AS game_date,
               unnest(listed.value) AS entry,
               generate_subscripts(listed.value, 1)::INT AS entry_no
        FROM (SELECT * EXCLUDE (days), unnest(map_entries(days)) AS listed FROM {_FEEDS})
    )
)"""

_CURRENT_ENTRIES = f"""(
    FROM {_ENTRIES} WHERE mid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY mid ORDER BY fetched_at DESC, feed_id DESC, game_date DESC, entry_no DESC
    ) = 1
)"""

_GAME_URL = "'https://video.example/game.htm?mid=' || mid || '&replay=1'"

SCHEDULE_FLATTEN = f"""
SELECT feed_id, game_date, entry_no, league_id, mid, visit, home, visit_score, home_score
FROM {_ENTRIES} WHERE match_type = '2'
"""

SCHEDULE_UPSERT = f"""
SELECT mid, feed_id, league_id, game_date, match_type, visit, home, visit_score, home_score, moved,
       feed_id NOT IN {_LATEST_FEEDS} AS dropped
FROM {_CURRENT_ENTRIES}
JOIN (SELECT mid, count(DISTINCT game_date) > 1 AS moved FROM {_ENTRIES} GROUP BY mid) USING (mid)
"""

VIDEO_ITEM_EXTRACT = f"""
SELECT fetch_id, item_no, {extract_first_group("url", "[?&]mid=([^&#]*)")} AS mid,
       {extract_first_group("item", '<div class="tag">([^<]+)')} AS tag,
       {extract_first_group("item", '<span class="views">([^<]+)')} AS views_label,
       {count("replace(views_label, '播放：', '')")} AS views
FROM (
    SELECT fetch_id, url, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
    FROM (SELECT *, regexp_extract_all(html, '<div class="video-item.*') AS items FROM game_pages)
)
"""

LATEST_REPLAYS = f"""
SELECT mid, fetch_id, {to_utc("fetched_at")} AS fetched_at, count(*)::INT AS replay_cnt,
       max(views) AS viewer_max, min(views) AS viewer_min, avg(views) AS viewer_avg
FROM ({VIDEO_ITEM_EXTRACT}) JOIN game_pages USING (fetch_id)
WHERE tag = '回放' AND views IS NOT NULL AND mid IN (SELECT mid FROM ({SCHEDULE_FLATTEN}))
GROUP BY mid, fetch_id, game_pages.fetched_at
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY game_pages.fetched_at DESC, fetch_id DESC) = 1
"""

GAME_VIEWERSHIP = (
    f"SELECT mid, viewer_max, viewer_min, viewer_avg FROM ({LATEST_REPLAYS})"
)

GAME_VIEWER_RECORDS = f"""
SELECT mid, league_id, game_date, visit, home, visit_score, home_score, {_GAME_URL} AS link,
       viewer_min, viewer_max, viewer_avg
FROM ({GAME_VIEWERSHIP}) JOIN {_CURRENT_ENTRIES} USING (mid)
"""

TEAM_VIEWERSHIP = f"""
SELECT team_name, count(*) FILTER (team_name = home) AS home_games,
       count(*) FILTER (team_name = visit) AS away_games,
       avg(viewer_avg) FILTER (team_name = home) AS home_viewer_avg,
       avg(viewer_avg) FILTER (team_name = visit) AS away_viewer_avg,
       first(mid ORDER BY viewer_max DESC, mid) AS top_mid, max(viewer_max) AS top_viewers,
       first(if(team_name = home, visit, home) ORDER BY viewer_max DESC, mid) AS top_rival
FROM teams JOIN ({GAME_VIEWER_RECORDS}) ON team_name IN (home, visit) GROUP BY team_name
"""

FEED_RESULTS_RECONCILE = f"""
SELECT league_id, game_date, home, visitor, mid, game_id,
       CASE WHEN game_id IS NULL THEN 'feed_only' WHEN mid IS NULL THEN 'sheet_only'
            WHEN visit_score + home_score IS NULL THEN 'no_score'
            WHEN visit_score = visitor_pts AND home_score = home_pts THEN 'agree'
            ELSE 'score_differs' END AS status
FROM (
    SELECT *, visit AS visitor FROM {_CURRENT_ENTRIES}
    WHERE match_type = '2' AND home IS NOT NULL AND visit IS NOT NULL
    QUALIFY mid = min(mid) OVER (PARTITION BY league_id, game_date, home, visit)
) FULL JOIN {RESULTS} USING (league_id, game_date, home, visitor)
"""

VIEWERSHIP_RESUME_PLAN = f"""
SELECT league_id, seq_no, mid, {_GAME_URL} AS url,
       CASE WHEN mid IS NULL THEN 'no_mid'
            WHEN mid IN (
                SELECT mid FROM ({VIDEO_ITEM_EXTRACT}) WHERE tag = '回放' AND views IS NOT NULL
            ) THEN 'done'
            WHEN seq_no <= 800 THEN 'skipped' ELSE 'to_fetch' END AS state
FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY game_date, entry_no)::INT AS seq_no
    FROM ({SCHEDULE_FLATTEN}) WHERE feed_id IN {_LATEST_FEEDS}
)
"""

CLOSE_GAME_AUDIENCE = f"""
SELECT league_id, CASE WHEN margin < 4 THEN 'thriller' WHEN margin < 10 THEN 'close'
                       WHEN margin < 20 THEN 'clear' ELSE 'rout' END AS finish,
       count(*) AS game_cnt, avg(viewer_avg) AS viewer_avg, avg(ratio) AS viewer_lift
FROM (
    SELECT *, abs(home_score - visit_score) AS margin,
           viewer_avg / nullif(avg(viewer_avg) OVER (PARTITION BY league_id, home), 0) AS ratio
    FROM ({GAME_VIEWER_RECORDS}) WHERE home IS NOT NULL AND margin IS NOT NULL
)
GROUP BY league_id, finish
"""

REPLAY_VIEW_GROWTH = f"""
WITH fetches AS (
    SELECT mid, fetch_id, {to_utc("fetched_at")} AS seen_at, max(views) AS views
    FROM ({VIDEO_ITEM_EXTRACT}) JOIN game_pages USING (fetch_id)
    WHERE tag = '回放' AND views IS NOT NULL AND mid IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT mid, count(*) AS fetch_cnt, min(seen_at) AS first_fetched_at,
           max(seen_at) AS last_fetched_at, first(views ORDER BY seen_at, fetch_id) AS first_views,
           last(views ORDER BY seen_at, fetch_id) AS last_views
    FROM fetches GROUP BY mid
)
SELECT * EXCLUDE (elapsed), (last_views - first_views) * 86400 / elapsed AS views_per_day
FROM (SELECT *, date_sub('second', first_fetched_at, last_fetched_at) AS elapsed FROM spans)
WHERE elapsed > 0
"""
