"""DuckDB SQL equivalents of the engagement jobs."""

from statline.functions.sql import count, trim_whitespace
from statline.plans.crawl.sql import (
    ACCOUNT_NAME_HISTORY,
    LISTED_ACCOUNT_HARVEST,
    OFFICIAL_ACCOUNT_HARVEST,
    PROFILES,
    SEASON_POST_HARVEST,
)
from statline.plans.games.sql import CALENDAR_LONG
from statline.plans.sql import (
    CURRENT_POSTS,
    DATED_TEAM_POSTS,
    GAME_SIDES,
    TEAM_ACCOUNTS,
    TEAM_POSTS,
    TYPED_POSTS,
)

ACCOUNT_DAYS = f"""
SELECT account, day, avg(comments) AS comment_avg, avg(likes) AS like_avg,
       avg(retweets) AS retweet_avg, max(comments) AS comment_max, max(likes) AS liked_max,
       max(retweets) AS retweet_max, count(comments) AS tweets_cnt
FROM {TYPED_POSTS} WHERE day IS NOT NULL GROUP BY account, day
"""

_DAY_MEASURES = """comment_avg, like_avg, retweet_avg, comment_max, liked_max, retweet_max,
    tweets_cnt, game_flag, win_flag"""

DAILY_ENGAGEMENT = f"""
WITH posted AS (FROM ({ACCOUNT_DAYS}) JOIN {TEAM_ACCOUNTS} USING (account)),
listed AS (
    FROM ({CALENDAR_LONG}) JOIN (SELECT DISTINCT account, team_name FROM posted) USING (team_name)
),
days AS (
    SELECT *, max(like_avg) OVER (PARTITION BY account) AS best
    FROM posted FULL JOIN listed USING (account, team_name, day)
)
SELECT account AS team_id, day, team_name, {_DAY_MEASURES},
       CASE WHEN game_flag > 0 THEN best ELSE 0 END AS has_game,
       CASE WHEN win_flag > 0 THEN best WHEN win_flag < 0 THEN best / 3 ELSE 0 END AS win,
       CASE WHEN count(like_avg) OVER five = 5 THEN avg(like_avg) OVER five END AS like_avg_ma5
FROM days WINDOW five AS (PARTITION BY account ORDER BY day ROWS 4 PRECEDING)
"""

SEASON_SEARCH_ENGAGEMENT = f"""
WITH posts AS (
    SELECT * EXCLUDE (posted_at), posted_at::VARCHAR AS post_time,
           run_day::TIMESTAMPTZ AS scraped_at
    FROM ({SEASON_POST_HARVEST})
)
FROM ({DAILY_ENGAGEMENT})
"""

_RECORD_COLUMNS = (
    "account, post_id, comment_cnt, liked_cnt, retweet_cnt, txt, posted_at"
)

HARVEST_FILES_ENGAGEMENT = f"""
WITH records AS (
    SELECT {_RECORD_COLUMNS} FROM ({SEASON_POST_HARVEST})
    UNION ALL
    SELECT {_RECORD_COLUMNS} FROM (({OFFICIAL_ACCOUNT_HARVEST}) UNION ALL ({LISTED_ACCOUNT_HARVEST}))
    JOIN (SELECT profile_id, account FROM {PROFILES}) USING (profile_id)
), posts AS MATERIALIZED (
    SELECT * EXCLUDE (posted_at), posted_at::VARCHAR AS post_time, now() AS scraped_at,
           count(*) OVER (PARTITION BY account, post_id) AS copies
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY account, post_id ORDER BY {count("liked_cnt")} DESC NULLS LAST,
        {count("comment_cnt")} DESC NULLS LAST, {count("retweet_cnt")} DESC NULLS LAST,
        posted_at DESC
    ) = 1
)
SELECT days.*, coalesce(total, 0) AS record_cnt
FROM ({DAILY_ENGAGEMENT}) AS days LEFT JOIN (
    SELECT account AS team_id, post_time::DATE AS day, sum(copies)::BIGINT AS total
    FROM posts GROUP BY ALL
) USING (team_id, day)
"""

REPOST_SOURCES = f"""
WITH current AS (
    SELECT account, nullif({trim_whitespace("tweeter")}, '') AS writer, {count("liked_cnt")} AS likes
    FROM posts
    QUALIFY row_number() OVER (PARTITION BY account, post_id ORDER BY scraped_at DESC) = 1
), own AS (
    SELECT team_name, {trim_whitespace("account_name")} AS writer, 'own' AS origin FROM teams
    UNION
    SELECT team_name, history.account_name, 'own'
    FROM teams JOIN ({ACCOUNT_NAME_HISTORY}) AS history ON url = link
), sourced AS (
    SELECT * REPLACE (if(writer IS NULL, 'unknown', coalesce(origin, 'repost')) AS origin)
    FROM current JOIN {TEAM_ACCOUNTS} USING (account) LEFT JOIN own USING (team_name, writer)
)
SELECT *, like_sum / nullif(sum(like_sum) OVER (PARTITION BY team_name), 0) AS like_share
FROM (
    SELECT team_name, origin, if(origin = 'repost', writer, NULL) AS author, count(*) AS post_cnt,
           coalesce(sum(likes), 0)::BIGINT AS like_sum, avg(likes) AS like_avg
    FROM sourced GROUP BY ALL
)
"""

ENGAGEMENT_SUMMARY_STATS = f"""
SELECT team_id, measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM (
    SELECT team_id, COLUMNS(* EXCLUDE (team_id, day, team_name, like_avg_ma5))::DOUBLE
    FROM ({DAILY_ENGAGEMENT})
) UNPIVOT INCLUDE NULLS (x FOR measure IN ({_DAY_MEASURES}, has_game, win))
GROUP BY team_id, measure
"""

ENGAGEMENT_CHART_SERIES = f"""
SELECT team_id, team_name, count(*)::INT AS point_cnt, list(day::VARCHAR ORDER BY day) AS days,
       list(win ORDER BY day) AS win_bars, list(like_avg_ma5 ORDER BY day) AS like_line,
       list(day::VARCHAR ORDER BY day) FILTER (n % 14 = 1) AS tick_labels
FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY day) AS n FROM ({DAILY_ENGAGEMENT})
)
GROUP BY team_id, team_name
"""

GAME_OUTCOME_LIFT = f"""
WITH kinds AS (
    SELECT team_name, CASE WHEN win_flag > 0 THEN 'win' WHEN win_flag < 0 THEN 'loss'
                           WHEN game_flag > 0 THEN 'game' ELSE 'off' END AS day_kind,
           count(DISTINCT day) AS day_cnt, count(*) AS post_cnt, avg(likes) AS like_avg,
           avg(comments) AS comment_avg, avg(retweets) AS retweet_avg
    FROM {DATED_TEAM_POSTS} LEFT JOIN ({CALENDAR_LONG}) USING (team_name, day) GROUP BY ALL
)
SELECT k.*, k.like_avg / nullif(rest.like_avg, 0) AS like_lift
FROM kinds k LEFT JOIN kinds rest ON rest.team_name = k.team_name AND rest.day_kind = 'off'
"""

POST_LAST_GAME = f"""
SELECT account, post_id, p.team_name, posted_at, likes, game_id, opponent, won,
       date_sub('second', start_at, posted_at) AS seconds_since
FROM {DATED_TEAM_POSTS} p LEFT JOIN {GAME_SIDES} s ON s.team_name = p.team_name AND start_at <= posted_at
QUALIFY row_number() OVER (PARTITION BY account, post_id ORDER BY start_at DESC, game_id) = 1
"""

_LIKE_RATIO = "likes / nullif(avg(likes) OVER (PARTITION BY account), 0) AS ratio"
_LIKE_LIFT = "count(*) AS post_cnt, avg(likes) AS like_avg, avg(ratio) AS like_lift"

POST_GAME_AFTERGLOW = f"""
SELECT league_id, won, (seconds_since // 3600)::INT AS hours_since, {_LIKE_LIFT}
FROM (
    SELECT *, {_LIKE_RATIO} FROM ({POST_LAST_GAME}) JOIN teams USING (team_name)
    WHERE likes IS NOT NULL
)
WHERE seconds_since < 24 * 3600 GROUP BY ALL
"""

POST_FORMAT_LIFT = rf"""
SELECT league_id, coalesce(nullif(concat_ws(
           '+',
           if(regexp_matches(txt, '(^|\W)pic\.\w'), 'picture', NULL),
           if(regexp_matches(txt, 'https?://'), 'link', NULL),
           if(regexp_matches(txt, '(^|\W)@\w'), 'mention', NULL),
           if(regexp_matches(txt, '#[\pL\p{{Nd}}_]'), 'hashtag', NULL)
       ), ''), 'plain') AS format, {_LIKE_LIFT}
FROM (SELECT *, {_LIKE_RATIO} FROM {TEAM_POSTS} WHERE likes IS NOT NULL)
GROUP BY ALL
"""

GAME_WINDOW_BUZZ = f"""
SELECT game_id, side, team_name, won,
       count(*) FILTER (span = -1) AS before_posts, count(*) FILTER (span = 0) AS during_posts,
       count(*) FILTER (span = 1) AS after_posts,
       coalesce(sum(likes) FILTER (span = -1), 0)::BIGINT AS before_likes,
       coalesce(sum(likes) FILTER (span = 0), 0)::BIGINT AS during_likes,
       coalesce(sum(likes) FILTER (span = 1), 0)::BIGINT AS after_likes
FROM (
    SELECT *, floor(epoch(posted_at - start_at) / 10800) AS span
    FROM {GAME_SIDES} LEFT JOIN {DATED_TEAM_POSTS} USING (team_name) WHERE start_at IS NOT NULL
)
GROUP BY game_id, side, team_name, won
"""

WEEKLY_LEAGUE_RANKING = f"""
WITH weeks AS (
    SELECT team_name, date_trunc('week', day)::DATE AS week_start, league_id, count(*) AS post_cnt,
           sum(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(retweets, 0))::BIGINT
               AS interactions
    FROM {DATED_TEAM_POSTS} GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY league_id, week_start ORDER BY interactions DESC)::INT
        AS place,
           interactions / nullif(sum(interactions) OVER (PARTITION BY league_id, week_start), 0)
               AS share
    FROM weeks
)
SELECT r.*, prior.place - r.place AS places_gained
FROM ranked r LEFT JOIN ranked prior
    ON prior.team_name = r.team_name AND prior.week_start = r.week_start - 7
"""

ENGAGEMENT_ROLLUP = f"""
SELECT CASE grouping(league_id, team_name, month_start)
           WHEN 0 THEN 'team_month' WHEN 1 THEN 'team' WHEN 3 THEN 'league' ELSE 'all' END AS level,
       league_id, team_name, month_start, count(*) AS post_cnt, count(DISTINCT day) AS active_days,
       sum(likes)::BIGINT AS like_sum, sum(comments)::BIGINT AS comment_sum,
       sum(retweets)::BIGINT AS retweet_sum, avg(likes) AS like_avg, max(likes) AS liked_max
FROM {DATED_TEAM_POSTS} GROUP BY ROLLUP (league_id, team_name, month_start) HAVING count(*) > 0
"""

ENGAGEMENT_BY_HOUR = f"""
SELECT league_id, isodow(day)::INT AS weekday, hour(posted_at)::INT AS hour_of_day,
       count(*) AS post_cnt, count(DISTINCT account) AS account_cnt, avg(likes) AS like_avg,
       median(likes::DOUBLE) AS like_median
FROM {DATED_TEAM_POSTS} GROUP BY ALL
"""

HASHTAG_USES = rf"""(
    SELECT *, unnest(list_distinct(
        [lower(tag) FOR tag IN regexp_extract_all(txt, '#([\pL\p{{Nd}}_]+)', 1)]
    )) AS hashtag
    FROM {CURRENT_POSTS}
)"""

HASHTAG_ENGAGEMENT = f"""
SELECT league_id, hashtag, count(*) AS post_cnt, count(DISTINCT account) AS account_cnt,
       avg(likes) AS like_avg, max(likes) AS liked_max
FROM {HASHTAG_USES} JOIN {TEAM_ACCOUNTS} USING (account) GROUP BY league_id, hashtag
"""

TOP_POSTS = f"""
SELECT account, row_number() OVER (PARTITION BY account ORDER BY likes DESC, post_id)::INT AS place,
       post_id, likes, posted_at, txt,
       likes / nullif(sum(likes) OVER (PARTITION BY account), 0) AS like_share
FROM {CURRENT_POSTS} WHERE likes IS NOT NULL QUALIFY place <= 10
"""

ENGAGEMENT_SPIKES = f"""
WITH days AS (
    SELECT account, day, sum(likes)::BIGINT AS like_sum,
           first(post_id ORDER BY likes DESC, post_id) AS top_post_id
    FROM {CURRENT_POSTS} WHERE day IS NOT NULL AND likes IS NOT NULL GROUP BY account, day
)
SELECT d.account, d.day, d.like_sum, median(b.like_sum::DOUBLE) AS baseline,
       count(*)::INT AS baseline_days, d.top_post_id
FROM days d JOIN days b ON b.account = d.account AND d.day - b.day BETWEEN 1 AND 14
GROUP BY d.account, d.day, d.like_sum, d.top_post_id
HAVING baseline_days >= 5 AND d.like_sum > 5 * baseline
"""

LIKE_GROWTH_BY_AGE = f"""
SELECT (date_sub('hour', posted_at, scraped_at) // 24)::INT AS age_days, count(*) AS pair_cnt,
       count(*) FILTER (later > likes) AS grew_cnt, count(*) FILTER (later < likes) AS fell_cnt,
       sum(likes)::BIGINT AS likes_before, sum(later)::BIGINT AS likes_after,
       sum(later) / nullif(sum(likes), 0) AS growth_ratio
FROM (
    SELECT *, lead(likes) OVER (PARTITION BY account, post_id ORDER BY scraped_at) AS later
    FROM (SELECT DISTINCT * FROM {TYPED_POSTS} WHERE likes IS NOT NULL AND posted_at <= scraped_at)
)
WHERE later IS NOT NULL GROUP BY age_days
"""

ENGAGEMENT_PER_FOLLOWER = f"""
SELECT account, month_start, count(*) AS post_cnt, count(followers_cnt) AS rated_cnt,
       avg(1000 * likes / followers_cnt) AS likes_per_1000
FROM (
    SELECT p.account, month_start, likes, followers_cnt
    FROM {CURRENT_POSTS} p
    LEFT JOIN {PROFILES} s ON s.account = p.account AND followers_cnt > 0
        AND fetched_at <= posted_at
    WHERE posted_at IS NOT NULL AND likes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.account, post_id ORDER BY fetched_at DESC, profile_id DESC
    ) = 1
)
GROUP BY account, month_start
"""

FOLLOWER_GROWTH = f"""
WITH kept AS (
    SELECT account, fetched_at::DATE AS day, followers_cnt AS followers
    FROM {PROFILES} WHERE followers_cnt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account, day ORDER BY fetched_at DESC, profile_id DESC
    ) = 1
), steps AS (
    SELECT *, lag(day) OVER days AS previous_day, followers - lag(followers) OVER days AS gain
    FROM kept WINDOW days AS (PARTITION BY account ORDER BY day)
)
SELECT account, day, previous_day, followers, gain, gain / (day - previous_day) AS gain_per_day,
       CASE WHEN t.team_name IS NOT NULL THEN (
           SELECT count(*) FROM {GAME_SIDES} s
           WHERE s.team_name = t.team_name AND won AND game_date >= previous_day AND game_date < day
       ) END AS win_cnt
FROM steps LEFT JOIN {TEAM_ACCOUNTS} t USING (account) WHERE previous_day IS NOT NULL
"""
