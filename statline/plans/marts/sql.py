"""DuckDB SQL queries for the data marts."""

from statline.plans.sql import RESULTS, GAME_SIDES, TEAM_POSTS
from statline.plans.valuation.sql import TEAM_VALUES
from statline.plans.viewership.sql import (
    FEED_RESULTS_RECONCILE,
    GAME_VIEWER_RECORDS,
    GAME_VIEWERSHIP,
)

TEAM_MART = f"""
SELECT team_name, league_id, follower_cnt, coalesce(played, 0) AS game_cnt,
       coalesce(wins, 0) AS win_cnt, home_attend_mean, coalesce(posted, 0) AS post_cnt, like_avg,
       viewer_avg, total_value
FROM teams
LEFT JOIN (
    SELECT team_name, count(*) AS played, count(*) FILTER (won) AS wins,
           avg(attendance) FILTER (side = 'home') AS home_attend_mean
    FROM {GAME_SIDES} GROUP BY team_name
) USING (team_name)
LEFT JOIN (
    SELECT team_name, count(*) AS posted, avg(likes) AS like_avg FROM {TEAM_POSTS}
    GROUP BY team_name
) USING (team_name)
LEFT JOIN (
    SELECT team_name, avg(viewer_avg) AS viewer_avg
    FROM teams JOIN ({GAME_VIEWER_RECORDS}) ON team_name IN (home, visit) GROUP BY team_name
) USING (team_name)
LEFT JOIN (
    SELECT team_name, arg_max(total_value, edition) AS total_value FROM {TEAM_VALUES}
    GROUP BY team_name
) USING (team_name)
"""

GAME_AUDIENCE_MART = f"""
SELECT game_id, r.league_id, game_date, home, visitor, home_pts - visitor_pts AS margin, attendance,
       mid, viewer_avg, count(post_id) AS post_cnt, coalesce(sum(likes), 0)::BIGINT AS like_sum
FROM {RESULTS} r
LEFT JOIN (SELECT game_id, mid FROM ({FEED_RESULTS_RECONCILE})) USING (game_id)
LEFT JOIN ({GAME_VIEWERSHIP}) USING (mid)
LEFT JOIN {TEAM_POSTS} ON day = game_date AND team_name IN (home, visitor)
GROUP BY ALL
"""

RIVALRY_AUDIENCE = f"""
SELECT s.league_id, team_name, opponent AS rival, count(*) AS game_cnt,
       count(*) FILTER (won) AS win_cnt, avg(abs(s.margin)) AS margin_mean,
       avg(s.attendance) AS attend_mean, avg(viewer_avg) AS viewer_avg,
       avg(like_sum) AS likes_per_game
FROM {GAME_SIDES} s JOIN ({GAME_AUDIENCE_MART}) USING (game_id) WHERE team_name < opponent
GROUP BY s.league_id, team_name, opponent
"""

_FACTORS = [
    "follower_cnt",
    "win_cnt",
    "home_attend_mean",
    "post_cnt",
    "like_avg",
    "viewer_avg",
]

VALUE_DRIVER_CORRELATIONS = f"""
WITH pairs AS (
    SELECT driver, x, round(x, 6) AS level, total_value AS y
    FROM (SELECT COLUMNS(* EXCLUDE (team_name))::DOUBLE FROM ({TEAM_MART}))
    UNPIVOT (x FOR driver IN ({", ".join(_FACTORS)})) WHERE total_value IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY driver ORDER BY level), by_y AS (PARTITION BY driver ORDER BY y)
), measured AS (
    SELECT driver, corr(y, x) AS pearson, corr(y_rank, x_rank) AS spearman,
           regr_slope(y, x) AS slope
    FROM ranked GROUP BY driver HAVING count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT driver, (SELECT count(*) FROM pairs WHERE pairs.driver = factors.driver) AS n,
       pearson, spearman, slope
FROM (SELECT unnest({_FACTORS}) AS driver) factors LEFT JOIN measured USING (driver)
"""
