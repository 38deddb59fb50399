"""DuckDB SQL equivalents of the game result and calendar jobs."""

from statline.plans.sql import RESULTS, GAME_SIDES, TYPED_GAMES

CALENDAR_LONG = """
WITH cells AS (
    SELECT sheet, flags, try_strptime(day_label, '%d-%b-%y')::DATE AS day,
           unnest(team_names) AS team_name, generate_subscripts(team_names, 1) AS position
    FROM calendars
    WHERE sheet IN ('game', 'win')
        AND regexp_full_match(day_label, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
)
SELECT team_name, day, max(flags[position]) FILTER (sheet = 'game') AS game_flag,
       max(flags[position]) FILTER (sheet = 'win') AS win_flag
FROM cells WHERE team_name IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""

CALENDARS_FROM_GAMES = f"""
WITH sides AS {GAME_SIDES}, days AS (
    SELECT league_id,
           unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE AS day
    FROM sides GROUP BY league_id
), cells AS (
    FROM days JOIN (SELECT DISTINCT league_id, team_name FROM sides) USING (league_id)
    LEFT JOIN (
        SELECT league_id, team_name, game_date AS day, 1 AS game, if(bool_or(won), 1, -1) AS win
        FROM sides GROUP BY ALL
    ) USING (league_id, team_name, day)
)
SELECT league_id, sheet, day, strftime(day, '%-d-%b-%y') AS day_label,
       list(team_name ORDER BY team_name) AS team_names, list(flag ORDER BY team_name) AS flags
FROM cells UNPIVOT INCLUDE NULLS (flag FOR sheet IN (game, win))
GROUP BY league_id, sheet, day
"""

CALENDAR_RESULTS_AUDIT = f"""
SELECT team_name, day, (wins_any IS NOT NULL)::INT AS expected_game,
       (game_flag > 0 IS TRUE)::INT AS sheet_game,
       CASE WHEN wins_any THEN 1 WHEN NOT wins_any THEN -1 ELSE 0 END AS expected_win,
       coalesce(sign(win_flag), 0)::INT AS sheet_win
FROM ({CALENDAR_LONG})
FULL JOIN (
    SELECT team_name, game_date AS day, bool_or(won) AS wins_any FROM {GAME_SIDES} GROUP BY ALL
) USING (team_name, day)
WHERE expected_game <> sheet_game OR expected_win <> sheet_win
"""


def _side_stats_sql(side: str, opponent_side: str) -> str:
    return f"""(
        SELECT {side} AS team_name, count(*) AS games, count(*) FILTER (home_won) AS home_wins,
               first({opponent_side} ORDER BY attendance DESC, game_id)
                   FILTER (attendance IS NOT NULL) AS rival,
               max(attendance) AS largest, avg(attendance) AS mean
        FROM {TYPED_GAMES} GROUP BY {side}
    )"""


TEAM_SEASON_STATS = f"""
SELECT team_name, account_name, team_id, team_city, link, liked_cnt, follower_cnt,
       h.home_wins AS home_win, v.home_wins AS visit_lose, 42 - v.home_wins AS visit_win,
       v.games - v.home_wins AS visit_win_counted,
       h.rival AS home_max_attend_rival, h.largest AS home_max_attend,
       v.rival AS visit_max_attend_rival, v.largest AS visit_max_attend,
       h.mean AS home_attend_mean, v.mean AS visit_attend_mean
FROM teams
JOIN {_side_stats_sql("home", "visitor")} h USING (team_name)
JOIN {_side_stats_sql("visitor", "home")} v USING (team_name)
"""

# One row per team and game, with the signed streak length up to and including that game.
_STREAKS = f"""(
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY league_id, team_name ORDER BY game_date, game_id)
            AS n
        FROM {GAME_SIDES}
    ), runs AS (
        SELECT *, n - row_number() OVER (PARTITION BY league_id, team_name, won ORDER BY n) AS run
        FROM numbered
    )
    SELECT *, if(won, 1, -1)
              * row_number() OVER (PARTITION BY league_id, team_name, won, run ORDER BY n)
                  AS run_length
    FROM runs
)"""

LEAGUE_STANDINGS = f"""
SELECT *, row_number() OVER (
           PARTITION BY league_id ORDER BY win_cnt DESC, point_diff DESC, team_name
       )::INT AS place
FROM (
    SELECT league_id, team_name, count(*) FILTER (won) AS win_cnt,
           count(*) FILTER (NOT won) AS loss_cnt, win_cnt / count(*) AS win_rate,
           sum(margin)::BIGINT AS point_diff,
           greatest(max(run_length), 0)::INT AS longest_win_streak
    FROM {_STREAKS} GROUP BY league_id, team_name
)
"""

STREAK_ATTENDANCE = f"""
SELECT league_id, streak, count(*) AS game_cnt, avg(attendance) AS attend_mean,
       avg(attendance / largest) AS fill_mean, count(*) FILTER (attendance = largest) AS sellout_cnt
FROM (
    SELECT *, lag(run_length, 1, 0) OVER (PARTITION BY league_id, team_name ORDER BY n)::INT
        AS streak,
           max(attendance) OVER (PARTITION BY league_id, team_name, side) AS largest
    FROM {_STREAKS}
)
WHERE side = 'home' AND attendance > 0 GROUP BY league_id, streak
"""

VISITOR_DRAW = f"""
WITH attended AS (FROM {RESULTS} WHERE attendance > 0)
SELECT league_id, visitor, count(*) AS game_cnt, count(DISTINCT home) AS host_cnt,
       avg(attendance) AS attend_mean, avg(baseline) AS baseline_mean,
       avg(attendance / baseline) AS draw_ratio
FROM (
    SELECT g.game_id, g.league_id, g.visitor, g.home, g.attendance, avg(o.attendance) AS baseline
    FROM attended g JOIN attended o
        ON g.league_id = o.league_id AND g.home = o.home AND g.visitor <> o.visitor
    GROUP BY ALL
)
GROUP BY league_id, visitor
"""

REST_DAY_RESULTS = f"""
WITH played AS {GAME_SIDES}, rested AS (
    SELECT *, (
               SELECT max(game_date) FROM played earlier
               WHERE earlier.league_id = played.league_id AND earlier.team_name = played.team_name
                 AND earlier.game_date < played.game_date
           ) AS last_played
    FROM played
)
SELECT league_id, side, least(game_date - last_played - 1, 3)::INT AS rest_days,
       count(*) AS game_cnt, avg(won::INT) AS win_rate, avg(margin) AS margin_mean
FROM rested WHERE last_played IS NOT NULL GROUP BY ALL
"""
