"""Shared subqueries for the DuckDB reference queries.

These subqueries and the queries built on them favor clarity, using plain windows and joins.
They share no logic with the Spark jobs, and the tests compare the results of the two.
"""

from statline.functions.sql import count, to_utc, parse_strict_timestamp, whole

TYPED_POSTS = f"""(
    SELECT account, post_id, {to_utc("scraped_at")} AS scraped_at, txt,
           {count("comment_cnt")} AS comments, {count("liked_cnt")} AS likes,
           {count("retweet_cnt")} AS retweets, {parse_strict_timestamp("post_time")} AS posted_at,
           posted_at::DATE AS day, date_trunc('month', posted_at)::DATE AS month_start
    FROM posts
)"""

CURRENT_POSTS = f"""(
    FROM {TYPED_POSTS}
    QUALIFY row_number() OVER (PARTITION BY account, post_id ORDER BY scraped_at DESC) = 1
)"""

TEAM_ACCOUNTS = """(
    SELECT team_id AS account, team_name, league_id, follower_cnt
    FROM teams WHERE team_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY team_id) = 1
)"""

TEAM_POSTS = f"(FROM {CURRENT_POSTS} JOIN {TEAM_ACCOUNTS} USING (account))"
DATED_TEAM_POSTS = f"(FROM {TEAM_POSTS} WHERE posted_at IS NOT NULL)"

TYPED_GAMES = f"""(
    SELECT * REPLACE (
               {whole("replace(attendance, ',', '')")} AS attendance, {to_utc("start_at")} AS start_at
           ),
           (visitor_pts > home_pts) IS NOT TRUE AS home_won
    FROM games
)"""

RESULTS = f"""(
    FROM {TYPED_GAMES}
    WHERE home <> visitor AND home_pts IS NOT NULL AND visitor_pts IS NOT NULL
    QUALIFY game_id = min(game_id) OVER (PARTITION BY league_id, game_date, home, visitor)
)"""

GAME_SIDES = f"""(
    SELECT *, 'home' AS side, home AS team_name, visitor AS opponent, home_won AS won,
           home_pts - visitor_pts AS margin
    FROM {RESULTS}
    UNION ALL
    SELECT *, 'visitor', visitor, home, NOT home_won, visitor_pts - home_pts FROM {RESULTS}
)"""
