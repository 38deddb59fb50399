"""DuckDB reference queries for the post jobs."""

from statline.functions.sql import count, to_utc, parse_strict_timestamp
from statline.plans.games.sql import CALENDAR_LONG
from statline.plans.sql import CURRENT_POSTS, TEAM_ACCOUNTS, TYPED_POSTS

CLEAN_POSTS = f"""
SELECT DISTINCT account, post_id, scraped_at, comments AS comment_cnt, likes AS liked_cnt,
       retweets AS retweet_cnt, posted_at, day, hour(posted_at)::INT AS hour_of_day,
       concat_ws(',', if(comments IS NULL, 'comment_cnt', NULL),
                 if(likes IS NULL, 'liked_cnt', NULL),
                 if(retweets IS NULL, 'retweet_cnt', NULL), if(day IS NULL, 'post_time', NULL)
       ) AS problems
FROM {TYPED_POSTS}
"""

POST_TEAM_LOOKUP_CHECK = """
SELECT account, row_cnt, coalesce(holders, 0) AS team_cnt,
       CASE WHEN team_cnt = 1 THEN 'ok' WHEN team_cnt > 1 THEN 'ambiguous'
            WHEN lower(url_encode(account)) IN (SELECT lower(url_encode(team_id)) FROM teams)
            THEN 'wrong_case' ELSE 'unknown' END AS status,
       if(team_cnt = 1, some_team, NULL) AS team_name
FROM (SELECT account, count(*) AS row_cnt FROM posts GROUP BY account)
LEFT JOIN (
    SELECT team_id AS account, min(team_name) AS some_team, count(*) AS holders
    FROM teams GROUP BY team_id
) USING (account)
"""

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'

_FILE_RECORDS = rf"""(
    WITH files AS (
        SELECT file_path, modified_at, string_split(file_path, '/')[-1] AS file_name, list_filter(
            regexp_extract_all(csv_text, '({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*)(?:\r?\n|$)', 1),
            lambda line: line <> ''
        ) AS lines
        FROM post_files
    )
    SELECT * EXCLUDE (lines), [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] AS f
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no FROM files)
)"""

_FILE_POSTS = f"""(
    SELECT file_path, string_split(file_name, ' Tweets')[1] AS account, f[2] AS post_id,
           {count("f[1]")} AS comment_cnt, {count("f[3]")} AS liked_cnt,
           {count("f[5]")} AS retweet_cnt, f[4] AS link, {parse_strict_timestamp("f[6]")} AS posted_at,
           f[7] AS tweeter, f[8] AS txt, {to_utc("modified_at")} AS seen_at
    FROM {_FILE_RECORDS} WHERE len(f) = 8 AND contains(file_name, ' Tweets')
)"""

POST_FILES_LOAD = f"SELECT * EXCLUDE (seen_at) FROM {_FILE_POSTS}"

_LISTED_TEAMS = " INTERSECT ".join(f"""(
        WITH calendars AS (FROM main.calendars WHERE sheet = '{sheet}')
        SELECT team_name FROM ({CALENDAR_LONG})
    )""" for sheet in ("game", "win"))

POST_DELIVERY_GATE = f"""
WITH faults AS (
    SELECT file_path, record_no,
           CASE WHEN len(f) <> 8 THEN 'fields' WHEN {count("f[1]")} IS NULL THEN 'comment_cnt'
                WHEN {count("f[3]")} IS NULL THEN 'liked_cnt'
                WHEN {count("f[5]")} IS NULL THEN 'retweet_cnt'
                WHEN {parse_strict_timestamp("f[6]")} IS NULL THEN 'post_time' END AS fault
    FROM {_FILE_RECORDS}
), named AS (
    SELECT file_path, if(len(parts) > 1, parts[1], NULL) AS account
    FROM (
        SELECT *, string_split(string_split(file_path, '/')[-1], ' Tweets') AS parts FROM post_files
    )
)
SELECT file_path, account, count(record_no) AS record_cnt, count(fault) AS bad_cnt,
       min(record_no) FILTER (fault IS NOT NULL) AS first_bad_no,
       any_value(fault ORDER BY record_no) AS first_fault,
       CASE WHEN account IS NULL THEN 'misnamed' WHEN team_name IS NULL THEN 'no_team'
            WHEN team_name NOT IN ({_LISTED_TEAMS}) THEN 'no_calendar'
            WHEN record_cnt = 0 THEN 'empty' WHEN bad_cnt > 0 THEN 'bad_record'
            ELSE 'accepted' END AS verdict
FROM named LEFT JOIN {TEAM_ACCOUNTS} USING (account) LEFT JOIN faults USING (file_path)
GROUP BY file_path, account, team_name
"""

POST_FILES_MERGE = f"""
WITH incoming AS (
    FROM {_FILE_POSTS} WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account, post_id ORDER BY seen_at DESC, liked_cnt DESC NULLS LAST,
        comment_cnt DESC NULLS LAST, retweet_cnt DESC NULLS LAST
    ) = 1
), decided AS (
    SELECT *, CASE WHEN scraped_at IS NULL THEN 'inserted' WHEN seen_at IS NULL THEN 'untouched'
                   WHEN seen_at > scraped_at THEN 'updated' ELSE 'stale' END AS outcome,
           outcome IN ('inserted', 'updated') AS taken
    FROM {CURRENT_POSTS} FULL JOIN incoming USING (account, post_id)
)
SELECT account, post_id, outcome, if(taken, seen_at, scraped_at) AS seen_at,
       if(taken, comment_cnt, comments) AS comment_cnt, if(taken, liked_cnt, likes) AS liked_cnt,
       if(taken, retweet_cnt, retweets) AS retweet_cnt
FROM decided
"""

POST_FILES_EXPORT = f"""
SELECT account, run_day,
       account || ' Tweets (' || strftime(run_day, '%d%m') || ').csv' AS file_name,
       count(*) AS record_cnt, count(DISTINCT post_id) AS post_cnt,
       coalesce(sum(length(txt)), 0)::BIGINT AS txt_chars
FROM (SELECT *, {to_utc("scraped_at")}::DATE AS run_day FROM posts)
GROUP BY account, run_day
"""

EXPORT_COMPACTION = f"""
WITH kept AS (
    SELECT account, post_id, {to_utc("scraped_at")}::DATE AS run_day, count(*) AS copies,
           coalesce(COLUMNS(* EXCLUDE (account, post_id, scraped_at)), '')
    FROM posts GROUP BY ALL
)
SELECT account, date_trunc('month', run_day)::DATE AS month_start, count(*) AS record_cnt,
       count(DISTINCT run_day) AS run_cnt, count(DISTINCT post_id) AS post_cnt,
       sum(length(txt))::BIGINT AS txt_chars, sum(copies - 1)::BIGINT AS dropped_cnt
FROM kept GROUP BY ALL
"""

POST_STORE_UPSERT = f"""
SELECT account, post_id, first_scraped_at, scraped_at AS last_scraped_at, comments AS comment_cnt,
       likes AS liked_cnt, retweets AS retweet_cnt, posted_at, txt
FROM {CURRENT_POSTS} JOIN (
    SELECT account, post_id, min(scraped_at) AS first_scraped_at FROM {TYPED_POSTS} GROUP BY ALL
) USING (account, post_id)
"""


def _build_rollup_sql(condition: str) -> str:
    return f"""(
        SELECT account, day, count(*) AS post_cnt, sum(likes)::BIGINT AS like_sum,
               max(likes) AS liked_max
        FROM (
            FROM {TYPED_POSTS} WHERE {condition}
            QUALIFY row_number() OVER (PARTITION BY account, post_id ORDER BY scraped_at DESC) = 1
        )
        WHERE day IS NOT NULL GROUP BY ALL
    )"""


DAILY_ROLLUP_REFRESH = f"""
SELECT account, day, n.post_cnt, n.like_sum, n.liked_max,
       CASE WHEN o.post_cnt IS NULL THEN 'added' WHEN n.post_cnt IS NULL THEN 'removed'
            WHEN o.post_cnt = n.post_cnt AND o.like_sum IS NOT DISTINCT FROM n.like_sum
                 AND o.liked_max IS NOT DISTINCT FROM n.liked_max THEN 'same'
            ELSE 'changed' END AS change
FROM {_build_rollup_sql("scraped_at < TIMESTAMP '2019-04-01'")} o
FULL JOIN {_build_rollup_sql("true")} n USING (account, day)
"""
