"""DuckDB SQL queries for the mention graph."""

from statline.plans.sql import CURRENT_POSTS

# Split on @ to inspect both the preceding text and the handle that follows.
MENTION_EDGES = rf"""(
    SELECT src, dst, count(*) AS weight
    FROM (
        SELECT lower(account) AS src, unnest(list_distinct([
            lower(regexp_extract(pieces[n], '^\w+')) FOR n IN generate_series(2, len(pieces))
            IF NOT regexp_matches(pieces[n - 1], '\w$')
        ])) AS dst
        FROM (SELECT account, string_split(txt, '@') AS pieces FROM {CURRENT_POSTS})
    )
    WHERE dst NOT IN ('', src) GROUP BY src, dst
)"""

MENTION_CIRCLES = f"""
WITH RECURSIVE strong AS MATERIALIZED (FROM {MENTION_EDGES} WHERE weight >= 3),
links AS (SELECT src, dst FROM strong INTERSECT SELECT dst, src FROM strong),
reach (handle, other) AS (
    SELECT lower(account), lower(account) FROM posts
    UNION SELECT handle, dst FROM reach JOIN links ON src = other
)
SELECT handle, min(other) AS circle, count(*) AS circle_size,
       (SELECT count(*) FROM links WHERE src = handle) AS link_cnt
FROM reach GROUP BY handle
"""
