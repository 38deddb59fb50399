"""DuckDB reference queries for the streaming jobs' output once all rows have arrived."""

from statline.plans.crawl.sql import (
    CRAWL_PROGRESS,
    SEASON_POST_HARVEST,
    TIMELINE_POST_EXTRACT,
)
from statline.plans.engagement.sql import ACCOUNT_DAYS
from statline.plans.sql import CURRENT_POSTS, TEAM_ACCOUNTS, TYPED_POSTS
from statline.plans.viewership.sql import LATEST_REPLAYS

STREAM_DAILY_ENGAGEMENT = ACCOUNT_DAYS
STREAM_CRAWL_PROGRESS = CRAWL_PROGRESS
STREAM_GAME_VIEWERSHIP = LATEST_REPLAYS

STREAM_PAGE_INGEST = f"""
SELECT 'season' AS source, * EXCLUDE (account, run_day) FROM ({SEASON_POST_HARVEST})
UNION ALL
SELECT 'timeline', * EXCLUDE (profile_id, page_no, account_name) FROM ({TIMELINE_POST_EXTRACT})
"""

STREAM_ACCOUNT_TOTALS = f"""
SELECT account, count(*) AS post_cnt, coalesce(sum(likes), 0)::BIGINT AS like_sum,
       coalesce(sum(comments), 0)::BIGINT AS comment_sum,
       coalesce(sum(retweets), 0)::BIGINT AS retweet_sum, max(scraped_at) AS last_scraped_at
FROM {CURRENT_POSTS} GROUP BY account
"""

STREAM_SCRAPE_MONITOR = f"""
SELECT date_trunc('hour', scraped_at) AS hour_start, count(*) AS scrape_cnt,
       count(*) FILTER (comments + likes + retweets IS NULL OR posted_at IS NULL) AS bad_cnt,
       count(*) FILTER (posted_at + INTERVAL 360 HOUR < scraped_at) AS late_cnt,
       max(floor(epoch(scraped_at - posted_at)))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM {TYPED_POSTS}) GROUP BY hour_start
"""

STREAM_VIRAL_ALERTS = f"""
SELECT account, post_id, team_name, follower_cnt, scraped_at, likes
FROM {TYPED_POSTS} JOIN {TEAM_ACCOUNTS} USING (account)
WHERE follower_cnt > 0 AND 100 * likes >= follower_cnt
QUALIFY row_number() OVER (PARTITION BY account, post_id ORDER BY scraped_at) = 1
"""

STREAM_POSTING_BURSTS = f"""
WITH moments AS (
    SELECT account, posted_at, count(DISTINCT post_id) AS posted,
           epoch(posted_at - lag(posted_at) OVER (PARTITION BY account ORDER BY posted_at)) AS gap
    FROM {TYPED_POSTS} WHERE posted_at IS NOT NULL GROUP BY account, posted_at
)
SELECT account, min(posted_at) AS started_at, max(posted_at) AS ended_at,
       sum(posted)::BIGINT AS post_cnt
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY account ORDER BY posted_at) AS burst
    FROM moments
)
GROUP BY account, burst HAVING post_cnt >= 3
"""
