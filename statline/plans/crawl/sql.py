"""DuckDB SQL equivalents of the crawl jobs.

These regexes assume the site's usual markup, with double quotes and closed elements. The jobs
accept a much wider range of HTML, which the tests verify against a tree-building HTML parser.
"""

from statline.functions.sql import (
    extract_first_group,
    count,
    decode_entities,
    trim_whitespace,
    to_utc,
    whole,
)
from statline.plans.sql import CURRENT_POSTS

_POST_START = '<li[^>]*data-item-type="tweet"'
_POST_COLUMNS = (
    "post_id, link, posted_at, tweeter, txt, comment_cnt, retweet_cnt, liked_cnt"
)
_SEASON_QUERY = "%20since%3A2018-10-13%20until%3A2019-04-13&src=typd"
_PAGING = "include_available_features=1&include_entities=1&max_position="


def _count_label_sql(button: str) -> str:
    inner_html = extract_first_group(
        "item", f"(?s)<button[^>]*{button}[^>]*>(.*?)</button>"
    )
    return extract_first_group(
        inner_html, 'class="ProfileTweet-actionCountForPresentation"[^>]*>([^<]+)'
    )


def _items_sql(pages: str) -> str:
    """Build SQL that extracts up to `item_limit` post items from each page's `markup` column."""
    paragraph = extract_first_group(
        "item", r'(?s)class="js-tweet-text-container">\s*<p[^>]*>(.*?)</p>'
    )
    text = decode_entities(f"regexp_replace({paragraph}, '<[^>]*>', '', 'g')")
    timestamp = extract_first_group("item", '(<span[^>]*class="[^"]*_timestamp[^>]*>)')
    return f"""(
        SELECT *, {extract_first_group("item", '^[^>]*data-item-id="([^"]+)"')} AS post_id,
               {extract_first_group(timestamp, 'data-time="([^"]*)"')} AS seconds,
               make_timestamp(1000000 * {whole("seconds")}) AS posted_at,
               {decode_entities(extract_first_group("item", "<strong[^>]*fullname show-popup-with-id[^>]*>([^<]+)"))}
                   AS tweeter,
               {text} AS written_text,
               coalesce(replace({trim_whitespace("written_text")}, chr(10), ' '), '') AS txt,
               {_count_label_sql('"ProfileTweet-reply"')} AS comment_label,
               {_count_label_sql('"ProfileTweet-retweet"')} AS retweet_label,
               {_count_label_sql(' js-actionFavorite"')} AS like_label,
               coalesce(comment_label, '0') AS comment_cnt,
               coalesce(retweet_label, '0') AS retweet_cnt, coalesce(like_label, '0') AS liked_cnt
        FROM (
            SELECT * EXCLUDE (items), unnest(items) AS item,
                   generate_subscripts(items, 1)::INT AS item_no
            FROM (
                SELECT * EXCLUDE (markup), string_split(
                    regexp_replace(markup, '{_POST_START}', chr(1) || '\\0', 'g'), chr(1)
                )[2:] AS items
                FROM {pages}
            )
        )
        WHERE item_limit IS NULL OR item_no <= item_limit
    )"""


def _posts_sql(pages: str) -> str:
    return f"(FROM {_items_sql(pages)} WHERE post_id IS NOT NULL AND posted_at IS NOT NULL)"


def _json_pages_sql(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (page), page ->> 'items_html' AS items_html,
               TRY_CAST(page ->> 'new_latent_count' AS BIGINT) AS new_items,
               TRY_CAST(page ->> 'has_more_items' AS BOOLEAN) AS has_more,
               page ->> 'min_position' AS min_position,
               items_html IS NOT NULL AND new_items IS NOT NULL AND has_more IS NOT NULL AS readable
        FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS page FROM {table})
    )"""


def _total(nav_name: str) -> str:
    link = extract_first_group(
        "html", f'(?s)<a[^>]*data-nav="{nav_name}"[^>]*>(.*?)</a>'
    )
    return whole(
        extract_first_group(link, 'class="ProfileNav-value" data-count="([^"]*)"')
    )


PROFILES = f"""(
    SELECT profile_id, url, string_split(url, '/')[-1] AS account,
           {to_utc("fetched_at")} AS fetched_at,
           {decode_entities(extract_first_group("html", 'class="ProfileHeaderCard-name">[^<]*<a[^>]*>([^<]+)'))}
               AS account_name,
           {_total("tweets")} AS tweets_cnt, {_total("followers")} AS followers_cnt
    FROM profile_pages
)"""

ACCOUNT_STATS_HARVEST = f"""
SELECT profile_id, account_name, url AS link, tweets_cnt, followers_cnt, fetched_at,
       strftime(fetched_at, '%d%m') AS run_stamp
FROM {PROFILES} WHERE account_name IS NOT NULL
"""

ROSTER_PROFILE_AUDIT = f"""
WITH shown AS (
    SELECT url AS link, fetched_at, {trim_whitespace("account_name")} AS shown_name,
           followers_cnt AS shown_followers
    FROM {PROFILES} WHERE account_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, profile_id DESC) = 1
)
SELECT team_name, link, fetched_at, account_name, shown_name, follower_cnt, shown_followers,
       CASE WHEN link IS NULL THEN 'no_link' WHEN fetched_at IS NULL THEN 'no_page'
            WHEN shown_name IS DISTINCT FROM {trim_whitespace("account_name")} THEN 'renamed'
            WHEN abs(coalesce(follower_cnt, 0) - shown_followers) > shown_followers / 20
            THEN 'stale' ELSE 'current' END AS status
FROM teams LEFT JOIN shown USING (link)
"""

ACCOUNT_NAME_HISTORY = f"""
WITH named AS (
    SELECT url, fetched_at, {trim_whitespace("account_name")} AS shown
    FROM {PROFILES} WHERE account_name IS NOT NULL
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY url, fetched_at)
), marked AS (
    SELECT *, shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY url ORDER BY fetched_at) AS opens
    FROM named
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY url ORDER BY fetched_at)::INT AS version_no
    FROM marked
)
SELECT url, version_no, shown AS account_name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
       count(*) AS fetch_cnt
FROM numbered GROUP BY url, version_no, shown
"""

_CANDIDATE_PATTERN = r'withBadges--1">\s*(<a[^>]*u-textInheritColor js-nav"[^>]*>[^<]*)'

_SEARCHES = f"""(
    SELECT search_id, url, url_decode({extract_first_group("url", "[?&]q=([^&#]*)")}) AS searched_name,
           regexp_extract_all(html, '{_CANDIDATE_PATTERN}', 1) AS links
    FROM account_searches
)"""

_CANDIDATES = f"""(
    SELECT search_id, searched_name, candidate_no,
           {trim_whitespace(decode_entities(extract_first_group("anchor", ">([^<]+)")))} AS name,
           'https://social.example' || {extract_first_group("anchor", 'href="([^"]*)"')} AS link
    FROM (
        SELECT *, unnest(links) AS anchor, generate_subscripts(links, 1)::INT AS candidate_no
        FROM {_SEARCHES}
    )
)"""

ACCOUNT_MATCH = f"""
SELECT search_id, searched_name, candidate_no, name AS team_name, link AS account_link,
       name IS NOT DISTINCT FROM searched_name AS is_searched_team
FROM {_CANDIDATES} WHERE name IN (SELECT team_name FROM teams)
QUALIFY candidate_no = min(candidate_no) OVER (PARTITION BY search_id)
"""

# DuckDB computes edit distance on bytes, so first map each character of both names to a unique byte.
UNMATCHED_SEARCHES = f"""
WITH lettered AS (
    SELECT *, array_to_string(list_distinct(string_split(lower(name || searched_name), '')), '')
        AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM {_CANDIDATES} WHERE name IS NOT NULL AND searched_name IS NOT NULL
), closest AS (
    SELECT search_id, name AS suggested_name, link AS suggested_link, levenshtein(
               translate(lower(name), letters, bytes),
               translate(lower(searched_name), letters, bytes)
           )::INT AS distance
    FROM lettered
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY distance, candidate_no) = 1
)
SELECT search_id, url, searched_name, coalesce(len(links), 0)::INT AS candidate_cnt,
       suggested_name, suggested_link, distance
FROM {_SEARCHES} LEFT JOIN closest USING (search_id)
WHERE search_id NOT IN (SELECT search_id FROM ({ACCOUNT_MATCH}))
"""

_SEASON_PAGES = f"""(
    SELECT fetch_id, {to_utc("fetched_at")}::DATE AS run_day, has_more,
           {extract_first_group("url", "=from%3A(.*?)%20since%3A")} AS account,
           {extract_first_group("url", "max_position=([^&]*)")} AS page_cursor,
           page_cursor IS NOT NULL AND readable AS landed,
           CASE WHEN page_cursor IS NULL THEN body WHEN landed THEN items_html END AS markup,
           if(landed, new_items, NULL) AS item_limit,
           nullif(CASE WHEN page_cursor IS NULL
                       THEN {extract_first_group("body", '"stream-container" data-max-position="([^"]*)"')}
                       WHEN landed AND has_more THEN min_position END, '') AS announced
    FROM {_json_pages_sql("season_pages")} WHERE account IS NOT NULL
)"""

SEASON_POST_HARVEST = f"""
SELECT fetch_id, item_no, account, run_day, {_POST_COLUMNS}
FROM (
    SELECT *, 'http://social.example/' || account || '/status/' || post_id AS link
    FROM {_posts_sql(_SEASON_PAGES)}
)
"""

SEASON_FRONTIER = f"""
WITH fetched AS {_SEASON_PAGES}
SELECT account, page_cursor, count(fetch_id) AS failed_fetches,
       'https://social.example/i/search/timeline?f=tweets&vertical=default&q=from%3A' || account
       || '{_SEASON_QUERY}&{_PAGING}' || page_cursor || '&reset_error_state=false' AS next_url
FROM (
    SELECT account, announced AS page_cursor FROM fetched WHERE announced IS NOT NULL
    EXCEPT SELECT account, page_cursor FROM fetched WHERE landed
) LEFT JOIN fetched USING (account, page_cursor)
GROUP BY account, page_cursor
"""

CRAWL_PROGRESS = f"""
SELECT account, count(*) AS fetch_cnt,
       count(DISTINCT page_cursor) FILTER (landed) AS landed_cursors,
       coalesce(any_value(still_open), 0) AS open_cursors,
       CASE WHEN open_cursors > 0 THEN 'open' WHEN bool_or(landed AND NOT has_more) THEN 'finished'
            ELSE 'stalled' END AS state
FROM {_SEASON_PAGES}
LEFT JOIN (SELECT account, count(*) AS still_open FROM ({SEASON_FRONTIER}) GROUP BY ALL)
    USING (account)
GROUP BY account
"""

CURSOR_CHAIN_WALK = f"""
WITH RECURSIVE fetched AS MATERIALIZED (SELECT * EXCLUDE (markup) FROM {_SEASON_PAGES}),
sizes AS MATERIALIZED (SELECT account, count(*) AS longest_chain FROM fetched GROUP BY account),
walk (account, page_cursor, page_no) AS (
    SELECT account, announced, 1 FROM fetched WHERE page_cursor IS NULL
    UNION
    SELECT account, announced, page_no + 1
    FROM walk JOIN fetched USING (account, page_cursor) JOIN sizes USING (account)
    WHERE landed AND page_no < longest_chain
)
SELECT account, page_cursor, min(page_no) AS page_no, count(DISTINCT fetch_id) AS fetch_cnt
FROM fetched LEFT JOIN walk USING (account, page_cursor) WHERE landed GROUP BY account, page_cursor
"""

_TIMELINE_PAGES = f"""(
    SELECT fetch_id, profile_id, page_no, fetched_at, has_more,
           items_html AS markup, new_items AS item_limit
    FROM {_json_pages_sql("timeline_pages")} WHERE readable
)"""

TIMELINE_POST_EXTRACT = f"""
SELECT fetch_id, item_no, profile_id, page_no, account_name, {_POST_COLUMNS}
FROM (
    SELECT *, url || '/status/' || post_id AS link
    FROM {_posts_sql(_TIMELINE_PAGES)} LEFT JOIN {PROFILES} USING (profile_id)
)
"""


def _crawl_walk_sql(cutoff: str) -> str:
    """Build a recursive CTE that traverses each crawl. Only its final step has a `state`."""
    return f"""
    WITH RECURSIVE starts AS MATERIALIZED
        {_posts_sql("(SELECT profile_id, url, html AS markup, 1 AS item_limit FROM profile_pages)")},
    latest AS MATERIALIZED (
        FROM {_TIMELINE_PAGES} WHERE page_no >= 1 QUALIFY row_number() OVER (
            PARTITION BY profile_id, page_no ORDER BY fetched_at DESC, fetch_id DESC
        ) = 1
    ), below AS MATERIALIZED {_posts_sql("latest")},
    endings AS MATERIALIZED (
        SELECT latest.profile_id, latest.page_no, latest.has_more, post_id, posted_at
        FROM latest LEFT JOIN below USING (fetch_id)
        QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY item_no DESC) = 1
    ), walk AS (
        SELECT profile_id, 0 AS page_no, NULL::VARCHAR AS state, post_id, posted_at FROM starts
        UNION ALL
        SELECT w.profile_id, coalesce(e.page_no, w.page_no),
               CASE WHEN e.page_no IS NULL THEN 'open' WHEN NOT e.has_more THEN 'exhausted'
                    WHEN e.post_id IS NULL THEN 'empty'
                    WHEN e.posted_at <= TIMESTAMP '{cutoff}' THEN 'cutoff' END,
               coalesce(e.post_id, w.post_id), coalesce(e.posted_at, w.posted_at)
        FROM walk w LEFT JOIN endings e ON e.profile_id = w.profile_id AND e.page_no = w.page_no + 1
        WHERE w.state IS NULL
    )"""


TIMELINE_FRONTIER = f"""{_crawl_walk_sql("2019-01-01")}
SELECT profile_id, state, page_no AS page_cnt, post_id AS last_post_id, posted_at AS last_posted_at,
       if(state = 'open', replace(url, 'social.example', 'social.example/i/profiles/show')
          || '/timeline/tweets?{_PAGING}' || post_id || '&reset_error_state=false',
          NULL) AS next_url
FROM walk JOIN profile_pages USING (profile_id) WHERE state IS NOT NULL
"""


def _harvest_sql(accounts_query: str, cutoff: str) -> str:
    return f"""{_crawl_walk_sql(cutoff)}
    SELECT profile_id, page_no, item_no, account_name, {_POST_COLUMNS}
    FROM (
        SELECT found.*, account_name, profile.url || '/status/' || post_id AS link
        FROM (SELECT *, 0 AS page_no FROM starts UNION ALL BY NAME FROM below) found
        SEMI JOIN walk USING (profile_id, page_no)
        JOIN {PROFILES} profile USING (profile_id)
        WHERE profile.url IN ({accounts_query})
    )"""


LISTED_ACCOUNT_HARVEST = _harvest_sql("SELECT link FROM teams", "2019-01-01")
OFFICIAL_ACCOUNT_HARVEST = _harvest_sql(
    f"SELECT account_link FROM ({ACCOUNT_MATCH})", "2019-02-01"
)

CRAWL_REQUEST_LIST = f"""
SELECT kind, url, count(*) AS team_cnt,
       CASE kind WHEN 'account_search' THEN url IN (SELECT url FROM account_searches)
                 WHEN 'profile' THEN url IN (SELECT url FROM profile_pages)
                 ELSE url IN (SELECT url FROM season_pages) END AS landed
FROM (
    SELECT 'account_search' AS kind, 'https://social.example/search?f=users&vertical=default&q='
           || url_encode(team_name) || '&src=typd' AS url FROM teams
    UNION ALL SELECT 'profile', link FROM teams
    UNION ALL SELECT 'season_search',
        'https://social.example/search?f=tweets&vertical=default&q=from%3A' || team_id
        || '{_SEASON_QUERY}' FROM teams
)
WHERE url IS NOT NULL GROUP BY kind, url
"""

CRAWL_HEALTH = f"""
WITH fetches AS (
    SELECT 'account_searches' AS source, url, fetched_at,
           regexp_matches(html, '{_CANDIDATE_PATTERN}') AS good
    FROM account_searches
    UNION ALL SELECT 'profile_pages', url, fetched_at,
        profile_id IN (SELECT profile_id FROM ({ACCOUNT_STATS_HARVEST})) FROM profile_pages
    UNION ALL SELECT 'timeline_pages', url, fetched_at, readable
    FROM {_json_pages_sql("timeline_pages")}
    UNION ALL SELECT 'season_pages', url, fetched_at,
        if(contains(url, 'max_position='), readable, regexp_matches(body, '{_POST_START}'))
        FROM {_json_pages_sql("season_pages")}
    UNION ALL SELECT 'game_pages', url, fetched_at, contains(html, '<div class="video-item')
        FROM game_pages
)
SELECT source, {to_utc("fetched_at")}::DATE AS day, count(*) AS fetch_cnt,
       count(*) FILTER (good) AS good_cnt, count(DISTINCT url) AS url_cnt,
       count(DISTINCT url) FILTER (resolved IS NOT TRUE) AS unresolved_url_cnt
FROM (SELECT *, bool_or(good) OVER (PARTITION BY source, url) AS resolved FROM fetches)
GROUP BY ALL
"""

CRAWL_SOURCE_OVERLAP = f"""
WITH season AS (
    SELECT DISTINCT account, post_id, true AS in_season FROM ({SEASON_POST_HARVEST})
    WHERE posted_at >= '2019-01-01' AND posted_at < '2019-04-13'
), timeline AS (
    SELECT DISTINCT account, post_id, true AS in_timeline
    FROM ({TIMELINE_POST_EXTRACT}) JOIN {PROFILES} USING (profile_id)
    WHERE posted_at >= '2019-01-01' AND posted_at < '2019-04-13'
)
SELECT account, count(*) FILTER (in_season AND in_timeline) AS both_cnt,
       count(*) FILTER (in_timeline IS NULL) AS season_only_cnt,
       count(*) FILTER (in_season IS NULL) AS timeline_only_cnt
FROM season FULL JOIN timeline USING (account, post_id) GROUP BY account
"""

REFRESH_CURSOR_PLAN = f"""
SELECT *, lag(last_post_id) OVER (PARTITION BY account ORDER BY page_no) AS max_position
FROM (
    SELECT account, ((n - 1) // 20 + 1)::INT AS page_no, count(*)::INT AS post_cnt,
           max(posted_at) AS newest_at, min(posted_at) AS oldest_at,
           arg_max(post_id, n) AS last_post_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY account ORDER BY posted_at DESC, post_id DESC)
            AS n
        FROM {CURRENT_POSTS} WHERE posted_at IS NOT NULL
    )
    GROUP BY ALL
)
"""

SEASON_WINDOW_COVERAGE = f"""
WITH placed AS (
    SELECT account, day, day >= DATE '2018-10-13' AND day < DATE '2019-04-13' AS inside
    FROM {CURRENT_POSTS}
), idle AS (
    SELECT account, unnest(range(DATE '2018-10-13', DATE '2019-04-13', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT account FROM placed)
    EXCEPT SELECT account, day FROM placed
), gaps AS (
    SELECT account, count(*)::INT AS gap, min(day) AS gap_start
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY account ORDER BY day)::INT AS run FROM idle
    )
    GROUP BY account, run
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY gap DESC, run) = 1
)
SELECT account, count(*) FILTER (inside) AS inside_cnt, count(*) FILTER (NOT inside) AS outside_cnt,
       count(*) FILTER (day IS NULL) AS undated_cnt,
       (count(DISTINCT day) FILTER (inside))::INT AS active_days, coalesce(gap, 0) AS gap_days,
       gap_start
FROM placed LEFT JOIN gaps USING (account) GROUP BY account, gap, gap_start
"""

ROSTER_REFRESH = f"""
WITH found AS (
    SELECT team_name, first(account_link ORDER BY fetched_at DESC, search_id DESC) AS found_link
    FROM ({ACCOUNT_MATCH}) JOIN account_searches USING (search_id)
    WHERE is_searched_team AND account_link IS NOT NULL GROUP BY team_name
), shown AS (
    SELECT link AS shown_link, max(fetched_at) AS stats_at,
           any_value(account_name ORDER BY fetched_at DESC, profile_id DESC) AS shown_name,
           any_value(followers_cnt ORDER BY fetched_at DESC, profile_id DESC) AS shown_followers,
           any_value(tweets_cnt ORDER BY fetched_at DESC, profile_id DESC) AS tweets_cnt
    FROM ({ACCOUNT_STATS_HARVEST}) GROUP BY link
), renewed AS (
    SELECT *, coalesce({trim_whitespace("shown_name")}, account_name) AS new_name,
           coalesce(string_split(found_link, '/')[-1], team_id) AS new_id,
           coalesce(found_link, link) AS new_link,
           coalesce(shown_followers, follower_cnt) AS new_followers
    FROM teams LEFT JOIN found USING (team_name)
    LEFT JOIN shown ON shown_link = coalesce(found_link, link)
)
SELECT team_name, new_name AS account_name, new_id AS team_id, team_city, new_link AS link,
       liked_cnt, new_followers AS follower_cnt, nnn, league_id, tweets_cnt, stats_at,
       concat_ws(',', if(new_name IS DISTINCT FROM renewed.account_name, 'account_name', NULL),
                 if(new_id IS DISTINCT FROM renewed.team_id, 'team_id', NULL),
                 if(new_link IS DISTINCT FROM renewed.link, 'link', NULL),
                 if(new_followers IS DISTINCT FROM renewed.follower_cnt, 'follower_cnt', NULL)
       ) AS changed
FROM renewed
"""

_ALL_POST_PAGES = f"""(
    SELECT 'profile_pages' AS source, fetched_at, html AS markup, NULL AS item_limit
    FROM profile_pages
    UNION ALL
    SELECT 'timeline_pages', fetched_at, items_html, new_items
    FROM {_json_pages_sql("timeline_pages")} WHERE readable
    UNION ALL
    SELECT 'season_pages', fetched_at, items_html, new_items
    FROM {_json_pages_sql("season_pages")} WHERE readable AND contains(url, 'max_position=')
    UNION ALL
    SELECT 'season_pages', fetched_at, body, NULL
    FROM season_pages WHERE NOT contains(url, 'max_position=')
)"""

MARKUP_DRIFT = f"""
WITH fields AS (
    SELECT source, {to_utc("fetched_at")}::DATE AS day,
           unnest(['id', 'time', 'author', 'text', 'comments', 'retweets', 'likes']) AS field,
           unnest([
               post_id, seconds, tweeter, written_text, comment_label, retweet_label, like_label
           ]) AS written
    FROM {_items_sql(_ALL_POST_PAGES)}
), days AS (
    SELECT source, day, field, count(*) AS item_cnt,
           count(*) FILTER (coalesce(written, '') = '') AS missing_cnt,
           count(*) FILTER (written <> '' AND CASE
               WHEN field = 'time' THEN {whole("written")} IS NULL
               WHEN field IN ('comments', 'retweets', 'likes') THEN {count("written")} IS NULL
           END) AS unreadable_cnt
    FROM fields GROUP BY ALL
)
SELECT *, (missing_cnt + unreadable_cnt) / item_cnt AS fail_rate,
       sum(missing_cnt + unreadable_cnt) OVER earlier / sum(item_cnt) OVER earlier AS earlier_rate
FROM days WINDOW earlier AS (
    PARTITION BY source, field ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""
