"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "teams": """
        team_name string, account_name string, team_id string, team_city string, link string,
        liked_cnt bigint, follower_cnt bigint, nnn string, league_id bigint
    """,
    "posts": """
        post_id string, account string, comment_cnt string, liked_cnt string, retweet_cnt string,
        link string, post_time string, tweeter string, txt string, scraped_at timestamp
    """,
    "post_files": "file_path string, modified_at timestamp, csv_text string",
    "account_searches": "search_id bigint, url string, fetched_at timestamp, html string",
    "profile_pages": "profile_id bigint, url string, fetched_at timestamp, html string",
    "timeline_pages": """
        fetch_id bigint, profile_id bigint, page_no int, url string, fetched_at timestamp,
        body string
    """,
    "season_pages": "fetch_id bigint, url string, fetched_at timestamp, body string",
    "calendars": """
        league_id bigint, sheet string, day_label string, team_names array<string>,
        flags array<int>
    """,
    "games": """
        game_id bigint, league_id bigint, game_date date, start_at timestamp, visitor string,
        visitor_pts int, home string, home_pts int, attendance string
    """,
    "schedule_feeds": "feed_id bigint, league_id bigint, fetched_at timestamp, body string",
    "game_pages": "fetch_id bigint, url string, fetched_at timestamp, html string",
    "valuation_charts": """
        chart_id bigint, league_id bigint, edition int, components array<array<string>>,
        per_fan array<array<string>>, totals array<array<string>>
    """,
}

# The jobs assume only that required columns are non-null and keys are unique.
# The exception is posts, where a key may repeat, but only in exact duplicate rows.
REQUIRED_COLUMNS = {
    "teams": ["team_name", "league_id"],
    "posts": ["account", "post_id", "scraped_at"],
    "post_files": ["file_path", "modified_at"],
    "account_searches": ["search_id", "url", "fetched_at"],
    "profile_pages": ["profile_id", "url", "fetched_at"],
    "timeline_pages": ["fetch_id", "profile_id", "page_no", "url", "fetched_at"],
    "season_pages": ["fetch_id", "url", "fetched_at"],
    "calendars": ["league_id", "sheet", "team_names", "flags"],
    "games": ["game_id", "league_id", "game_date"],
    "schedule_feeds": ["feed_id", "league_id", "fetched_at"],
    "game_pages": ["fetch_id", "url", "fetched_at"],
    "valuation_charts": [
        "chart_id",
        "league_id",
        "edition",
        "components",
        "per_fan",
        "totals",
    ],
}
KEY_COLUMNS = {
    **{table: columns[:1] for table, columns in REQUIRED_COLUMNS.items()},
    "posts": REQUIRED_COLUMNS["posts"],
    "calendars": [],
}

# Tables with one row per URL fetch.
PAGE_TABLES = (
    "account_searches",
    "profile_pages",
    "timeline_pages",
    "season_pages",
    "game_pages",
)

# Tables in which each row is a document that must be parsed as a whole.
DOCUMENT_TABLES = (*PAGE_TABLES, "schedule_feeds", "calendars")


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return StructType.fromDDL(TABLE_SCHEMAS[table]).names
