"""Build and parse URLs for the social and video sites."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
)

from statline.functions.text import extract_first_group
from statline.season import SEASON_END, SEASON_START

SOCIAL_HOST = "social.example"
VIDEO_HOST = "video.example"

# URL templates; each {} is a placeholder for one value.
ACCOUNT_URL = f"https://{SOCIAL_HOST}" + "{}"
ACCOUNT_SEARCH_URL = (
    f"https://{SOCIAL_HOST}" + "/search?f=users&vertical=default&q={}&src=typd"
)
SEASON_QUERY = (
    "f=tweets&vertical=default&q=from%3A{}%20since%3A{}%20until%3A{}&src=typd"
)
PAGING_QUERY = "include_available_features=1&include_entities=1&max_position={}&reset_error_state=false"
SEASON_SEARCH_URL = f"https://{SOCIAL_HOST}/search?{SEASON_QUERY}"
SEASON_PAGE_URL = (
    f"https://{SOCIAL_HOST}/i/search/timeline?{SEASON_QUERY}&{PAGING_QUERY}"
)
TIMELINE_ROOT = f"{SOCIAL_HOST}/i/profiles/show"
TIMELINE_PAGE_URL = "{}/timeline/tweets?" + PAGING_QUERY
SEASON_POST_URL = f"http://{SOCIAL_HOST}" + "/{}/status/{}"
PROFILE_POST_URL = "{}/status/{}"
GAME_URL = f"https://{VIDEO_HOST}" + "/game.htm?mid={}&replay=1"


def format_url(template: str, *values: Column) -> Column:
    """Fill the `{}` placeholders with `values`. The result is null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value, lit(suffix)]
    return concat(*parts)


def percent_encode(text: Column) -> Column:
    """Encode every UTF-8 byte other than ASCII letters, digits and `-._~` as `%XX`."""
    encoded = url_encode(text)
    for form_encoded, percent_encoded in {"+": "%20", "*": "%2A", "%7E": "~"}.items():
        encoded = replace(encoded, lit(form_encoded), lit(percent_encoded))
    return encoded


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes as UTF-8, preserving plus signs and unescaped percent signs."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return try_url_decode(replace(escaped, lit("+"), lit("%2B")))


def extract_query_param(url: Column, name: str) -> Column:
    """Extract a query parameter's raw value, or null if absent. Malformed URLs are accepted."""
    return extract_first_group(url, f"[?&]{name}=([^&#]*)")


def searched_name(url: Column) -> Column:
    """Extract the decoded search term from an account search URL."""
    return percent_decode(extract_query_param(url, "q"))


def handle(profile_url: Column) -> Column:
    """Extract the account handle from a profile URL."""
    return substring_index(profile_url, "/", -1)


def extract_post_account(post_url: Column) -> Column:
    """Extract the account handle from a post URL."""
    return handle(substring_index(post_url, "/status/", 1))


def season_account(url: Column) -> Column:
    """Extract the account handle from a season search URL, or null if absent."""
    return extract_first_group(url, "(?s)=from%3A(.*?)%20since%3A")


def cursor(url: Column) -> Column:
    """Extract the pagination cursor from a URL, or null for the first page."""
    return extract_first_group(url, "max_position=([^&]*)")


def account_search_url(team_name: Column) -> Column:
    """Build the account search URL for a team name."""
    return format_url(ACCOUNT_SEARCH_URL, percent_encode(team_name))


def season_search_url(
    account: Column, start: date = SEASON_START, end: date = SEASON_END
) -> Column:
    """Build the first-page search URL for an account's posts from `start` up to `end`."""
    return format_url(SEASON_SEARCH_URL, account, lit(str(start)), lit(str(end)))


def season_page_url(
    account: Column,
    page_cursor: Column,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> Column:
    """Build the season search URL for the page at `page_cursor`."""
    return format_url(
        SEASON_PAGE_URL, account, lit(str(start)), lit(str(end)), page_cursor
    )


def timeline_page_url(profile_url: Column, last_post_id: Column) -> Column:
    """Build the URL of the timeline page that follows `last_post_id`."""
    base_url = replace(profile_url, lit(SOCIAL_HOST), lit(TIMELINE_ROOT))
    return format_url(TIMELINE_PAGE_URL, base_url, last_post_id)


def game_url(mid: Column) -> Column:
    """Build the URL of a game's video page."""
    return format_url(GAME_URL, mid)
