"""Entry points that ingest landed pages and plan the next fetches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statline.operators.reuse import cached
from statline.plans.crawl import (
    drift,
    harvest,
    health,
    names,
    planning,
    profiles,
    refreshing,
    searches,
    season_search,
    timelines,
)
from statline.plans.crawl.markup import build_quarantine_records
from statline.season import (
    LISTED_CUTOFF,
    OFFICIAL_CUTOFF,
    PAGE_SIZE,
    SEASON_END,
    SEASON_START,
)
from statline.sources.csv_files import WITH_HEADER, read_account_list
from statline.sources.keyed import read_keyed
from statline.sources.schemas import PAGE_TABLES
from statline.sources.store import Store, replace
from statline.sources.tables import read_table, read_tables, scan_table


def crawl_request_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = SEASON_START,
    end: date = SEASON_END,
    account_list: str | None = None,
) -> DataFrame:
    """List the seed URLs for the roster's teams and flag those that have already landed.

    `account_list`, a headerless CSV file of handles and team names, overrides the roster.
    Writes `requests`, and writes the pending ones to the fetcher's `work_list`.
    """
    if account_list:
        teams = planning.account_list_to_roster(read_account_list(spark, account_list))
    else:
        teams = scan_table(spark, data_dir, "teams")
    table_names = ["account_searches", "profile_pages", "season_pages"]
    page_dfs = [scan_table(spark, data_dir, name) for name in table_names]
    store = Store(spark, out_dir)
    requests = store.stage(
        "requests", planning.build_start_requests(teams, *page_dfs, start, end)
    )
    pending_requests = requests.filter(~col("landed")).select("kind", "url")
    store.commit(work_list=replace(pending_requests, WITH_HEADER))
    return requests


def account_match(
    spark: SparkSession, data_dir: str, same_team_only: bool = False
) -> DataFrame:
    """Select the first verified account on each search page that matches a roster name.

    The match may not be the team searched for; `is_searched_team` indicates this and
    `same_team_only` prevents it. Searches without a match are reported by `unmatched_searches`.
    """
    return searches.matches(_load_candidates(spark, data_dir), same_team_only)


def unmatched_searches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the searches that found no official account, each with its closest candidate.

    Writes `unmatched_searches` and a CSV copy, `review_list`.
    """
    store = Store(spark, out_dir)
    unmatched = store.stage(
        "unmatched_searches",
        searches.find_unmatched_searches(_load_candidates(spark, data_dir)),
    )
    store.commit(review_list=replace(unmatched, WITH_HEADER))
    return unmatched


def account_stats_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the name, post count and follower count from each profile page, by run day.

    Counts are the pages' exact values, not their abbreviated labels. Appends to `account_stats`
    and the headerless `account_files`. Pages without a name go to `quarantine`.
    """
    store = Store(spark, out_dir)
    harvest.harvest_account_stats(store, read_table(spark, data_dir, "profile_pages"))
    return store.read("account_stats")


def account_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each account's display names and validity periods in `name_history` (SCD Type 2).

    Exports are organized by display name, so old names must stay traceable. Reverting to an earlier
    name creates a new version, and the current version is open-ended.
    """
    store = Store(spark, out_dir)
    names.merge_fetches(store, read_table(spark, data_dir, "profile_pages"))
    return read_keyed(store, "name_history")


def season_post_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest posts from the season search pages, by account and run day.

    Every item with an ID and a timestamp becomes a row, so refetched pages produce duplicates.
    Counts remain strings. Appends to `posts`, the headerless `post_files` and `quarantine`.
    """
    store = Store(spark, out_dir)
    harvest.harvest_season(store, read_table(spark, data_dir, "season_pages"))
    return store.read("posts")


def official_account_harvest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = OFFICIAL_CUTOFF,
    *,
    parser: harvest.Parser = harvest.parse_crawls,
) -> DataFrame:
    """Ingest statistics and posts back to `cutoff` for the accounts matched by searches.

    A crawl starts with the profile's first post as page 0 and follows the timeline until a page is
    missing, is the last, or ends at or before the cutoff. The final page is included in full.

    Unmatched searches are written to `review_list`.
    """
    store = Store(spark, out_dir)
    page_dfs = read_tables(spark, data_dir, "profile_pages", "timeline_pages")
    with cached(_load_candidates(spark, data_dir)) as candidates:
        accounts = searches.matches(candidates).select(col("account_link").alias("url"))
        review_list = replace(searches.find_unmatched_searches(candidates), WITH_HEADER)
        harvest.harvest_timelines(
            store, accounts, *page_dfs, cutoff, parser, review_list=review_list
        )
    return read_keyed(store, "posts").drop("account", "run_day")


def listed_account_harvest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    accounts: list[str] | None = None,
    cutoff: date = LISTED_CUTOFF,
    *,
    parser: harvest.Parser = harvest.parse_crawls,
) -> DataFrame:
    """Ingest statistics and posts back to `cutoff` for a list of profile URLs.

    No search is needed. Crawls are followed as in `official_account_harvest`.

    `accounts` defaults to the roster's links.
    """
    if accounts is None:
        account_urls = read_table(spark, data_dir, "teams").select(
            col("link").alias("url")
        )
    else:
        account_urls = spark.createDataFrame([(url,) for url in accounts], "url string")
    store = Store(spark, out_dir)
    page_dfs = read_tables(spark, data_dir, "profile_pages", "timeline_pages")
    harvest.harvest_timelines(store, account_urls, *page_dfs, cutoff, parser)
    return read_keyed(store, "posts").drop("account", "run_day")


def timeline_post_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract posts from all timeline pages, each with the account whose crawl found it.

    Unlike the harvest jobs, this processes every parseable fetch and applies no cutoff.

    Writes `timeline_posts`, `quarantine` and `orphan_pages`.
    """
    timeline_pages, profile_pages = read_tables(
        spark, data_dir, "timeline_pages", "profile_pages"
    )
    with cached(timelines.page_items(timeline_pages)) as items:
        orphans = timelines.orphan_pages(
            items, scan_table(spark, data_dir, "profile_pages")
        )
        return Store(spark, out_dir).publish(
            "timeline_posts",
            timelines.posts(items, profiles.parse_profile_names(profile_pages)),
            quarantine=replace(build_quarantine_records(items, "timeline_pages")),
            orphan_pages=replace(orphans, WITH_HEADER),
        )


def timeline_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = LISTED_CUTOFF,
) -> DataFrame:
    """Report each timeline crawl's state and, if it is unfinished, the next URL to fetch.

    `state` is open if a page is missing, and otherwise exhausted, empty or cutoff.

    Writes `crawls`, and writes the open ones to the fetcher's `work_list`.
    """
    timeline_pages, profile_pages = read_tables(
        spark, data_dir, "timeline_pages", "profile_pages"
    )
    start_pages = profiles.with_first_post(profile_pages)
    pages = timelines.summarize_pages(timelines.page_items(timeline_pages))
    store = Store(spark, out_dir)
    crawl_states = store.stage(
        "crawls", timelines.compute_crawl_states(start_pages, pages, cutoff)
    )
    open_crawls = crawl_states.filter(col("state") == timelines.OPEN).select(
        "profile_id", "next_url"
    )
    store.commit(work_list=replace(open_crawls, WITH_HEADER))
    return crawl_states


def season_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the discovered season search cursors whose pages have not landed yet.

    Writes `open_cursors`, and writes their URLs to the fetcher's `work_list`.
    """
    cursors = season_search.compute_cursor_states(
        read_table(spark, data_dir, "season_pages")
    )
    store = Store(spark, out_dir)
    frontier = store.stage("open_cursors", season_search.build_frontier(cursors))
    store.commit(work_list=replace(frontier.select("account", "next_url"), WITH_HEADER))
    return frontier


def cursor_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the season search pages by following their cursors, and identify unreachable pages.

    Pages are numbered by the shortest path from the account's first page, so cycles are safe. The
    number is null for unreachable pages.
    """
    return season_search.assign_page_numbers(
        read_table(spark, data_dir, "season_pages")
    )


def refresh_cursor_plan(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each account's known posts so that their counts can be refetched in parallel.

    Pages are ordered newest first. `max_position` is the cursor used to request a page: the last
    post of the previous page.
    """
    return planning.plan_refresh_pages(read_table(spark, data_dir, "posts"), page_size)


def season_window_coverage(
    spark: SparkSession,
    data_dir: str,
    start: date = SEASON_START,
    end: date = SEASON_END,
) -> DataFrame:
    """Measure how fully each account's posts cover the season, and find its longest gap.

    A gap is a run of consecutive days without a post. The longest should be recrawled first.
    """
    return planning.compute_window_coverage(
        read_table(spark, data_dir, "posts"), start, end
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed fetches, repeated fetches and unresolved URLs per source and day.

    A fetch is successful if it contains the expected content, such as a profile name or a video. A
    URL is unresolved if none of its fetches succeeded on any day.
    """
    return health.compute_daily_health(
        {name: read_table(spark, data_dir, name) for name in PAGE_TABLES}
    )


def crawl_source_overlap(
    spark: SparkSession,
    data_dir: str,
    start: date = LISTED_CUTOFF,
    end: date = SEASON_END,
) -> DataFrame:
    """Compare the posts found by the season search and the timeline crawl for each account.

    Only posts in [`start`, `end`) are counted, the range that both crawls are meant to cover.
    """
    page_dfs = read_tables(spark, data_dir, "season_pages", "timeline_pages")
    return health.compute_source_overlap(
        *page_dfs, scan_table(spark, data_dir, "profile_pages"), start, end
    )


def roster_profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manual roster's names and follower counts against the latest profile pages.

    Each team gets a `status`: no_link, no_page, renamed, stale (follower count off by more than
    five percent) or current.
    """
    return health.audit_roster(*read_tables(spark, data_dir, "teams", "profile_pages"))


def roster_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the roster's links, handles, names and follower counts, and report the changes.

    A team's link comes from the latest search that matched it by name. Its name and counts each
    take the latest available value from that link's pages. All other values are unchanged.

    Ingests account statistics into the `statistics` store. Writes `refreshed_roster`,
    `unusable_handles` (teams with a missing or duplicate handle) and `roster_csv`, which
    `daily_engagement` and `team_season_stats` accept as their roster. The manually maintained
    roster is not modified.
    """
    store = Store(spark, out_dir)
    stats = account_stats_harvest(spark, data_dir, f"{store.path}/statistics")
    teams, account_searches = (
        scan_table(spark, data_dir, name) for name in ("teams", "account_searches")
    )
    refreshed = store.stage(
        "refreshed_roster",
        refreshing.refreshed_roster(
            teams, account_match(spark, data_dir), account_searches, stats
        ),
    )
    store.commit(
        roster_csv=replace(refreshed.select(*teams.columns), WITH_HEADER),
        unusable_handles=replace(refreshing.unusable_handles(refreshed), WITH_HEADER),
    )
    return refreshed


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how often each post field is missing or unparseable, per source and day.

    The harvest jobs default missing counts to 0, so markup changes would otherwise go unnoticed.
    `earlier_rate` is the cumulative failure rate over all prior days.
    """
    page_dfs = read_tables(
        spark, data_dir, "profile_pages", "timeline_pages", "season_pages"
    )
    return drift.count_daily_parse_failures(*page_dfs)


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.candidates(
        *read_tables(spark, data_dir, "account_searches", "teams")
    )
