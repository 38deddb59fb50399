"""Entry points of the engagement analyses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from statline.operators.reuse import run_concurrently
from statline.plans import roster
from statline.plans.crawl import jobs as crawl
from statline.plans.crawl import season_search
from statline.plans.crawl.harvest import with_one_parse
from statline.plans.engagement import (
    accounts,
    around_games,
    daily,
    leagues,
    reposts,
    sketches,
)
from statline.plans.posts import files
from statline.plans.posts.records import get_undated_scrapes
from statline.sources.csv_files import WITH_HEADER
from statline.sources.store import Store, replace
from statline.sources.tables import read_table, read_tables


def daily_engagement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roster_csv: str | None = None,
) -> DataFrame:
    """Join each team's daily engagement with its games and wins, adding a moving average of likes.

    A team with posts gets a row for every day that it posted on or that a calendar lists. Scraped
    rows are not deduplicated. `has_game` and `win` are bar heights: the team's highest daily mean
    likes for a game or a win, and a third of that for a loss. The moving average is null unless
    five consecutive rows have non-null likes.

    Writes `daily_engagement`, sorted to enable data skipping on team_id, and writes unusable input
    to `unmatched_accounts` and `undated_posts`. If given, `roster_csv` is read instead of the
    `teams` table.
    """
    posts, calendars = read_tables(spark, data_dir, "posts", "calendars")
    teams = roster.read_teams(spark, data_dir, roster_csv)
    return Store(spark, out_dir).publish(
        "daily_engagement",
        daily.build_team_series(posts, teams, calendars).sortWithinPartitions(
            "team_id", "day"
        ),
        unmatched_accounts=replace(
            roster.unmatched_accounts(posts, teams), WITH_HEADER
        ),
        undated_posts=replace(get_undated_scrapes(posts)),
    )


def harvest_files_engagement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    analysis_only: bool = False,
) -> DataFrame:
    """Run the three post harvests and compute daily engagement from their exported files.

    Crawls overlap, so posts are deduplicated, keeping the record with the most likes. `record_cnt`
    is the daily record count before deduplication. The other columns match `daily_engagement`.

    The harvests write to the `season`, `official` and `listed` stores in the output directory;
    `analysis_only` skips them and reuses their existing files. Writes `daily_engagement` and
    `unmatched_accounts`.
    """
    store = Store(spark, out_dir)
    harvests = {
        f"{store.path}/season": crawl.season_post_harvest,
        f"{store.path}/official": crawl.official_account_harvest,
        f"{store.path}/listed": crawl.listed_account_harvest,
    }
    if not analysis_only:
        season_job, *timeline_jobs = [
            partial(job, spark, data_dir, path) for path, job in harvests.items()
        ]
        run_concurrently(spark, [season_job, partial(with_one_parse, *timeline_jobs)])
    exports = [files.read_export(Store(spark, path)) for path in harvests]
    posts = store.stage(
        "kept_records", files.deduplicate_records(reduce(DataFrame.union, exports))
    )
    teams, calendars = read_tables(spark, data_dir, "teams", "calendars")
    series = daily.with_record_counts(
        daily.build_team_series(posts, teams, calendars), posts
    )
    return store.publish(
        "daily_engagement",
        series.sortWithinPartitions("team_id", "day"),
        unmatched_accounts=replace(
            roster.unmatched_accounts(posts, teams), WITH_HEADER
        ),
    )


def repost_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each team's posts as original or reposted, and aggregate likes by source.

    `origin` is `own` if the author matches the account's roster name or any name that the team's
    profile has ever shown. Otherwise it is `repost`, or `unknown` if the author is missing.
    """
    return reposts.aggregate_likes_by_origin(
        *read_tables(spark, data_dir, "posts", "teams", "profile_pages")
    )


def engagement_summary_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize every measure of each team's daily engagement, with exact quartiles.

    Returns one row per team and measure. Measures with no values are included with n = 0.

    Writes `summary_stats` and `summary_stats_csv`. `daily.read_team_stats` reads one team from CSV.
    """
    store = Store(spark, out_dir)
    stats = store.stage(
        "summary_stats", daily.summary_stats(_load_team_series(spark, data_dir))
    )
    store.commit(summary_stats_csv=daily.build_stats_files_write(stats))
    return stats


def engagement_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's chart data as arrays: win bars, the likes line and axis labels.

    The arrays are ordered by day and retain nulls to stay aligned. Every 14th row gets a label.
    """
    return daily.build_chart_series(_load_team_series(spark, data_dir))


def season_search_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily engagement directly from the raw season search pages.

    Runs end to end in a single query plan, with no intermediate export. Post text and authors are
    not needed, so they are never extracted.
    """
    pages, teams, calendars = read_tables(
        spark, data_dir, "season_pages", "teams", "calendars"
    )
    return daily.build_team_series(
        season_search.extract_season_posts(pages), teams, calendars
    )


def game_outcome_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's engagement on win, loss and other game days with its off days.

    Days are classified using the calendars. `like_lift` is the ratio of a category's likes per
    post to the off-day baseline.
    """
    return around_games.compute_outcome_lift(
        *read_tables(spark, data_dir, "posts", "teams", "calendars")
    )


def post_last_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each team post with the team's most recent game, its outcome and the elapsed time.

    Games are matched by start time rather than date, so a post after midnight still matches the
    previous evening's game. Posts before a team's first game are kept, with null game columns.
    """
    return around_games.match_posts_to_last_game(
        *read_tables(spark, data_dir, "posts", "teams", "games")
    )


def post_game_afterglow(
    spark: SparkSession, data_dir: str, hours: int = around_games.POST_GAME_HOURS
) -> DataFrame:
    """Compute hourly like lift after wins and losses, to identify the best time to post."""
    return around_games.compute_post_game_lift(
        *read_tables(spark, data_dir, "posts", "teams", "games"), hours
    )


def game_window_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's posts and likes in three-hour windows before, during and after a game.

    Returns one row per side of each completed game with a start time, with zeros if nothing was
    posted. Where two games' windows overlap, a post counts for both.
    """
    return around_games.aggregate_game_window_engagement(
        *read_tables(spark, data_dir, "posts", "teams", "games")
    )


def weekly_league_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's teams by weekly interactions, with their share and rank change.

    Weeks begin on Monday, and interactions are the sum of likes, comments and retweets. Tied teams
    share a rank. The rank change is null if the team had no posts in the previous week.
    """
    return leagues.compute_weekly_ranking(
        *read_tables(spark, data_dir, "posts", "teams")
    )


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up engagement by team and month, with team and league subtotals and a grand total.

    `level` identifies the aggregation level. `active_days` is a distinct count and is not additive.
    """
    return leagues.rollup(*read_tables(spark, data_dir, "posts", "teams"))


def engagement_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each league's likes by weekday and hour of posting.

    Weekday 1 is Monday. The exact median is included because one viral post can skew the mean.
    """
    return leagues.aggregate_by_hour(*read_tables(spark, data_dir, "posts", "teams"))


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and likes per league and hashtag.

    Hashtags are case-insensitive and deduplicated within each post.
    """
    return leagues.aggregate_by_hashtag(*read_tables(spark, data_dir, "posts", "teams"))


def post_format_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare like lift across post formats: pictures, links, mentions, hashtags and plain text."""
    return leagues.compute_format_lift(*read_tables(spark, data_dir, "posts", "teams"))


def top_posts(
    spark: SparkSession, data_dir: str, count: int = accounts.TOP_POSTS
) -> DataFrame:
    """Return each account's most liked posts, with their share of its total likes.

    Uses only the latest scrape of each post. Ties are broken by ascending post_id.
    """
    return accounts.get_most_liked_posts(read_table(spark, data_dir, "posts"), count)


def engagement_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each account's daily likes, with the top post of each spike.

    A spike is more than five times the median of the account's active days in the previous two
    weeks. At least five active days are required.
    """
    return accounts.detect_like_spikes(read_table(spark, data_dir, "posts"))


def like_growth_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how likes change as posts age, to determine when re-scraping is worthwhile.

    Each scrape is compared with the post's next one. The pairs are grouped by the post's age in
    days at the earlier scrape.
    """
    return accounts.compute_like_growth(read_table(spark, data_dir, "posts"))


def engagement_per_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly likes per 1,000 followers at the time of posting.

    Each post uses the latest profile snapshot as of its posting time, never a later one.
    `rated_cnt` is the number of posts with a matching snapshot.
    """
    return accounts.compute_likes_per_follower(
        *read_tables(spark, data_dir, "posts", "profile_pages")
    )


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute follower gains and games won between consecutive profile snapshots.

    Uses the latest snapshot of each day. `win_cnt` is null for an account without a team.
    """
    return accounts.compute_follower_gains(
        *read_tables(spark, data_dir, "profile_pages", "teams", "games")
    )


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of likes per league and month.

    Each estimate is an observed value with a relative rank error of at most 0.1%.
    """
    return sketches.estimate_like_quantiles(
        *read_tables(spark, data_dir, "posts", "teams")
    )


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct posts scraped for each league.

    A post scraped multiple times counts once. The relative error is about 1%.
    """
    return sketches.estimate_distinct_posts(
        *read_tables(spark, data_dir, "posts", "teams")
    )


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent hashtags, with estimated counts.

    Reports every hashtag with at least 1% of a month's uses, and none with less than 0.5%.
    """
    return sketches.estimate_top_hashtags(read_table(spark, data_dir, "posts"))


def _load_team_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.build_team_series(
        *read_tables(spark, data_dir, "posts", "teams", "calendars")
    )
