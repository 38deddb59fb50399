"""Job entry points for the video site's schedule feeds and game pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statline.operators.reuse import cached
from statline.plans.viewership import audience, feeds, videos
from statline.season import RESUME_OFFSET
from statline.sources.csv_files import HEADERLESS, WITH_HEADER
from statline.sources.store import Store, replace
from statline.sources.tables import read_table, read_tables


def schedule_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the nested feeds into one row per regular-season entry.

    Games are not deduplicated across pulls. Use `schedule_upsert` for one row per game.

    Writes `schedule`, `schedule_csv` and `quarantined_feeds`.
    """
    with cached(_read_parsed_feeds(spark, data_dir)) as parsed:
        schedule = feeds.get_regular_season_entries(parsed)
        return Store(spark, out_dir).publish(
            "schedule",
            schedule,
            schedule_csv=replace(schedule, WITH_HEADER),
            quarantined_feeds=replace(feeds.get_malformed_feeds(parsed)),
        )


def schedule_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert feed pulls into one row per game and flag moved or dropped games.

    Each game takes all its values from the latest pull that lists it. Pulls may arrive out of
    order. Maintains `schedule` and writes malformed pulls to `quarantined_feeds`.
    """
    store = Store(spark, out_dir)
    feeds.merge_pulls(store, read_table(spark, data_dir, "schedule_feeds"))
    return feeds.read_stored_schedule(store)


def video_item_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every video from the raw game pages, with its tag and view count."""
    return videos.extract_video_items(read_table(spark, data_dir, "game_pages"))


def game_viewership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the maximum, minimum and average replay views for each regular-season game.

    Stats come from the game's latest page with a replay, so a later error page cannot mask them.

    Writes all regular-season games to `wanted_games`, those with stats to the headerless
    `viewership_csv`, the rest to `games_without_replay`, and malformed pulls to
    `quarantined_feeds`.
    """
    pages = read_table(spark, data_dir, "game_pages")
    with cached(_read_parsed_feeds(spark, data_dir)) as parsed:
        records = audience.viewer_records(
            feeds.get_scheduled_games(parsed), pages, "left"
        )
        store = Store(spark, out_dir)
        games = store.stage(
            "wanted_games", records.select("mid", "link", *videos.VIEWER_METRICS)
        )
        has_replay = col("viewer_max").isNotNull()
        viewership = games.filter(has_replay).drop("link")
        without_replay = games.filter(~has_replay).select("mid", "link")
        store.commit(
            viewership_csv=replace(viewership, HEADERLESS),
            games_without_replay=replace(without_replay, WITH_HEADER),
            quarantined_feeds=replace(feeds.get_malformed_feeds(parsed)),
        )
    return viewership


def game_viewer_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each game's date, teams, scores, link and replay views to `viewer_records`."""
    return Store(spark, out_dir).publish(
        "viewer_records", _read_viewer_records(spark, data_dir)
    )


def team_viewership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's average home and away replay views and its most watched game."""
    return audience.aggregate_by_team(
        _read_viewer_records(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def close_game_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare replay views for close games and routs, relative to each home team's average."""
    return audience.aggregate_by_finish(_read_viewer_records(spark, data_dir))


def replay_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the growth rate of replay views to show whether pages are worth refetching."""
    return videos.compute_view_growth(read_table(spark, data_dir, "game_pages"))


def feed_results_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed games with the result sheets, reporting unmatched games and score conflicts.

    The sources share no ID, so the join key is league, date and both team names. `status` is agree,
    score_differs, no_score, feed_only or sheet_only.
    """
    scheduled = feeds.get_scheduled_games(_read_parsed_feeds(spark, data_dir))
    return audience.reconcile_results(scheduled, read_table(spark, data_dir, "games"))


def viewership_resume_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    offset: int = RESUME_OFFSET,
) -> DataFrame:
    """Plan which pages to fetch when a crawl resumes after each league's first `offset` games.

    Writes the full plan to `resume_plan` and the pending games to the fetcher's `work_list`.
    """
    pages = read_table(spark, data_dir, "game_pages")
    store = Store(spark, out_dir)
    parsed = _read_parsed_feeds(spark, data_dir)
    plan = store.stage("resume_plan", audience.resume_plan(parsed, pages, offset))
    to_fetch = (
        plan.filter(col("state") == audience.TO_FETCH).select("mid", "url").distinct()
    )
    store.commit(work_list=replace(to_fetch, WITH_HEADER))
    return plan


def _read_parsed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_feeds(read_table(spark, data_dir, "schedule_feeds"))


def _read_viewer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_tables = read_tables(spark, data_dir, "schedule_feeds", "game_pages")
    return audience.build_viewer_records_from_raw(*raw_tables)
