"""Parse and merge schedule feeds: JSON objects that map each date to its games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bool_or,
    col,
    explode,
    flatten,
    forall,
    get,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
)

from statline.functions.documents import parse_json
from statline.functions.numbers import whole_number
from statline.functions.text import first_line
from statline.functions.times import parse_date
from statline.operators.lookups import skew_aware_join
from statline.operators.picking import max_row_per_key
from statline.operators.reuse import cached, with_columns_evaluated_once
from statline.sources.keyed import merge, read_keyed
from statline.sources.store import Store, append

# The feed's JSON schema and its match type code for regular-season games.
FEED_SCHEMA = """map<string, array<struct<
    mid string, matchType string, visit string, home string, visit_score string, home_score string
>>>"""
REGULAR_SEASON = "2"

PULL_ORDER = ["fetched_at", "feed_id"]
ENTRY_ORDER = [*PULL_ORDER, "game_date", "entry_no"]
FIXTURE_COLUMNS = ["visit", "home", "visit_score", "home_score"]

_PULL_COLUMNS = ["feed_id", "league_id", "fetched_at"]


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Parse the first line of each feed pull into the `days` map, which is null if malformed."""

    def is_valid(days: Column) -> Column:
        dates = map_keys(days)
        return (
            (size(array_distinct(dates)) == size(dates))
            & forall(dates, lambda text: parse_date(text).isNotNull())
            & forall(map_values(days), lambda games: games.isNotNull())
        )

    days = parse_json(first_line(col("body")), FEED_SCHEMA)
    parsed = with_columns_evaluated_once(
        feeds, days=get(F.filter(array(days), is_valid), 0)
    )
    return parsed.select(*_PULL_COLUMNS, "days")


def get_malformed_feeds(parsed: DataFrame) -> DataFrame:
    """Return the pulls that failed parsing or validation."""
    return parsed.filter(col("days").isNull()).select(*_PULL_COLUMNS)


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Explode valid pulls into one row per entry, including all match types."""
    dates = parsed.select(*_PULL_COLUMNS, explode("days").alias("date", "games"))
    entries = dates.select(
        *_PULL_COLUMNS,
        col("date").cast("date").alias("game_date"),
        posexplode("games").alias("position", "entry"),
    )
    return entries.select(
        *_PULL_COLUMNS,
        "game_date",
        (col("position") + 1).alias("entry_no"),
        "entry.mid",
        col("entry.matchType").alias("match_type"),
        "entry.visit",
        "entry.home",
        whole_number(col("entry.visit_score")).alias("visit_score"),
        whole_number(col("entry.home_score")).alias("home_score"),
    )


def is_regular_season() -> Column:
    """Return a predicate that matches regular-season entries."""
    return col("match_type").eqNullSafe(REGULAR_SEASON)


def get_regular_season_entries(parsed: DataFrame) -> DataFrame:
    """Return the regular-season entries from all pulls as a flat schedule."""
    entries = explode_entries(parsed).filter(is_regular_season())
    return entries.select(
        "feed_id", "game_date", "entry_no", "league_id", "mid", *FIXTURE_COLUMNS
    )


def get_scheduled_games(parsed: DataFrame) -> DataFrame:
    """Return one row per mid with its latest entry and aggregates over all its entries.

    `wanted` is true if any entry lists the game as regular season.
    """
    entries = explode_entries(parsed).filter(col("mid").isNotNull())
    date = col("game_date")
    return _deduplicate_games(
        entries.withColumns(
            {"wanted": is_regular_season(), "first_date": date, "last_date": date}
        )
    )


def _deduplicate_games(listed: DataFrame) -> DataFrame:
    latest_entry = F.max(
        struct(*ENTRY_ORDER, "league_id", "match_type", *FIXTURE_COLUMNS)
    )
    games = listed.groupBy("mid").agg(
        latest_entry.alias("current"),
        bool_or("wanted").alias("wanted"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return games.select("mid", "current.*", "wanted", "first_date", "last_date")


def merge_pulls(store: Store, feeds: DataFrame) -> None:
    """Merge pulls not yet recorded in `pulls` into `schedule`. Pulls may arrive out of order."""
    with (
        cached(parse_feeds(store.unlisted("pulls", feeds, ["feed_id"]))) as parsed,
        cached(get_scheduled_games(parsed)) as games,
    ):
        store.commit(
            schedule=merge(store, "schedule", games, ["mid"], _deduplicate_games),
            pulls=append(
                parsed.select(*_PULL_COLUMNS, col("days").isNotNull().alias("readable"))
            ),
            quarantined_feeds=append(get_malformed_feeds(parsed)),
        )


def read_stored_schedule(store: Store) -> DataFrame:
    """Read the merged schedule and flag moved and dropped games.

    A game is `moved` if its date changed, and `dropped` if it is missing from its league's latest
    valid pull.
    """
    latest = max_row_per_key(
        store.read("pulls").filter("readable"), ["league_id"], PULL_ORDER
    )
    latest_ids = latest.select("league_id", col("feed_id").alias("latest_feed_id"))
    return skew_aware_join(
        read_keyed(store, "schedule"), latest_ids, ["league_id"]
    ).select(
        "mid",
        "feed_id",
        "league_id",
        "game_date",
        "match_type",
        *FIXTURE_COLUMNS,
        (col("first_date") != col("last_date")).alias("moved"),
        (col("feed_id") != col("latest_feed_id")).alias("dropped"),
    )


def assign_crawl_order(parsed: DataFrame) -> DataFrame:
    """Number the regular-season entries of each league's latest valid pull by date.

    Each pull is a single row, so array functions can sort its entries without a window.
    """
    by_date = transform(array_sort(map_keys("days")), lambda date: col("days")[date])
    entries = F.filter(
        flatten(by_date), lambda entry: entry["matchType"] == REGULAR_SEASON
    )
    pulls = parsed.filter(col("days").isNotNull()).select(
        *_PULL_COLUMNS, entries["mid"].alias("mids")
    )
    return (
        max_row_per_key(pulls, ["league_id"], PULL_ORDER)
        .select("league_id", posexplode_outer("mids").alias("position", "mid"))
        .filter(col("position").isNotNull())
        .select("league_id", (col("position") + 1).alias("seq_no"), "mid")
    )
