"""Engagement on game days, after games and in the hours around them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from statline.functions.times import (
    SECONDS_PER_HOUR,
    add_seconds,
    seconds_between,
    time_bucket,
)
from statline.operators.lookups import skew_aware_join
from statline.operators.ordered import as_of_join
from statline.operators.picking import min_row_per_key
from statline.plans.engagement.leagues import like_lift
from statline.plans.games.calendars import TEAM_DAY_KEY, team_days
from statline.plans.games.results import get_completed_games, to_team_games
from statline.plans.posts.records import POST_KEY, get_dated_posts
from statline.plans.roster import get_team_accounts, with_team

# Duration of each game window, and its offset from the game's start in window lengths.
WINDOW_SECONDS = 3 * SECONDS_PER_HOUR
WINDOWS = {"before": -1, "during": 0, "after": 1}
# Number of hours after a game's start over which like lift is measured.
POST_GAME_HOURS = 24

_MEAN_COLUMNS = {
    "likes": "like_avg",
    "comments": "comment_avg",
    "retweets": "retweet_avg",
}


def compute_outcome_lift(
    posts: DataFrame, teams: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Compute each team's mean engagement per post on win, loss, other game and off days."""
    daily_totals = (
        get_dated_posts(posts)
        .groupBy("account", "day")
        .agg(
            count("*").alias("posts"),
            *[F.sum(measure).alias(measure) for measure in _MEAN_COLUMNS],
            *[
                count(measure).alias(f"posts_with_{measure}")
                for measure in _MEAN_COLUMNS
            ],
        )
    )
    day_kind = (
        when(col("win_flag") > 0, "win")
        .when(col("win_flag") < 0, "loss")
        .when(col("game_flag") > 0, "game")
        .otherwise("off")
    )
    # Force a sort-merge join. Spark estimates the size of team_days from the calendar files, which
    # are hundreds of times smaller, and would otherwise collect it on the driver for a broadcast.
    outcome_stats = (
        with_team(daily_totals, teams)
        .join(team_days(calendars).hint("merge"), TEAM_DAY_KEY, "left")
        .groupBy("team_name", day_kind.alias("day_kind"))
        .agg(
            count("*").alias("day_cnt"),
            F.sum("posts").alias("post_cnt"),
            *[
                try_divide(F.sum(measure), F.sum(f"posts_with_{measure}")).alias(
                    mean_col
                )
                for measure, mean_col in _MEAN_COLUMNS.items()
            ],
        )
    )
    off_day_avg = F.max(when(col("day_kind") == "off", col("like_avg")))
    return outcome_stats.withColumn(
        "like_lift",
        try_divide("like_avg", off_day_avg.over(Window.partitionBy("team_name"))),
    )


def with_last_game(
    dated_posts: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """As-of join posts to their team's latest completed game by start time; add `seconds_since`."""
    team_games = min_row_per_key(
        _get_team_games_with_start(games), ["team_name", "start_at"], ["game_id"]
    )
    account_games = skew_aware_join(
        team_games, get_team_accounts(teams), ["team_name"]
    ).select("account", "start_at", "game_id", "opponent", "won")
    matched = as_of_join(
        dated_posts, account_games, ["account"], "posted_at", "start_at"
    )
    elapsed = seconds_between(col("start_at"), col("posted_at"))
    return matched.withColumn("seconds_since", elapsed).drop("start_at")


def match_posts_to_last_game(
    posts: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Match each team post to the team's most recent game, with no lookback limit."""
    team_posts = with_team(get_dated_posts(posts), teams).select(
        *POST_KEY, "team_name", "posted_at", "likes"
    )
    return with_last_game(team_posts, teams, games)


def compute_post_game_lift(
    posts: DataFrame, teams: DataFrame, games: DataFrame, hours: int = POST_GAME_HOURS
) -> DataFrame:
    """Compute `like_lift` by game outcome and hours since the game's start.

    An account's baseline covers all its dated posts, whether or not they are near a game.
    """
    elapsed = floor(col("seconds_since") / SECONDS_PER_HOUR)
    dated_posts = get_dated_posts(posts).select("account", "posted_at", "likes")
    matched = with_last_game(dated_posts, teams, games).withColumn(
        "hours_since", when(elapsed < hours, elapsed).cast("int")
    )
    return like_lift(matched, teams, "won", "hours_since").filter(
        col("hours_since").isNotNull()
    )


def aggregate_game_window_engagement(
    posts: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Sum each team's posts and likes in the windows before, during and after every game.

    Avoids a range join between posts and games. Time is split into window-sized buckets, so each
    window spans the end of one bucket and the start of the next. Window boundaries are sorted
    with the bucket's posts, and running sums give the totals on either side of each boundary.
    """
    timestamp_totals = (
        get_dated_posts(posts)
        .groupBy("account", col("posted_at").alias("at"))
        .agg(count("*").alias("posts"), F.sum("likes").alias("likes"))
    )
    group_keys = ["game_id", "side", "team_name", "won"]
    boundary_offsets = [*WINDOWS.values(), max(WINDOWS.values()) + 1]
    boundaries = (
        _get_team_games_with_start(games)
        .withColumn("edge", explode(lit(boundary_offsets)))
        .withColumn("at", add_seconds(col("start_at"), col("edge") * WINDOW_SECONDS))
        .select(*group_keys, "edge", "at")
    )
    events = boundaries.unionByName(
        with_team(timestamp_totals, teams).select("team_name", "at", "posts", "likes"),
        allowMissingColumns=True,
    ).withColumn("slot", time_bucket(col("at"), WINDOW_SECONDS))

    bucket_window = Window.partitionBy("team_name", "slot").orderBy(
        "at", asc_nulls_last("edge")
    )
    running_frame = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    full_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs, agg_exprs = {}, []
    for measure in ("posts", "likes"):
        running_col = f"{measure}_earlier"
        total_col = f"{measure}_in_slot"
        sum_exprs[running_col] = F.sum(zeroifnull(measure)).over(running_frame)
        sum_exprs[total_col] = F.sum(zeroifnull(measure)).over(full_frame)
        for window_name, offset in WINDOWS.items():
            partial_sum = when(
                col("edge") == offset, col(total_col) - col(running_col)
            ).when(col("edge") == offset + 1, col(running_col))
            agg_exprs.append(F.sum(partial_sum).alias(f"{window_name}_{measure}"))
    return (
        events.withColumns(sum_exprs)
        .filter(col("edge").isNotNull())
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def _get_team_games_with_start(games: DataFrame) -> DataFrame:
    return to_team_games(get_completed_games(games).filter(col("start_at").isNotNull()))
