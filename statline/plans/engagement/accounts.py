"""Account-level engagement: top posts, like spikes, like growth and follower growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    floor,
    get,
    lag,
    lit,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from statline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
    time_bucket,
)
from statline.operators.ordered import as_of_join, with_lag
from statline.operators.picking import max_row_per_key, top_n_per_key
from statline.plans.crawl.profiles import extract_follower_snapshots
from statline.plans.games.results import get_completed_games, to_team_games
from statline.plans.posts.records import (
    POST_KEY,
    SCRAPE_KEY,
    get_current_posts,
    get_dated_posts,
    get_dated_scrapes,
)
from statline.plans.roster import get_team_accounts, with_team

TOP_POSTS = 10

# A spike exceeds SPIKE_FACTOR times the median likes of the active days in the lookback window.
# The baseline requires at least MIN_BASELINE_DAYS active days.
SPIKE_FACTOR = 5
LOOK_BACK_DAYS = 14
MIN_BASELINE_DAYS = 5


def get_most_liked_posts(posts: DataFrame, count: int = TOP_POSTS) -> DataFrame:
    """Return each account's most liked posts, with their share of its total likes."""
    posts_with_likes = get_current_posts(posts).filter(col("likes").isNotNull())
    totals = posts_with_likes.groupBy("account").agg(
        F.sum("likes").alias("account_likes")
    )
    top_posts = top_n_per_key(
        posts_with_likes, ["account"], [desc("likes"), asc("post_id")], count
    )
    return top_posts.join(totals, "account").select(
        "account",
        "place",
        "post_id",
        "likes",
        "posted_at",
        "txt",
        try_divide("likes", "account_likes").alias("like_share"),
    )


def detect_like_spikes(posts: DataFrame) -> DataFrame:
    """Return days when an account's likes spike above its rolling median, with their top post."""
    top_post = F.min(struct((-col("likes")).alias("rank"), "post_id"))["post_id"]
    daily_likes = (
        get_dated_posts(posts)
        .filter(col("likes").isNotNull())
        .groupBy("account", "day")
        .agg(F.sum("likes").alias("like_sum"), top_post.alias("top_post_id"))
    )
    lookback_window = (
        Window.partitionBy("account")
        .orderBy(unix_date("day"))
        .rangeBetween(-LOOK_BACK_DAYS, -1)
    )
    with_history = daily_likes.withColumn(
        "recent", sort_array(collect_list("like_sum").over(lookback_window))
    )
    size = F.size("recent")
    lower_idx = ((size - 1) / 2).cast("int")
    upper_idx = (size / 2).cast("int")
    median = (get("recent", lower_idx) + get("recent", upper_idx)) / 2
    return with_history.select(
        "account",
        "day",
        "like_sum",
        median.alias("baseline"),
        size.alias("baseline_days"),
        "top_post_id",
    ).filter(
        (col("baseline_days") >= MIN_BASELINE_DAYS)
        & (col("like_sum") > SPIKE_FACTOR * col("baseline"))
    )


def compute_like_growth(posts: DataFrame) -> DataFrame:
    """Aggregate like changes between consecutive scrapes by post age at the earlier scrape."""
    posted_at = col("posted_at")
    scraped_at = col("scraped_at")
    likes = col("likes")
    age = floor(seconds_between(posted_at, scraped_at) / SECONDS_PER_DAY).cast("int")
    scrapes = (
        get_dated_scrapes(posts)
        .filter(likes.isNotNull() & (posted_at <= scraped_at))
        .select(*SCRAPE_KEY, "likes", age.alias("age"))
        .distinct()
    )
    scrape_pairs = with_lag(
        scrapes,
        POST_KEY,
        ["scraped_at"],
        time_bucket(scraped_at, SECONDS_PER_HOUR),
        earlier=likes,
        age_days=col("age"),
    )
    return (
        scrape_pairs.filter(col("earlier").isNotNull())
        .groupBy("age_days")
        .agg(
            F.count("*").alias("pair_cnt"),
            count_if(likes > col("earlier")).alias("grew_cnt"),
            count_if(likes < col("earlier")).alias("fell_cnt"),
            F.sum("earlier").alias("likes_before"),
            F.sum("likes").alias("likes_after"),
            try_divide(F.sum("likes"), F.sum("earlier")).alias("growth_ratio"),
        )
    )


def compute_likes_per_follower(posts: DataFrame, profile_pages: DataFrame) -> DataFrame:
    """Compute monthly mean likes per 1,000 followers, using follower counts as of posting time."""
    snapshots = extract_follower_snapshots(profile_pages).filter(col("followers") > 0)
    follower_counts = max_row_per_key(
        snapshots, ["account", "fetched_at"], ["profile_id"]
    ).drop("profile_id")
    posts_with_likes = get_dated_posts(posts).filter(col("likes").isNotNull())
    posts_with_followers = as_of_join(
        posts_with_likes.select("account", "posted_at", "day", "likes"),
        follower_counts,
        ["account"],
        "posted_at",
        "fetched_at",
    )
    return posts_with_followers.groupBy(
        "account", trunc("day", "month").alias("month_start")
    ).agg(
        F.count("*").alias("post_cnt"),
        F.count("followers").alias("rated_cnt"),
        avg(1000 * col("likes") / col("followers")).alias("likes_per_1000"),
    )


def compute_follower_gains(
    profile_pages: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute the follower change and win count between consecutive snapshot days."""
    snapshots = extract_follower_snapshots(profile_pages).withColumn(
        "day", day_of(col("fetched_at"))
    )
    daily_snapshots = max_row_per_key(
        snapshots, ["account", "day"], ["fetched_at", "profile_id"]
    )
    wins = (
        to_team_games(get_completed_games(games))
        .filter("won")
        .groupBy("team_name", col("game_date").alias("day"))
        .agg(F.count("*").alias("wins"))
        .join(get_team_accounts(teams), "team_name")
        .select("account", "day", "wins")
    )
    account_window = Window.partitionBy("account").orderBy(unix_date("day"))
    wins_before = F.sum("wins").over(
        account_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def diff_from_previous(col_name: str):
        return col(col_name) - lag(col_name).over(account_window)

    deltas = (
        daily_snapshots.unionByName(wins, allowMissingColumns=True)
        .withColumn("wins_before", coalesce(wins_before, lit(0)))
        .filter(col("followers").isNotNull())
        .withColumns(
            {
                "previous_day": lag("day").over(account_window),
                "gain": diff_from_previous("followers"),
                "wins": diff_from_previous("wins_before"),
            }
        )
        .filter(col("previous_day").isNotNull())
    )
    return with_team(deltas, teams, "left").select(
        "account",
        "day",
        "previous_day",
        "followers",
        "gain",
        (col("gain") / datediff("day", "previous_day")).alias("gain_per_day"),
        when(col("team_name").isNotNull(), col("wins")).alias("win_cnt"),
    )
