"""PageRank and connected components of the mention graph. Handles are lowercased."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    zeroifnull,
)

from statline.functions.text import mentions
from statline.operators.graphs import connected_components, pagerank
from statline.operators.lookups import skew_aware_join
from statline.operators.reuse import materialize
from statline.plans.posts.records import get_current_posts

# Two accounts are linked if each mentions the other in at least this many posts.
MIN_MUTUAL_POSTS = 3


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build account-to-handle mention edges weighted by post count, excluding self-mentions."""
    mention_pairs = get_current_posts(posts, handles=mentions(col("txt"))).select(
        lower("account").alias("src"), explode("handles").alias("dst")
    )
    non_self_mentions = mention_pairs.filter(col("src") != col("dst"))
    return non_self_mentions.groupBy("src", "dst").agg(count("*").alias("weight"))


def influence(posts: DataFrame) -> DataFrame:
    """Compute each handle's PageRank and in-degree (the number of accounts that mention it)."""
    edges = materialize(build_mention_edges(posts))
    in_degrees = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("mentioned_by")
    )
    return (
        pagerank(edges)
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("handle"),
            zeroifnull("mentioned_by").alias("mentioned_by"),
            col("rank").alias("influence"),
        )
    )


def find_mention_circles(
    posts: DataFrame, min_posts: int = MIN_MUTUAL_POSTS
) -> DataFrame:
    """Find each account's connected component of mutual mentions, labeled by its smallest handle."""
    mutual_edges = materialize(
        build_mention_edges(posts)
        .filter(col("weight") >= min_posts)
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(count("*").alias("directions"))
        .filter(col("directions") == 2)
    )
    components = connected_components(mutual_edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("circle_size")
    )
    degrees = (
        mutual_edges.select(explode(array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
    )
    connected_nodes = skew_aware_join(components, component_sizes, ["component"]).join(
        degrees, "node"
    )
    accounts = posts.select(lower("account").alias("node")).distinct()
    return accounts.join(connected_nodes, "node", "left").select(
        col("node").alias("handle"),
        coalesce("component", "node").alias("circle"),
        coalesce("circle_size", lit(1)).alias("circle_size"),
        zeroifnull("count").alias("link_cnt"),
    )
