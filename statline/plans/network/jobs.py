"""Job entry points for the mention graph."""

from pyspark.sql import DataFrame, SparkSession

from statline.plans.network import mentions
from statline.sources.tables import read_table


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each handle in the mention graph.

    Edges are weighted by the number of posts containing the mention. The scores sum to 1.
    """
    return mentions.influence(read_table(spark, data_dir, "posts"))


def mention_circles(
    spark: SparkSession, data_dir: str, min_posts: int = mentions.MIN_MUTUAL_POSTS
) -> DataFrame:
    """Group accounts into circles, the connected components of the mutual-mention graph.

    Two accounts are linked if each mentions the other in at least `min_posts` posts. Each component
    is labeled with its smallest handle, and an isolated account forms its own component.
    """
    return mentions.find_mention_circles(
        read_table(spark, data_dir, "posts"), min_posts
    )
