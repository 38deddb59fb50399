"""Cluster team posts into topics using spherical k-means over all posts and the full vocabulary.

Posts are short, so each is assigned a single topic. Feature hashing avoids collecting a
vocabulary, and topics are labeled afterwards from the word counts of their posts.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from statline.functions.text import words
from statline.operators.lookups import skew_aware_join
from statline.operators.picking import top_n_per_key
from statline.operators.reuse import materialize, materialize_with_metrics
from statline.plans.posts.records import COUNT_COLUMNS, POST_KEY, get_current_posts
from statline.plans.roster import with_team

TOPICS = 12
TERMS_PER_LABEL = 6
STOP_WORD_LANGUAGES = ("english", "french", "german", "spanish")
FEATURES = 1 << 16
# Approximate size of the feature vectors that each task holds during k-means.
VECTOR_BYTES_PER_TASK = 64 << 20

_SEED = 7
# Heap size of a sparse vector: object overhead, plus an index and a value per word.
_BYTES_PER_POST, _BYTES_PER_WORD = 96, 12


def with_topic(
    posts: DataFrame, teams: DataFrame, num_topics: int = TOPICS
) -> DataFrame:
    """Return every current team post with its nearest `topic` and that topic's top `terms`.

    Both are null for a post that contains only stop words.
    """
    stop_words = [
        word
        for lang in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(lang)
    ]
    remover = StopWordsRemover(
        inputCol="all_words",
        outputCol="words",
        stopWords=stop_words,
        caseSensitive=True,
    )
    tokenized = remover.transform(
        get_current_posts(posts, all_words=words(coalesce("txt", lit(""))))
    )
    post_columns = [*POST_KEY, "team_name", *COUNT_COLUMNS]
    has_words = size("words") > 0
    documents, metrics = materialize_with_metrics(
        with_team(tokenized, teams).select(*post_columns, "words"),
        worded_cnt=count_if(has_words),
        word_cnt=F.sum(size("words")),
    )
    assignments = documents.filter(~has_words).withColumn(
        "topic", lit(None).cast("int")
    )
    if metrics["worded_cnt"]:
        hashing_tf = HashingTF(
            numFeatures=FEATURES, inputCol="words", outputCol="features"
        )
        vectors = hashing_tf.transform(documents.filter(has_words))
        train_df = _repartition_for_vectors(
            documents.filter(has_words).select("words"), **metrics
        )
        kmeans = KMeans(
            k=num_topics, seed=_SEED, distanceMeasure="cosine", predictionCol="topic"
        )
        model = kmeans.fit(hashing_tf.transform(train_df))
        assignments = assignments.union(
            materialize(model.transform(vectors).drop("features"))
        )
    # Broadcast the labels (one row per topic) to avoid shuffling posts on a low-cardinality key.
    return skew_aware_join(
        assignments.drop("words"),
        broadcast(_label_topics(assignments)),
        ["topic"],
        "left",
    )


def _repartition_for_vectors(
    df: DataFrame, worded_cnt: int, word_cnt: int
) -> DataFrame:
    """Repartition the posts if their vectors need more partitions than the scan provides.

    Stored words are much smaller than the vectors that k-means caches and reads in every
    iteration, so input splits based on file size hold too many posts.
    """
    vector_bytes = worded_cnt * _BYTES_PER_POST + word_cnt * _BYTES_PER_WORD
    min_partitions = math.ceil(vector_bytes / VECTOR_BYTES_PER_TASK)
    if min_partitions <= df.rdd.getNumPartitions():
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(math.ceil(min_partitions / parallelism) * parallelism)


def _label_topics(assignments: DataFrame) -> DataFrame:
    """Return each topic's top `terms`, ranked by frequency weighted by exclusivity to the topic."""
    by_topic_word = assignments.select("topic", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    weighted = by_topic_word.count().withColumn("weight", col("count") * exclusivity)
    top_terms = top_n_per_key(
        weighted, ["topic"], [desc("weight"), col("word")], TERMS_PER_LABEL
    )
    sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return top_terms.groupBy("topic").agg(array_join(sorted_terms, " ").alias("terms"))


def topic_engagement(assignments: DataFrame) -> DataFrame:
    """Return each topic's post count, team count and mean engagement.

    `like_lift` is the mean ratio of a post's likes to its own team's mean, so that a topic does
    not look popular merely because large teams favour it.
    """
    by_team = assignments.groupBy("team_name", "topic", "terms").agg(
        count("*").alias("posts"),
        *[F.sum(column).alias(column) for column in COUNT_COLUMNS],
        *[count(column).alias(f"posts_with_{column}") for column in COUNT_COLUMNS],
    )
    team_window = Window.partitionBy("team_name")
    team_avg_likes = try_divide(
        F.sum("likes").over(team_window), F.sum("posts_with_likes").over(team_window)
    )

    def avg_per_post(column: str) -> Column:
        return try_divide(F.sum(column), F.sum(f"posts_with_{column}"))

    lift_post_cnt = F.sum(when(col("lifts").isNotNull(), col("posts_with_likes")))
    return (
        by_team.withColumn("lifts", try_divide("likes", team_avg_likes))
        .groupBy("topic", "terms")
        .agg(
            F.sum("posts").alias("post_cnt"),
            count("*").alias("team_cnt"),
            avg_per_post("likes").alias("like_avg"),
            avg_per_post("comments").alias("comment_avg"),
            avg_per_post("retweets").alias("retweet_avg"),
            try_divide(F.sum("lifts"), lift_post_cnt).alias("like_lift"),
        )
    )
