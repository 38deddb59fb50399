"""Tests for model accuracy on holdout data and for data leakage."""

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from statline.models import jobs, teams, topics
from statline.plans.marts.sql import TEAM_MART
from statline.plans.sql import CURRENT_POSTS, RESULTS
from statline.plans.viewership.sql import GAME_VIEWER_RECORDS
from statline.season import HOLDOUT_START
from statline.sources.store import Store
from tests.made_up import day, entry, feed, game, game_page, post, team, video
from tests.support import assert_same_rows, get_test_data_dir, rows, run_sql

# For each forecast: a query returning (day, baseline group, label), the transform applied before
# measuring error, and the maximum allowed ratio of model RMSE to baseline RMSE.
FORECASTS = {
    "attendance_forecast": (
        f"SELECT game_date, home, attendance FROM {RESULTS}",
        np.asarray,
        0.9,
    ),
    "viewership_forecast": (
        f"SELECT game_date, 0, viewer_avg FROM ({GAME_VIEWER_RECORDS})",
        np.log1p,
        0.8,
    ),
    "home_win_model": (
        f"SELECT game_date, 0, home_won::INT FROM {RESULTS}",
        np.asarray,
        0.97**0.5,
    ),
    "post_likes_model": (
        f"SELECT day, account, likes FROM {CURRENT_POSTS} WHERE day NOTNULL AND likes NOTNULL",
        np.log1p,
        0.95,
    ),
}


def rmse(predictions, labels) -> float:
    return float(
        np.sqrt(np.nanmean((np.asarray(predictions) - np.asarray(labels)) ** 2))
    )


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_beats_baseline_and_reports_both_errors(spark, out_dir, name):
    query, transform, max_rmse_ratio = FORECASTS[name]
    data_dir = get_test_data_dir("sf0.01")
    examples = pd.DataFrame(
        rows(run_sql(data_dir, query)), columns=["day", "group", "label"]
    )
    examples["label"] = transform(examples["label"].astype(float))
    train = examples[examples.day < HOLDOUT_START]
    test = examples[examples.day >= HOLDOUT_START]
    baseline = test.group.map(train.groupby("group").label.mean()).fillna(
        train.label.mean()
    )

    result_df = getattr(jobs, name)(spark, data_dir, out_dir)
    labels, predictions = np.array(
        rows(result_df, *result_df.columns[-2:]), dtype=float
    ).T
    assert len(predictions) == len(test)
    assert np.all(np.isfinite(predictions) & (predictions >= 0))
    errors = rmse(transform(predictions), transform(labels)), rmse(baseline, test.label)
    assert errors[0] <= max_rmse_ratio * errors[1]
    reported = rows(Store(spark, out_dir).read("errors"), "model_rmse", "baseline_rmse")
    assert reported == [pytest.approx(errors)]


@pytest.mark.parametrize("name", FORECASTS)
def test_saved_model_scores_unseen_teams_without_retraining(
    spark, tables, out_dir, name
):
    def add_example(row_id, date, host, label):
        score = (1, 0) if label < 1_000 else (0, 1)
        tables.add(
            "games", game(row_id, date, host, "Foxes", score, attendance=str(label))
        )
        tables.add("posts", post(host, row_id, f"{date} 12:00:00", label))
        tables.add(
            "schedule_feeds",
            feed(row_id, date, {date: [entry(str(row_id), home=host)]}),
        )
        tables.add("game_pages", game_page(row_id, row_id, video(str(label))))

    def predict(**options) -> float:
        [row] = rows(getattr(jobs, name)(spark, tables.path, out_dir, **options))
        return row[-1]

    add_example(1, "2019-01-05", "Owls", 100)
    add_example(2, "2019-03-05", "Strangers", 5)
    initial = predict()
    assert (
        0.5 < initial < 1 if name == "home_win_model" else initial == pytest.approx(100)
    )
    add_example(3, "2019-01-06", "Elks", 9_000)
    tables.add("games", game(4, "2019-01-07", "Elks", "Foxes"))
    assert predict() == pytest.approx(initial, abs=0.05)
    assert predict(retrain=True) != pytest.approx(initial, abs=1e-6)


@pytest.mark.parametrize("name", ["attendance_forecast", "home_win_model"])
def test_game_forecast_has_no_target_leakage(spark, tables, name):
    data_dir = get_test_data_dir("sf0.001")
    cutoff = day("2019-03-15")
    games = pq.read_table(f"{data_dir}/games.parquet").to_pylist()
    for row in games:
        if row["game_date"] >= cutoff:
            row.update(
                home_pts=row["visitor_pts"], visitor_pts=row["home_pts"], attendance="1"
            )
    tables.add("games", *games)
    first_changed_date = min(
        row["game_date"] for row in games if row["game_date"] >= cutoff
    )
    game_ids = [
        row["game_id"] for row in games if row["game_date"] <= first_changed_date
    ]
    before_df, after_df = [
        getattr(jobs, name)(spark, path) for path in (data_dir, tables.path)
    ]
    assert_same_rows(
        *[
            df.where(df.game_id.isin(game_ids)).drop(df.columns[1])
            for df in (before_df, after_df)
        ]
    )


def test_team_value_model_beats_mean_baseline(spark, out_dir):
    result_df = jobs.team_value_model(spark, get_test_data_dir("sf0.01"), out_dir)
    labels, predictions = np.log(rows(result_df, "total_value", "predicted_value")).T
    assert len(labels) >= 50
    assert rmse(predictions, labels) <= 0.85 * labels.std()
    store = Store(spark, out_dir)
    assert rows(store.read("errors"), "model_rmse", "baseline_rmse") == [
        pytest.approx((rmse(predictions, labels), labels.std()))
    ]
    weights = dict(rows(store.read("feature_weights"), "feature", "weight"))
    assert sorted(weights) == sorted(teams.VALUE_FEATURES)


@pytest.mark.parametrize("team_cnt", [1, 12])
def test_team_value_model_has_no_target_leakage(spark, team_cnt):
    def predict(label):
        features = [
            f"nullif(id, {n}) AS {name}" for n, name in enumerate(teams.VALUE_FEATURES)
        ]
        mart_df = spark.range(team_cnt).selectExpr(
            "string(id) AS team_name",
            f"if(id = 0, {label}, id * 10) AS total_value",
            *features,
        )
        examples_df = teams.build_value_examples(mart_df)
        return rows(
            teams.predict_team_values(examples_df, teams.fit_folds(examples_df))
        )[0][2]

    assert 0 < predict(5) == pytest.approx(predict(5_000))


def test_segments_are_compact_and_exclude_teams_with_missing_features(spark, out_dir):
    data_dir = get_test_data_dir("sf0.01")
    mart = run_sql(data_dir, TEAM_MART).to_pandas().set_index("team_name")
    audience_features = np.log1p(mart[teams.AUDIENCE_FEATURES])
    features = audience_features.assign(rate=mart.win_cnt / mart.game_cnt).dropna()
    scaled = (features - features.mean()) / features.std(ddof=0)
    segments = pd.Series(dict(rows(jobs.team_segments(spark, data_dir, out_dir))))
    assert set(segments.index) == set(mart.index)
    assert set(segments.dropna().index) == set(scaled.index)

    labels = segments[scaled.index].astype(int)
    centroids = scaled.groupby(labels).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * (scaled.to_numpy() ** 2).sum()
    )
    profiles_df = Store(spark, out_dir).read("segment_profiles")
    assert (
        dict(rows(profiles_df, "segment", "team_cnt"))
        == labels.value_counts().to_dict()
    )


def test_topic_model_recovers_known_topics_and_their_lift(spark, tables):
    topic_terms = {
        300: "victory comeback buzzer trophy celebrate streak",
        100: "tickets store jackets sale seats discount",
    }
    rng = random.Random(9)
    posts = [
        post(
            "owls",
            f"{likes}-{n}",
            None,
            likes,
            txt=" and the ".join(rng.sample(words.split(), 4)),
        )
        for likes, words in topic_terms.items()
        for n in range(100)
    ]
    tables.add("teams", team("Owls", "owls"))
    tables.add("posts", *posts, post("owls", "mute", None, 200))
    actual = rows(
        jobs.post_topics(spark, tables.path, count=2), "like_lift", "post_cnt", "terms"
    )
    assert [
        (lift, count, set((terms or "").split())) for lift, count, terms in actual
    ] == [
        (0.5, 100, set(topic_terms[100].split())),
        (1.0, 1, set()),
        (1.5, 100, set(topic_terms[300].split())),
    ]


def test_topic_model_finds_rare_terms_in_large_vocabulary(spark, tables):
    common_words = ["".join(letters) for letters in product("bcdfghjkl", repeat=4)]
    rare_text = "overtime buzzer thriller comeback clutch finish"
    texts = [" ".join(common_words)] * 12 + [rare_text] * 10
    tables.add("teams", team("Owls", "owls"))
    tables.add(
        "posts", *[post("owls", n, None, txt=text) for n, text in enumerate(texts)]
    )
    actual = dict(
        rows(jobs.post_topics(spark, tables.path, count=2), "post_cnt", "terms")
    )
    assert set(actual[10].split()) == set(rare_text.split())


@pytest.mark.parametrize(
    ("post_cnt", "word_cnt", "posts_per_task"),
    [(400, 4, 110), (1_200, 4, 110), (80, 100, 12)],
)
def test_topic_model_trains_on_all_posts_with_bounded_partition_size(
    spark, tables, monkeypatch, post_cnt, word_cnt, posts_per_task
):
    # Build two topics from synthetic words.
    words = ["".join(letters) for letters in product("bcdfgh", repeat=4)]
    texts = [" ".join(words[:word_cnt]), " ".join(words[-word_cnt:])]
    tables.add("teams", team("Owls", "owls"))
    tables.add(
        "posts", *[post("owls", n, None, txt=texts[n % 2]) for n in range(post_cnt)]
    )
    partition_sizes, original_fit = [], KMeans.fit

    def spy_fit(kmeans, df):
        partition_sizes.extend(
            size for _, size in rows(df.groupBy(spark_partition_id()).count())
        )
        return original_fit(kmeans, df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(topics, "VECTOR_BYTES_PER_TASK", 16_000)
    actual = rows(jobs.post_topics(spark, tables.path, count=2), "post_cnt")
    assert actual == [(post_cnt // 2,)] * 2
    assert sum(partition_sizes) == post_cnt
    assert max(partition_sizes) <= posts_per_task


def test_attendance_forecast_is_accurate_with_home_team_skew(spark, tables, out_dir):
    rng = random.Random(3)
    capacity = [rng.randrange(2_000, 40_000) for _ in range(30)]
    popularity = [rng.uniform(0.8, 1.0) for _ in range(30)]
    games = []
    for game_id in range(1_800):
        home, visitor = rng.sample(range(1, 30), 2)
        home *= game_id % 3 > 0
        attendance = round(capacity[home] * popularity[visitor] * rng.gauss(1, 0.06))
        date = str(day("2018-11-01") + timedelta(days=game_id // 11))
        games.append(
            game(game_id, date, f"T{home}", f"T{visitor}", attendance=str(attendance))
        )
    tables.add("games", *games)
    jobs.attendance_forecast(spark, tables.path, out_dir)
    assert Store(spark, out_dir).read("errors").first().rmse_ratio < 0.8
