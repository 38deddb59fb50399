import csv
import io
from pathlib import Path
from unittest.mock import patch

import pytest

from statline.plans.posts import jobs, merging
from statline.plans.posts.files import read_export
from statline.plans.roster import UnmatchedAccountsError
from statline.sources.csv_files import POST_FIELDS
from statline.sources.keyed import read_keyed
from statline.sources.store import Store
from statline.sources.tables import read_table
from tests.made_up import SITE, at, day, post, team, write_files
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    rows,
    stopped_before_commit,
)

NOON = "2019-01-05 12:00:00"


def post_file(path: str, text: str | None, modified="2019-04-01") -> dict:
    return {"file_path": path, "modified_at": at(modified), "csv_text": text}


def test_bad_rows_are_quarantined_with_their_raw_values(spark, tables, out_dir):
    valid = post("owls", 1, NOON, "1.2千")
    invalid = post("owls", 2, "soon", "1,204")
    tables.add("posts", valid, valid, invalid, invalid)
    cleaned_df = jobs.clean_posts(spark, tables.path, out_dir)
    assert rows(cleaned_df, "post_id", "liked_cnt", "hour_of_day", "problems") == [
        ("1", 1200, 12, ""),
        ("2", None, None, "liked_cnt,post_time"),
    ]
    store = Store(spark, out_dir)
    assert rows(store.read("clean_posts"), "post_id") == [("1",)]
    assert rows(store.read("quarantined_posts"), "liked_cnt", "post_time") == [
        ("1,204", "soon")
    ]


def test_strict_lookup_fails_on_unmatched_or_ambiguous_accounts(spark, tables):
    tables.add(
        "teams",
        team("Owls", "owls"),
        team("A", "twin"),
        team("B", "twin"),
        team("É", "é"),
    )
    tables.add("posts", post("owls", 1, NOON))
    assert jobs.post_team_lookup_check(spark, tables.path, strict=True).count() == 1
    tables.add("posts", *[post(account, 1, NOON) for account in ["OWLS", "twin", "É"]])
    assert rows(
        jobs.post_team_lookup_check(spark, tables.path), "account", "status"
    ) == [
        ("OWLS", "wrong_case"),
        ("owls", "ok"),
        ("twin", "ambiguous"),
        ("É", "unknown"),
    ]
    with pytest.raises(UnmatchedAccountsError, match="twin"):
        jobs.post_team_lookup_check(spark, tables.path, strict=True)


@pytest.mark.parametrize("as_folder", [False, True])
def test_load_parses_fields_by_position_and_quarantines_invalid_records(
    spark, tables, tmp_path, out_dir, as_folder
):
    # Synthetic exports, intentionally malformed.
    quoted_record = f'1,7,3万,,x,{NOON},Owls," a,""b""\\\nc\r\nd "'
    files = {
        "run 1/retry/owls Tweets (3004).csv": f"{quoted_record}\r\n1,2,3\r\n\r\n1,2,3,4,5,6,7,8,9\r\n",
        "run 1/a+b Tweets Tweets (0105).csv": '#,8,0,l,0,,"",C:\\dir 5" wide\n,,,,,,,',
        "owls Tweets/backup.csv": "1,9,1,l,1,t,a,b\n",
        "empty Tweets (0105).csv": "",
        "wide Tweets (0105).csv": "x," * 30_000,
    }
    write_files(tmp_path / "exports", files)
    tables.add(
        "post_files",
        *[post_file(*file) for file in files.items()],
        post_file("x Tweets", None),
    )
    input_dir = str(tmp_path / "exports") if as_folder else None
    loaded_df = jobs.post_files_load(spark, tables.path, out_dir, input_dir)
    assert rows(
        loaded_df, "account", "post_id", "liked_cnt", "retweet_cnt", "tweeter", "txt"
    ) == [
        ("a+b", None, None, None, None, None),
        ("a+b", "8", 0, 0, None, 'C:\\dir 5" wide'),
        ("owls", "7", 30_000, None, "Owls", ' a,"b"\\\nc\r\nd '),
    ]
    quarantined_df = Store(spark, out_dir).read("quarantined_records")
    assert rows(quarantined_df, "problem") == [*[("field_count",)] * 3, ("file_name",)]


def test_directory_load_matches_table_load(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    write_files(
        tmp_path,
        dict(
            rows(
                read_table(spark, data_dir, "post_files").dropna(),
                "file_path",
                "csv_text",
            )
        ),
    )
    assert_same_rows(
        jobs.post_files_load(spark, data_dir, folder=str(tmp_path)).drop("file_path"),
        jobs.post_files_load(spark, data_dir).drop("file_path"),
    )


def test_merge_ignores_stale_records_and_is_idempotent(spark, tables, out_dir):
    tables.add(
        "posts",
        post("owls", 1, NOON, 10, scraped="2019-03-01"),
        post("owls", 2, NOON, 20, scraped="2019-04-01"),
        post("owls", 3, NOON, 30),
    )
    records = [("1", "x"), ("1", "5"), ("2", "99"), ("4", "40"), ("", "1")]
    csv_text = "".join(f"0,{post_id},{likes},,0,,,\n" for post_id, likes in records)
    tables.add("post_files", post_file("owls Tweets (0104).csv", csv_text))
    merged_df = jobs.post_files_merge(spark, tables.path, out_dir)
    assert rows(merged_df, "post_id", "outcome", "liked_cnt") == [
        ("1", "updated", 5),
        ("2", "stale", 20),
        ("3", "untouched", 30),
        ("4", "inserted", 40),
    ]
    jobs.post_files_merge(spark, tables.path, out_dir)
    store = Store(spark, out_dir)
    assert_same_rows(read_keyed(store, "post_counts"), merged_df.drop("outcome"))
    assert rows(store.read("quarantined_records"), "problem") == [("post_id",)]


def test_export_round_trips_and_is_append_only(spark, tables, out_dir):
    texts = [
        'a,"b"',
        "back\\slash\\",
        " outer ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        '"',
        "赢🏀",
    ]
    texts += ["\x00", None]
    accounts = ["owls", "Owls", "007", "a/b=c d%20", "é", "_x", ""]
    posts = [
        post(
            account,
            n,
            NOON,
            txt=txt,
            link=[f"{SITE}/{account}/status/{n}", f"{SITE}/other", None][n % 3],
        )
        for account in accounts
        for n, txt in enumerate(texts)
    ]
    tables.add("posts", *posts)
    jobs.post_files_export(spark, tables.path, out_dir, deliver=accounts)
    original_files = {file: file.read_bytes() for file in Path(out_dir).rglob("*.csv")}

    new_scrape = post(
        "owls", 0, NOON, txt="later", scraped="2019-03-20 23:59:59", comment_cnt="#"
    )
    tables.add("posts", new_scrape, new_scrape)
    manifest_df = jobs.post_files_export(spark, tables.path, out_dir)
    assert rows(
        manifest_df.filter("account = 'owls'"), "file_name", "record_cnt", "post_cnt"
    ) == [("owls Tweets (2003).csv", len(texts) + 2, len(texts))]
    store = Store(spark, out_dir)
    columns = ["account", *POST_FIELDS]
    assert rows(read_export(store), *columns) == rows(tables["posts"], *columns)
    assert read_export(store, "Owls", day("2019-03-20")).count() == len(texts)
    assert all(file.read_bytes() == content for file, content in original_files.items())
    linked_files = read_csv_files(out_dir, "post_files/**/linked=true")
    assert {len(record) for file in linked_files for record in file} == {
        len(POST_FIELDS)
    }
    delivered_texts = [
        {record[7] or None for record in file}
        for file in read_csv_files(out_dir, "delivery")
    ]
    assert delivered_texts == [set(texts)] * len(accounts)


def read_csv_files(out_dir: str, table: str) -> list[list[list[str]]]:
    """Parse a table's CSV files with the standard library and return the records of each file."""
    texts = [
        file.read_bytes().decode() for file in Path(out_dir).glob(f"{table}/**/*.csv")
    ]
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def test_post_store_upsert_resumes_after_mid_batch_failure(spark, tables, out_dir):
    tables.add(
        "posts",
        post("owls", 1, NOON, 50, scraped="2019-01-31 23:59:59", txt="first"),
        post("owls", 1, "soon", 40, scraped="2019-02-01"),
        post("owls", 2, NOON, 7, scraped="2019-02-01"),
    )
    with stopped_before_commit(2):
        jobs.post_store_upsert(spark, tables.path, out_dir)
    assert rows(Store(spark, out_dir).read("post_store"), "liked_cnt", "txt") == [
        (50, "first")
    ]

    stored_df = jobs.post_store_upsert(spark, tables.path, out_dir)
    assert rows(
        stored_df, "post_id", "first_scraped_at", "liked_cnt", "posted_at", "txt"
    ) == [
        ("1", at("2019-01-31 23:59:59"), 40, None, None),
        ("2", at("2019-02-01"), 7, at(NOON), None),
    ]
    store = Store(spark, out_dir)
    assert store.marks == {"2019-01-01": 1, "2019-02-01": 2}
    merging.merge_scrapes(store, tables["posts"].filter("txt = 'first'"))
    assert_same_rows(read_keyed(store, "post_store"), stored_df)


def test_upsert_scans_for_affected_buckets_only_when_batch_has_few_accounts(
    spark, tables, out_dir
):
    def upsert_and_count_scans() -> int:
        df_cls = type(tables["posts"])
        with patch.object(
            df_cls, "collect", autospec=True, side_effect=df_cls.collect
        ) as collect:
            jobs.post_store_upsert(spark, tables.path, out_dir)
        return sum(
            "month=" in str(call.args[0].inputFiles())
            for call in collect.call_args_list
        )

    accounts = [None, "", *[f"team{n:03d}" for n in range(100)]]
    jan_posts = [
        post(account, 1, NOON, 5, scraped="2019-01-09", txt="first")
        for account in accounts
    ]
    feb_posts = [
        post(account, 1, None, "?", scraped="2019-02-09") for account in accounts[:-1]
    ]
    tables.add("posts", *jan_posts, *feb_posts, *feb_posts)
    assert upsert_and_count_scans() == 0
    dirs_before = set(Store(spark, out_dir).folders("post_store"))

    tables.add("posts", post(None, 1, NOON, 7, scraped="2019-03-09"))
    assert upsert_and_count_scans() == 1
    store = Store(spark, out_dir)
    assert len(dirs_before - set(store.folders("post_store"))) == 1
    stored_df = read_keyed(store, "post_store")
    assert set(rows(stored_df, "first_scraped_at")) == {(at("2019-01-09"),)}
    assert rows(stored_df, "account", "liked_cnt", "txt") == [
        (None, 7, None),
        *[(account, None, None) for account in accounts[1:-1]],
        (accounts[-1], 5, "first"),
    ]


def test_rollup_refresh_moves_posts_between_days_and_is_idempotent(
    spark, tables, out_dir
):
    def make_post(day_of_month, post_id, likes, scraped="2019-03-20"):
        return post(
            "owls", post_id, f"2019-01-0{day_of_month} 10:00:00", likes, scraped
        )

    tables.add(
        "posts",
        make_post(1, "moved", 5),
        make_post(2, "grown", 5),
        make_post(3, "kept", "?"),
        make_post(4, "idle", 5),
    )
    tables.add(
        "posts",
        *[
            make_post(*row, "2019-04-01")
            for row in [(5, "moved", 5), (2, "grown", 9), (3, "kept", "")]
        ],
    )
    refreshed_df = jobs.daily_rollup_refresh(spark, tables.path, out_dir)
    assert [row[1:] for row in rows(refreshed_df, "day", "like_sum", "change")] == [
        (None, "removed"),
        (9, "changed"),
        (None, "same"),
        (5, "same"),
        (5, "added"),
    ]
    tables.add("posts", make_post(2, "grown", 9, "2019-04-01"))
    assert (
        rows(jobs.daily_rollup_refresh(spark, tables.path, out_dir), "change")
        == [("same",)] * 4
    )
