"""Builders for small test input tables. All accounts, texts and pages are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statline.sources.schemas import TABLE_SCHEMAS
from statline.sources.tables import read_table

SITE = "https://social.example"


def at(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, as used in query results."""
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema, treating timestamps as UTC."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_files(root: Path, contents_by_path: dict[str, str]) -> None:
    """Write each text to its relative path under `root`, preserving line endings."""
    for relative_path, text in contents_by_path.items():
        file = root / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())


class Tables:
    """A directory of Parquet test tables. Each call to `add` writes a new part file."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.path = str(root)
        self._numbers = count()
        for name in TABLE_SCHEMAS:
            Path(root, f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, *records: dict) -> None:
        """Append records to the named table, filling missing columns with null."""
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        file = Path(
            self.path, f"{name}.parquet", f"part-{next(self._numbers):04d}.parquet"
        )
        pq.write_table(pa.Table.from_pylist(list(records), schema), file)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)


def team(name: str, handle: str | None = None, **fields) -> dict:
    link = handle and f"{SITE}/{handle}"
    return {
        "team_name": name,
        "team_id": handle,
        "link": link,
        "league_id": 1,
        **fields,
    }


def post(
    account, post_id, time, likes="0", scraped="2019-03-20 00:00:00", **fields
) -> dict:
    return {
        "account": account,
        "post_id": str(post_id),
        "post_time": time,
        "liked_cnt": None if likes is None else str(likes),
        "comment_cnt": "0",
        "retweet_cnt": "0",
        "scraped_at": at(scraped),
        **fields,
    }


def game(game_id, played_at, home, visitor, score=(1, 0), **fields) -> dict:
    """Build a game result record. `score` is (home points, visitor points)."""
    return {
        "game_id": game_id,
        "league_id": 1,
        "game_date": at(played_at).date(),
        "start_at": at(played_at),
        "home": home,
        "visitor": visitor,
        "home_pts": score[0],
        "visitor_pts": score[1],
        **fields,
    }


def calendar_line(sheet: str, day_label: str, flag: int | None, name="Owls") -> dict:
    cells = {"team_names": [name], "flags": [flag]}
    return {"league_id": 1, "sheet": sheet, "day_label": day_label, **cells}


def post_item(
    post_id, time: str | None = "2019-03-01", text="", likes="", author="Owls"
) -> str:
    id_attr = "" if post_id is None else f' data-item-id="{post_id}"'
    seconds = time and int(at(time).replace(tzinfo=UTC).timestamp())
    time_html = (
        f'<span class="js _timestamp" data-time="{seconds}">then</span>' if time else ""
    )
    return (
        f'<li class="stream-item"{id_attr} data-item-type="tweet">'
        f'<strong class="fullname show-popup-with-id wide">{author}</strong>{time_html}'
        f'<div class="js-tweet-text-container"><p>{text}</p></div>'
        '<button class="ProfileTweet-actionButton js-actionButton js-actionFavorite">'
        f'<span class="ProfileTweet-actionCountForPresentation">{likes}</span></button></li>'
    )


def json_body(*items: str, more=True, cursor=None, declared=None) -> str:
    return json.dumps(
        {
            "items_html": "\n".join(items),
            "new_latent_count": len(items) if declared is None else declared,
            "has_more_items": more,
            "min_position": cursor,
        }
    )


def first_page_body(*items: str, cursor="") -> str:
    return f'<div class="stream-container" data-max-position="{cursor}"><ol>{"".join(items)}</ol>'


def season_page(fetch_id, account, cursor, body, fetched="2019-04-28") -> dict:
    url = f"{SITE}/search?q=from%3A{account}%20since%3A2018-10-13"
    paging = "" if cursor is None else f"&max_position={cursor}&reset_error_state=false"
    return {
        "fetch_id": fetch_id,
        "url": url + paging,
        "fetched_at": at(fetched),
        "body": body,
    }


def profile_page(
    profile_id, handle, name, *items: str, followers=None, fetched="2019-04-30"
):
    heading = (
        f'<h1 class="ProfileHeaderCard-name"><a href="#">{name}</a></h1>'
        if name
        else ""
    )
    followers_html = (
        f'<a data-nav="followers"><span class="ProfileNav-value" data-count="{followers}">many'
        "</span></a>"
    )
    return {
        "profile_id": profile_id,
        "url": f"{SITE}/{handle}",
        "fetched_at": at(fetched),
        "html": f"{heading}{'' if followers is None else followers_html}<ol>{''.join(items)}</ol>",
    }


def timeline_page(fetch_id, profile_id, page_no, body, fetched="2019-04-30") -> dict:
    return {
        "fetch_id": fetch_id,
        "profile_id": profile_id,
        "page_no": page_no,
        "url": f"{SITE}/timeline/{profile_id}/{page_no}",
        "fetched_at": at(fetched),
        "body": body,
    }


def account_box(name: str, href: str, verified=True) -> str:
    badge = (
        " ProfileNameTruncated-withBadges ProfileNameTruncated-withBadges--1" * verified
    )
    return (
        f'<div class="u-textTruncate u-inlineBlock{badge}"><a href="{href}" '
        f'class="fullname ProfileNameTruncated-link u-textInheritColor js-nav">{name}</a></div>'
    )


def search_page(search_id, query: str, *account_cards: str) -> dict:
    return {
        "search_id": search_id,
        "url": f"{SITE}/search?f=users&q={query}&src=typd",
        "fetched_at": at("2018-10-08"),
        "html": "".join(account_cards),
    }


def feed(feed_id, fetched: str, payload: dict | str | None, league_id=1) -> dict:
    body = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "feed_id": feed_id,
        "league_id": league_id,
        "fetched_at": at(fetched),
        "body": body,
    }


def entry(mid, match_type="2", **fields) -> dict:
    return {"mid": mid, "matchType": match_type, **fields}


def video(views: str, tag="回放") -> str:
    return (
        f'<div class="video-item"><div class="tag">{tag}</div>'
        f'<span class="views">播放：{views}</span></div>\n'
    )


def game_page(fetch_id, mid, *videos: str, fetched="2019-04-30") -> dict:
    url = f"https://video.example/game.htm?mid={mid}&replay=1"
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": at(fetched),
        "html": "".join(videos),
    }
