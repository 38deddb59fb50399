"""Generate a deliberately dirty copy of a data directory for tests.

Skews a third of the rows to a hot key and injects timestamp collisions, nulls and duplicate rows.
Key uniqueness and not-null constraints are preserved.
"""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from statline.sources.schemas import TABLE_SCHEMAS
from tests.made_up import Tables

_SKEWED_COLUMNS = {
    "teams": ["league_id"],
    "posts": ["account", "liked_cnt"],
    "profile_pages": ["url"],
    "timeline_pages": ["profile_id"],
    "season_pages": ["url"],
    "games": ["home", "attendance"],
    "schedule_feeds": ["league_id"],
    "game_pages": ["url"],
    "valuation_charts": ["edition"],
}
_NULLABLE_COLUMNS = {
    "teams": ["team_id", "link", "follower_cnt"],
    "posts": ["comment_cnt", "liked_cnt", "retweet_cnt", "link", "post_time", "txt"],
    "account_searches": ["html"],
    "profile_pages": ["html"],
    "timeline_pages": ["body"],
    "season_pages": ["body"],
    "calendars": ["day_label"],
    "games": ["start_at", "visitor", "visitor_pts", "home", "home_pts", "attendance"],
    "game_pages": ["html"],
}
# Columns whose value may be overwritten with that of a random row.
_SWAPPED_COLUMNS = {
    "posts": ["post_id", "post_time", "scraped_at"],
    "profile_pages": ["fetched_at"],
    "timeline_pages": ["fetched_at", "page_no"],
    "season_pages": ["body"],
    "calendars": ["day_label", "flags"],
    "games": ["game_date", "start_at", "home_pts"],
    "schedule_feeds": ["fetched_at"],
    "game_pages": ["fetched_at"],
}


def write_dirty_tables(source_dir: str, target: Tables, seed: int) -> None:
    rng = random.Random(seed)
    for name in TABLE_SCHEMAS:
        records = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        hot_key_record = dict(rng.choice(records))
        for record in records:
            for column in _SKEWED_COLUMNS.get(name, []):
                if rng.random() < 1 / 3:
                    record[column] = hot_key_record[column]
            for column in _SWAPPED_COLUMNS.get(name, []):
                if rng.random() < 0.15:
                    record[column] = rng.choice(records)[column]
            for column in _NULLABLE_COLUMNS.get(name, []):
                if rng.random() < 0.05:
                    record[column] = None
        if name == "posts":
            scrapes = {
                (row["account"], row["post_id"], row["scraped_at"]): row
                for row in records
            }
            records = list(scrapes.values())
        if name in ("posts", "calendars"):
            records += [rng.choice(records)] * (len(records) // 2)
        rng.shuffle(records)
        target.add(name, *records[::2])
        target.add(name, *records[1::2])
