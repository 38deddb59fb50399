"""Tests for extraction from messy HTML. All pages are synthetic and deliberately malformed."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import transform

from statline.functions import html
from statline.functions.html import ElementSelector
from statline.plans.crawl import markup, profiles, searches, season_search
from statline.plans.viewership import videos
from statline.sources.tables import read_table
from tests import page_tree
from tests.made_up import (
    account_box,
    game_page,
    post_item,
    profile_page,
    season_page,
    video,
)
from tests.support import apply_column_function, get_test_data_dir, rows

EPOCH = datetime(1970, 1, 1)
BOX = ElementSelector("div", equals="box")
MARKUP_LIKE_TEXTS = [
    "a > b",
    "<!--",
    "<script> tips",
    "</li>",
    "</p>",
    "</div>",
    "<li data-item-type=tweet>",
]
ITEM_FIELDS = [
    "fetch_id",
    "item_no",
    "post_id",
    "posted_at",
    "tweeter",
    "txt",
    *markup.COUNT_BUTTONS,
]


def test_first_text_returns_first_direct_text_node(spark):
    cases = {
        '<div class="box">a<b>x</b>b</div>': "a",
        '<div class="box"><b>x<b>y</b>z</b><br><img src="/">a</div>': "a",
        '<div class="box"><div>x</div></div>outside': None,
        '<div class="box"></div><div class="box">second</div>': None,
        "<DIV id=7\nCLASS = 'box' hidden>a <3 &lt;b&gt;</DIV>": "a <3 <b>",
        '<div title="a > b" class=box>a': "a",
        '<div data-class="box">x</div><div title=\'class="box"\'>x</div>': None,
        '<div class="box wide">x</div><divider class="box">x</divider>': None,
        '<script>"<div class="box">x"</script><!-- <div class="box">y --><div class="box">a': "a",
        '<SCRIPT><div class="box">x</Script><dIV class="box"><B>x</b>A<BR>b</Div>': "A",
        None: None,
    }
    actual = apply_column_function(
        spark, lambda page: html.first_text(html.clean_html(page), BOX), list(cases)
    )
    assert dict(zip(cases, actual, strict=True)) == cases


def test_large_page_does_not_overflow_stack(spark):
    filler = "<script>" + "a<b;" * 300_000 + "</script><!--" + "-x" * 300_000 + "-->"
    page = f'{filler}<div class="box">{"<i>x</i><div></div>" * 100_000}end</div>'

    def extract_texts(column):
        return transform(
            html.items(html.clean_html(column), BOX),
            lambda box: html.first_text(box, BOX),
        )

    assert apply_column_function(spark, extract_texts, [page]) == [["end"]]


@pytest.mark.parametrize(
    "ending", ["</li>", "", "<ul><li>unclosed<li>menu</ul></li>", "</ol>"]
)
def test_fields_do_not_leak_between_adjacent_posts(tables, ending):
    stub = '<li data-item-type="tweet" data-item-id="1"><span class="_timestamp" data-time="5">'
    orphan_text = '<div class="js-tweet-text-container"><p>stray</p></div>' * bool(
        ending
    )
    body = f"<ol>{stub}{ending}{orphan_text}{post_item(2, text='own', likes='9')}"
    tables.add("season_pages", season_page(1, "owls", None, body))
    items_df = season_search.page_items(tables["season_pages"])
    assert rows(items_df, "post_id", "tweeter", "txt", "liked_cnt") == [
        ("1", None, "", "0"),
        ("2", "Owls", "own", "9"),
    ]


def test_profile_counts_do_not_leak_between_adjacent_links(tables):
    page = profile_page(1, "owls", "Owls", followers=12)
    page["html"] = page["html"].replace(
        "<a data-nav", '<a data-nav="tweets">unclosed<a data-nav'
    )
    tables.add("profile_pages", page)
    profiles_df = profiles.parse_profiles(tables["profile_pages"])
    assert rows(profiles_df, "tweets_cnt", "followers_cnt") == [(None, 12)]


def test_ignores_views_outside_video_item(tables):
    stub = '<div class="active video-item"><div><div class="tag"></div></div></div>'
    tables.add(
        "game_pages",
        game_page(1, "m", video("29.01万"), stub, '<span class="views">9</span>'),
    )
    items_df = videos.extract_video_items(tables["game_pages"])
    assert rows(items_df, "item_no", "tag", "views") == [
        (1, "回放", 290_100),
        (2, None, None),
    ]


def test_handles_deeply_nested_elements(tables):
    nested = "<div>" * 5_000 + "x" + "</div>" * 5_000
    item = video("7", tag=nested + "回放").replace(
        '<div class="tag">', nested + '<div class="tag">'
    )
    stub = f'<div class="video-item">{nested}</div><span class="views">9</span>'
    tables.add("game_pages", game_page(1, "m", item, stub))
    items_df = videos.extract_video_items(tables["game_pages"])
    assert rows(items_df, "item_no", "tag", "views") == [
        (1, "回放", 7),
        (2, None, None),
    ]


def test_candidate_link_must_be_direct_child_of_verified_box(spark):
    nested = (
        account_box("Nested", "/n")
        .replace("<a ", "<span><a ")
        .replace("</a>", "</a></span>")
    )
    page = (
        account_box("Plain", "/p", verified=False) + nested + account_box("Owls", "/o")
    )
    [links] = apply_column_function(spark, searches.candidate_links, [page])
    assert [page_tree.parse_html(link).text() for link in links] == ["Owls"]


def random_messy_item(rng: random.Random) -> str:
    def tag(name, content="", **attributes):
        pairs = [
            (key.replace("_", "-").strip("-"), value)
            for key, value in attributes.items()
        ]
        pairs += [("title", rng.choice(MARKUP_LIKE_TEXTS))] * rng.randrange(2)
        rng.shuffle(pairs)
        quote = rng.choice("\"'")
        space = rng.choice([" ", "\n  "])
        attrs_html = "".join(
            f"{space}{key}={quote}{value}{quote}" for key, value in pairs if value
        )
        return f"<{name}{attrs_html}>{content}</{name}>"

    def noise():
        pieces = [
            "Owls",
            " ",
            "\n",
            "&amp;lt;",
            "&nbsp;",
            "<br>",
            "<3 ",
            "<!-- </li> -->",
            "赢",
        ]
        pieces += [
            tag("span", tag("span", "in") + "ner"),
            "<script>'</p></li>'</script>",
        ]
        pieces += [f'<IMG alt="{rng.choice(MARKUP_LIKE_TEXTS)}">']
        return "".join(rng.choices(pieces, k=rng.randrange(4)))

    def button(selector):
        label = tag("span", noise(), class_=markup.COUNT_LABEL.equals) * rng.randrange(
            3
        )
        return tag(
            "button", tag("span", label), **{selector.attribute: selector.equals}
        )

    parts = [
        tag("strong", noise(), class_=f"x {markup.AUTHOR.contains}"),
        tag(
            "span",
            "then",
            class_="_timestamp",
            data_time=rng.choice(["1550000000", "soon", ""]),
        ),
        tag(
            "div",
            tag("p", noise()) + "\n" + tag("p", noise()),
            class_=markup.TEXT_CONTAINER.equals,
        ),
        tag("div", tag("p", "preview"), class_="card"),
        tag("ul", "<li>copy" + tag("li", tag("ul", tag("li", "deep")))),
        *map(button, markup.COUNT_BUTTONS.values()),
    ]
    content = "".join(rng.sample(parts, rng.randrange(len(parts) + 1)))
    item_type = rng.choice(["tweet", "tweet", "user"])
    return tag(
        "li",
        content,
        data_item_type=item_type,
        data_item_id=rng.choice(["7", "81", ""]),
    )


def reference_items(fetch_id: int, body: str | None) -> list[tuple]:
    records = []
    for item_no, item in enumerate(
        page_tree.parse_html(body).all(markup.POST_ITEM), start=1
    ):
        seconds = item.first(markup.TIMESTAMP).attributes.get("data-time", "")
        paragraphs = item.first(markup.TEXT_CONTAINER).all(ElementSelector("p"))
        buttons = [item.first(selector) for selector in markup.COUNT_BUTTONS.values()]
        records.append(
            (
                fetch_id,
                item_no,
                item.attributes.get("data-item-id"),
                EPOCH + timedelta(seconds=int(seconds)) if seconds.isdigit() else None,
                item.first(markup.AUTHOR).first_text(),
                "".join(paragraph.text() for paragraph in paragraphs)
                .strip()
                .replace("\n", " "),
                *[
                    button.first(markup.COUNT_LABEL).first_text() or "0"
                    for button in buttons
                ],
            )
        )
    return records


def test_post_items_match_reference_parser(tables):
    rng = random.Random(5)
    bodies = [
        f"<ol>{''.join(random_messy_item(rng) for _ in range(8))}</ol>"
        for _ in range(200)
    ]
    bodies += pq.read_table(f"{get_test_data_dir('sf0.01')}/profile_pages.parquet")[
        "html"
    ].to_pylist()
    tables.add(
        "season_pages",
        *[season_page(n, "owls", None, body) for n, body in enumerate(bodies)],
    )
    items_df = season_search.page_items(tables["season_pages"]).filter(
        "item_no IS NOT NULL"
    )
    expected = [
        item for n, body in enumerate(bodies) for item in reference_items(n, body)
    ]
    assert rows(items_df, *ITEM_FIELDS) == expected


def test_video_items_match_reference_parser(spark):
    pages_df = read_table(spark, get_test_data_dir("sf0.01"), "game_pages")
    expected = [
        (
            fetch_id,
            item_no,
            item.first(videos.TAG).first_text(),
            item.first(videos.VIEWS).first_text(),
        )
        for fetch_id, page in rows(pages_df, "fetch_id", "html")
        for item_no, item in enumerate(
            page_tree.parse_html(page).all(videos.VIDEO_ITEM), start=1
        )
    ]
    assert (
        rows(
            videos.extract_video_items(pages_df),
            "fetch_id",
            "item_no",
            "tag",
            "views_label",
        )
        == expected
    )
