"""URL filter tests. All URLs are synthetic."""

import random
import re

import pyarrow as pa

from statline.llm import sql
from statline.llm.globs import GlobAutomaton
from statline.llm.jobs import SITE_RULES
from statline.llm.tables import TABLE_SCHEMAS
from statline.llm.url_filter import ALLOW, BLOCK, filter_allowed_pages, evaluate_urls
from tests.llm.corpus import run_duckdb_query, with_clashing_columns
from tests.made_up import make_df
from tests.support import assert_same_rows, get_physical_plan, rows


def make_pages(spark, urls):
    return make_df(
        spark, TABLE_SCHEMAS["pages"], [(n, url, None) for n, url in enumerate(urls)]
    )


def test_glob_automaton_matches_regex_with_multiword_state():
    glob_to_regex = {
        "a": "a",
        "b": "b",
        "/": "/",
        "赢": "赢",
        "?": "[^/]",
        r"\*": r"\*",
    }
    glob_to_regex |= {"*a": "[^/]*a", "**/": ".*/", "[a-c/]": "[a-c/]"}
    rng = random.Random(7)
    patterns = [
        rng.choices(list(glob_to_regex), k=rng.randrange(9)) for _ in range(150)
    ]
    patterns.append(["a"] * 200)
    strings = [
        "".join(rng.choices("aab/赢*z", k=rng.randrange(9))) for _ in range(3_000)
    ]
    strings += ["a" * 200, "a" * 199 + "b"]

    for subset in (patterns[::-1], patterns[-1:], []):
        regexes = [
            re.compile("".join(map(glob_to_regex.get, pattern))) for pattern in subset
        ]
        expected = [
            next((n for n, regex in enumerate(regexes) if regex.fullmatch(string)), -1)
            for string in strings
        ]
        automaton = GlobAutomaton(["".join(pattern) for pattern in subset])
        assert automaton.first_match(pa.array(strings)).tolist() == expected


def test_applies_longest_site_rule_and_falls_back_to_patterns(spark):
    cases = {
        "https://WWW.Example.ORG/es/5?x#y": ("example.org/es/", BLOCK),
        "https://example.org/en/17": ("example.org/en/1", BLOCK),
        "https://example.org/ES/5": ("org/", ALLOW),
        "https://notexample.org/es/5": ("org/", ALLOW),
        "https://casino.example.org/": ("org/", ALLOW),
        "https://example.net/a.com/de/": (None, ALLOW),
        "https://example.org?to=/es/": (None, ALLOW),
        "http://me@m.Casino-Win.example.net.:80/": (None, BLOCK),
        "http://example.net/a/..//%77p-admin/./x": (None, BLOCK),
        "http://example.net/setup.EXE?now": (None, BLOCK),
        "http://roads.example.net/" + "casino/" * 2_000: (None, ALLOW),
        "example.org/es/": (None, BLOCK),
        "": (None, BLOCK),
        None: (None, BLOCK),
    }
    result_df = evaluate_urls(make_pages(spark, cases), SITE_RULES)
    assert [row[1:] for row in rows(result_df, "page_id", "rule", "verdict")] == list(
        cases.values()
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_hosts_paths_and_rules_match_sql(spark):
    fragments = [
        "://",
        "x.",
        "example.",
        "ORG",
        "com",
        "/",
        "/es/",
        "/de/",
        "/en/1",
        "?",
        "#",
        "É\n",
    ]
    rng = random.Random(8)
    urls = [
        "a://" + "".join(rng.choices(fragments, k=rng.randrange(6)))
        for _ in range(3_000)
    ]
    pages_df = make_pages(spark, [*urls, None, "org/"])
    result_df = evaluate_urls(pages_df, SITE_RULES).select(
        "page_id", "host", "path", "rule"
    )
    assert_same_rows(result_df, run_duckdb_query(sql.SITE_RULE_MATCHES, pages=pages_df))


def test_filter_allowed_pages_preserves_duplicates_and_columns(spark):
    records = [(None, "https://a.example/", None)] * 2 + [
        (1, "https://xxx.example/", "")
    ]
    pages_df = with_clashing_columns(make_df(spark, TABLE_SCHEMAS["pages"], records))
    assert_same_rows(filter_allowed_pages(pages_df), pages_df.filter("page_id IS NULL"))
    assert evaluate_urls(make_pages(spark, [])).isEmpty()
