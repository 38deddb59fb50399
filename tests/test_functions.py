import csv
import html
import io
import random
from html.entities import html5
from urllib.parse import quote, unquote

import pytest
from pyspark.sql.functions import array_join, size, transform

from statline.functions import documents, numbers, text, times, urls
from statline.functions.entities import decode_entities
from tests.made_up import at, day
from tests.support import apply_column_function


@pytest.fixture
def check(spark):
    def assert_cases(func, cases: dict, data_type="string"):
        assert (
            dict(
                zip(
                    cases,
                    apply_column_function(spark, func, list(cases), data_type),
                    strict=True,
                )
            )
            == cases
        )

    return assert_cases


def test_abbreviated_count_expands_suffix_and_truncates(check):
    check(
        numbers.abbreviated_count,
        {"5": 5, "007": 7, "1.9": 1, "1.2千": 1200, "3万": 30_000, "1.005千": 1004}
        | {"9999999999万": 99_999_999_990_000},
    )


def test_abbreviated_count_returns_null_for_invalid_input(check):
    invalid = [
        None,
        "",
        "万",
        "1千万",
        "-3",
        "+3",
        " 17",
        "17\n",
        "1,204",
        "１２",
        "1.2K",
        "NaN",
        "1e3",
    ]
    check(
        numbers.abbreviated_count, dict.fromkeys([*invalid, "1.", ".5", "12345678901"])
    )


def test_abbreviated_count_uses_double_precision(check):
    decimals = [f"{n / 1000:.3f}" for n in range(0, 30_000, 7)]
    check(numbers.abbreviated_count, {f"{x}千": int(float(x) * 1000) for x in decimals})


def test_grouped_number_strips_commas(check):
    check(
        numbers.grouped_number, {"18,997": 18_997, "1,2,3": 123, ",": None, "n/a": None}
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(check):
    check(
        times.parse_time,
        {
            "2019-03-10 02:30:00": at("2019-03-10 02:30"),
            "2020-02-29 00:00:59": at("2020-02-29 00:00:59"),
        }
        | dict.fromkeys(
            ["2019-02-30 00:00:00", "2019-01-01 24:00:00", "2019-01-01 00:00:60"]
        )
        | dict.fromkeys(
            ["2019-1-01 00:00:00", "2019-01-01", "2019-01-01 00:00:00\n", None]
        ),
    )


def test_timestamp_extraction_and_formatting_use_utc(check):
    end_of_day = at("2019-03-10 23:59:59")
    before_epoch = at("1969-12-31 23:30:00")
    check(
        times.day_of,
        {end_of_day: day("2019-03-10"), before_epoch: day("1969-12-31")},
        "timestamp",
    )
    check(times.hour_of, {end_of_day: 23, before_epoch: 23}, "timestamp")
    check(times.hour_start, {end_of_day: at("2019-03-10 23:00")}, "timestamp")
    check(
        times.format_time, {end_of_day: "2019-03-10 23:59:59", None: None}, "timestamp"
    )


def test_day_label_two_digit_year_pivots_at_69(check):
    check(
        times.parse_day_label,
        {"3-Nov-18": day("2018-11-03"), "03-NOV-18": day("2018-11-03")}
        | {"1-jan-68": day("2068-01-01"), "1-Jan-69": day("1969-01-01")}
        | dict.fromkeys(
            ["31-Feb-19", "0-Jan-19", "3-Foo-18", "3-Nov-2018", "Total", None]
        ),
    )
    check(times.day_label, {day("2018-11-03"): "3-Nov-18"}, "date")
    check(times.run_stamp, {day("2019-04-03"): "0304"}, "date")


def test_one_line_trims_unicode_whitespace_and_removes_newlines(check):
    check(
        text.one_line,
        {"\u3000\xa0 \n a\n\nb \t": "a  b", "\u200b": "\u200b", None: None},
    )


def test_hashtags_and_mentions_are_deduplicated_case_insensitively(check):
    check(
        text.hashtags,
        {"a#Go #GO! ##Équipe_2 #赢 # x": ["go", "équipe_2", "赢"], None: None},
    )
    check(
        text.mentions,
        {"@Owls, @owls me@mail.example @@fox é@Elk @": ["owls", "fox", "elk"]},
    )
    check(
        text.words, {"Won, WON it! #Go @owls pic.example/x didn't": ["won", "didn't"]}
    )
    check(text.words, {"Mail desk@club.example": ["mail"]})


def test_percent_encoding_and_decoding_match_stdlib(check):
    names = ["Sotó & Sons", "a+b*c~d-e_f.g", "100%", "St. O'Hare/北"]
    check(urls.percent_encode, {name: quote(name, safe="") for name in names})
    check(
        urls.percent_decode,
        {x: unquote(x) for x in ["a+b%20c", "%C3%A9", "50%", "%zz%4", "%FF"]},
    )


def test_extracts_keys_from_urls(check):
    check(
        urls.season_account,
        {"?q=from%3Aowls%20since%3Ax%20since%3A": "owls", "?q=from%3Ax": None},
    )
    check(
        urls.cursor, {"?max_position=A-1&x": "A-1", "?max_position=": "", "?x=1": None}
    )
    check(
        lambda url: urls.extract_query_param(url, "mid"),
        {"?amid=1&mid=7:1 2#x": "7:1 2", "/index": None},
    )


def test_entity_decoding_matches_stdlib(check):
    encoded = [f"a&{name}{suffix}" for name in html5 for suffix in ("b", "b;", ";")]
    encoded += [
        "&#39;&#x1F3C0;&#X41;",
        "&amp;lt;",
        "Q&A; R & D&",
        "&unheard;",
        "&amp",
        "&#39s",
    ]
    check(decode_entities, {entity: html.unescape(entity) for entity in encoded})


def test_numeric_entity_edge_cases_match_stdlib(check):
    codes = [
        *range(256),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1FFFF,
        0x10FFFD,
        0x110000,
        10**25,
    ]
    encoded = [
        fmt.format(code) for code in codes for fmt in ("&#{};", "&#x{:020x}", "&#0{}z")
    ]
    encoded += ["&#x;", "&#;", "&#12ab;", ""]
    check(
        decode_entities,
        {None: None} | {entity: html.unescape(entity) for entity in encoded},
    )


def test_parse_json_never_returns_partial_results(check):
    malformed = [
        '{"n": 1, "m": ',
        '{"n": 1} tail',
        '{"n": 1}}',
        "{'n': 1}",
        '{"n": 1, "m": "x"}',
    ]
    check(
        lambda body: documents.parse_json(body, "struct<n int, m int>")["n"],
        {' {"n": 1, "other": []}\r\n': 1}
        | dict.fromkeys([*malformed, '[{"n": 1}]', "", None]),
    )


def test_csv_parsing_and_serialization_match_stdlib(spark):
    rng = random.Random(3)

    def generate_field():
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", "\\", " ", "é"], k=rng.randrange(4))
        )

    files = [
        [[generate_field() for _ in range(3)] for _ in range(4)] for _ in range(200)
    ]
    csv_texts = []
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        csv_texts.append(buffer.getvalue())

    def parse(csv_text):
        return transform(documents.split_csv_records(csv_text), documents.csv_fields)

    def round_trip(csv_text):
        return array_join(transform(parse(csv_text), documents.csv_record), "\n")

    expected = [
        [[value or None for value in record] for record in records] for records in files
    ]
    assert apply_column_function(spark, parse, csv_texts) == expected
    serialized = apply_column_function(spark, round_trip, csv_texts)
    assert [
        list(csv.reader(io.StringIO(csv_text, newline=""))) for csv_text in serialized
    ] == files


def test_large_csv_field_does_not_overflow_stack(check):
    large_csv = '1,"' + 'x""\n' * 200_000 + '"\n2,y'
    check(lambda csv_text: size(documents.split_csv_records(csv_text)), {large_csv: 2})
