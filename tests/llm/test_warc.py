"""WARC read and write tests. All pages are synthetic; some archives are deliberately corrupt."""

import gzip
from pathlib import Path

import pytest

from statline.llm import jobs, sql
from statline.llm.tables import TABLE_SCHEMAS
from statline.llm.warc_reader import find_boundary_candidates, read_warc
from statline.llm.warc_records import encode_record
from statline.llm.warc_writer import write_warc
from tests.llm.corpus import run_duckdb_query, prose, with_clashing_columns
from tests.made_up import make_df
from tests.support import assert_same_rows, rows


def record(record_id: str, block: bytes, compress: bool) -> bytes:
    encoded = encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compress=False
    )
    # Use compression level 0 so nested gzip members appear verbatim in the outer member.
    return gzip.compress(encoded, compresslevel=0) if compress else encoded


@pytest.mark.parametrize("compress", [False, True])
def test_archive_nested_in_payload_is_not_parsed_as_records(spark, tmp_path, compress):
    inner = b"".join(record(f"inner {n}", b"x" * 40, compress) for n in range(12))
    blocks = {
        "a": b"",
        "b": inner,
        "c": b"WARC/1.1\r\n\x1f\x8b\x08" * 30,
        "d": inner[:-4],
        "e": b"e",
    }
    file = tmp_path / "a b%20" / f"nested.warc{'.gz' * compress}"
    file.parent.mkdir()
    file.write_bytes(b"".join(record(*pair, compress) for pair in blocks.items()))

    size = file.stat().st_size
    full_range_df = make_df(
        spark,
        "path string, size long, start long, stop long",
        [(file.as_uri(), size, 0, size)],
    )
    assert find_boundary_candidates(full_range_df).count() > 25
    records_df = read_warc(spark, str(tmp_path), range_bytes=301)
    assert rows(records_df, "record_id", "payload") == list(blocks.items())


@pytest.mark.parametrize("compress", [False, True])
def test_corrupt_record_raises_if_strict_else_skips_rest_of_file(
    spark, tmp_path, compress
):
    parts = [record(record_id, b"text", compress) for record_id in "abc"]
    (tmp_path / f"cut.warc{'.gz' * compress}").write_bytes(
        parts[0] + parts[1][:-9] + parts[2]
    )
    (tmp_path / "empty.warc").touch()
    assert rows(read_warc(spark, str(tmp_path), strict=False), "record_id") == [("a",)]
    with pytest.raises(Exception, match=f"damaged at byte {len(parts[0])}"):
        read_warc(spark, str(tmp_path)).collect()


def test_pages_round_trip_through_size_limited_archives(spark, tmp_path):
    pages = [
        (n, f"https://site.example/{n}", prose(n) + "\r\n\r\n赢") for n in range(20)
    ]
    pages += [(None, None, None), (30, "a\r\nWARC-Type: forged", ""), pages[0]]
    pages_df = with_clashing_columns(
        make_df(spark, TABLE_SCHEMAS["pages"], pages)
    ).coalesce(1)
    manifest_df = write_warc(pages_df, str(tmp_path), archive_bytes=2_000)
    assert {name for (name,) in rows(manifest_df, "name")} == {
        f.name for f in tmp_path.iterdir()
    }
    assert manifest_df.count() > 3
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
        for f in tmp_path.iterdir()
    )
    assert rows(read_warc(spark, str(tmp_path)), "record_type", "payload") == sorted(
        ("response", (html or "").encode()) for _, _, html in pages
    )


@pytest.mark.parametrize("count", [0, 12])
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, count
):
    payloads = ["é" * 500, "x" * 999, None, "", "y" * 2_000_000]
    pages_df = make_df(
        spark,
        TABLE_SCHEMAS["pages"],
        [(n, None, payloads[n % 5]) for n in range(count)],
    )
    pages_df.write.parquet(str(Path(tmp_path, "pages.parquet")))
    records_df = jobs.page_archive(spark, str(tmp_path))
    assert_same_rows(records_df, run_duckdb_query(sql.PAGE_ARCHIVE, pages=pages_df))
    revisits = rows(
        records_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    )
    assert revisits == [(0, 10), (4, 9), (5, 10)][:count]
