from statline.catalog import get_all_jobs
from statline.cli import build_parser, main
from statline.sources.store import Store
from tests.made_up import day, post
from tests.support import rows


def test_every_job_has_subcommand_with_options():
    parser = build_parser()
    for name, job in get_all_jobs().items():
        assert parser.parse_args([name, "data"]).job is job
    options = parser.parse_args(
        "listed_account_harvest data --accounts a b --cutoff 2019-02-03".split()
    )
    assert (options.accounts, options.cutoff) == (["a", "b"], day("2019-02-03"))


def test_report_is_printed_and_written_to_output_dir(spark, tables, out_dir, capsys):
    tables.add("posts", post("owls", "best", None, 9), post("owls", "second", None, 8))
    main(["top_posts", tables.path, "--count", "1", "--out-dir", out_dir], spark)
    assert "best" in capsys.readouterr().out
    assert rows(Store(spark, out_dir).read("top_posts"), "post_id") == [("best",)]
    main(["tables", out_dir], spark)
    assert capsys.readouterr().out.split() == Store(spark, out_dir).folders("top_posts")


def test_stream_respects_files_per_batch(spark, tables, out_dir):
    tables.add("posts", post("owls", 1, None, 9))
    tables.add("posts", post("owls", 2, None, 8))
    main(
        [
            "stream_account_totals",
            tables.path,
            "--files-per-batch",
            "1",
            "--out-dir",
            out_dir,
        ],
        spark,
    )
    assert Store(spark, out_dir).marks == {"batch_id": 1}
