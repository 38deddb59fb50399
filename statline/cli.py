"""Run a statline job, import a delivery of raw files, or list the tables in an output directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from statline.catalog import get_all_jobs
from statline.plans.intake import import_delivery
from statline.session import build_session
from statline.sources.store import Store
from statline.streaming.runner import Pace

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="statline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    import_parser = subparsers.add_parser(
        "import", help="Turn a delivery of raw files into input tables."
    )
    import_parser.set_defaults(run=_import)
    import_parser.add_argument(
        "delivery_dir", help="the folder with a subfolder per delivered table"
    )
    import_parser.add_argument("data_dir", help="the folder that gets the tables")

    tables_parser = subparsers.add_parser(
        "tables", help="List the folders of a job's current tables."
    )
    tables_parser.set_defaults(run=_list_tables)
    tables_parser.add_argument("out_dir", help="the job's output folder")
    tables_parser.add_argument(
        "--superseded", action="store_true", help="list what is no longer used"
    )

    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.set_defaults(run=_run_job, job=job)
        job_parser.add_argument("data_dir", help="the folder with the input")
        job_parser.add_argument(
            "--out-dir", help="the folder that keeps the job's tables"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            is_option = (
                parameter.kind != parameter.KEYWORD_ONLY and parameter.name != "out_dir"
            )
            if is_option and parameter.default is not parameter.empty:
                _add_option(job_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    match default:
        case Pace():
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--every", help="keep running, such as every '1 minute'"
            )
        case bool():
            parser.add_argument(flag, action="store_true")
        case date() | int():
            arg_type = date.fromisoformat if isinstance(default, date) else int
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
        case _:
            is_list = str(parameter.annotation).startswith("list")
            parser.add_argument(flag, nargs="+" if is_list else None)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs | None = None,
) -> None:
    """Parse the arguments and run the selected command. `jobs` overrides the default catalog."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("statline").setLevel(logging.INFO)
    app_name = f"statline {options['job'].__name__}" if "job" in options else "statline"
    options.pop("run")(spark or build_session(app_name), **options)


def _import(spark: SparkSession, delivery_dir: str, data_dir: str) -> None:
    print(*import_delivery(spark, delivery_dir, data_dir), sep="\n")


def _list_tables(spark: SparkSession, out_dir: str, superseded: bool) -> None:
    store = Store(spark, out_dir)
    current_paths = [path for table in store.tables for path in store.folders(table)]
    print(*(store.superseded() if superseded else current_paths), sep="\n")


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    out_dir: str | None,
    show: int,
    **options,
) -> None:
    """Run a job. If it writes no output itself, publish its result to `out_dir` under its name."""
    job_params = inspect.signature(job).parameters
    if "pace" in job_params:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    if "out_dir" in job_params:
        result_df = job(spark, out_dir=out_dir, **options)
    elif out_dir:
        result_df = Store(spark, out_dir).publish(job.__name__, job(spark, **options))
    else:
        result_df = job(spark, **options)
    if show:
        result_df.show(show)
