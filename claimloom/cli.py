"""Command-line interface for listing jobs, running a job and loading CSV files."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Sequence
from pathlib import Path

from claimloom.catalog import JOBS, JOBS_BY_CATEGORY, get_job_summary
from claimloom.grouper.program import GrouperProgram
from claimloom.session import build_session
from claimloom.sources.csv_files import load_csv_files
from claimloom.sources.schema_files import read_schema
from claimloom.sources.storage import scratch_space
from claimloom.sources.tables import TABLES, get_table_schema


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines += [
            category,
            *(f"  {job.__name__:<31}{get_job_summary(job)}" for job in jobs),
        ]
    print("\n".join(lines))


def _run_job(given: argparse.Namespace) -> None:
    job = JOBS[given.job]
    options = {
        "output_dir": given.output_dir,
        "program": _build_grouper_program(given),
        "schema": given.schema,
        "layout": given.layout,
        "request_schema": given.request_schema,
        "request_layout": given.request_layout,
        "claim_fields": given.claim_field,
        "lookup_dir": given.lookup_dir,
        "strict": given.strict,
        "descriptions": given.descriptions,
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    try:
        inspect.signature(job).bind(None, given.data_dir, **job_kwargs)
    except TypeError as exc:
        raise SystemExit(f"{given.job}: {exc}") from None

    spark = build_session(given.master)
    with scratch_space(spark):
        result_df = job(spark, given.data_dir, **job_kwargs)
        if given.result:
            result_df.write.parquet(given.result)
        else:
            result_df.show()


def _build_grouper_program(given: argparse.Namespace) -> GrouperProgram | None:
    if given.grouper is None:
        if (
            given.option
            or given.error_log_dir
            or given.exchange_dir
            or given.keep_copies
        ):
            raise SystemExit("the options of the grouper program need a --grouper")
        return None
    return GrouperProgram(
        shlex.split(given.grouper),
        dict(given.option),
        error_log_dir=given.error_log_dir,
        exchange_dir=given.exchange_dir,
        keep_copies=given.keep_copies,
    )


def _load_files(given: argparse.Namespace) -> None:
    spark = build_session(given.master)
    schema = get_table_schema(given.table)
    options = {"strict": given.strict, "line_breaks": not given.no_line_breaks}
    result = load_csv_files(spark, given.csv_path, schema, given.output_dir, **options)
    quarantined_count = 0 if result.quarantine is None else result.quarantine.count()
    print(f"{result.table.count()} rows loaded, {quarantined_count} quarantined")


def _file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8-sig")


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Claim grouping on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on a data folder")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` shows"
    )
    run_parser.add_argument(
        "data_dir", help="folder with a <table>.parquet for each input table"
    )
    run_parser.add_argument(
        "--result", help="write the result to this new folder instead of showing it"
    )

    job_options = run_parser.add_argument_group("options that only some jobs take")
    bool_action = argparse.BooleanOptionalAction
    job_options.add_argument(
        "--output-dir", help="folder for the tables that the job stores"
    )
    job_options.add_argument(
        "--schema", type=read_schema, help="schema file to replace the standard one"
    )
    job_options.add_argument(
        "--layout", type=_file_text, help="answer layout that goes with the schema"
    )
    job_options.add_argument(
        "--request-schema", type=read_schema, help="schema file of the requests"
    )
    job_options.add_argument(
        "--request-layout", type=_file_text, help="layout file of the requests"
    )
    job_options.add_argument(
        "--claim-field", action="append", help="answer field to repeat on its lines"
    )
    job_options.add_argument(
        "--lookup-dir", help="folder with the descriptions as CSV files"
    )
    job_options.add_argument(
        "--strict", action=bool_action, help="fail on bad data instead of reporting it"
    )
    job_options.add_argument(
        "--descriptions", action=bool_action, help="add descriptions to the codes"
    )

    grouper_options = run_parser.add_argument_group("the grouper program")
    grouper_options.add_argument(
        "--grouper", help="its command; by default the stand-in is used"
    )
    grouper_options.add_argument(
        "--error-log-dir", help="shared folder for its error logs"
    )
    grouper_options.add_argument(
        "--exchange-dir", help="folder on all executors for its files"
    )
    grouper_options.add_argument(
        "--keep-copies", action="store_true", help="leave those files there"
    )
    grouper_options.add_argument(
        "--option",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option for the grouper program; may be repeated",
    )

    load_parser = subparsers.add_parser(
        "load", help="load CSV files by a table's declared schema"
    )
    load_parser.set_defaults(command=_load_files)
    load_parser.add_argument("table", choices=TABLES)
    load_parser.add_argument(
        "csv_path", help="a CSV file with a header, or a folder of them"
    )
    load_parser.add_argument(
        "output_dir", help="folder for the loaded and the quarantined rows"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on a damaged row"
    )
    load_parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="values have none, so files may be split",
    )
    return parser
