"""Command-line interface for corpus jobs: `python -m claimloom.llm JOB DATA_DIR RESULT_DIR`."""

import argparse
from collections.abc import Sequence

from claimloom.llm.queries import JOBS
from claimloom.session import build_session
from claimloom.sources.storage import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="claimloom.llm", description="Prepare a text corpus."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder with a <table>.parquet for each input table"
    )
    parser.add_argument("result_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_space(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
