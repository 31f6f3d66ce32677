"""Command-line interface: `python -m brewledger list` and `python -m brewledger run JOB --data DIR`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from brewledger.catalog import JOB_CATEGORIES, get_jobs
from brewledger.plans.outputs import get_versioned_output
from brewledger.session import build_session
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the requested command."""
    parser = argparse.ArgumentParser(
        prog="brewledger",
        description="Analytics for subscription and retail businesses.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=sorted(get_jobs()), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of raw tables")
    run_parser.add_argument(
        "--output",
        help="the folder to publish to; without it, nothing outlasts the run",
    )
    run_parser.add_argument(
        "--settings", help="a TOML file of settings that differ from the defaults"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give it"
    )
    run_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to show"
    )
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    else:
        _run_job(args)


def _list_jobs() -> None:
    for category in JOB_CATEGORIES:
        print(category)
        for name, job in get_jobs(category).items():
            print(f"  {name:<27}{job.__doc__.splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("brewledger").setLevel(logging.INFO)
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULT_SETTINGS
    spark = build_session(args.master)
    job = get_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    optional_kwargs = {"output_dir": args.output, "settings": settings}
    result_df = job(
        spark,
        args.data,
        **{
            name: value for name, value in optional_kwargs.items() if name in job_params
        },
    )
    if args.output:
        with get_versioned_output(
            spark, args.output, f"results/{args.job}"
        ).draft() as path:
            result_df = write_table(result_df, path)
    result_df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
