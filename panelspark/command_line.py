"""CLI that provides the ``list``, ``describe``, ``run``, ``read`` and ``roll-back`` commands for any set of jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from panelspark.catalog import Job
from panelspark.session import get_session
from panelspark.sources.outputs import OutputFolder
from panelspark.sources.releases import Releases


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(program: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    commands.add_parser("describe", help="explain a job and its options").add_argument(
        "job"
    )
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--output",
        help="folder for the job's tables; a job without any writes its result there",
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    read = commands.add_parser(
        "read", help="print a table as last committed, without recomputing it"
    )
    read.add_argument("output", help="folder that a job has written")
    read.add_argument("table")
    read.add_argument(
        "--release",
        metavar="NUMBER",
        help="read from this release, or from the 'current' one",
    )
    roll_back = commands.add_parser(
        "roll-back", help="bring back the tables that the last write replaced"
    )
    roll_back.add_argument("output", help="folder that a job has written")
    for command in (run, read):
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    for command in (run, read, roll_back):
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, not on a cluster",
        )
    return parser


def _print_table(args: argparse.Namespace) -> None:
    spark = get_session(args.local)
    if args.release:
        table = Releases(spark, args.output).table(
            args.table, None if args.release == "current" else int(args.release)
        )
    else:
        table = OutputFolder(spark, args.output).read(args.table)
    table.show(args.show)


def run_command(
    program: str, description: str, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    parser = _build_parser(program, description)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "read":
        _print_table(args)
        return
    if args.command == "roll-back":
        print(
            "Restored",
            ", ".join(OutputFolder(get_session(args.local), args.output).roll_back()),
        )
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see '{program} list'")
    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    defaults = {
        name: param.default
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, value in defaults.items():
            print(f"  --set {name}={json.dumps(value)}")
        return
    options = dict(args.set)
    if unknown_options := sorted(set(options) - set(defaults)):
        parser.error(
            f"{args.job} has no option {unknown_options[0]!r}; see '{program} describe {args.job}'"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    spark = get_session(args.local)
    if "output_dir" in parameters:
        result = job(spark, args.data_dir, args.output, **options)
    else:
        result = job(spark, args.data_dir, **options)
        if args.output:
            result = OutputFolder(spark, args.output).write(args.job, result)
    if args.show:
        result.show(args.show)
