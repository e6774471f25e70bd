"""Command-line interface to list or run entry points and to show a stored table or its folders."""

import argparse
import inspect
from collections.abc import Sequence

from platewise.parameters import get_parameter_defaults, parse_parameters
from platewise.registry import discover_entry_points
from platewise.session import build_session
from platewise.sources.schemas import SchemaError
from platewise.sources.stored import StoredTable, read_stored_table, store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "list":
            _list_entry_points()
        elif args.command == "run":
            _run_entry_point(parser, args)
        elif args.command == "folders":
            _print_folders(args)
        else:
            spark = build_session(local_cores=args.local_cores)
            read_stored_table(spark, args.output, args.table).show(
                args.rows, truncate=False
            )
    except (FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list_entry_points() -> None:
    for name, entry_point in discover_entry_points().items():
        parameters = ", ".join(get_parameter_defaults(entry_point))
        print(
            f"{name:34}{inspect.getdoc(entry_point).splitlines()[0]}"
            + (f" [{parameters}]" if parameters else "")
        )


def _print_folders(args: argparse.Namespace) -> None:
    table = StoredTable(
        build_session(local_cores=args.local_cores), f"{args.output}/{args.table}"
    )
    if not table.version():
        raise FileNotFoundError(f"No table has been stored at {table.path}")
    for status, folders in (
        ("current", table.current_folders()),
        ("superseded", table.superseded_folders()),
    ):
        for folder in folders:
            print(f"{status}\t{folder}")


def _run_entry_point(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    entry_point = discover_entry_points().get(args.name)
    if entry_point is None:
        parser.error(f"{args.name} is not an entry point; see the list command")
    parameters = inspect.signature(entry_point).parameters
    if args.every and "every" not in parameters:
        parser.error(f"{args.name} is not a stream, so --every does not apply")
    try:
        kwargs = parse_parameters(entry_point, args.set) | {
            "output_dir": args.output,
            "every": args.every,
        }
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"platewise {args.name}", args.local_cores)
    result_df = entry_point(
        spark,
        args.input,
        **{name: value for name, value in kwargs.items() if name in parameters},
    )
    if args.output and "output_dir" not in parameters:
        result_df = store(result_df, args.output, args.name)
    result_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    common_parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )

    parser = argparse.ArgumentParser(
        prog="platewise", description="Order, loyalty and delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries, jobs, streams and models")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one of them"
    )
    run_parser.add_argument("name")
    run_parser.add_argument(
        "--input",
        required=True,
        help="the folder holding the input tables, or several with commas",
    )
    run_parser.add_argument("--output", help="the folder in which to store results")
    run_parser.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as tariff.pay_per_km=0.35",
    )

    for name, help_text in ("show", "print a stored table"), (
        "folders",
        "list its current and superseded folders",
    ):
        subparser = subparsers.add_parser(name, parents=[common_parser], help=help_text)
        subparser.add_argument("table")
        subparser.add_argument(
            "--output", required=True, help="the folder in which it was stored"
        )
    return parser
