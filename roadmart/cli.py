"""Run the accident-data jobs. Paths may lie on any file system that Spark can reach."""

import logging
from argparse import ArgumentParser, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from roadmart import commands
from roadmart.catalog import QUERIES, get_query_summary
from roadmart.domain import LAST_YEAR
from roadmart.operators.checks import LayoutError
from roadmart.plans.dashboard.scope import Scope
from roadmart.plans.trusted.load import ContractViolation
from roadmart.session import session_builder

log = logging.getLogger("roadmart")

_MAX_DISPLAY_ROWS = 50

# Adds a command from its function and the layers that it uses, and returns the parser for its further arguments.
type AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if an input is absent or breaks the data contract."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder(f"roadmart {args.command}").getOrCreate()
    try:
        summary = args.action(spark, args)
    except (FileNotFoundError, ContractViolation, LayoutError) as error:
        log.error("%s", error)
        return 1
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roadmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(action: Callable, *layers: str, **options) -> ArgumentParser:
        command = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **options
        )
        command.set_defaults(action=action)
        if layers:
            command.add_argument(
                "--root",
                default="data",
                help="folder that holds the layers (default: data)",
            )
        for layer in layers:
            command.add_argument(f"--{layer}", help=f"default: <root>/{layer}")
        return command

    _add_stage_commands(add)
    _add_report_commands(add)
    _add_feed_commands(add)
    _add_model_commands(add)
    _add_utility_commands(add)
    return parser


def _add_stage_commands(add: AddCommand) -> None:
    run = add(commands.run, "raw", "trusted", "quarantine", "mart", "reports")
    reload = add(commands.reload, "raw", "trusted", "quarantine", "mart", "reports")
    ingest = add(commands.ingest, "raw", "reports")
    for command in (run, reload, ingest):
        command.add_argument(
            "archives", help="folder of ZIP files with the year in their names"
        )
        command.add_argument(
            "--date",
            type=date.fromisoformat,
            default=date.today(),
            help="date of the snapshot",
        )

    add(commands.transform, "raw", "trusted", "quarantine", "reports")

    mart = add(commands.mart, "trusted", "mart")
    mart.add_argument(
        "--cyclic-dates",
        action="store_true",
        help="deal rows out over the calendar, ignoring dates",
    )


def _add_report_commands(add: AddCommand) -> None:
    audit = add(commands.audit, "raw", "reports")
    audit.add_argument(
        "--snapshot", help="CSV file or folder (default: the newest snapshot)"
    )
    audit.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="later dates count as future",
    )

    add(commands.integrity, "mart")

    dashboard = add(commands.dashboard, "mart", "reports")
    dashboard.add_argument("--years", type=int, nargs="+", default=Scope.years)
    dashboard.add_argument("--regions", nargs="*")
    dashboard.add_argument(
        "--states", nargs="*", help="lower-case codes; they win over --regions"
    )
    dashboard.add_argument(
        "--region-table",
        help="Parquet table of uf and regiao (default: the official regions)",
    )

    reports = add(commands.reports, "mart", "reports")
    reports.add_argument(
        "--state",
        nargs=2,
        default=(),
        metavar=("CODE", "LABEL"),
        help="state to compare",
    )


def _add_feed_commands(add: AddCommand) -> None:
    gate = add(commands.gate, "trusted", "quarantine")
    revise = add(commands.revise, "trusted", "quarantine", "mart")
    history = add(commands.history, "trusted")
    for command in (gate, revise, history):
        command.add_argument("data_dir", help="folder that holds report_feed.parquet")
    history.add_argument("output", help="folder for the history")

    recall = add(commands.recall)
    recall.add_argument("history", help="folder of the history")
    recall.add_argument(
        "time", type=datetime.fromisoformat, help="in UTC, such as 2024-05-01T12:00"
    )
    recall.add_argument("output", help="new folder for the rows")

    stream = add(commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("data_dir", help="folder of input tables")
    stream.add_argument("output", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: until caught up)",
    )


def _add_model_commands(add: AddCommand) -> None:
    train = add(commands.train, "trusted")
    train.add_argument("model", help="folder for the model")
    train.add_argument(
        "--held-out-from",
        type=int,
        default=LAST_YEAR,
        help="first year that is not learnt from",
    )

    score = add(commands.score, "trusted", "reports")
    score.add_argument("model", help="folder of the model")


def _add_utility_commands(add: AddCommand) -> None:
    listing = "\n".join(f"  {name}: {get_query_summary(name)}" for name in QUERIES)
    query = add(
        commands.query,
        epilog=f"queries:\n{listing}",
        formatter_class=RawTextHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir", help="folder of input tables")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )

    compact = add(commands.compact)
    unused = add(commands.unused)
    for command in (compact, unused):
        command.add_argument("layer", help="folder of the layer")
    compact.add_argument("table", help="name of the table")
