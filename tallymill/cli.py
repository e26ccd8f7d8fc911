"""Run a report, a batch job or a stream."""

import datetime as dt
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence

from tallymill import commands
from tallymill.catalog import get_default_parameters, discover_queries
from tallymill.plans.cases.reports import STANDARD_FOCUS
from tallymill.plans.orders.sla import DEFAULT_SERVICE_LEVELS
from tallymill.session import start_session
from tallymill.sources.files import BATCH_BYTES, FILE_FORMATS, SAVE_MODES


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the session that `spark-submit` configured, or in a local one."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
            for parameter, default in get_default_parameters(query).items():
                print(f"    {parameter}, by default {default}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    options.run(start_session(), options)


def _build_parser() -> ArgumentParser:
    reads = ArgumentParser(add_help=False)
    reads.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="of the input; CSV has a header",
    )
    saves = ArgumentParser(add_help=False)
    saves.add_argument(
        "--mode", choices=SAVE_MODES, default="error", help="if the output exists"
    )
    delivers = ArgumentParser(add_help=False, parents=[saves])
    delivers.add_argument(
        "--output", help="write the result to this folder instead of showing it"
    )
    delivers.add_argument("--output-format", choices=FILE_FORMATS, default="parquet")
    delivers.add_argument("--rows", type=int, default=20, help="how many rows to show")
    multiline = ArgumentParser(add_help=False)
    multiline.add_argument(
        "--multiline", action="store_true", help="CSV cells may hold line breaks"
    )
    layout = ArgumentParser(add_help=False, parents=[reads, multiline])
    layout.add_argument("--delimiter", default=",", help="between CSV cells")
    layout.add_argument(
        "--header", action=BooleanOptionalAction, default=True, help="in each CSV file"
    )
    layout.add_argument(
        "--width", choices=["usual", "widest"], help="the columns without a header"
    )
    layout.add_argument(
        "--as-text", action="store_true", help="don't infer the types of CSV cells"
    )
    strict = ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict", action="store_true", help="stop at an unreadable time or count"
    )

    parser = ArgumentParser(prog="tallymill", description=__doc__)
    choices = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Callable, positional: str, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = choices.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for argument in positional.split():
            command.add_argument(argument)
        return command

    choices.add_parser("list", help="Name and describe all reports.")
    command = add(commands.report, "", delivers)
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    add(commands.sql, "path view statement", layout, delivers)
    add(commands.describe, "path", layout, delivers)
    add(commands.describe_csv, "csv_files", delivers).add_argument(
        "--delimiter", default=","
    )
    add(commands.word_count, "text_files", delivers).add_argument(
        "--per-file", action="store_true"
    )
    add(commands.check_zipcodes, "csv_files", delivers)

    command = add(commands.order_analysis, "raw_orders output", reads, strict)
    command.add_argument(
        "--run-at", type=dt.datetime.fromisoformat, help="in UTC; default: now"
    )
    command.add_argument(
        "--ship-days", type=int, default=DEFAULT_SERVICE_LEVELS.ship_days
    )
    command.add_argument(
        "--delivery-days", type=int, default=DEFAULT_SERVICE_LEVELS.delivery_days
    )
    add(commands.ingest_orders, "raw_orders output", reads)
    add(commands.update_orders, "raw_orders updates output", reads)
    add(commands.merge_orders, "raw_orders updates table", reads, delivers)
    add(commands.append_updates, "updates table", reads, delivers)
    add(commands.refresh_trend, "raw_orders updates table", reads, delivers)
    command = add(commands.case_analysis, "csv_files output", multiline, strict)
    command.add_argument(
        "--province", default=STANDARD_FOCUS.province, help="the focus province"
    )
    command.add_argument(
        "--above", type=int, default=STANDARD_FOCUS.above, help="its case threshold"
    )
    add(commands.transactions, "text_files output")
    add(commands.load_clubs, "clubs output", reads)
    add(commands.combined, "text_files clubs csv_files output", reads, multiline)
    add(commands.export_zipcodes, "csv_files output")
    add(commands.convert_people, "people output", reads, saves)
    add(commands.export_people, "people output", reads, saves).add_argument(
        "--separator", default="|"
    )

    command = add(commands.stream, "")
    command.add_argument("name", choices=commands.STREAMS)
    command.add_argument("source")
    command.add_argument("output")
    command.add_argument("--format", choices=[*FILE_FORMATS, "text"], default="parquet")
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--batch", type=int, default=BATCH_BYTES, help="most bytes read per batch"
    )
    add(commands.stream_result, "folder", delivers)
    return parser
