"""Load, check and report on the tables of a chain of veterinary clinics.

The exit status is 1 if a job was refused, skipped a part or found records missing, and 2 for a
mistake in the command.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pawledger import schemas
from pawledger.days import DayRange, parse_day
from pawledger.jobs import facts, reminders, stock
from pawledger.jobs.bootstrap import bootstrap
from pawledger.jobs.changes import OPERATIONS, apply_change
from pawledger.jobs.daily_totals import refresh_totals
from pawledger.jobs.landing import land_responses, land_table
from pawledger.jobs.lines import load_lines
from pawledger.plans.audits import check_completeness, records_deleted_upstream
from pawledger.plans.catalog import discover_plans
from pawledger.plans.dashboards import business_dashboard, live_dashboard_data
from pawledger.plans.front_desk import (
    client_account_summaries,
    clinic_day_staffing,
    daily_briefing,
)
from pawledger.plans.payments import client_account_statements
from pawledger.plans.publishing import publish_reports
from pawledger.session import build_session
from pawledger.sources.adhoc_sql import run_sql
from pawledger.sources.json_files import serialize_rows_to_json, export_json, write_json
from pawledger.sources.partitioning import GRAIN_PREFIX_LENGTHS
from pawledger.sources.responses import read_response_files, read_saved_responses
from pawledger.sources.tables import ExportFolder
from pawledger.sources.warehouse import Warehouse, open_tables
from pawledger.streaming.daily_revenue import start_daily_revenue
from pawledger.streaming.hourly_arrivals import start_hourly_arrivals
from pawledger.streaming.push_delivery import start_push_delivery
from pawledger.streaming.runner import landing_stream
from pawledger.streaming.warehouse_load import start_warehouse_load

STREAMS = {
    "warehouse_load": (start_warehouse_load, [schemas.FEED_PAGES]),
    "daily_revenue": (start_daily_revenue, [schemas.FEED_PAGES]),
    "hourly_arrivals": (start_hourly_arrivals, [schemas.APPOINTMENTS]),
    "push_delivery": (
        start_push_delivery,
        [schemas.PUSH_REQUESTS, schemas.PUSH_REPLIES],
    ),
}

# How ``run`` reads a plan's parameter from text, by its annotation.
_PARAMETER_TYPES: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "bool": lambda text: json.loads(text.lower()),
    "date": parse_day,
    "datetime": datetime.fromisoformat,
    "DayRange": DayRange.parse,
    "Sequence[date]": lambda text: [parse_day(day) for day in text.split(",")],
    "Sequence[DayRange]": lambda text: [
        DayRange.parse(days) for days in text.split(",")
    ],
}


class Commands:
    """One method per command. Each prints its outcome and returns True if that needs attention."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.options.master)

    @property
    def folder(self) -> str:
        """Where to read: the warehouse once it exists, and otherwise the export."""
        root = self.options.warehouse
        data = self.options.data
        if root and Warehouse(self.spark, root).version:
            return root
        if not data:
            raise ValueError("Give --data, or --warehouse with an existing warehouse")
        return data

    @property
    def landing_folder(self) -> str:
        if not self.options.data:
            raise ValueError("Give --data, the folder in which the pages land")
        return self.options.data

    def warehouse(self) -> Warehouse:
        if not self.options.warehouse:
            raise ValueError("Give --warehouse, the folder to write the tables to")
        return Warehouse(
            self.spark, self.options.warehouse, self.options.data, self.options.grain
        )

    def land(self) -> None:
        """Add a folder of saved responses to the export's feed_pages, skipping those already there."""
        folder = self.landing_folder
        read = read_response_files if self.options.bare else read_saved_responses
        _print_json(
            **asdict(land_responses(read(self.spark, self.options.delivery), folder))
        )

    def adopt(self) -> None:
        """Land the feed_pages of another export by feed and day, so that loads open only their own days."""
        folder = self.landing_folder
        _print_json(
            **asdict(
                land_table(self.spark, self.options.source, folder, self.options.days)
            )
        )

    def publish(self) -> bool:
        """Catch up to today, then publish this month's dashboard and today's briefing at a fixed place."""
        publication = publish_reports(
            self.warehouse(), self.options.place, self.options.today
        )
        _print_json(**asdict(publication))
        return bool(publication.stock.refusal)

    def account(self) -> None:
        """Print one client's statement and latest account summary."""
        client = {"client_id": self.options.client}
        _print_rows(
            client_account_statements(self.spark, self.folder, **client).orderBy(
                "position"
            )
        )
        _print_rows(client_account_summaries(self.spark, self.folder, **client))

    def staffing(self) -> None:
        """Print one clinic's staff, bookings and availability for a day."""
        days = DayRange.on(self.options.day)
        _print_rows(
            clinic_day_staffing(
                self.spark, self.folder, days, self.options.clinic, with_document=True
            )
        )

    def nightly(self) -> bool:
        """Load up to today, replace the stock, and update the reminders and daily totals (the default)."""
        warehouse = self.warehouse()
        today = self.options.today
        load, refresh = facts.run_incremental_load(
            warehouse, today, self.options.lookback_days
        )
        refresh_totals(warehouse)
        reminders.load_reminders_incrementally(warehouse.with_pages_until(today))
        _print_json(load=asdict(load), stock=asdict(refresh))
        return bool(refresh.refusal)

    def range(self) -> None:
        """Load the pages that were requested for a range of days."""
        _print_json(
            load=asdict(
                facts.load_range(
                    self.warehouse(), DayRange(self.options.first, self.options.last)
                )
            )
        )

    def lines(self) -> None:
        """Bring the wide line table up to date from all invoice pages, or from those requested for some days."""
        load_lines(self.warehouse(), self.options.days)

    def totals(self) -> None:
        """Sum again the days that changed since the daily totals were last stored."""
        _print_json(
            refreshed=[table.name for table in refresh_totals(self.warehouse())]
        )

    def reminders(self) -> None:
        """Load the reminder pages requested up to today that have landed since the last run."""
        warehouse = self.warehouse().with_pages_until(self.options.today)
        if self.options.seed:
            reminders.seed_reminders(warehouse)
        _print_json(
            request_days_loaded=reminders.load_reminders_incrementally(warehouse)
        )

    def due(self) -> None:
        """Print the stored reminders that fall due in a range of days."""
        due = reminders.read_stored_reminders_due(
            self.warehouse(), DayRange(self.options.first, self.options.last)
        )
        _print_rows(due.orderBy("due_date", "reminder_id"))

    def deleted(self) -> bool:
        """Print the stored invoices and payments that the source no longer lists, changing nothing."""
        return _print_rows(records_deleted_upstream(self.spark, self.folder)) > 0

    def history(self) -> bool:
        """Fill an empty warehouse from a start day to today."""
        loads, refresh = facts.backfill(
            self.warehouse(), DayRange(self.options.start, self.options.today)
        )
        _print_json(chunks=[asdict(load) for load in loads], stock=asdict(refresh))
        return bool(refresh.refusal) or any(load.error for load in loads)

    def stock(self) -> bool:
        """Replace the stock with the newest snapshot."""
        refresh = stock.refresh_stock(self.warehouse(), self.options.allow_empty)
        _print_json(stock=asdict(refresh))
        return bool(refresh.refusal)

    def rekey(self) -> bool:
        """Rebuild the stock with one row per product and clinic."""
        refresh, collisions = stock.rekey_stock(self.warehouse())
        _print_json(
            stock=asdict(refresh),
            recovered=collisions.agg(F.sum("recovered")).first()[0] or 0,
        )
        return bool(refresh.refusal)

    def bootstrap(self) -> None:
        """Create the warehouse's tables from the export."""
        _print_json(created=[table.name for table in bootstrap(self.warehouse())])

    def change(self) -> None:
        """Update, delete or insert rows of a warehouse table in bulk."""
        table = schemas.get_table_by_name(self.options.table, schemas.WAREHOUSE_TABLES)
        where = expr(self.options.where) if self.options.where else None
        values = {column: expr(value) for column, value in self.options.set}
        _print_json(
            rows_affected=apply_change(
                self.warehouse(), table, self.options.operation, where, values
            )
        )

    def stream(self) -> None:
        """Apply the files that have landed since the last run; with --every, keep doing so."""
        warehouse = self.warehouse()
        if not isinstance(warehouse.source, ExportFolder):
            raise ValueError("Give --data, the folder in which the files land")
        start, inputs = STREAMS[self.options.name]
        landed = partial(
            landing_stream, self.spark, files_per_batch=self.options.files_per_batch
        )
        streams = (landed(table, warehouse.source.path(table)) for table in inputs)
        start(warehouse, *streams, every=self.options.every).awaitTermination()
        _print_json(last_batch=warehouse.last_batch(self.options.name))

    def superseded(self) -> None:
        """List the warehouse's folders that its current tables no longer use."""
        _print_json(folders=self.warehouse().superseded_folders())

    def check(self) -> bool:
        """Compare the source's declared counts with the stored rows, changing nothing."""
        completeness = check_completeness(open_tables(self.spark, self.folder))
        _print_rows(
            completeness.counts.filter(col("status") != "MATCHING").orderBy(
                "entity", "request_day"
            )
        )
        _print_json(verdict=completeness.verdict)
        return completeness.needs_backfill or bool(completeness.missing_columns)

    def sql(self) -> None:
        """Run a read statement in Spark SQL over the tables."""
        parameters = {
            name: _parse_json_or_text(value) for name, value in self.options.parameters
        }
        answer = run_sql(
            self.spark,
            self.folder,
            self.options.statement,
            parameters,
            self.options.limit,
        )
        _print_rows(answer.rows)
        _print_json(total_rows=answer.total_rows, seconds=round(answer.seconds, 3))

    def dashboard(self) -> None:
        """Write the business dashboard for a range as a JSON document."""
        days = DayRange(self.options.first, self.options.last)
        if self.options.load_if_empty:
            facts.ensure_loaded(self.warehouse(), days)
        business_dashboard(
            self.spark,
            self.folder,
            days,
            self.options.as_of or self.options.today,
            self.options.output,
        )

    def live(self) -> None:
        """Write a range's panels and appointments as a JSON document; by default today's."""
        days = DayRange(
            self.options.first or self.options.today,
            self.options.last or self.options.today,
        )
        if self.options.load:
            facts.load_range(self.warehouse(), days)
        live_dashboard_data(
            self.spark, self.folder, days, load_first=False, output=self.options.output
        )

    def briefing(self) -> None:
        """Write today's appointments and reminders as a JSON document."""
        daily_briefing(
            self.spark, self.folder, self.options.today, output=self.options.output
        )

    def run(self) -> None:
        """Run a plan by name, as of today, and print its first rows and their total, or export them all."""
        plan = discover_plans()[self.options.plan]
        today = {
            name: str(self.options.today)
            for name in ("today", "day", "as_of")
            if name in _get_plan_parameters(plan)
        }
        rows = plan(
            self.spark,
            self.folder,
            **parse_plan_arguments(plan, today | dict(self.options.parameters)),
        )
        if self.options.export:
            _print_json(exported=export_json(rows, self.options.export))
        elif self.options.write:
            _print_json(exported=write_json(rows, self.options.write))
        else:
            _print_rows(rows.limit(self.options.show))
            _print_json(total_rows=rows.count())

    def plans(self) -> None:
        """List the plans and their parameters."""
        for name, plan in sorted(discover_plans().items()):
            parameters = " ".join(
                f"{each.name}={each.default}"
                for each in _get_plan_parameters(plan).values()
            )
            print(f"{name} {parameters}\n    {inspect.getdoc(plan).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pawledger", description=__doc__)
    parser.add_argument(
        "--data", help="export folder with the landed pages and exported tables"
    )
    parser.add_argument("--warehouse", help="folder of the warehouse")
    parser.add_argument(
        "--grain",
        choices=GRAIN_PREFIX_LENGTHS,
        default="day",
        help="partition size of a new warehouse",
    )
    parser.add_argument("--today", type=_day, default=date.today(), metavar="DAY")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.set_defaults(command=Commands.nightly, lookback_days=0)
    subparsers = parser.add_subparsers(title="commands", metavar="COMMAND")

    def command(method: Callable) -> Callable:
        subparser = subparsers.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(command=method)
        return subparser.add_argument

    command(Commands.nightly)(
        "--lookback-days",
        type=int,
        default=0,
        help="also reload this many earlier days",
    )

    argument = command(Commands.land)
    argument("delivery", metavar="FOLDER")
    argument(
        "--bare",
        action="store_true",
        help="each file is just a body, and its path says what was requested",
    )

    argument = command(Commands.adopt)
    argument("source", metavar="EXPORT")
    argument("--days", type=DayRange.parse, metavar="FROM..TO")

    command(Commands.publish)("place", metavar="FOLDER")
    command(Commands.account)("client", metavar="CLIENT")

    argument = command(Commands.staffing)
    argument("clinic", metavar="CLINIC")
    argument("day", type=_day, metavar="DAY")

    for method in (Commands.range, Commands.due):
        argument = command(method)
        argument("first", type=_day, metavar="FROM")
        argument("last", type=_day, metavar="TO")

    command(Commands.lines)("--days", type=DayRange.parse, metavar="FROM..TO")
    command(Commands.reminders)(
        "--seed", action="store_true", help="first add those of the exported history"
    )

    command(Commands.history)("start", type=_day, metavar="START")
    command(Commands.stock)(
        "--allow-empty", action="store_true", help="accept a snapshot without records"
    )

    argument = command(Commands.change)
    argument("table")
    argument("operation", choices=OPERATIONS)
    argument("--where", metavar="CONDITION")
    argument(
        "--set", type=_pair, action="append", default=[], metavar="COLUMN=EXPRESSION"
    )

    argument = command(Commands.stream)
    argument("name", choices=STREAMS)
    argument("--every", metavar="INTERVAL", help="for example '5 minutes'")
    argument("--files-per-batch", type=int)

    argument = command(Commands.sql)
    argument("statement")
    argument("parameters", type=_pair, nargs="*", metavar="NAME=VALUE")
    argument("--limit", type=int, default=500)

    argument = command(Commands.dashboard)
    argument("first", type=_day, metavar="FROM")
    argument("last", type=_day, metavar="TO")
    argument("output")
    argument(
        "--as-of",
        type=_day,
        metavar="DAY",
        help="the last day of the compared periods; by default today",
    )
    argument(
        "--load-if-empty",
        action="store_true",
        help="first load the range if it has no invoice",
    )

    argument = command(Commands.live)
    argument("output")
    argument("--from", dest="first", type=_day, metavar="DAY")
    argument("--to", dest="last", type=_day, metavar="DAY")
    argument("--load", action="store_true", help="load the range first")

    command(Commands.briefing)("output")

    argument = command(Commands.run)
    argument("plan", choices=discover_plans(), metavar="PLAN")
    argument("parameters", type=_pair, nargs="*", metavar="NAME=VALUE")
    argument("--show", type=int, default=200, metavar="ROWS")
    argument(
        "--export",
        metavar="FOLDER",
        help="write all rows as the next edition in this folder",
    )
    argument(
        "--write",
        metavar="NEW_FOLDER",
        help="instead, write all rows straight into a new folder",
    )

    for method in (Commands.bootstrap, Commands.rekey, Commands.totals):
        command(method)
    for method in (
        Commands.check,
        Commands.deleted,
        Commands.superseded,
        Commands.plans,
    ):
        command(method)
    return parser


def parse_plan_arguments(plan: Callable, texts: dict[str, str]) -> dict[str, object]:
    """Typed arguments for a plan. Empty text stands for None where a parameter allows it."""
    parameters = _get_plan_parameters(plan)
    arguments = {}
    for name, text in texts.items():
        if name not in parameters:
            raise ValueError(f"{plan.__name__} has no parameter {name!r}")
        kind, optional, _ = parameters[name].annotation.partition(" | None")
        arguments[name] = (
            None if optional and not text else _PARAMETER_TYPES[kind](text)
        )
    return arguments


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pawledger").setLevel(logging.INFO)
    try:
        return 1 if options.command(Commands(options)) else 0
    except (ValueError, FileExistsError, AnalysisException) as error:
        print(f"pawledger: {error}", file=sys.stderr)
        return 2


def _get_plan_parameters(plan: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(plan).parameters.items())[2:])


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _print_json(**outcome: object) -> None:
    print(json.dumps(outcome, default=str))


def _print_rows(rows: DataFrame) -> int:
    printed = 0
    for printed, (line,) in enumerate(
        serialize_rows_to_json(rows).toLocalIterator(), 1
    ):
        print(line)
    return printed
