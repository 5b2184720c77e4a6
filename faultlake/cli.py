"""Load delivered sensor logs, keep the failure tables in order, and query them.

Folders that are not given are taken from FAULTLAKE_DATA_DIR, FAULTLAKE_LANDING_DIR and
FAULTLAKE_WAREHOUSE_DIR. The exit status is 1 if a job stops on its data, and 2 on wrong usage.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultlake.errors import DataError, SettingsError
from faultlake.functions.text import matches_glob
from faultlake.operators.search import search
from faultlake.plans import (
    assignments,
    bronze_loads,
    extracts,
    gold,
    reports,
    rollback,
    silver,
)
from faultlake.plans.loading import PREVIEW_ROWS
from faultlake.plans.medallion import STAGES, run_stages
from faultlake.quality import layers
from faultlake.registry import QUERIES, describe_query
from faultlake.session import build_session
from faultlake.settings import Settings
from faultlake.sources.deliveries import LOG
from faultlake.streaming.jobs import STREAMS

log = logging.getLogger(__name__)

_DIR_OPTION_HELP = {
    "data_dir": "landed deliveries and the bronze rows of earlier loads, as Parquet tables",
    "landing_dir": "deliveries as plain files, read in place of those in the data folder",
    "warehouse_dir": "where tables are written",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:34}{describe_query(name)}" for name in QUERIES))
        return 0
    if args.command == "schema":
        print(extracts.postgres_script())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faultlake").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    given = {
        name: getattr(args, name) for name in _DIR_OPTION_HELP if getattr(args, name)
    }
    settings = replace(Settings.from_environment(), **given)
    try:
        args.action(build_session(dict(args.conf)), settings, args)
    except SettingsError as error:
        parser.error(str(error))
    except DataError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def run(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Load the deliveries into bronze, then bring silver and gold up to date."""
    run_stages(
        settings.deliveries(spark), settings.warehouse(spark), args.stages, args.strict
    )


def restate(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Let delivered renames and regroupings take effect in bronze, silver and gold."""
    warehouse = settings.warehouse(spark)
    bronze_loads.merge_equipment(settings.deliveries(spark), warehouse)
    silver.restate_silver(warehouse)


def replay(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Release the quarantined errors whose sensor and equipment are known by now."""
    warehouse = settings.warehouse(spark)
    silver.replay_orphans(warehouse)
    gold.rebuild_gold(warehouse)


def backfill(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Fold late log lines into the closed months of silver."""
    warehouse = settings.warehouse(spark)
    silver.backfill_silver(settings.deliveries(spark), warehouse, args.closed_before)
    gold.rebuild_gold(warehouse)


def withdraw(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Take the logs of some delivery folders out of bronze, silver and gold again."""
    deliveries = settings.deliveries(spark)
    logs = deliveries.selected_files(LOG)
    wrong = logs.filter(matches_glob(logs["folder"], args.folders))
    rollback.roll_back_logs(deliveries, settings.warehouse(spark), wrong)


def history(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Rebuild the history of which equipment each sensor sat on."""
    assignments.rebuild_history(settings.deliveries(spark), settings.warehouse(spark))


def compact(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Merge the small files that appends leave, and the amendments of gold and the live tables."""
    settings.warehouse(spark).compact(stream.target for stream in STREAMS.values())


def reconcile(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Prove that bronze, silver and gold agree, day by day."""
    _write_or_show(
        layers.reconcile(settings.warehouse(spark)).orderBy("reading_date"), args
    )


def dashboard(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Publish the five dashboard reports."""
    _write_or_show(reports.publish_dashboard(settings.warehouse(spark)), args)


def report(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Show one dashboard report, optionally filtered by a search."""
    warehouse = settings.warehouse(spark)
    if args.labelled and args.name in reports.LABELS:
        rows = reports.labelled(args.name, warehouse.gold.read())
    else:
        rows = reports.REPORTS[args.name](
            warehouse.silver.read(), warehouse.gold.read()
        )
    _write_or_show(search(rows, dict(args.search), args.literal), args)


def sql(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run Spark SQL on the layers, as views named like gold_equipment_failures_summary."""
    settings.warehouse(spark).register_views()
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run one of the listed queries on the data folder."""
    _write_or_show(QUERIES[args.name](spark, settings.require("data_dir")), args)


def stream(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Keep a table current as logs are delivered or readings are stored."""
    STREAMS[args.name].job(spark, settings).start(args.every).awaitTermination()


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} has no equals sign")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="faultlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the queries and what they return.")
    commands.add_parser(
        "schema", help="Print the statements that set up a PostgreSQL database."
    )
    repeatable = {"action": "append", "type": _assignment, "default": []}

    def command(
        action: Callable[..., None], gives_rows: bool = False
    ) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        for name, meaning in _DIR_OPTION_HELP.items():
            own.add_argument(
                f"--{name.replace('_', '-')}", metavar="PATH", help=meaning
            )
        own.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
        )
        own.add_argument(
            "--quiet", action="store_true", help="log only what goes wrong"
        )
        if gives_rows:
            own.add_argument(
                "--rows", type=int, default=PREVIEW_ROWS, help="rows to show"
            )
            own.add_argument(
                "--output", metavar="PATH", help="write all rows to a new folder"
            )
        return own

    for action in (restate, replay, history, compact):
        command(action)
    for action in (reconcile, dashboard):
        command(action, gives_rows=True)
    command(backfill).add_argument(
        "closed_before", type=date.fromisoformat, help="first open day"
    )
    command(withdraw).add_argument("folders", help="their path, with * for any text")
    command(sql, gives_rows=True).add_argument("statement")
    command(query, gives_rows=True).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )

    options = command(run)
    options.add_argument("--stages", nargs="+", choices=STAGES, default=list(STAGES))
    options.add_argument(
        "--strict", action="store_true", help="stop on any fault of a delivery"
    )

    options = command(report, gives_rows=True)
    options.add_argument("name", choices=reports.REPORTS)
    options.add_argument(
        "--search", metavar="COLUMN=PATTERN", help="ignores case", **repeatable
    )
    options.add_argument(
        "--literal", action="store_true", help="take patterns as plain text"
    )
    options.add_argument(
        "--labelled", action="store_true", help="use the dashboard's headings"
    )

    options = command(stream)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep polling, like '1 minute'"
    )
    return parser
