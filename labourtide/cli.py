"""The command line: one command per step of the refresh, and ``run`` for any job by name.

The exit status is 1 if a check fails, a release is blocked or a region is not found, so a scheduler can act.
"""

import argparse
import dataclasses
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from labourtide.jobs import (
    forecasts,
    ingest,
    marts,
    quality,
    rebuild,
    refresh,
    serving,
    study,
)
from labourtide.plans.serving import as_json, filter_by_region_name
from labourtide.registry import discover_jobs, parameters
from labourtide.session import create_session
from labourtide.settings import Settings
from labourtide.sources import files
from labourtide.sources.database import Database, DatabaseTables
from labourtide.sources.delimited import DUMP_LAYOUT, EXPORT_LAYOUT, feed_folder
from labourtide.sources.schemas import FEEDS, FORECAST, PANEL, SCORES
from labourtide.sources.warehouse import Warehouse

LAYOUTS = {"export": EXPORT_LAYOUT, "dump": DUMP_LAYOUT}

# A command returns False to report a failure.
Command = Callable[[SparkSession, Namespace, Settings], bool | None]


def _land(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Replace the raw tables with the CSV files in FILES/feed=<name>/."""
    if not any(files.exists(spark, feed_folder(args.files, feed)) for feed in FEEDS):
        raise FileNotFoundError(
            f"No feed=<name> folder in {args.files}; the raw tables are left as they are"
        )
    ingest.land_files(
        args.files, LAYOUTS[args.layout], Warehouse(spark, args.warehouse), settings
    )


def _marts(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Build the panel and the scores from the raw tables."""
    warehouse = Warehouse(spark, args.warehouse)
    marts.publish_marts(warehouse, warehouse, settings)


def _check(spark: SparkSession, args: Namespace, settings: Settings) -> bool:
    """Check the stored marts, panel or forecast, or the headers of the archived files."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.subject == "marts":
        verdict = quality.check_marts(warehouse)
    elif args.subject == "panel":
        verdict = quality.check_panel(
            Warehouse(spark, args.source or args.warehouse), warehouse, settings
        )
    elif args.subject == "headers":
        verdict = quality.check_headers(warehouse)
    else:
        verdict = quality.check_forecast(warehouse, settings)
    verdict.results.orderBy("passed").show(100, truncate=False)
    return verdict.passed


def _forecast(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Forecast every region from the stored panel."""
    forecasts.publish_forecast(Warehouse(spark, args.warehouse), settings)


def _refresh(spark: SparkSession, args: Namespace, settings: Settings) -> bool:
    """Run land, marts, check and forecast for each new FILES/release_date=<date>/."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.refresh_releases(args.files, warehouse, settings).orderBy(
        "release_date", ascending=False
    ).show()
    last = refresh.get_last_refresh(warehouse)
    return last is None or last.failed_tests == 0


def _study(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run the recovery study on the stored panel."""
    study.publish_study(Warehouse(spark, args.warehouse), settings).show(truncate=False)


def _publish(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Copy stored tables to the database that spark.labourtide.jdbc.url names."""
    database = Database.of_session(spark, allow_throwaway=False)
    serving.copy_to_database(Warehouse(spark, args.warehouse), database, args.tables)


def _rebuild(spark: SparkSession, args: Namespace, settings: Settings) -> bool:
    """Build and check the marts and the forecast in that database, from its raw tables and SOURCE's regions."""
    tables = DatabaseTables(spark, Database.of_session(spark, allow_throwaway=False))
    verdict = rebuild.rebuild_tables(tables, Warehouse(spark, args.source), settings)
    verdict.results.orderBy("passed").show(100, truncate=False)
    return verdict.passed


def _answer(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Answer the requests in SOURCE from the stored scores and forecast."""
    inputs = Warehouse(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.replace(
        "recovery_lookups", serving.answer_recovery_requests(inputs, warehouse)
    )
    warehouse.replace(
        "forecast_lookups", serving.answer_forecast_requests(inputs, warehouse)
    )


def _lookup(spark: SparkSession, args: Namespace, settings: Settings) -> bool:
    """Print one region's stored scores or forecast as JSON lines."""
    rows = filter_by_region_name(
        Warehouse(spark, args.warehouse).read(args.table), args.region
    )
    records = rows.orderBy(*rows.columns).select(as_json(*rows.columns)).collect()
    for (record,) in records:
        print(record)
    return bool(records)


def _run(spark: SparkSession, args: Namespace, settings: Settings) -> bool:
    """Run any job on the input tables in SOURCE and show the start of its result."""
    job = discover_jobs()[args.job]
    options = {"target": args.target, "settings": settings}
    result = job(
        spark,
        args.source,
        **{name: options[name] for name in parameters(job) if name in options},
    )
    if args.save_as:
        result = Warehouse(spark, args.target).store(args.save_as, result)
    result.show()
    return "passed" not in result.columns or result.filter("NOT passed").isEmpty()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="labourtide", description="Regional labour statistics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs that run accepts.").set_defaults(
        command=None
    )

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True)
        group = sub.add_argument_group("settings")
        for field in dataclasses.fields(Settings):
            option = "--" + field.name.replace("_", "-")
            group.add_argument(
                option,
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )
        return sub

    add(_land, "files", "warehouse").add_argument(
        "--layout", choices=LAYOUTS, default="export"
    )
    add(_marts, "warehouse")
    check = add(_check, "warehouse")
    check.add_argument("subject", choices=["marts", "panel", "forecast", "headers"])
    check.add_argument(
        "--source", help="folder of the table known_regions, if not the warehouse"
    )
    add(_forecast, "warehouse")
    add(_refresh, "files", "warehouse")
    add(_study, "warehouse")
    add(_publish, "warehouse").add_argument(
        "--tables", nargs="+", default=[PANEL, SCORES, FORECAST]
    )
    add(_rebuild, "source")
    add(_answer, "source", "warehouse")
    lookup = add(_lookup, "warehouse")
    lookup.add_argument("table", choices=[SCORES, FORECAST])
    lookup.add_argument("region")
    run = add(_run, "source", "target")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--save-as", metavar="TABLE", help="also store the result under the target"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return 0
    try:
        settings = Settings(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(Settings)
            }
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labourtide").setLevel(logging.INFO)
    return 1 if args.command(spark or create_session(), args, settings) is False else 0
