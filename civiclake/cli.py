"""Command-line interface: ``python -m civiclake <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from civiclake import catalog
from civiclake.inputs import load_offices, load_silver
from civiclake.jobs import bronze, dashboard, gold, history, medallion, silver
from civiclake.policy import DEFAULT_GOLD, DEFAULT_SILVER, DOCUMENTED_SILVER, GoldPolicy
from civiclake.session import build_session
from civiclake.sources.exports import MissingColumnsError, read_raw_offices
from civiclake.sources.tables import write_csv, write_table
from civiclake.streaming import counters, ingest, lifecycle, upserts

SILVER_POLICIES = {"default": DEFAULT_SILVER, "documented": DOCUMENTED_SILVER}

STREAMS = {
    "deliveries": ingest.load_deliveries,
    "resends": ingest.drop_resends,
    "intake": counters.count_intake,
    "sla-alerts": lifecycle.raise_sla_alerts,
    "status-changes": lifecycle.track_status_changes,
}
STREAMS_WITH_OFFICES = {
    "silver": upserts.maintain_silver,
    "monthly-kpis": upserts.maintain_monthly_kpis,
    "quality-log": counters.log_quality,
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV files from a landing folder into Bronze."""
    table = bronze.ingest_landing(spark, args.landing, args.bronze)
    table.ledger().groupBy("outcome").count().show()


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, validate and deduplicate raw requests into a Silver folder."""
    policy = replace(
        SILVER_POLICIES[args.policy], keep_extra_columns=args.keep_extra_columns
    )
    if args.bronze:
        offices = read_raw_offices(spark, args.input, args.offices_name)
        table = bronze.BronzeTable(spark, args.bronze)
        silver.publish_silver_with_lineage(table, offices, args.silver, policy)
    else:
        input_names = args.requests_name, args.offices_name
        silver.run_silver(spark, args.input, args.silver, policy, *input_names)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the monthly and lifetime measures from a Silver folder."""
    policy = GoldPolicy(
        sla_hours=args.sla_hours,
        count_voided=not args.without_voided,
        by_subcategory=args.by_subcategory,
        fold_other_statuses=args.fold_other_statuses,
    )
    gold.run_gold(spark, args.silver, args.gold, policy)
    if args.with_detail:
        gold.publish_detail(*silver.read_silver(spark, args.silver), args.gold, policy)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a new export into a store initialised from Silver, and refresh Gold with its existing policy."""
    requests, offices = silver.read_silver(spark, args.silver)
    store = history.open_store(requests, args.store)
    history.upsert(store, load_silver(spark, args.input, SILVER_POLICIES[args.policy]))
    gold.refresh_gold(store, offices, args.gold)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard panels for every saved view from a Gold folder."""
    views = spark.read.parquet(args.views)
    dashboard.refresh_panels(args.gold, views, args.output)
    if args.export:
        dashboard.export_views(gold.read_mart(spark, args.gold), views, args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Bronze, Silver and Gold for a date, resuming at the first unfinished stage."""
    medallion.MedallionRun(spark, args.input, args.lake, args.date, args.owner).run(
        args.stage
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    if args.job in STREAMS:
        job = STREAMS[args.job]
    elif args.offices:
        job = partial(
            STREAMS_WITH_OFFICES[args.job], offices=load_offices(spark, args.offices)
        )
    else:
        raise SystemExit(f"error: the {args.job} stream needs --offices")
    stream_df = spark.readStream.schema(spark.read.parquet(args.source).schema).parquet(
        args.source
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job(stream_df, args.output).trigger(**trigger).start().awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the listed reports, and write the result or show its first rows."""
    report_df = catalog.discover_reports()[args.name](spark, args.input)
    if args.output is None:
        report_df.show()
    elif args.csv:
        write_csv(report_df, f"{args.output}/{args.name}.csv")
    else:
        write_table(report_df, args.output, args.name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civiclake")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, *path_options: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser.add_argument

    add_command("ingest", _ingest, "landing", "bronze")

    add_argument = add_command("silver", _silver, "input", "silver")
    add_argument("--policy", choices=SILVER_POLICIES, default="default")
    add_argument(
        "--requests-name",
        default="raw_requests",
        help="file name without .csv or .parquet",
    )
    add_argument(
        "--offices-name",
        default="raw_offices",
        help="file name without .csv or .parquet",
    )
    add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="keep added columns in a map by name",
    )
    add_argument(
        "--bronze",
        metavar="PATH",
        help="take the requests from this Bronze folder instead",
    )

    add_argument = add_command("gold", _gold, "silver", "gold")
    add_argument("--sla-hours", type=float, default=DEFAULT_GOLD.sla_hours)
    add_argument("--without-voided", action="store_true")
    add_argument("--by-subcategory", action="store_true")
    add_argument("--fold-other-statuses", action="store_true")
    add_argument(
        "--with-detail", action="store_true", help="also write the row-level table"
    )

    add_argument = add_command("merge", _merge, "input", "silver", "store", "gold")
    add_argument(
        "--policy",
        choices=SILVER_POLICIES,
        default="default",
        help="how to clean the new export",
    )

    add_argument = add_command("dashboard", _dashboard, "gold", "views", "output")
    add_argument(
        "--export", action="store_true", help="also write each view's cells as CSV"
    )

    add_argument = add_command("run", _run, "input", "lake")
    add_argument("--date", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD")
    add_argument("--stage", choices=(*medallion.STAGES, "all"), default="all")
    add_argument("--owner", default=medallion.MedallionRun.owner)

    add_argument = add_command("stream", _stream, "source", "output")
    add_argument("job", choices=[*STREAMS, *STREAMS_WITH_OFFICES])
    add_argument("--offices", metavar="PATH", help="folder that holds raw_offices")
    add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running; without it, stop when caught up",
    )

    add_argument = add_command("report", _report, "input")
    add_argument("name", choices=catalog.discover_reports(), metavar="NAME")
    add_argument("--output", metavar="PATH")
    add_argument("--csv", action="store_true", help="store as CSV instead of Parquet")

    subparsers.add_parser("list", help="List the reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in sorted(catalog.discover_reports().items()):
            print(f"{name:32}{inspect.getdoc(report)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    try:
        args.action(build_session(f"civiclake-{args.command}"), args)
    except (FileNotFoundError, MissingColumnsError, gold.LayerMismatchError) as error:
        raise SystemExit(f"error: {error}") from error
