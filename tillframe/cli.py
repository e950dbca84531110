"""The command line. It uses the Spark session that ``spark-submit`` or the environment configures."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillframe import queries, schemas
from tillframe.plans import customers, rebuild, silver
from tillframe.plans.views import VIEWS, Views
from tillframe.settings import Settings
from tillframe.sources.warehouse import (
    MissingTableError,
    UnfinishedTableError,
    Warehouse,
)
from tillframe.streaming import basket_pairs, lines, running, tiers, uploads

STREAM_JOBS = {
    job.__name__: job
    for job in (
        uploads.load_workbooks,
        lines.clean_lines,
        lines.feed_quality,
        lines.monthly_sales,
        lines.daily_returns,
        lines.customer_activity,
        lines.tier_revenue,
        basket_pairs.count_pairs,
        tiers.follow_customers,
    )
}


def run(given: Namespace) -> None:
    """Build the warehouse from the workbooks, or run one stage of it."""
    rebuild.run(_create_warehouse(given), given.name, given.start_at)


def merge(given: Namespace) -> None:
    """Merge delivered batches of lines into the stored silver table, without duplicates."""
    warehouse = _create_warehouse(given)
    silver.merge_feed(
        warehouse, warehouse.spark.read.schema(schemas.FEED_LINE).parquet(given.feed)
    )


def refresh(given: Namespace) -> None:
    """Merge delivered lines all at once, and fold them and any earlier merges into the stored RFM values."""
    warehouse = _create_warehouse(given)
    customers.apply_delivery(
        warehouse, warehouse.spark.read.schema(schemas.FEED_LINE).parquet(given.feed)
    )


def backfill(given: Namespace) -> None:
    """Store the RFM scores as they stood at the start of each month in a range, keeping other months."""
    warehouse = _create_warehouse(given)
    customers.backfill_scores(
        warehouse, silver.read_clean_lines(warehouse), given.first, given.last
    )


def stream(given: Namespace) -> None:
    """Keep tables current from the Parquet files that land in a folder."""
    warehouse = _create_warehouse(given)
    job = STREAM_JOBS[given.name]
    spark = warehouse.spark
    schema = schemas.WORKBOOK if job is uploads.load_workbooks else schemas.FEED_LINE
    writers = job(warehouse, running.read_landing(spark, given.landing, schema))
    if given.every:
        running.start(spark, writers, processingTime=given.every)
        spark.streams.awaitAnyTermination()
    else:
        running.run_available_now(spark, writers)


def show(given: Namespace) -> None:
    """Show a view of the stored warehouse."""
    _write_or_show(
        VIEWS[given.name](Views(_create_warehouse(given), given.tier, given.min_lift)),
        given,
    )


def query(given: Namespace) -> None:
    """Run a ready-made analysis on a folder of source tables."""
    _write_or_show(
        queries.get_query_catalogue()[given.name](_get_spark_session(), given.source),
        given,
    )


def _get_spark_session() -> SparkSession:
    # A stream that runs for months would otherwise keep the checkpoints of every micro-batch.
    tidy = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    return SparkSession.getActiveSession() or tidy.appName("tillframe").getOrCreate()


def _create_warehouse(given: Namespace) -> Warehouse:
    settings = Settings.from_file(given.settings)
    return Warehouse(_get_spark_session(), settings)


def _write_or_show(result: DataFrame, given: Namespace) -> None:
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillframe",
        description="Customer, sales and basket analytics on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, kind: str = "", choices: Mapping[str, Callable] | None = None
    ) -> ArgumentParser:
        summaries = [
            f"  {name:<27}{choice.__doc__.splitlines()[0]}"
            for name, choice in (choices or {}).items()
        ]
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog="\n".join(summaries),
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=command)
        if choices:
            added.add_argument(
                "name", choices=choices, metavar=kind, help="one of those listed below"
            )
        if command is not query:
            added.add_argument(
                "--settings",
                required=True,
                help="TOML file with the folders and parameters",
            )
        if command in (show, query):
            added.add_argument(
                "--rows", type=int, default=50, help="how many rows to print"
            )
            added.add_argument(
                "--output",
                help="write all rows to this new Parquet folder instead of printing",
            )
        return added

    for_run = add(run, "stage", {**rebuild.STAGES, rebuild.ALL: rebuild.run_all})
    for_run.add_argument(
        "--start-at", choices=rebuild.REBUILD, help="with 'all': resume at this stage"
    )
    for command in (merge, refresh):
        add(command).add_argument(
            "--feed", required=True, help="Parquet table of delivered lines"
        )
    for_backfill = add(backfill)
    for end in ("first", "last"):
        for_backfill.add_argument(
            end, type=date.fromisoformat, help=f"the {end} snapshot, like 2011-03-01"
        )
    for_stream = add(stream, "job", STREAM_JOBS)
    for_stream.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    for_stream.add_argument(
        "--every",
        help="keep running at an interval like '1 minute'; otherwise catch up and stop",
    )
    for_show = add(show, "view", VIEWS)
    for_show.add_argument("--tier", default=Views.tier, help="the tier to drill into")
    for_show.add_argument(
        "--min-lift",
        type=float,
        default=Views.min_lift,
        help="the lift that rules must reach",
    )
    add(query, "query", queries.get_query_catalogue()).add_argument(
        "--source", required=True, help="folder of source tables"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillframe").setLevel(logging.INFO)
    try:
        given.command(given)
    except (MissingTableError, UnfinishedTableError) as error:
        raise SystemExit(f"tillframe: {error}") from error
