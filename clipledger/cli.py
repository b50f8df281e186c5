"""Command-line interface with one subcommand per job and one for named queries."""

import argparse
import inspect
import logging
import os
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clipledger.functions.urls import DEFAULT_SITE, Site
from clipledger.jobs import (
    channels,
    compaction,
    exchange,
    ingest,
    refresh,
    reporting,
    responses,
    upkeep,
    watch,
)
from clipledger.jobs.withdrawal import withdraw_batches
from clipledger.plans.scratch import LOCAL_FOLDER_VARIABLE
from clipledger.queries import discover_queries
from clipledger.session import build_session
from clipledger.sources.catalog import CSV, PARQUET
from clipledger.sources.parquet import publish_version

JOBS = (
    refresh.bootstrap_catalog,
    refresh.refresh_catalog,
    ingest.ingest_videos,
    ingest.ingest_collections,
    ingest.ingest_videos_distinct,
    ingest.extend_raw_catalog,
    ingest.resume_ingest,
    ingest.screen_urls,
    ingest.plan_lookups,
    ingest.plan_next_requests,
    ingest.retire_processed_urls,
    reporting.catalog_report,
    reporting.report_changes,
    reporting.add_count_summaries,
    reporting.save_id_summary,
    reporting.screen_listed_ids,
    channels.refresh_channels,
    channels.upsert_channels,
    channels.update_channel_file,
    compaction.compact_catalog,
    compaction.compact_to_parquet,
    withdraw_batches,
    upkeep.dedup_videos,
    upkeep.validate_videos,
    upkeep.refresh_video_views,
    upkeep.purge_unavailable_videos,
    upkeep.repair_catalog,
    exchange.audit_catalog_files,
    exchange.import_catalog_files,
    exchange.export_catalog_csv,
    exchange.merge_files_into_catalog,
    exchange.migrate_raw_files,
    responses.load_responses,
    responses.log_fetch_errors,
    responses.plan_listing_restarts,
    responses.record_video_history,
    watch.watch_lookups,
    watch.watch_channel_profiles,
    watch.watch_catalog_folder,
    watch.watch_language_totals,
    watch.watch_error_rates,
    watch.watch_quota_outages,
    watch.watch_lookup_delay,
)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of tables."""
    return discover_queries()[name](spark, data_dir)


def _site(hosts: str) -> Site:
    return Site(*hosts.split(","))


def _add_subcommand(subparsers, job: Callable[..., DataFrame]) -> None:
    """Register a job as a subcommand. Required parameters become positional arguments and the rest become options."""
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.split("\n")[0],
        description=description,
    )
    argument_overrides = {
        "name": {"choices": sorted(discover_queries())},
        "file_format": {"choices": [CSV, PARQUET], "help": "default: %(default)s"},
        "max_stages": {"type": int},
        "site": {
            "type": _site,
            "help": f"host and short-link host; default: {DEFAULT_SITE.host},{DEFAULT_SITE.short_host}",
        },
    }
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        kwargs = argument_overrides.get(parameter.name, {})
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **kwargs)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **kwargs,
            )
    show_limit = 20 if job is query else 0
    subparser.add_argument(
        "--show",
        type=int,
        default=show_limit,
        metavar="ROWS",
        help="print this much of the result",
    )
    subparser.add_argument(
        "--save",
        metavar="TABLE",
        help="publish the result as the next version of this table",
    )
    subparser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="clipledger", description="Build, maintain and analyse a video catalog."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*JOBS, query):
        _add_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    show_limit = arguments.pop("show")
    output_table = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clipledger").setLevel(logging.INFO)
    os.environ.setdefault(LOCAL_FOLDER_VARIABLE, tempfile.gettempdir())

    result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if output_table:
        result = publish_version(result, output_table)
    if show_limit:
        result.show(show_limit, truncate=40)
