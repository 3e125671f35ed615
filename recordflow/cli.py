"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from recordflow.functions.times import utc_now
from recordflow.models import change, price, property_type, relisting, zones
from recordflow.plans import (
    backfill,
    cards,
    crawling,
    drills,
    exchange,
    geocoding,
    images,
    ingest,
    migrations,
    pages,
    publishing,
    runs,
    upkeep,
    versioning,
)
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.reports import (
    crawl,
    galleries,
    history,
    market,
    pins,
    places,
    prices,
    quality,
    sketches,
)
from recordflow.session import build_session
from recordflow.streaming import ingest as ingest_streams
from recordflow.streaming import listings, monitoring, watch

CLI_DESCRIPTION = "Ingest and analyse property-listing crawls."
JOBS: list[Callable[..., DataFrame | None]] = [
    crawling.crawl_live_site,
    crawling.crawl_and_ingest,
    crawling.ask_geocoder,
    crawling.geocode_fetch,
    ingest.ingest_run,
    drills.ingest_restart,
    drills.ingest_abort_log,
    backfill.area_backfill,
    backfill.area_backfill_spatial,
    backfill.pending_geocode,
    migrations.info,
    migrations.baseline,
    migrations.migrate,
    upkeep.store_log,
    upkeep.compact_store,
    upkeep.replaced_files,
    upkeep.stop_ingest,
    upkeep.close_ingest,
    exchange.export_history,
    exchange.import_history,
    exchange.history_wkt_exchange,
    exchange.export_boundaries,
    exchange.import_boundaries,
    exchange.boundary_geojson_exchange,
    pages.page_range_scan,
    pages.card_extract,
    pages.card_icon_values,
    pages.gallery_extract,
    cards.price_parse,
    cards.card_points,
    cards.card_rejects,
    cards.card_normalize,
    versioning.version_append,
    versioning.weekly_ingest_replay,
    versioning.record_classify,
    versioning.version_rebuild,
    geocoding.geocode_decode,
    geocoding.boundary_decode,
    geocoding.area_dims_upsert,
    geocoding.batch_geocode,
    geocoding.area_assign,
    images.asset_download_queue,
    images.image_validate,
    images.download_missing_images,
    images.asset_download_store,
    images.asset_register,
    images.asset_registry_dedup,
    runs.close_runs,
    runs.run_history_append,
    publishing.current_listings_merge,
    publishing.current_catalog,
    publishing.history_compaction,
    watch.watch,
    watch.watch_pages,
    ingest_streams.stream_ingest,
    ingest_streams.stream_asset_register,
    ingest_streams.stream_area_dims,
    listings.stream_versions,
    listings.stream_price_drops,
    monitoring.stream_area_activity,
    monitoring.stream_crawl_sessions,
    monitoring.stream_download_match,
    history.latest_versions,
    history.listings_as_of,
    history.version_intervals,
    history.version_field_changes,
    history.price_changes,
    history.version_reverts,
    history.untracked_drift,
    history.asset_version_as_of,
    market.listing_spells,
    market.listing_survival,
    market.delisted_listings,
    market.weekly_turnover,
    market.duplicate_listings,
    market.property_clusters,
    prices.area_price_rollup,
    prices.monthly_price_index,
    prices.price_outliers,
    prices.rental_yield,
    places.nearby_comparables,
    places.locality_density,
    places.locality_neighbours,
    places.locality_price_fill,
    places.listing_hotspots,
    pins.suspect_pins,
    pins.geocoder_agreement,
    galleries.gallery_changes,
    galleries.stale_assets,
    galleries.asset_path_reconcile,
    galleries.duplicate_images,
    quality.key_audit,
    quality.orphan_keys,
    quality.history_audit,
    quality.area_name_conflicts,
    quality.area_code_check,
    crawl.page_coverage,
    crawl.extraction_health,
    crawl.stage_funnel,
    crawl.reject_summary,
    crawl.delivery_lag,
    crawl.asset_failed_downloads,
    crawl.run_anomalies,
    sketches.approx_listing_reach,
    sketches.approx_price_quantiles,
    sketches.approx_frequent_assets,
    sketches.approx_known_assets,
    price.price_model,
    property_type.property_type_model,
    change.change_forecast,
    zones.market_zones,
    relisting.relisting_match,
]

_ARGUMENT_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        arg_type = hints[name]
        if isinstance(arg_type, UnionType):
            (arg_type,) = set(get_args(arg_type)) - {NoneType}
        option = f"--{name.replace('_', '-')}"
        if arg_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif arg_type in _ARGUMENT_CONVERTERS and parameter.default is parameter.empty:
            parser.add_argument(name, type=_ARGUMENT_CONVERTERS[arg_type])
        elif parameter.default is DEFAULT_RUN_TIME:
            parser.add_argument(
                option,
                type=_ARGUMENT_CONVERTERS[arg_type],
                default=utc_now(),
                help="default: now (UTC)",
            )
        elif arg_type in _ARGUMENT_CONVERTERS:
            parser.add_argument(
                option,
                type=_ARGUMENT_CONVERTERS[arg_type],
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(
    jobs: Sequence[Callable] = JOBS, purpose: str = CLI_DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recordflow", description=purpose)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="DIR",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="else print so many rows of it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    purpose: str = CLI_DESCRIPTION,
) -> None:
    options = vars(build_parser(jobs, purpose).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("recordflow").setLevel(options.pop("log_level"))
    if "run_time" in options:
        print(
            f"This run is known by the run time {options['run_time'].isoformat()}; give it to resume.",
            flush=True,
        )
    result = job(build_session(), **options)
    if result is not None and result_dir:
        result.write.parquet(result_dir)
    elif result is not None:
        result.show(num_rows, truncate=40)
