"""Scheduled ingest of page snapshots into listing versions, area dimensions, the image registry and run history."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode, struct, to_json

from recordflow.functions.times import timestamp_literal, utc_now
from recordflow.operators import versions
from recordflow.operators.areas import with_first_request_order
from recordflow.operators.assets import gallery_visits
from recordflow.operators.cards import normalize_cards, drop_fatal_rejects
from recordflow.operators.extraction import extract_cards, latest_galleries
from recordflow.operators.rejects import accepted, rejected
from recordflow.operators.runs import ABANDONED, FINISHED, SHUTDOWN
from recordflow.operators.skew import salted_join, prefilter_by_batch_keys
from recordflow.plans.geocoding import area_changes, read_latest_responses
from recordflow.plans.heads import read_latest_versions
from recordflow.plans.images import build_registry_changes
from recordflow.plans.schedule import DEFAULT_RUN_TIME
from recordflow.schemas import CARD_ORDER, STORED_TABLES
from recordflow.sources import files
from recordflow.sources.store import Changes, Store, Written
from recordflow.sources.tables import (
    in_page_range,
    input_signature,
    open_store,
    read_documents,
    read_table,
)
from recordflow.sources.workspace import materialize, materialize_all, run_concurrently

logger = logging.getLogger(__name__)

DEFAULT_JOB = "site_crawl"
STAGES = ("cards", "versions", "areas", "images", "log")

_FEEDS = ("search_pages", "detail_pages", "geocode_responses", "asset_fetches")
_RUN_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"
_DETAIL_COLUMNS = {
    "listing_version": "price",
    "listing_asset": "asset_path",
    "run_history": "items_ok",
    "region_dim": "region_name",
    "district_dim": "district_name",
    "locality_dim": "locality_name",
}


@dataclass(frozen=True)
class CrawlLookups:
    """A crawl's lookup tables: geocoder responses by point, galleries by URL and successfully fetched image URLs."""

    answers: DataFrame
    galleries: DataFrame
    downloaded: DataFrame

    @classmethod
    def read(
        cls, data_dir: str, store: Store, cards: DataFrame | None = None
    ) -> "CrawlLookups":
        """Read the lookups from ``data_dir``. For a small batch of ``cards``, parse only their detail pages."""
        spark = store.spark
        detail_pages = read_documents(spark, data_dir, "detail_pages")
        if cards is not None:
            detail_pages = prefilter_by_batch_keys(
                cards.selectExpr("detail_url AS url"), detail_pages, "url"
            )
        return cls(
            read_latest_responses(spark, data_dir, store.read("locality_dim")),
            latest_galleries(detail_pages),
            read_table(spark, data_dir, "asset_fetches")
            .filter("fetched_ok")
            .select("asset_url")
            .distinct(),
        )

    def materialized(self) -> "CrawlLookups":
        """Return materialized lookups that can be reused across batches without reparsing."""
        return CrawlLookups(
            *materialize_all(self.answers, self.galleries, self.downloaded)
        )


@dataclass(frozen=True)
class IngestRun:
    """The stages of a single ingest run, identified by job name and run time."""

    store: Store
    job_name: str = DEFAULT_JOB
    run_time: datetime = DEFAULT_RUN_TIME

    def step(self, name: str = "") -> str:
        return f"ingest/{self.job_name}/{self.run_time:{_RUN_TIME_FORMAT}}/{name}"

    def has_done(self, name: str) -> bool:
        return self.step(name) in self.store.steps

    def written(self, table: str) -> DataFrame:
        """Return the rows that this run has added to a table so far."""
        return self.store.written_by(self.step(), table)

    def begin(self, signature: str | None = None) -> None:
        """Record the initial start time and input ``signature``, and log the job's unfinished runs as abandoned."""

        def start() -> Changes:
            for run in self._open_runs():
                run.finish(ABANDONED)
            return Changes(
                append={"run_items": Written([], "items_ok bigint")},
                facts={"began": utc_now().isoformat()},
            )

        self.store.once(self.step("begin"), start, signature)

    def _open_runs(self) -> list["IngestRun"]:
        begin_steps = (
            step.rsplit("/", 2) for step in self.store.steps if step.endswith("/begin")
        )
        run_times = (
            time for job, time, _ in begin_steps if job == f"ingest/{self.job_name}"
        )
        runs = (
            IngestRun(
                self.store, self.job_name, datetime.strptime(time, _RUN_TIME_FORMAT)
            )
            for time in run_times
        )
        return [run for run in runs if not run.has_done("log")]

    def tell_to_stop(self) -> None:
        """Create a stop marker so the run shuts down before its next stage. Can be called from any process."""
        files.make_folder(self.store.spark, f"{self.store.root}/_stop/{self.step()}")

    def was_told_to_stop(self) -> bool:
        return files.exists(self.store.spark, f"{self.store.root}/_stop/{self.step()}")

    def version_changes(self, cards: DataFrame) -> Changes:
        """Build a new version for each valid card that changes its listing. Rejected cards go to ``card_rejects``."""
        history = self.store.read("listing_version")
        new_versions = versions.build_new_versions(
            accepted(cards),
            CARD_ORDER,
            read_latest_versions(self.store),
            timestamp_literal(self.run_time),
        )
        added = self.store.write("listing_version", new_versions)
        validated = versions.reject_version_overflow(
            cards, CARD_ORDER, history, added.read(self.store.spark)
        )
        rejects = rejected(
            validated, "ingest", "snapshot_id", "listing_id", "page_no", "card_pos"
        )
        return Changes(append={"listing_version": added, "card_rejects": rejects})

    def area_changes(self, cards: DataFrame, lookups: CrawlLookups) -> Changes:
        """Build area dimension changes from the geocoder response for each card's point, in card order."""
        return area_changes(
            self.store,
            with_first_request_order(
                drop_fatal_rejects(cards), lookups.answers, CARD_ORDER
            ),
            CARD_ORDER,
        )

    def image_changes(self, cards: DataFrame, lookups: CrawlLookups) -> Changes:
        """Build changes that register the cards' downloaded gallery images and count the cards with a gallery."""
        visits = materialize(
            gallery_visits(drop_fatal_rejects(cards), lookups.galleries)
        )
        images = visits.select(
            "listing_id",
            "first.*",
            posexplode("asset_urls").alias("asset_pos", "asset_url"),
        )
        downloaded = salted_join(images, lookups.downloaded, ["asset_url"], "left_semi")
        registry_changes = build_registry_changes(
            self.store,
            downloaded,
            [*CARD_ORDER, "asset_pos"],
            self.run_time,
            like=images,
        )
        return registry_changes | Changes(
            append={"run_items": visits.agg(F.sum("cards").alias("items_ok"))}
        )

    def finish(self, reason: str = FINISHED) -> None:
        """Append the run to ``run_history`` with the job's next run number."""
        self.store.once(
            self.step("log"),
            lambda: Changes(append={"run_history": self._history_row(reason)}),
        )
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "run logged: %s",
                self.written("run_history").select(to_json(struct("*"))).first()[0],
            )

    def _history_row(self, reason: str) -> DataFrame:
        last_commit_at = max(
            entry["committed_at"]
            for entry in self.store.log
            if entry["step"].startswith(self.step())
        )
        ended_at = (
            datetime.fromisoformat(last_commit_at) if reason == ABANDONED else utc_now()
        )
        elapsed = ended_at - datetime.fromisoformat(
            self.store.steps[self.step("begin")]["began"]
        )
        item_count = self.written("run_items").agg(F.sum("items_ok")).scalar()
        previous_runs = self.store.read("run_history").filter(
            col("job_name") == self.job_name
        )
        return previous_runs.agg(
            coalesce(F.max("run_no") + 1, lit(1)).alias("run_no")
        ).withColumns(
            {
                "job_name": lit(self.job_name),
                "items_ok": coalesce(item_count, lit(0)),
                "files_ok": self.written("listing_asset").agg(count("*")).scalar(),
                "finish_reason": lit(reason),
                "started_at": timestamp_literal(self.run_time),
                "finished_at": timestamp_literal(self.run_time + elapsed),
            }
        )

    def added_rows(self) -> DataFrame:
        """Return the table name, key and detail value of each row that this run added to the six stored tables."""
        tables = [
            self.written(table).selectExpr(
                f"'{table}' AS table_name",
                f"concat_ws('|', {', '.join(f'string({column})' for column in STORED_TABLES[table].key)}) AS row_key",
                f"string({detail}) AS detail",
            )
            for table, detail in _DETAIL_COLUMNS.items()
        ]
        return reduce(DataFrame.unionByName, tables)


def typed_cards(pages: DataFrame) -> DataFrame:
    """Extract and deduplicate the pages' cards, cast their fields and flag invalid cards with a reject reason."""
    cards = extract_cards(
        pages.select("run_id", "observed_at", "page_no", "snapshot_id", "html")
    )
    return normalize_cards(cards.distinct())


def run_stages(
    run: IngestRun,
    data_dir: str,
    filter_pages: Callable[[DataFrame], DataFrame] = lambda pages: pages,
    last_stage: str = "log",
    after_stage: Callable[[str], None] = lambda stage: None,
) -> None:
    """Run the uncommitted stages through ``last_stage``, calling ``after_stage`` after each one except 'log'.

    If a stop was requested, the run commits no further stages and is logged as shut down.
    """
    store, stage_changes = run.store, {}
    pending_stages = [
        stage
        for stage in STAGES[: STAGES.index(last_stage) + 1]
        if not run.has_done(stage)
    ]
    if not pending_stages or run.has_done("log"):
        return
    run.begin()
    for stage in pending_stages:
        if stage == "log" or run.was_told_to_stop():
            run.finish(FINISHED if stage == "log" else SHUTDOWN)
            return
        if stage == "cards":
            pages = filter_pages(read_documents(store.spark, data_dir, "search_pages"))
            stage_changes[stage] = Changes(append={"parsed_cards": typed_cards(pages)})
        elif stage not in stage_changes:
            stage_changes |= _prepare_card_stages(run, data_dir, pending_stages)
        store.commit(run.step(stage), stage_changes[stage])
        after_stage(stage)


def _prepare_card_stages(
    run: IngestRun, data_dir: str, pending_stages: list[str]
) -> dict[str, Changes]:
    """Prepare the card-based stages concurrently. They write different tables, so only their commits are sequential."""
    store = run.store
    cards = run.written("parsed_cards")
    lookups = (
        CrawlLookups.read(data_dir, store, cards)
        if {"areas", "images"} & set(pending_stages)
        else None
    )
    writers = {
        "versions": lambda: store.write_all(run.version_changes(cards)),
        "areas": lambda: store.write_all(run.area_changes(cards, lookups)),
        "images": lambda: store.write_all(run.image_changes(cards, lookups)),
    }
    stages = [stage for stage in pending_stages if stage in writers]
    return dict(
        zip(
            stages,
            run_concurrently(store.spark, *map(writers.get, stages)),
            strict=True,
        )
    )


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    job_name: str = DEFAULT_JOB,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_page: int | None = None,
    end_page: int | None = None,
) -> DataFrame:
    """Ingest the pages in ``data_dir`` with ``first_page <= page_no < end_page`` into the store in ``out_dir``.

    Cards are processed in observation order. Only valid cards can add a version. Any card without
    a fatal validation error contributes its point's geocoder response to the dimensions and its
    downloaded gallery images to the registry. Invalid cards go to ``card_rejects``, and the run is
    logged last. Rerunning with the same job name and run time resumes after the last committed
    stage, or raises ``InputChangedError`` if the feeds or page range have changed. Any other
    unfinished run of the job is first logged as abandoned. Returns the rows added by this run.
    """
    run = IngestRun(
        open_store(spark, data_dir, out_dir, *STORED_TABLES), job_name, run_time
    )
    run.begin(
        f"{input_signature(spark, data_dir, *_FEEDS)}, pages {first_page} to {end_page}"
    )
    run_stages(
        run, data_dir, partial(in_page_range, first_page=first_page, end_page=end_page)
    )
    return run.added_rows()
