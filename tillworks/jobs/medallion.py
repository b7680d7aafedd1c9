"""Medallion layer refresh and the end-to-end job that lands, refreshes and validates the data."""

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame

from tillworks.feeds import FEEDS, Feed, FeedReader
from tillworks.jobs.gold_layer import GoldStep, gold_table
from tillworks.jobs.maintenance import (
    AUTO_COMPACT_MIN_FILES_SAVED,
    TARGET_FILE_BYTES,
    compact,
    count_data_files,
)
from tillworks.jobs.run_log import RunLog, run_log_table
from tillworks.jobs.validation import validate
from tillworks.plans.gold_views import STAGES, VIEWS
from tillworks.plans.shop import Shop
from tillworks.plans.silver import CLEANING_SPECS
from tillworks.session import run_concurrently
from tillworks.sources.landing import LandingZone
from tillworks.storage.buckets import BucketableTable
from tillworks.storage.keyed import RebuildableTable, loads_of
from tillworks.storage.loads import LoadTable
from tillworks.storage.tables import Table
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.layers import FeedStreams, FeedTables


class Medallion:
    """Manages a warehouse's bronze, silver and gold tables, which must always be loaded from the same source.

    Each refresh ends by compacting tables where doing so saves at least ``min_files_saved`` files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        target_file_bytes: int = TARGET_FILE_BYTES,
        min_files_saved: int = AUTO_COMPACT_MIN_FILES_SAVED,
    ):
        self.warehouse = warehouse
        self.feeds = {spec.feed: FeedTables(warehouse, spec) for spec in CLEANING_SPECS}
        self.gold = {name: gold_table(warehouse, name) for name in VIEWS}
        self._compact = partial(
            compact,
            target_file_bytes=target_file_bytes,
            min_files_saved=min_files_saved,
        )

    def refresh(
        self,
        streams: FeedStreams,
        full_refresh: bool = False,
        only: Collection[Feed] = FEEDS,
        skip_gold: bool = False,
    ) -> None:
        """Ingest new records from each feed's stream into bronze and silver, then update the affected gold rows.

        A full refresh first resets the data, ingested-file tracking and deduplication state of the feeds in ``only``,
        and rebuilds their dependent gold tables. Other feeds are unchanged, and a gold table is skipped until all its
        input feeds have been refreshed at least once. ``skip_gold`` defers gold updates to a later run.
        """
        if full_refresh:
            for feed in only:
                self.feeds[feed] = FeedTables(
                    self.warehouse, self.feeds[feed].cleaning, start_over=True
                )
        with RunLog(self.warehouse) as log:
            self._each(partial(self._ingest, log, streams), only)
            if not skip_gold:
                self._publish_gold(log, VIEWS, rebuild=False)
            log.add_file_counts(self.compact())

    def refresh_silver(self, reader: FeedReader) -> None:
        """Refresh only the silver layer from streams of externally stored bronze records."""
        flows = [
            (flow, feed) for feed, tables in self.feeds.items() for flow in tables.flows
        ]
        run_concurrently(
            self.warehouse.spark,
            [partial(flow.follow_stream, reader(feed)) for flow, feed in flows],
        )

    def refresh_gold(
        self, only: Collection[str] = tuple(VIEWS), rebuild: bool = False
    ) -> None:
        """Refresh gold tables from the stored silver tables. Set ``rebuild`` to force a full recompute."""
        with RunLog(self.warehouse) as log:
            self._publish_gold(log, only, rebuild)

    def stored_tables(self) -> dict[str, LoadTable | RebuildableTable]:
        """Return the existing tables of all layers and the run log, keyed by name."""
        bronze = [tables.bronze for tables in self.feeds.values()]
        silver = [flow.table for tables in self.feeds.values() for flow in tables.flows]
        tables = (*bronze, *silver, *self.gold.values(), run_log_table(self.warehouse))
        return {table.name: table for table in tables if table.exists()}

    def attach(self) -> None:
        """Register any stored tables that are missing from the catalog."""
        self._each(Table.attach, self.stored_tables().values())

    def shop(self) -> Shop:
        """Return a ``Shop`` for reporting on the stored tables. Stale gold tables are recomputed on read."""
        readers = {
            name: table.read
            for name, table in self.stored_tables().items()
            if not self._is_stale(name)
        }
        return Shop(lambda feed: self.feeds[feed].bronze.read(), readers)

    def bronze_stream(self, feed: Feed) -> DataFrame:
        """Return a stream of a feed's bronze records for downstream jobs that apply their own rules."""
        tables = self.feeds[feed]
        return tables.erased.other_records(
            tables.bronze.stream().drop(*tables.promoted_fields())
        )

    def follower_home(self, warehouse: Warehouse, *feeds: Feed) -> Warehouse:
        """Return the sub-warehouse in which downstream jobs consuming these feeds store their tables.

        A full refresh of any of the feeds moves those jobs to new, empty tables to avoid double counting the
        rebuilt rows. New jobs cannot start there once any of the feeds' loads have expired.
        """
        generation = sum(self.feeds[feed].generation for feed in feeds)
        feed_names = "-".join(feed.name for feed in feeds)
        job_warehouse = warehouse.within(
            warehouse.root / "followers" / feed_names / f"generation={generation}"
        )
        sources = (
            table
            for feed in feeds
            for table in (self.feeds[feed].bronze, self.feeds[feed].silver)
        )
        job_warehouse.expired_sources = [
            table.name for table in sources if table.has_expired_loads()
        ]
        return job_warehouse

    def compact(self) -> dict[str, tuple[int, int]]:
        """Compact small files and bucket large tables. Return each table's file counts before and after."""

        def optimize_table(
            table: LoadTable | RebuildableTable,
        ) -> tuple[str, tuple[int, int]]:
            load_table = loads_of(table)
            files_before = count_data_files(load_table)
            if isinstance(load_table, BucketableTable):
                load_table.bucket_if_due()
            # Merge tables compact their own change logs.
            if load_table is table:
                self._compact(table)
            return table.name, (files_before, count_data_files(load_table))

        return dict(self._each(optimize_table, self.stored_tables().values()))

    def _ingest(self, log: RunLog, streams: FeedStreams, feed: Feed) -> None:
        tables = self.feeds[feed]
        log.step(tables.bronze, [], partial(tables.fill_bronze, streams))
        run_flow = tables.fill_from_bronze
        self._each(
            lambda flow: log.step(flow.table, [tables.bronze], partial(run_flow, flow)),
            tables.flows,
        )

    def _publish_gold(self, log: RunLog, only: Collection[str], rebuild: bool) -> None:
        def refresh_table(name: str) -> None:
            step = self._gold_step(name)
            if step.is_current and not rebuild:
                step.table.publish()
                log.step(step.table, step.sources, None)
            elif step.has_inputs:
                log.step(
                    step.table, step.sources, step.rebuild if rebuild else step.update
                )

        for stage in STAGES:
            self._each(
                refresh_table, [view.table for view in stage if view.table in only]
            )

    def _gold_step(self, name: str) -> GoldStep:
        return GoldStep(
            name,
            {tables.silver.name: tables.silver for tables in self.feeds.values()}
            | self.gold,
        )

    def _is_stale(self, name: str) -> bool:
        return name in VIEWS and (
            not self._gold_step(name).is_current
            or any(map(self._is_stale, VIEWS[name].inputs))
        )

    def _each(self, func: Callable, items: Iterable) -> list:
        return run_concurrently(
            self.warehouse.spark, [partial(func, item) for item in items]
        )


def land_feeds(landing: LandingZone, read_feed: FeedReader) -> None:
    """Write any new batches from the four feeds to the landing zone."""
    run_concurrently(
        landing.spark, [partial(landing.land, feed, read_feed(feed)) for feed in FEEDS]
    )


def run_job(
    read_feed: FeedReader,
    landing: LandingZone,
    warehouse: Warehouse,
    full_refresh: bool = False,
) -> None:
    """Land the feeds, then refresh and validate all layers. A failed task raises, so later tasks do not run."""
    land_feeds(landing, read_feed)
    Medallion(warehouse).refresh(landing.stream, full_refresh)
    validate(warehouse.spark, warehouse.schema)
