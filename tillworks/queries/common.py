"""Helpers shared by the query modules."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import SparkSession

from tillworks.feeds import Feed
from tillworks.jobs.medallion import Medallion, land_feeds
from tillworks.plans.shop import Shop
from tillworks.plans.silver import CleaningSpec
from tillworks.session import run_concurrently
from tillworks.sources.exports import Exports
from tillworks.sources.landing import LandingZone
from tillworks.sources.replay import Replay, compute_load_boundaries, filter_load_range
from tillworks.storage.keyed import FirstArrivalTable
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming.layers import FeedTables

# An export directory, or a warehouse populated by a refresh.
Source = str | Warehouse


def resolve_shop(spark: SparkSession, source: Source) -> Shop:
    """Return a ``Shop`` exposing the raw, silver and gold data for an export directory or a warehouse."""
    return (
        Medallion(source).shop()
        if isinstance(source, Warehouse)
        else Shop(Exports(spark, source).records)
    )


def get_or_create_warehouse(
    spark: SparkSession, warehouse: Warehouse | None
) -> Warehouse:
    """Return the given warehouse, or create a scratch warehouse in the shared directory."""
    return warehouse or Warehouse.scratch(spark)


def follower_home(
    spark: SparkSession, source: Source, warehouse: Warehouse | None, *feeds: Feed
) -> Warehouse:
    """Return the target warehouse for a job that consumes ``feeds`` from ``source``."""
    warehouse = get_or_create_warehouse(spark, warehouse)
    return (
        Medallion(source).follower_home(warehouse, *feeds)
        if isinstance(source, Warehouse)
        else warehouse
    )


def default_landing_zone(
    warehouse: Warehouse, delivery_fields: bool = True
) -> LandingZone:
    """Return the default landing zone, a sibling directory of the warehouse root with compression enabled."""
    return LandingZone(
        warehouse.spark, f"{warehouse.root}_landing", delivery_fields, compress=True
    )


def refresh_incrementally(
    warehouse: Warehouse, data_dir: str, run_ends: Sequence[int], **options
) -> Iterator[Medallion]:
    """Land the exported batches incrementally, yielding the ``Medallion`` after each refresh.

    ``run_ends`` gives the last batch of each run, and a final run loads the remaining batches. Each run resumes
    from persisted state only. ``options`` are passed to ``Medallion``.
    """
    landing = default_landing_zone(warehouse)
    exports = Exports(warehouse.spark, data_dir)
    for after, end in pairwise([None, *run_ends, None]):
        land_feeds(
            landing,
            lambda feed, after=after, end=end: filter_load_range(
                exports.records(feed), after, end
            ),
        )
        medallion = Medallion(warehouse, **options)
        medallion.refresh(landing.stream)
        yield medallion


def silver_table(
    source: Source, cleaning: CleaningSpec, warehouse: Warehouse
) -> FirstArrivalTable:
    """Return the source warehouse's silver table, or stream the export into one in ``warehouse`` and return that."""
    if isinstance(source, Warehouse):
        return FeedTables(source, cleaning).silver
    tables = FeedTables(warehouse, cleaning)
    tables.fill_silver(Exports(warehouse.spark, source).stream_records(cleaning.feed))
    return tables.silver


def run_silver_consumer(
    consumer: Callable[..., None],
    specs: Sequence[CleaningSpec],
    source: Source,
    warehouse: Warehouse,
    loads: int,
) -> None:
    """Run ``consumer`` on a warehouse's silver tables, or replay exports into silver and rerun it after each load."""
    if isinstance(source, Warehouse):
        consumer(*(silver_table(source, spec, warehouse) for spec in specs))
        return

    spark = warehouse.spark
    feed_tables = [FeedTables(warehouse, spec) for spec in specs]
    read_records = Exports(spark, source).records
    replays = run_concurrently(
        spark,
        [
            partial(Replay, warehouse, t.feed.name, read_records(t.feed))
            for t in feed_tables
        ],
    )

    def load_silver(tables: FeedTables, replay: Replay, end: int) -> None:
        tables.fill_silver(replay.stream_up_to(end))

    for end in compute_load_boundaries([replay.records for replay in replays], loads):
        run_concurrently(
            spark,
            [
                partial(load_silver, *pair, end)
                for pair in zip(feed_tables, replays, strict=True)
            ],
        )
        consumer(*(tables.silver for tables in feed_tables))
