"""Land, refresh, validate and query a retail warehouse.

A command exits with status 1 when one of its checks fails, so a scheduler can stop the pipeline.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.feeds import FEEDS
from tillworks.jobs import secret_scan
from tillworks.jobs.clustering import cluster
from tillworks.jobs.erasure import CustomerErasure
from tillworks.jobs.maintenance import (
    TARGET_FILE_BYTES,
    find_obsolete_folders,
    list_scratch_folders,
)
from tillworks.jobs.medallion import Medallion, land_feeds, run_job
from tillworks.jobs.run_log import run_log_table
from tillworks.jobs.validation import ChecksFailed, validate
from tillworks.operators.rescue import FIELD_TYPES
from tillworks.queries.catalog import QUERIES, Query
from tillworks.session import build_session
from tillworks.sources.exports import Exports
from tillworks.sources.landing import LandingZone
from tillworks.storage.warehouse import Warehouse, quote_name

_FEEDS = {feed.name: feed for feed in FEEDS}


class UsageError(Exception):
    """Raised when the arguments parse successfully but form an invalid combination."""


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the exported feeds, refresh all layers and validate them."""
    run_job(
        Exports(spark, args.exports).records,
        _build_landing_zone(spark, args),
        _build_warehouse(spark, args),
        args.full_refresh,
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write new exported batches to the landing zone as JSON-lines files."""
    land_feeds(_build_landing_zone(spark, args), Exports(spark, args.exports).records)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process newly landed files through the bronze, silver and gold layers."""
    feeds = [_FEEDS[name] for name in dict.fromkeys(args.feeds)]
    Medallion(_build_warehouse(spark, args)).refresh(
        _build_landing_zone(spark, args).stream,
        args.full_refresh,
        feeds,
        args.skip_gold,
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hide a bad batch in the landing zone so that the next full refresh excludes it."""
    _build_landing_zone(spark, args).withdraw(_FEEDS[args.feed], args.batch)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers from all layers and print the obsolete folders that must expire to complete the erasure."""
    erasure = CustomerErasure(_build_warehouse(spark, args))
    erasure.erase(spark.read.parquet(args.requests))
    for folder in erasure.purge():
        print(folder)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the stored tables and report every failed check."""
    validate(spark, _build_warehouse(spark, args).schema)


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if exported lines and documents, or the files in a folder, contain credentials or live resource ids."""
    if not (args.exports or args.folder):
        raise UsageError("scan needs --exports or --folder")
    if args.exports:
        secret_scan.assert_no_secrets(
            secret_scan.find_secrets(Exports(spark, args.exports), args.allow)
        )
    if args.folder:
        secret_scan.assert_no_secrets_in_folder(spark, args.folder, args.allow_files)


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote a rescued field to a typed bronze column, for both existing and future rows."""
    Medallion(_build_warehouse(spark, args)).feeds[_FEEDS[args.feed]].promote(
        args.field, args.type
    )


def _cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster a stored table by the given columns so that a filter on any one of them skips most files."""
    tables = Medallion(_build_warehouse(spark, args)).stored_tables()
    if args.table not in tables:
        raise UsageError(f"{args.schema} has no table {args.table}")
    cluster(tables[args.table], args.columns, args.clusters)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact all small files now, without waiting for a refresh to reach the compaction threshold."""
    Medallion(
        _build_warehouse(spark, args), args.target_bytes, min_files_saved=1
    ).compact()


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that the warehouse no longer needs. Nothing is deleted."""
    for folder in [
        *find_obsolete_folders(_build_warehouse(spark, args).root),
        *(list_scratch_folders(spark) if args.scratch else ()),
    ]:
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on exports or, without --exports, on the tables stored in --schema."""
    query = QUERIES[args.name]
    parameters = inspect.signature(query).parameters
    if not args.exports and not (args.schema and "source" in parameters):
        raise UsageError(
            f"{args.name} needs --exports"
            + (" or --schema" if "source" in parameters else "")
        )
    options = dict(_parse_query_option(query, text) for text in args.set)
    warehouse = _build_warehouse(spark, args) if args.schema else None
    if args.exports and warehouse and run_log_table(warehouse).exists():
        raise UsageError(
            f"refreshes fill {args.schema}, and a second source would double its rows; omit --exports"
        )
    if "warehouse" in parameters:
        options["warehouse"] = warehouse
    _write_or_show(query(spark, args.exports or warehouse, **options), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the stored tables."""
    spark.sql(f"USE {quote_name(*_build_warehouse(spark, args).schema.split('.'))}")
    _write_or_show(spark.sql(args.statement), args)


def _build_landing_zone(spark: SparkSession, args: argparse.Namespace) -> LandingZone:
    return LandingZone(spark, args.landing, compress=not getattr(args, "plain", False))


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.schema, args.location)
    Medallion(warehouse).attach()
    return warehouse


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _get_query_options(query: Query) -> dict[str, object]:
    """Return the query parameters that ``--set`` can override, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default not in (None, param.empty)
    }


def _parse_query_option(query: Query, assignment: str) -> tuple[str, object]:
    name, _, text = assignment.partition("=")
    options = _get_query_options(query)
    if name not in options:
        raise UsageError(f"{query.__name__} has no option {name}")
    try:
        return name, _parse_as_type_of(options[name], text)
    except ValueError as error:
        raise UsageError(f"{name} takes a value like {options[name]}") from error


def _parse_as_type_of(example: object, text: str) -> object:
    if isinstance(example, date):
        return date.fromisoformat(text)
    if isinstance(example, tuple):
        parse = _delivery if isinstance(example[0], tuple) else type(example[0])
        return tuple(parse(part) for part in text.split(",") if part)
    return type(example)(text)


def _delivery(text: str) -> tuple[str, int]:
    feed, _, batch_no = text.partition(":")
    return feed, int(batch_no)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _describe(query: Query) -> str:
    options = ", ".join(_get_query_options(query))
    return f"  {query.__name__}{f' (options: {options})' if options else ''}\n      {_get_docstring_summary(query)}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[*]; by default spark-submit decides",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    flag_help = {
        "--exports": "the folder of Parquet exports",
        "--landing": "the folder of landed JSON-lines files, created if absent",
        "--schema": "the catalog schema of the tables, created if absent",
    }

    def add_command(
        name: str, action: Callable, *flags: str, required: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for flag in flags:
            subparser.add_argument(flag, required=required, help=flag_help[flag])
        if "--schema" in flags:
            subparser.add_argument(
                "--location",
                help="the folder of the tables; by default that of the schema",
            )
        return subparser

    run_parser = add_command("run", _run, "--exports", "--landing", "--schema")
    for subparser in (run_parser, add_command("land", _land, "--exports", "--landing")):
        subparser.add_argument(
            "--plain",
            action="store_true",
            help="land the files without compressing them",
        )
    refresh_parser = add_command("refresh", _refresh, "--landing", "--schema")
    refresh_parser.add_argument(
        "--feeds",
        nargs="+",
        choices=_FEEDS,
        default=list(_FEEDS),
        help="refresh only these feeds",
    )
    refresh_parser.add_argument(
        "--skip-gold", action="store_true", help="stop after silver"
    )
    for subparser in (run_parser, refresh_parser):
        subparser.add_argument(
            "--full-refresh",
            action="store_true",
            help="first forget all rows, files and keys",
        )

    withdraw_parser = add_command("withdraw", _withdraw, "--landing")
    withdraw_parser.add_argument("feed", choices=_FEEDS)
    withdraw_parser.add_argument("batch", type=int)

    erase_parser = add_command("erase", _erase, "--schema")
    erase_parser.add_argument(
        "--requests", required=True, help="a Parquet table with the column customer_id"
    )

    add_command("validate", _validate, "--schema")
    scan_parser = add_command("scan", _scan, "--exports", required=False)
    scan_parser.add_argument(
        "--allow",
        nargs="*",
        type=_delivery,
        default=secret_scan.DEFAULT_ALLOWLIST,
        metavar="FEED:BATCH",
    )
    scan_parser.add_argument(
        "--folder", help="any folder of files, such as the landing folder"
    )
    scan_parser.add_argument(
        "--allow-files", nargs="*", default=secret_scan.EXAMPLE_FILES, metavar="PATH"
    )

    promote_parser = add_command("promote", _promote, "--schema")
    promote_parser.add_argument("feed", choices=_FEEDS)
    promote_parser.add_argument("field")
    promote_parser.add_argument("type", choices=FIELD_TYPES)

    cluster_parser = add_command("cluster", _cluster, "--schema")
    cluster_parser.add_argument("table")
    cluster_parser.add_argument("columns", nargs="+")
    cluster_parser.add_argument("--clusters", type=int, default=64)
    add_command("compact", _compact, "--schema").add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    obsolete_parser = add_command("obsolete", _obsolete, "--schema")
    obsolete_parser.add_argument(
        "--scratch",
        action="store_true",
        help="also list the intermediate results of past jobs",
    )

    query_parser = add_command("query", _query, "--exports", "--schema", required=False)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(map(_describe, QUERIES.values()))
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="a parameter of the query",
    )
    sql_parser = add_command("sql", _sql, "--schema")
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", help="a new folder to write all rows to, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="without --output, the rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(spark or build_session(args.master), args)
    except UsageError as error:
        parser.error(str(error))
    except ChecksFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
