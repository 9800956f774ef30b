"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from forecourt.audits.warehouse import findings
from forecourt.plans.bronze import backfill, compact_bronze
from forecourt.plans.dimensions import RunMode
from forecourt.plans.fact import FactMode, MergeConflict
from forecourt.plans.landing import land_files, land_new_files
from forecourt.plans.star import FACT_MODES, StarLoad
from forecourt.queries.registry import QUERIES
from forecourt.runtime.scratch import materialise
from forecourt.runtime.session import build_session
from forecourt.schemas import BRONZE_SCHEMA, SALES_SCHEMA
from forecourt.sources.control import DatabaseControlTable
from forecourt.sources.database import SalesDatabase
from forecourt.sources.sales import DataFrameSource, SalesSource
from forecourt.sources.warehouse import SOURCE_TABLE, Warehouse
from forecourt.streaming import ingest, star, totals
from forecourt.streaming.runner import read_parquet_stream

EXIT_REJECTED = 3
"""Exit code for a job that ran but rejected data or failed a data quality check."""

STREAMS = {
    "silver": ingest.enrich_arriving_batches,
    "distinct-sales": ingest.pass_on_distinct_sales,
    "star": star.maintain_star,
    "category-weeks": totals.maintain_category_weeks,
    "selling-spells": totals.maintain_selling_spells,
}

Command = Callable[[Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    return options.command(options) or 0


def _land(options: Namespace) -> int | None:
    """Append valid CSV lines to the source table and quarantine invalid ones."""
    if options.skip_redelivered and options.jdbc_url:
        raise SystemExit("--skip-redelivered needs a source table in the warehouse.")
    warehouse = _build_warehouse(options)
    target = (
        _build_database(warehouse, options)
        if options.jdbc_url
        else warehouse.source_table(options.table)
    )
    land = land_new_files if options.skip_redelivered else land_files
    invalid_files = land(
        warehouse, options.path, target, options.all_or_nothing
    ).filter("NOT is_clean")
    if invalid_files.isEmpty():
        return None
    print("Files with a bad header or bad lines:")
    invalid_files.drop("is_clean").orderBy("file_name").show(truncate=False)
    return EXIT_REJECTED if options.all_or_nothing else None


def _watch(options: Namespace) -> None:
    """Land each CSV file in a directory exactly once across runs."""
    warehouse = _build_warehouse(options)
    target = warehouse.source_table(options.table)
    query = ingest.land_arriving_files(
        warehouse, options.inbox, target, options.files_per_batch, options.every
    )
    query.awaitTermination()


def _stream(options: Namespace) -> None:
    """Update tables incrementally as Parquet sales files arrive, processing each file once."""
    warehouse = _build_warehouse(options)
    sales_stream = read_parquet_stream(
        warehouse.spark, options.inbox, BRONZE_SCHEMA, options.files_per_batch
    )
    STREAMS[options.job](warehouse, sales_stream, options.every).awaitTermination()


def _load(options: Namespace) -> int | None:
    """Load new sales through bronze and silver into the star schema. Safe to rerun after an interruption."""
    if options.watermark_table and not options.jdbc_url:
        raise SystemExit("--watermark-table needs --jdbc-url.")
    warehouse = _build_warehouse(options)
    source = _build_source(warehouse, options)
    load = StarLoad(
        warehouse,
        source,
        mode=RunMode(options.mode),
        fact_mode=FactMode(options.fact),
        lookback=options.lookback,
        only_new=options.only_new,
        force=options.force,
        control=(
            DatabaseControlTable(source, options.watermark_table)
            if options.watermark_table
            else None
        ),
    )
    try:
        load.run()
    except MergeConflict as error:
        print(error, file=sys.stderr)
        error.conflicts.show(truncate=False)
        return EXIT_REJECTED
    return None


def _check(options: Namespace) -> int | None:
    """Reconcile the source, bronze and the star schema, and show the first failing rows of each check."""
    warehouse = _build_warehouse(options)
    exit_code = None
    for title, df in findings(warehouse, _build_source(warehouse, options)).items():
        violations = materialise(df)
        count = violations.count()
        print(f"{title}: {count}")
        if count:
            violations.orderBy(violations.columns[0]).show(truncate=False)
            exit_code = EXIT_REJECTED
    return exit_code


def _backfill(options: Namespace) -> None:
    """Backfill historical data into bronze one window at a time. The next load builds the star schema from it."""
    warehouse = _build_warehouse(options)
    backfill(warehouse, _build_source(warehouse, options), options.windows)


def _compact(options: Namespace) -> None:
    """Compact bronze into a single directory, deduplicating windows that were loaded twice."""
    compact_bronze(_build_warehouse(options))


def _status(options: Namespace) -> None:
    """Print the watermark, each table's directories and any unused directories as JSON."""
    warehouse = _build_warehouse(options)
    status = {
        "watermark": warehouse.watermark(),
        "bronze": [batch.path for batch in warehouse.bronze.batches()],
        "tables": {
            f"{table.layer}.{table.name}": table.folders
            for table in warehouse.store.all_current()
        },
        "unused_folders": warehouse.unused_folders(),
    }
    print(json.dumps(status, indent=2))


def _query(options: Namespace) -> None:
    """Run a report, audit or model on a snapshot, or dry-run a job against it."""
    # Use an in-memory catalog so that schemas created by a dry run do not persist in a shared one.
    spark = build_session(settings={"spark.sql.catalogImplementation": "in-memory"})
    result = QUERIES[options.name](spark, options.snapshot)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _queries(_: Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.schema_prefix)


def _build_database(warehouse: Warehouse, options: Namespace) -> SalesDatabase:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return SalesDatabase(
        warehouse.spark,
        options.jdbc_url,
        options.table,
        properties,
        options.connections,
    )


def _build_source(warehouse: Warehouse, options: Namespace) -> SalesSource:
    if options.jdbc_url:
        return _build_database(warehouse, options)
    if options.parquet:
        return DataFrameSource(
            warehouse.spark.read.schema(SALES_SCHEMA).parquet(options.parquet)
        )
    source_table = warehouse.source_table(options.table)
    if not source_table.exists():
        raise SystemExit(
            f"Nothing has been landed in {options.table}; land files first or name another source."
        )
    return DataFrameSource(source_table.read())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "forecourt", description="An incremental car-sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, requires_warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if requires_warehouse:
            subparser.add_argument("warehouse", help="the warehouse's root folder")
            subparser.add_argument(
                "--schema-prefix",
                default="",
                help="goes before the schema names silver and gold",
            )
        return subparser

    land = add_command("land", _land)
    land.add_argument("path", help="a CSV file or a folder of them")
    land.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="let one bad line fail its whole file",
    )
    land.add_argument(
        "--skip-redelivered",
        action="store_true",
        help="skip content that such a call landed before",
    )
    _add_source_options(land, parquet=False)

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--table", default=SOURCE_TABLE, help="the source table (default: %(default)s)"
    )
    _add_stream_options(watch)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    _add_stream_options(stream)

    load = add_command("load", _load)
    load.add_argument(
        "--mode",
        choices=[mode.value for mode in RunMode],
        default=RunMode.INCREMENTAL.value,
    )
    load.add_argument(
        "--fact",
        choices=[mode.value for mode in FACT_MODES],
        default=FactMode.OVERWRITE.value,
    )
    load.add_argument(
        "--lookback",
        type=_parse_positive_int,
        default=0,
        help="copy this many loaded date ids again",
    )
    load.add_argument(
        "--only-new",
        action="store_true",
        help="take only the new batch through silver and gold",
    )
    load.add_argument(
        "--force",
        action="store_true",
        help="rebuild silver and gold even if they are up to date",
    )
    load.add_argument(
        "--watermark-table",
        help="start above the last_load of this database table, and update it",
    )
    _add_source_options(load)

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--windows",
        type=_parse_positive_int,
        required=True,
        help="the number of batches",
    )
    _add_source_options(backfill_parser)

    _add_source_options(add_command("check", _check))
    add_command("compact", _compact)
    add_command("status", _status)

    query = add_command("query", _query, requires_warehouse=False)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("snapshot", help="the folder of a snapshot")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    add_command("queries", _queries, requires_warehouse=False)
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="the folder that whole files are moved into")
    parser.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    parser.add_argument("--files-per-batch", type=_parse_positive_int)


def _add_source_options(parser: ArgumentParser, parquet: bool = True) -> None:
    source = parser.add_argument_group(
        "source table", "It lies in the warehouse unless another place is named."
    )
    source.add_argument(
        "--table", default=SOURCE_TABLE, help="its name (default: %(default)s)"
    )
    location = source.add_mutually_exclusive_group()
    location.add_argument("--jdbc-url", help="the database that holds it")
    if parquet:
        location.add_argument(
            "--parquet", help="the Parquet file or folder that holds it"
        )
    source.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file with the user, password and other options",
    )
    source.add_argument(
        "--connections",
        type=_parse_positive_int,
        default=8,
        help="to the database (default: %(default)s)",
    )


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)
