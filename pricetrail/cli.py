"""Command-line interface. Every command exits with 0 on success and 1 on failure, for use by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricetrail.catalog import discover_queries
from pricetrail.jobs import audit, collection, daily, discovery, extract, reports
from pricetrail.jobs.fetch import get_failed_requests
from pricetrail.jobs.warehouse import MODELS, Warehouse
from pricetrail.plans.operations import freshness
from pricetrail.session import build_session
from pricetrail.sources import watchlist_files
from pricetrail.sources.inputs import SCHEMAS, read_input
from pricetrail.sources.marketplace import Client, FetchPolicy, HttpTransport
from pricetrail.stores.lake import Lake
from pricetrail.workspace import materialize

Options = argparse.Namespace

# Optional parameters accepted by some named queries.
QUERY_PARAMETERS = ("product_id", "as_of", "now", "folder")
MAX_DISPLAY_ROWS = 100


def run_list(options: Options) -> bool:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in discover_queries().items()
        )
    )
    return True


def run_query(options: Options) -> bool:
    """Run a named query on a folder of input tables or, if it is a report, on a built lake."""
    if options.lake:
        return run_report(Options(**vars(options), names=[options.name]))
    if (
        options.searches
        or options.without
        or options.days != reports.Choices.period_days
    ):
        raise SystemExit("A period and searches can be chosen only with --lake")
    query = discover_queries()[options.name]
    query_kwargs = {
        name: value
        for name in QUERY_PARAMETERS
        if (value := getattr(options, name)) is not None
    }
    parameters = inspect.signature(query).parameters.keys()
    if unknown := query_kwargs.keys() - parameters:
        raise SystemExit(
            f"{options.name} has no parameter {', '.join(sorted(unknown))}"
        )
    if "now" in parameters:
        query_kwargs["now"] = _resolve_now(options)
    _write_or_show(query(build_session(), options.data, **query_kwargs), options.out)
    return True


def run_report(options: Options) -> bool:
    """Generate all reports, or the named ones, from the stored gold tables."""
    if unknown := set(options.names) - reports.REPORTS.keys():
        raise SystemExit(
            f"There is no report {', '.join(sorted(unknown))}; choose from {', '.join(reports.REPORTS)}"
        )
    parameters = reports.Choices(
        _resolve_now(options),
        options.days,
        options.searches,
        options.without,
        options.product_id,
    )
    for name, df in reports.build_reports(
        Warehouse(_open_lake(options)), parameters, options.names or reports.REPORTS
    ).items():
        print(name)
        _write_or_show(df, options.out and f"{options.out}/{name}")
    return True


def run_adopt(options: Options) -> bool:
    """Bootstrap a lake from existing responses, run log and tracked products."""
    lake = _open_lake(options)
    daily.adopt(lake, read_input(lake.spark, options.data, "api_responses"))
    lake.extract_runs.adopt(read_input(lake.spark, options.data, "extract_runs"))
    if not lake.tracked.exists():
        lake.tracked.overwrite(read_input(lake.spark, options.data, "tracked_products"))
    return True


def run_watchlists(options: Options) -> bool:
    """Import a folder of TOML watchlists into input tables, which must not exist yet."""
    invalid_files = discovery.import_watchlists(
        watchlist_files.read_files(build_session(), options.files), options.data
    )
    if invalid_files.isEmpty():
        return True
    invalid_files.show(truncate=False)
    return False


def run_preview(options: Options) -> bool:
    """Preview a marketplace search before adding it to a watchlist. Does not modify the lake."""
    lake = _open_lake(options)
    search = (
        0,
        0,
        options.query,
        options.query,
        options.domain,
        options.limit,
        options.include,
        options.exclude,
    )
    entry = lake.spark.createDataFrame([search], SCHEMAS["watchlist_searches"])
    for df in discovery.preview_searches(
        entry, _client(options), options.site, lake.tracked.read()
    ):
        _write_or_show(df, None)
    return True


def run_collect(options: Options) -> bool:
    """Refresh the tracked products if a watchlist is due, then fetch and store every tracked product's prices."""
    lake = _open_lake(options)
    table_names = ("watchlists", "watchlist_searches", "watchlist_pins")
    watchlist_tables = (
        read_input(lake.spark, options.data, name) for name in table_names
    )
    return _run_collection(
        lake,
        options,
        collection.Discovery(
            *watchlist_tables, options.site, lit(_resolve_now(options)), options.force
        ),
    )


def run_fetch(options: Options) -> bool:
    """Fetch and store prices for the currently tracked products, without running discovery."""
    return _run_collection(_open_lake(options), options, None)


def run_load(options: Options) -> bool:
    """Load newly landed files into bronze and record their runs in the run log."""
    lake = _open_lake(options)
    with extract.new_lines(lake, options.landing or lake.landing) as lines:
        return extract.store_runs(lake, lines, options.trigger)


def run_build(options: Options) -> bool:
    """Rebuild and test all models, or the named ones."""
    lake = _open_lake(options)
    source = Lake(lake.spark, options.source or options.lake)
    report = Warehouse(lake).build(
        source.bronze.responses(), source.tracked.read(), options.models, options.strict
    )
    print(report)
    return not (options.strict and report.failed)


def run_daily(options: Options) -> bool:
    """Load newly landed files, update silver over the lookback window, and rebuild and test the other models."""
    lake = _open_lake(options)
    with extract.new_lines(lake, options.landing or lake.landing) as lines:
        report = daily.update(
            lake, lines, lake.tracked.read(), options.trigger, options.strict
        )
    print(report)
    return not (options.strict and report.failed)


def run_verify(options: Options) -> bool:
    """Fail if the last build's tests found an error, or if the source data is stale."""
    lake = _open_lake(options)
    _write_or_show(lake.model_tests.read().filter("violations > 0"), None)
    return Warehouse(lake).is_sound(lake.bronze.responses(), _resolve_now(options))


def run_freshness(options: Options) -> bool:
    """Show the age of the latest responses, and fail if they are stale."""
    responses = _open_lake(options).bronze.responses()
    _write_or_show(
        freshness.compute_source_freshness(responses, _resolve_now(options)), None
    )
    return not freshness.is_source_stale(responses, _resolve_now(options))


def run_diff(options: Options) -> bool:
    """List the rows that differ between two lakes' models, and fail if there are any."""
    lake = _open_lake(options)
    differences = materialize(
        Warehouse(lake).differences(Warehouse(Lake(lake.spark, options.other)))
    )
    _write_or_show(differences, options.out)
    return differences.isEmpty()


def run_backfill(options: Options) -> bool:
    """Merge late-arriving responses that missed the lookback window into silver."""
    lake = _open_lake(options)
    daily.backfill(lake.listings, lake.bronze.responses())
    return True


def run_compact(options: Options) -> bool:
    """Compact the small files left by bronze loads and silver merges."""
    lake = _open_lake(options)
    for table in (
        lake.bronze.table,
        lake.bronze.quarantine,
        lake.bronze.loaded_files,
        lake.listings,
    ):
        table.compact()
    return True


def run_audit(options: Options) -> bool:
    """Run data quality checks on bronze and the archived history. Errors fail the command, warnings don't."""
    lake = _open_lake(options)
    passed = audit.run(
        lake,
        lake.bronze.responses(),
        read_input(lake.spark, options.data, "archived_versions"),
    )
    lake.audit.read().show(truncate=False)
    return passed


def build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {
            "choices": list(discover_queries()),
            "metavar": "name",
            "help": "see the list command",
        },
        "names": {"nargs": "*", "help": "reports, by default all"},
        "--data": {"required": True, "help": "folder of input tables"},
        "--lake": {"required": True, "help": "root folder of the stored tables"},
        "--other": {
            "required": True,
            "help": "root folder of the lake to compare with",
        },
        "--source": {
            "help": "another lake whose bronze and tracked list to build from"
        },
        "--days": {
            "type": int,
            "default": reports.Choices.period_days,
            "help": "period of the feed of price changes",
        },
        "--searches": {
            "nargs": "+",
            "help": "show the price changes of these searches only",
        },
        "--without": {
            "nargs": "+",
            "default": (),
            "help": "show the price changes of all searches but these",
        },
        "--query": {"required": True, "help": "the words to search for"},
        "--domain": {"help": "the catalogue domain to search in"},
        "--include": {"help": "pattern that a hit's model or name must have"},
        "--exclude": {"help": "pattern that it must not have"},
        "--limit": {"type": int, "help": "the most products to take"},
        "--out": {
            "help": "new folder for the result as Parquet; without it the first rows are shown"
        },
        "--product-id": {"help": "the product to look up"},
        "--as-of": {"type": date.fromisoformat, "help": "the date to look at"},
        "--now": {
            "type": datetime.fromisoformat,
            "help": "what ages are measured against, by default the clock",
        },
        "--folder": {"help": "where a streaming job keeps its tables and resumes from"},
        "--landing": {
            "help": "folder or glob of JSON Lines files, by default the lake's own"
        },
        "--files": {"required": True, "help": "folder of TOML watchlists"},
        "--force": {"action": "store_true", "help": "discover even if nothing is due"},
        "--strict": {
            "action": "store_true",
            "help": "a failed test skips dependent models and fails the command",
        },
        "--models": {
            "nargs": "+",
            "choices": list(MODELS),
            "default": list(MODELS),
            "metavar": "MODEL",
        },
        "--trigger": {
            "default": "local",
            "help": "what started the job, for the run log",
        },
        "--site": {
            "required": True,
            "help": "the marketplace's code for the country site",
        },
        "--url": {"required": True, "help": "base URL of the marketplace API"},
        "--token-file": {
            "required": True,
            "help": "file with the current access token, readable on every executor",
        },
        "--rate": {
            "type": float,
            "default": FetchPolicy.requests_per_second,
            "help": "requests per second in all",
        },
        "--connections": {"type": int, "default": FetchPolicy.connections},
    }
    connection_args = ["--url", "--token-file", "--rate", "--connections"]
    report_args = ["--days", "--searches", "--without", "--product-id", "--now"]
    commands = {
        run_list: [],
        run_query: ["name", "--out", "--as-of", "--folder", *report_args],
        run_report: ["names", "--lake", "--out", *report_args],
        run_adopt: ["--lake", "--data"],
        run_watchlists: ["--files", "--data"],
        run_preview: [
            "--lake",
            "--site",
            "--query",
            "--domain",
            "--include",
            "--exclude",
            "--limit",
            *connection_args,
        ],
        run_collect: [
            "--lake",
            "--data",
            "--site",
            "--force",
            "--now",
            "--trigger",
            *connection_args,
        ],
        run_fetch: ["--lake", "--trigger", *connection_args],
        run_load: ["--lake", "--landing", "--trigger"],
        run_build: ["--lake", "--source", "--models", "--strict"],
        run_daily: ["--lake", "--landing", "--trigger", "--strict"],
        run_verify: ["--lake", "--now"],
        run_freshness: ["--lake", "--now"],
        run_diff: ["--lake", "--other", "--out"],
        run_backfill: ["--lake"],
        run_compact: ["--lake"],
        run_audit: ["--lake", "--data"],
    }
    parser = argparse.ArgumentParser(prog="pricetrail")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.removeprefix("run_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
        if command is run_query:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            for name in ("--data", "--lake"):
                source_group.add_argument(name, help=arg_specs[name]["help"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = build_parser().parse_args(argv)
    return 0 if options.command(options) else 1


def _open_lake(options: Options) -> Lake:
    return Lake(build_session(), options.lake)


def _resolve_now(options: Options) -> datetime:
    return (options.now or datetime.now(UTC)).astimezone(UTC)


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _client(options: Options) -> Client:
    token_file = Path(options.token_file)
    transport = HttpTransport(options.url, lambda: token_file.read_text().strip())
    return Client(transport, FetchPolicy(options.rate, options.connections))


def _run_collection(
    lake: Lake, options: Options, discovery_config: collection.Discovery | None
) -> bool:
    if collection.collect(lake, _client(options), discovery_config, options.trigger):
        return True
    _write_or_show(get_failed_requests(lake.fetch_journal), None)
    return False
