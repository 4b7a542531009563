"""Maintain a day-partitioned copy of an emergency-call feed and report on it.

Each command runs as one Spark application and is designed to be launched by a scheduler. A failed command
exits with a non-zero status; rerun it to recover.
"""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberlake.audits import store
from emberlake.functions.times import GRAINS, parse_day
from emberlake.operators.records import typed
from emberlake.plans import (
    compaction,
    landing,
    loads,
    replay,
    star,
    summaries,
    sync,
    warehouse,
    widening,
)
from emberlake.reports import dimensions
from emberlake.schema import AREA_KEYS, RAW_SCHEMA, STORED_SCHEMA
from emberlake.scratch import Scratch
from emberlake.session import build_session
from emberlake.sources.day_folders import DayFolders
from emberlake.sources.day_table import DayTable, Written
from emberlake.sources.endpoint import HttpEndpoint
from emberlake.sources.exports import FORMATS, write_export
from emberlake.sources.feed import PAGE_SIZE, Feed, PagedFeed, TableFeed
from emberlake.sources.inputs import read_input, stream_files
from emberlake.sources.landed import read_export, read_lines
from emberlake.sources.objects import list_objects
from emberlake.sources.open_store import read_store
from emberlake.streaming import alarms, records, snapshots
from emberlake.streaming.runner import StreamRun

Command = Callable[[SparkSession, Namespace], object]
Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "audits",
    "models",
    "operators",
    "plans",
    "reports",
    "sources",
    "streaming",
)


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is not a valid yyyy-MM-dd date") from None


_ARGUMENTS = {
    "day": dict(
        type=_day, nargs="?", help="yyyy-MM-dd; leave out for the whole history"
    ),
    "first": dict(type=_day, help="the first day, yyyy-MM-dd"),
    "last": dict(type=_day, help="the last day, which is included"),
    "statement": dict(help="Spark SQL, in which the table is called incidents"),
    "--feed": dict(
        required=True,
        help="the feed's http(s) URL, or the path of a .parquet or JSON Lines export",
    ),
    "--page-size": dict(
        type=int, default=PAGE_SIZE, help="records per request (default: %(default)s)"
    ),
    "--requests": dict(
        type=int, help="requests in flight at most (default: the cluster's cores)"
    ),
    "--order": dict(help="the field by which the feed should order its pages"),
    "--table": dict(required=True, help="the stored table's folder, as any Hadoop URI"),
    "--layout": dict(
        choices=("day", "area", "folders"),
        default="day",
        help="one folder per day (default); district and battalion levels below it; or bare day folders",
    ),
    "--source": dict(required=True, help="the folder to read"),
    "--source-format": dict(
        choices=("parquet", "json"), default="parquet", help="(default: %(default)s)"
    ),
    "--target": dict(required=True, help="the folder to write"),
    "--quarantine": dict(
        required=True, help="the folder for lines that cannot be used"
    ),
    "--keep-days": dict(
        type=float,
        default=30,
        help="how long replaced rows are wanted (default: %(default)s)",
    ),
    "--prior": dict(
        required=True, help="a Parquet export of the raw records to check against"
    ),
    "--data": dict(required=True, help="a folder of tables named <table>.parquet"),
    "--by": dict(
        nargs="*",
        default=dimensions.DIMENSIONS,
        help="any of period, district, battalion, or other fields",
    ),
    "--grain": dict(
        choices=GRAINS,
        default="month",
        help="the length of a period (default: %(default)s)",
    ),
    "--totals": dict(choices=tuple(dimensions.SUBTOTALS), help="add subtotals"),
    "--out": dict(
        help="a new folder for the whole result; without it the first rows are shown"
    ),
    "--format": dict(
        choices=FORMATS,
        default="parquet",
        help="the format of --out (default: %(default)s)",
    ),
    "--checkpoint": dict(
        required=True, help="the folder in which the stream keeps its progress"
    ),
    "--every": dict(
        help="keep running at this interval, such as '5 minutes', instead of stopping when done"
    ),
}
_FEED = ("--feed", "--page-size", "--requests", "--order")
_TABLE = ("--table", "--layout")
_OUTPUT = ("--out", "--format")
_STREAM = ("--source", "--source-format", "--target", "--checkpoint", "--every")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, validating its arguments before starting Spark."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "first" in args and args.first > args.last:
        parser.error(f"the first day, {args.first}, is after the last, {args.last}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("emberlake").setLevel(logging.INFO)

    result = args.run(build_session(), args)
    if isinstance(result, DataFrame) and args.out:
        write_export(result, args.out, args.format)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=False)
    elif result is not None:
        print(result)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="emberlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    add_command("load", _load, "day", *_FEED, *_TABLE)
    add_command("backfill", _backfill, "first", "last", *_FEED, *_TABLE)
    add_command("sync", _sync, *_FEED, *_TABLE)
    add_command("replay", _replay, "--data", "--target")
    add_command("land", _land, "--source", "--target", "--quarantine")
    add_command("widen", _widen, "--source", "--target", "--quarantine")
    add_command("upsert", _upsert, "--source", "--target", "--quarantine")
    add_command("compact", _compact, "--source", "--target")
    add_command("summarize", _summarize, "first", "last", *_TABLE, "--target")
    add_command("star", _star, *_TABLE, "--target")
    add_command(
        "report",
        _report,
        "first",
        "last",
        *_TABLE,
        "--by",
        "--grain",
        "--totals",
        *_OUTPUT,
    )
    add_command("extract", _extract, *_TABLE, *_OUTPUT)
    add_command("sql", _sql, "statement", "--table", *_OUTPUT)
    add_command("open", _open, "--source", *_OUTPUT)
    add_command("list", _list, "--source", *_OUTPUT)
    add_command("inventory", _inventory, "--source", *_OUTPUT)
    add_command("plan-backfill", _plan_backfill, "--source", *_FEED, *_OUTPUT)
    add_command("expired", _expired, "--table", "--keep-days", *_OUTPUT)
    add_command("follow-snapshots", _follow_snapshots, *_STREAM)
    add_command("follow-figures", _follow_figures, *_STREAM)
    add_command("follow-records", _follow_records, *_STREAM, "--quarantine")
    add_command("follow-verdicts", _follow_verdicts, *_STREAM, "--prior")
    add_command("follow-hours", _follow_hours, *_STREAM)
    add_command("follow-episodes", _follow_episodes, *_STREAM)
    query_parser = add_command("query", _query, "--data", *_OUTPUT)
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser


def named_queries() -> dict[str, Query]:
    """Return the public functions in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"emberlake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_feed(spark: SparkSession, args: Namespace) -> Feed:
    if args.feed.startswith(("http://", "https://")):
        return PagedFeed(
            HttpEndpoint(args.feed, args.order), args.page_size, args.requests
        )
    if args.feed.rstrip("/").endswith(".parquet"):
        return TableFeed(spark.read.schema(RAW_SCHEMA).parquet(args.feed))
    return TableFeed(read_export(spark, args.feed))


def _open_table(spark: SparkSession, args: Namespace) -> DayTable:
    if args.layout == "folders":
        return DayFolders(spark, args.table)
    return DayTable(
        spark, args.table, sub_keys=AREA_KEYS if args.layout == "area" else ()
    )


def _require_existing(table: DayTable) -> DayTable:
    """Raise if the table does not exist, since a mistyped path would otherwise give an empty result."""
    if not table.folder.exists():
        raise FileNotFoundError(f"there is no table at {table.folder.uri}")
    return table


def _open_target_table(
    spark: SparkSession, args: Namespace, schema: StructType = STORED_SCHEMA
) -> DayTable:
    return DayTable(spark, args.target, schema)


def _open_quarantine_table(spark: SparkSession, args: Namespace) -> DayTable:
    return DayTable(spark, args.quarantine, landing.QUARANTINE_SCHEMA)


def _run_stream(
    spark: SparkSession, args: Namespace, follow: Callable, source: str, *arguments
) -> None:
    stream_df = stream_files(spark, args.source, source, args.source_format)
    follow(
        stream_df, *arguments, StreamRun(args.checkpoint, args.every)
    ).awaitTermination()


def _load(spark: SparkSession, args: Namespace) -> Written:
    """Overwrite one day partition from the feed, or every day present in the feed."""
    return loads.load(_open_feed(spark, args), _open_table(spark, args), args.day)


def _backfill(spark: SparkSession, args: Namespace) -> Written:
    """Overwrite a range of day partitions from the feed, resuming an interrupted run."""
    return loads.backfill(
        _open_feed(spark, args), _open_table(spark, args), args.first, args.last
    )


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the table with the feed, including historical corrections and deletions."""
    feed = _open_feed(spark, args)
    table = _open_table(spark, args)
    if isinstance(feed, TableFeed):
        sync.sync(typed(feed.records), table)
    else:
        sync.sync_live(feed, table)


def _replay(spark: SparkSession, args: Namespace) -> Written:
    """Rebuild a table from the recorded runs and responses in a data directory."""
    runs_df, responses_df = (
        read_input(spark, args.data, name) for name in ("load_runs", "feed_pages")
    )
    return replay.replay_runs(
        runs_df, responses_df, _open_target_table(spark, args, replay.REPLAYED_SCHEMA)
    )


def _land(spark: SparkSession, args: Namespace) -> landing.LineCounts:
    """Append JSON Lines records to a table and quarantine malformed lines."""
    table = _open_target_table(spark, args, landing.LANDED_SCHEMA)
    return landing.load_lines(
        read_lines(spark, args.source), table, _open_quarantine_table(spark, args)
    )


def _widen(spark: SparkSession, args: Namespace) -> str:
    """Append JSON Lines records to a table with schema evolution, adding a column for each new field."""
    added_fields = widening.load_widening(
        read_lines(spark, args.source),
        _open_target_table(spark, args),
        _open_quarantine_table(spark, args),
    )
    return (
        "\n".join(
            f"added {name!r} as {widening.column_of(name)}" for name in added_fields
        )
        or "no field added"
    )


def _upsert(spark: SparkSession, args: Namespace) -> Written:
    """Upsert JSON Lines records into a table by ID."""
    table = _open_target_table(spark, args, landing.LANDED_SCHEMA)
    return landing.upsert_lines(
        read_lines(spark, args.source), table, _open_quarantine_table(spark, args)
    )


def _compact(spark: SparkSession, args: Namespace) -> Written:
    """Compact a store in the 'folders' layout into a day-partitioned table and verify the copy."""
    return compaction.compact(
        _require_existing(DayFolders(spark, args.source)),
        _open_target_table(spark, args),
    )


def _summarize(spark: SparkSession, args: Namespace) -> Written:
    """Recompute the daily summary table for a date range."""
    summary_table = _open_target_table(spark, args, summaries.SUMMARY_SCHEMA)
    return summaries.summarize_range(
        _require_existing(_open_table(spark, args)),
        summary_table,
        args.first,
        args.last,
    )


def _star(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema: a fact table with date, district and battalion dimensions."""
    star.build_star_schema(
        _require_existing(_open_table(spark, args)).read(), args.target
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate incident, crew and casualty totals over a date range."""
    incidents_df = _require_existing(_open_table(spark, args)).read_range(
        args.first, args.last
    )
    return dimensions.summarize(incidents_df, args.by, args.grain, args.totals)


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read all stored records as one table, for a dashboard tool."""
    return _require_existing(_open_table(spark, args)).read()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the table."""
    warehouse.publish_table(_require_existing(DayTable(spark, args.table)), "incidents")
    return spark.sql(args.statement)


def _open(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a Parquet store of any layout as one table, including all data and key=value partition columns."""
    return read_store(spark, args.source)


def _list(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every file in a store with its size and modification time."""
    return list_objects(spark, args.source)


def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count files and bytes per partition for a store in the 'folders' layout."""
    return store.inventory(_list(spark, args), prefix="")


def _plan_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the days that need a backfill from the feed, with reasons, for a store in the 'folders' layout."""
    source_df = typed(_open_feed(spark, args).fetch(spark, Scratch(spark, "fetch")))
    return store.find_days_to_reload(_list(spark, args), source_df, prefix="")


def _expired(spark: SparkSession, args: Namespace) -> DataFrame:
    """List directories of replaced rows that are past the retention period and can be deleted."""
    return _require_existing(DayTable(spark, args.table)).stager.expired(
        timedelta(days=args.keep_days)
    )


def _follow_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each day partition as its snapshot arrives."""
    table = _open_target_table(spark, args, snapshots.SNAPSHOT_TABLE_SCHEMA)
    _run_stream(spark, args, snapshots.follow_snapshots, "day_snapshots", table)


def _follow_figures(spark: SparkSession, args: Namespace) -> None:
    """Update daily and weekly district and battalion totals as snapshots arrive."""
    tables = [
        DayTable(spark, f"{args.target}/{name}", snapshots.METRICS_SCHEMA)
        for name in ("daily", "weekly")
    ]
    _run_stream(spark, args, snapshots.follow_weekly_figures, "day_snapshots", *tables)


def _follow_records(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest version of each record in the input stream."""
    tables = _open_target_table(
        spark, args, records.LATEST_RECORD_SCHEMA
    ), _open_quarantine_table(spark, args)
    _run_stream(spark, args, records.follow_newest_records, "landed_records", *tables)


def _follow_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Classify each incoming record as new, unchanged, corrected or moved to another day."""
    prior_df = spark.read.schema(RAW_SCHEMA).parquet(args.prior)
    _run_stream(
        spark, args, records.follow_verdicts, "landed_records", prior_df, args.target
    )


def _follow_hours(spark: SparkSession, args: Namespace) -> None:
    """Count incoming alarms per hour and battalion."""
    _run_stream(
        spark,
        args,
        alarms.follow_hourly_counts,
        "landed_records",
        _open_target_table(spark, args, alarms.HOURLY_SCHEMA),
    )


def _follow_episodes(spark: SparkSession, args: Namespace) -> None:
    """Sessionize incoming calls into episodes by address."""
    _run_stream(
        spark,
        args,
        alarms.follow_episodes,
        "landed_records",
        _open_target_table(spark, args, alarms.EPISODE_SCHEMA),
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named report, audit, model or trial job on the tables in a data directory."""
    return named_queries()[args.name](spark, args.data)
