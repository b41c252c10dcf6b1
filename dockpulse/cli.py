"""The command line: one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from dockpulse.jobs import batch, chain, collector, dashboard, retention, upkeep
from dockpulse.operators.panels import ALL_STATIONS
from dockpulse.operators.quality import drop_future_timestamps
from dockpulse.plans.catalog import PLANS
from dockpulse.session import get_session
from dockpulse.sources.keyed_table import KeyedTable
from dockpulse.sources.lake import read_lake, read_lines, stream_lake
from dockpulse.sources.loads import Load
from dockpulse.sources.polls import RESPONSE_FILES, read_polls, stream_polls
from dockpulse.sources.store import Store
from dockpulse.streaming import aggregates, alerts, feeds, live_tables, signals
from dockpulse.streaming.collector import start_collector
from dockpulse.streaming.run import StreamRun

# Streaming jobs over the lake that append to the store, and those that keep a table of their own.
STORE_STREAMS = {
    "windows": aggregates.start_window_means,
    "clean": feeds.start_clean_feed,
    "totals": aggregates.start_contract_totals,
    "sessions": aggregates.start_reporting_sessions,
    "pairs": signals.start_full_empty_pairs,
}
TABLE_STREAMS = {
    "updates": feeds.start_terminal_updates,
    "latest": live_tables.start_latest_state,
    "alerts": alerts.start_empty_alerts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dockpulse").setLevel(logging.INFO)
    result = args.command(spark or get_session(f"dockpulse {args.name}"), args)
    if args.show:
        result.show(args.show, truncate=False)


def _collect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land raw polls in the lake."""
    load = Load(args.load_id, args.load_number) if args.load_id else None
    return collector.ingest_polls(_load_polls(spark, args), args.lake, load).preview


def _collect_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land polls as they arrive, with an account of each."""
    polls = stream_polls(spark, args.polls, args.polls_format)
    return start_collector(
        polls, args.lake, args.table, _build_stream_run(args)
    ).result()


def _batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the per-station and the global statistics."""
    options = "station_collection", "capacity_collection", "strict"
    settings = _get_job_kwargs(batch.run_batch, args, *options)
    return batch.run_batch(
        spark, args.lake, _build_store(args), args.contract, **settings
    ).by_station


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the lake into a collection: by default the dashboard's sliding windows."""
    start = STORE_STREAMS[args.job]
    settings = _get_job_kwargs(start, args, "collection", "lateness", "length", "slide")
    return start(
        _load_arrivals(spark, args),
        _build_store(args),
        _build_stream_run(args),
        **settings,
    ).result()


def _track(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the lake into a table of terminal updates, latest states or alerts."""
    return TABLE_STREAMS[args.job](
        _load_arrivals(spark, args), args.table, _build_stream_run(args)
    ).result()


def _deviations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag arriving snapshots that are far from the stored windows' hourly average."""
    arrivals = _load_arrivals(spark, args)
    documents = _load_documents(spark, args)
    return signals.start_baseline_deviations(
        arrivals,
        documents,
        _build_store(args),
        _build_stream_run(args),
        collection=args.output_collection,
    ).result()


def _heatmap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the heat map of all names current as windows are stored."""
    documents = _build_store(args).read_stream(
        spark, args.collection, _load_documents(spark, args).schema
    )
    return live_tables.start_heatmap_cells(
        documents, args.table, _build_stream_run(args)
    ).result()


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh every panel of the dashboard from the stored windows."""
    return dashboard.refresh_dashboard(
        _load_documents(spark, args), _build_store(args), args.station
    )["kpi"]


def _chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take raw polls through lake, stream and store to the dashboard's time series."""
    run = StreamRun(args.checkpoint, partitions=args.partitions)
    return chain.run_polls_to_series(
        _load_polls(spark, args), args.lake, _build_store(args), run
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the sliding windows of all history."""
    return batch.backfill_windows(_load_records(spark, args), _build_store(args))


def _merge_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the arrivals of finished days into the per-station statistics."""
    return batch.merge_arrivals(
        _load_records(spark, args), args.days, KeyedTable(spark, args.table)
    )


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sort the lake's lines into accepted records and a quarantine."""
    return upkeep.quarantine_lines(
        read_lines(spark, args.lake, args.contract), _build_store(args)
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the lake as Parquet by contract and day, without repeated records."""
    return upkeep.compact(_load_records(spark, args), args.table, args.days)


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the old days of a typed lake by hourly summaries."""
    return retention.expire(
        spark, args.lake, KeyedTable(spark, args.table), args.cutoff
    )


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the stored windows into a table with one row per window and station."""
    table = KeyedTable(spark, args.table)
    return upkeep.upsert_windows(_load_documents(spark, args), table, args.load_id)


def _check_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append two probe rows to the store, and read them back."""
    return upkeep.probe_store(spark, _build_store(args))


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a plan over a folder of archived tables, and store its result under the plan's name."""
    plan = PLANS[args.plan]
    options = "contract", "station", "test_from", "pace_seconds", "extra_fields"
    settings = _get_job_kwargs(plan, args, *options)
    return _build_store(args).overwrite(plan(spark, args.tables, **settings), args.plan)


def _get_job_kwargs(job: Callable, args: Namespace, *names: str) -> dict[str, object]:
    """Those of the named options that were given. One that ``job`` does not take is an error."""
    given = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    unknown = given.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        raise SystemExit(f"This job has no setting {', '.join(sorted(unknown))}")
    return given


def _load_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_polls(spark, args.polls, args.polls_format)


def _load_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_lake(spark, args.lake, args.contract, strict=args.strict)


def _load_arrivals(spark: SparkSession, args: Namespace) -> DataFrame:
    records = stream_lake(
        spark,
        args.lake,
        args.contract,
        strict=args.strict,
        files_per_batch=args.files_per_batch,
    )
    return drop_future_timestamps(records) if args.skip_clocks_ahead else records


def _load_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return _build_store(args).read(spark, args.collection, keep_id=True)


def _build_store(args: Namespace) -> Store:
    return Store(
        args.store, args.store_format, dict(args.store_option), args.collection_option
    )


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval, partitions=args.partitions)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dockpulse", description="Bike-share station monitoring jobs."
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(command=run)
        options.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for add_options in option_groups:
            add_options(options)
        return options

    command(_collect, _polls_options, _load_options)
    command(_collect_stream, _polls_options, _table_option, _stream_options)
    command(_chain, _polls_options, _store_options, _checkpoint_option)
    command(_batch, _lake_options, _store_options, _statistics_options)
    for job in (_backfill, _quarantine):
        command(job, _lake_options, _store_options)
    command(_check_store, _store_options)
    command(_compact, _lake_options, _table_option).add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        help="first and last poll date to rebuild",
    )
    command(_expire, _retention_options, _table_option)
    command(_merge_stats, _lake_options, _table_option).add_argument(
        "days",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="UTC date of arrival",
    )

    stream = command(_stream, _arrivals_options, _store_options, _stream_options)
    stream.add_argument("job", nargs="?", choices=STORE_STREAMS, default="windows")
    stream.add_argument(
        "--collection", help="the collection to append to, if not the job's own"
    )
    stream.add_argument(
        "--lateness", help="how long to wait for late rows, like '10 minutes'"
    )
    stream.add_argument("--length", help="for windows: how long each lasts")
    stream.add_argument("--slide", help="for windows: how often one starts")
    command(_track, _arrivals_options, _table_option, _stream_options).add_argument(
        "job", choices=TABLE_STREAMS
    )
    command(
        _deviations, _arrivals_options, _windows_options, _stream_options
    ).add_argument(
        "--output-collection",
        default=signals.BASELINE_DEVIATIONS,
        help="where to append",
    )
    command(_heatmap, _windows_options, _table_option, _stream_options)
    command(_dashboard, _windows_options).add_argument(
        "--station", default=ALL_STATIONS, help="show this station name only"
    )
    command(_upsert, _windows_options, _table_option).add_argument(
        "--load-id",
        required=True,
        help="a name for this load; a repeated one is skipped",
    )

    report = command(_report, _store_options)
    report.add_argument(
        "plan", choices=sorted(PLANS), metavar="PLAN", help="one of %(choices)s"
    )
    report.add_argument("--tables", required=True, help="folder of the archived tables")
    report.add_argument("--contract", help="for plans about one contract")
    report.add_argument("--station", help="for plans about one station name")
    report.add_argument(
        "--test-from", type=_instant, help="for forecasts: the end of training"
    )
    report.add_argument(
        "--pace-seconds", type=int, help="for the audit: time between batches"
    )
    report.add_argument(
        "--extra-fields", help="for reading the lake, like 'card_reader boolean'"
    )
    return parser


def _load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-id", help="a name for this run, which makes it safe to repeat"
    )
    parser.add_argument(
        "--load-number",
        type=int,
        default=0,
        help="its rising number, if the name is used again",
    )


def _statistics_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--station-collection", help="the collection of per-station statistics"
    )
    parser.add_argument(
        "--capacity-collection", help="the collection of global statistics"
    )
    parser.set_defaults(strict=True)


def _retention_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="Parquet lake by contract and arrival day"
    )
    parser.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="first UTC arrival date to keep",
    )


def _polls_options(parser: ArgumentParser) -> None:
    parser.add_argument("--polls", required=True, help="folder of raw poll responses")
    parser.add_argument(
        "--polls-format",
        default="parquet",
        help=f"a Spark file format, or '{RESPONSE_FILES}'",
    )
    parser.add_argument("--lake", required=True, help="lake to append to")


def _lake_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="lake to read")
    parser.add_argument("--contract", help="read this contract's folder only")
    parser.add_argument(
        "--strict",
        action=BooleanOptionalAction,
        default=False,
        help="one JSON object per line",
    )


def _arrivals_options(parser: ArgumentParser) -> None:
    _lake_options(parser)
    parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    parser.add_argument(
        "--skip-clocks-ahead",
        action="store_true",
        help="leave out rows stamped after they landed",
    )


def _store_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", help="folder of the collections; leave out for a connector"
    )
    parser.add_argument(
        "--store-format", default="parquet", help="any Spark data source"
    )
    parser.add_argument(
        "--store-option",
        action="append",
        default=[],
        type=_key_value,
        metavar="KEY=VALUE",
    )
    parser.add_argument(
        "--collection-option",
        default="collection",
        help="connector option that names a collection",
    )


def _windows_options(parser: ArgumentParser) -> None:
    _store_options(parser)
    parser.add_argument(
        "--collection", default=aggregates.WINDOW_MEANS, help="the stored windows"
    )


def _table_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="folder of the table that the job keeps"
    )


def _checkpoint_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="the job's folder on shared storage"
    )
    parser.add_argument(
        "--partitions", type=int, help="state partitions; fixed by the first run"
    )


def _stream_options(parser: ArgumentParser) -> None:
    _checkpoint_option(parser)
    parser.add_argument(
        "--interval", help="run live at this pace, like '1 minute'; else run once"
    )


def _key_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
