"""Command-line interface with one subcommand per job, for use by a scheduler.

The exit code is 1 if a file failed, a delivery was rejected or a model is missing.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brewlake import queries
from brewlake.categories import CATEGORIES
from brewlake.errors import JobError
from brewlake.functions.clock import utc_now
from brewlake.operators import learning
from brewlake.operators.facts import FACTS
from brewlake.plans import bronze, forecasting, gold, history, runs, silver, warehouse
from brewlake.session import start_session
from brewlake.sources import forecast_files, logfiles, manifest_files
from brewlake.sources.lake import Lake
from brewlake.streaming import live_tables, loads

log = logging.getLogger(__name__)

_CATEGORIES = {category.name: category for category in CATEGORIES}
_FACTS = {fact.name: fact for fact in FACTS}
_TRAINERS = {spec.forecast.name: spec for spec in learning.MODEL_SPECS}

# Tables that have a batch appended on every run.
_COMPACTABLE_TABLES = (
    bronze.FILES,
    bronze.MANIFESTS,
    bronze.DONE_MANIFESTS,
    bronze.RUNS,
    *silver.ROWS.values(),
    silver.FILE_LOG,
    silver.MANIFEST_LOG,
    warehouse.MACHINES,
    warehouse.DATES,
    *warehouse.FACT_TABLES.values(),
    gold.LOADED_FILES,
    history.DRINKS.table,
    history.CLEANINGS.table,
    *forecasting.PUBLISHED.values(),
    live_tables.COUNTED_DRINKS.table,
    live_tables.DAILY_COUNTS,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    options.now = options.given_time or utc_now()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("brewlake").setLevel(logging.INFO)
    try:
        options.command(Lake(spark or start_session(), options.lake), options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _bootstrap(lake: Lake, options: argparse.Namespace) -> None:
    """Create missing warehouse tables and merge the catalog into the code dimensions."""
    paths = (options.catalog, options.machines, options.codes)
    merged_df = warehouse.bootstrap(
        lake, *(path and lake.spark.read.parquet(path) for path in paths)
    )
    _show(merged_df.groupBy("outcome").count())


def _ingest(lake: Lake, options: argparse.Namespace) -> None:
    """Ingest new files from the file shares into bronze."""
    share_df = _read_share(lake, options.share)
    previous_state = _read_previous_state(lake, options)
    if options.only_failed:
        summary_df = bronze.retry_failed(lake, share_df, options.now, previous_state)
    else:
        summary_df = bronze.ingest(
            lake, share_df, options.now, previous_state, options.catch_up
        )
    _show(summary_df)
    bronze.raise_on_errors(summary_df)


def _clean(lake: Lake, options: argparse.Namespace) -> None:
    """Clean the files listed in pending manifests and write them to silver."""
    if options.dry_run:
        _write_output(silver.plan_pending(lake), options.output)
    else:
        _emit_report(silver.clean_pending(lake, bronze.landed_files(lake), options.now))


def _scan(lake: Lake, options: argparse.Namespace) -> None:
    """Clean all files in bronze, or in a folder, that are not yet in silver."""
    landed_df = _read_landed_files(lake, options.folder)
    if options.dry_run:
        _write_output(silver.plan_all(lake, landed_df), options.output)
    else:
        _emit_report(silver.clean_all(lake, landed_df, options.now))


def _repair(lake: Lake, options: argparse.Namespace) -> None:
    """Find damaged files in silver and reprocess them from bronze or from a folder."""
    silver.repair(
        lake,
        _read_landed_files(lake, options.folder),
        silver.damaged_files(lake),
        options.now,
    )
    if unrepaired_count := silver.damaged_files(lake).count():
        raise JobError(f"{unrepaired_count} damaged file(s) could not be cleaned again")


def _clean_file(lake: Lake, options: argparse.Namespace) -> None:
    """Clean a single file as the given category."""
    category = _CATEGORIES[options.category]
    _emit_report(silver.clean_one_file(lake, options.file, category, options.now))


def _stream(lake: Lake, options: argparse.Namespace) -> None:
    """Clean and stream files from a folder into silver, including late-arriving files."""
    files_df = logfiles.stream_folder(lake.spark, options.folder)
    loads.files_to_silver(lake, files_df, options.every).awaitTermination()


def _load(lake: Lake, options: argparse.Namespace) -> None:
    """Load the pending silver files into the fact tables."""
    _emit_report(
        gold.load_pending(lake, options.now, [_FACTS[name] for name in options.facts])
    )


def _run(lake: Lake, options: argparse.Namespace) -> None:
    """Run the five-minute pipeline: ingest, clean and load."""
    share_df = _read_share(lake, options.share)
    previous_state = _read_previous_state(lake, options)
    reports = runs.share_to_gold(lake, share_df, options.now, previous_state)
    _show(reports.loaded.summary)
    reports.raise_on_errors()


def _check(lake: Lake, options: argparse.Namespace) -> None:
    """Check for referential integrity violations and duplicate facts."""
    violations = warehouse.check_constraints(lake).filter("violations > 0").collect()
    if violations:
        raise JobError(
            "; ".join(
                f"{r.category}.{r.column_name}: {r.violations}" for r in violations
            )
        )


def _train(lake: Lake, options: argparse.Namespace) -> None:
    """Retrain a forecast's models on the historical data in the lake."""
    _show(runs.retrain(lake, _TRAINERS[options.kind]))


def _forecast(lake: Lake, options: argparse.Namespace) -> None:
    """Run the weekly product or daily cleaning pipeline: merge, forecast and publish."""
    spec = _TRAINERS[options.kind]
    run_pipeline = (
        runs.weekly_demand if spec is learning.DEMAND else runs.daily_cleaning
    )
    forecast_df = run_pipeline(lake, options.now)
    if options.csv:
        forecast_files.write_delivery(forecast_df, options.csv, spec.forecast)
    _show(forecast_df)


def _publish(lake: Lake, options: argparse.Namespace) -> None:
    """Publish a forecast that was delivered as CSV."""
    forecast = _TRAINERS[options.kind].forecast
    delivery = forecast_files.read_delivery(
        lake.spark, options.file, forecast, options.now
    )
    forecasting.publish(lake, forecast, delivery).raise_on_refusal()


def _sql(lake: Lake, options: argparse.Namespace) -> None:
    """Run Spark SQL over the reporting views."""
    warehouse.define_views(lake)
    _write_output(lake.spark.sql(options.statement), options.output)


def _query(lake: Lake, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    query = queries.get_queries_by_name()[options.name]
    params = {"lake_dir": lake.root, "now": options.given_time}
    kwargs = {
        name: value
        for name, value in params.items()
        if value and queries.accepts_parameter(query, name)
    }
    _write_output(query(lake.spark, options.tables, **kwargs), options.output)


def _compact(lake: Lake, options: argparse.Namespace) -> None:
    """Compact the recent batches of each table under a lake path prefix, such as gold."""
    for table in _COMPACTABLE_TABLES:
        if table.path.startswith(options.path):
            lake.compact(table)


def _read_share(lake: Lake, path: str) -> DataFrame:
    return _read_input(lake, path, logfiles.read_folder)


def _read_landed_files(lake: Lake, folder: str | None) -> DataFrame:
    return (
        logfiles.categorize_files(_read_share(lake, folder))
        if folder
        else bronze.landed_files(lake)
    )


def _read_previous_state(
    lake: Lake, options: argparse.Namespace
) -> bronze.LegacyIngestionState:
    manifests_df = bronze.manifests(lake).limit(0)
    state_df = lake.read(bronze.STATE)
    if options.earlier_manifests:
        manifests_df = _read_input(
            lake, options.earlier_manifests, manifest_files.read_manifests
        )
    if options.earlier_state:
        state_df = lake.spark.read.parquet(options.earlier_state)
    return bronze.LegacyIngestionState(manifests_df, state_df)


def _read_input(
    lake: Lake, path: str, read_files: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """Read a ``.parquet`` path as a table, or any other path as a folder using ``read_files``."""
    if path.rstrip("/").endswith(".parquet"):
        return lake.spark.read.parquet(path)
    return read_files(lake.spark, path)


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _write_output(df: DataFrame, output_path: str | None) -> None:
    """Write Parquet if a path is given, otherwise print JSON lines one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
    else:
        for (line,) in df.selectExpr("to_json(struct(*))").toLocalIterator():
            print(line)


def _emit_report(report: silver.CleaningReport | gold.LoadReport) -> None:
    _show(report.summary)
    report.raise_on_errors()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brewlake", description=__doc__)
    parser.add_argument("--lake", required=True, help="the lake's root folder")
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        dest="given_time",
        metavar="TIME",
        help="the time of the run (default: now in UTC); a retry should pass the same time",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    share_help = "a folder of .dat files, or a .parquet table of files"
    output_help = "write the whole result as Parquet into this new folder"

    command = add_command("bootstrap", _bootstrap)
    command.add_argument("catalog", help="the code catalog, as Parquet")
    command.add_argument(
        "--machines", help="an existing machine dimension to start from"
    )
    command.add_argument("--codes", help="existing code dimensions to start from")

    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--catch-up", action="store_true", help="go on until no watermark moves"
    )
    ingest.add_argument(
        "--only-failed", action="store_true", help="just fetch files that failed"
    )
    for command in (ingest, add_command("run", _run)):
        command.add_argument("share", help=share_help)
        command.add_argument(
            "--earlier-manifests", help="from before this lake: JSON or .parquet"
        )
        command.add_argument(
            "--earlier-state", help="watermarks from before this lake, as Parquet"
        )

    scan = add_command("scan", _scan)
    for command in (add_command("clean", _clean), scan):
        command.add_argument(
            "--dry-run", action="store_true", help="only list what would be done"
        )
        command.add_argument(
            "--output", help="write a dry run's list as Parquet into this new folder"
        )
    for command in (scan, add_command("repair", _repair)):
        command.add_argument("folder", nargs="?", help=share_help)

    command = add_command("clean-file", _clean_file)
    command.add_argument("category", choices=_CATEGORIES)
    command.add_argument("file")

    command = add_command("stream", _stream)
    command.add_argument("folder")
    command.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )

    add_command("load", _load).add_argument(
        "--facts", nargs="+", choices=_FACTS, default=list(_FACTS)
    )
    add_command("check", _check)

    add_command("train", _train).add_argument("kind", choices=_TRAINERS)

    command = add_command("forecast", _forecast)
    command.add_argument("kind", choices=_TRAINERS)
    command.add_argument(
        "--csv", help="also write the forecast as CSV into this new folder"
    )

    command = add_command("publish", _publish)
    command.add_argument("kind", choices=_TRAINERS)
    command.add_argument("file")

    command = add_command("sql", _sql)
    command.add_argument("statement")
    command.add_argument("--output", help=output_help)

    command = add_command("query", _query)
    command.add_argument("name", choices=queries.get_queries_by_name(), metavar="name")
    command.add_argument("tables", help="the folder of input tables")
    command.add_argument("--output", help=output_help)

    add_command("compact", _compact).add_argument("path", nargs="?", default="")
    return parser
