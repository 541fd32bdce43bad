"""Run the freight jobs on a storage root."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from freightflow.errors import FreightflowError, NotFoundError, StorageError
from freightflow.jobs import (
    analyses,
    daily_lanes,
    examples,
    export,
    housekeeping,
    ingest,
    lane_reports,
    merges,
    moves,
    repairs,
    summaries,
)
from freightflow.models import duration, package_weight
from freightflow.operators.generate import DEFAULT_SEED
from freightflow.plans.accounts import accounts_in, results_in, uploads_in
from freightflow.session import build_session
from freightflow.sources.datasets import N_SHARDS
from freightflow.sources.storage import Storage
from freightflow.sources.tables import SCHEMAS
from freightflow.streaming.live_lanes import HourlyWeight, ImbalanceAlerts, LaneReport
from freightflow.streaming.locations import LocationLookup
from freightflow.streaming.orders import OrderIngest
from freightflow.streaming.pickups import DispatchSessions, ReturnPairs

Command = Callable[[Storage, Namespace], DataFrame | None]

CATALOG_VIEWS = {"accounts": accounts_in, "uploads": uploads_in, "results": results_in}
MODELS = {"duration": duration, "package_weight": package_weight}
STREAM_JOBS = {
    job.name: job
    for job in (
        OrderIngest,
        LaneReport,
        HourlyWeight,
        ImbalanceAlerts,
        LocationLookup,
        DispatchSessions,
        ReturnPairs,
    )
}


def summarize(storage: Storage, args: Namespace) -> DataFrame:
    """Store the summary of one uploaded dataset or of all."""
    return summaries.store_summaries(storage, args.serial)


def summarize_pending(storage: Storage, args: Namespace) -> DataFrame:
    """Summarise and register every live catalogued dataset that lacks a summary."""
    return summaries.summarize_pending(storage, args.run_date)


def lanes(storage: Storage, args: Namespace) -> DataFrame:
    """Store the lane report of one uploaded dataset or of all."""
    return lane_reports.store_lane_reports(storage, args.serial, args.strict).orderBy(
        "dataset_serial", "section", "rank"
    )


def load(storage: Storage, args: Namespace) -> None:
    """Load one uploaded dataset or all into typed tables."""
    ingest.load_dimensions(storage, args.serial, args.strict)
    print(ingest.load_orders(storage, args.serial, args.strict))


def route(storage: Storage, args: Namespace) -> None:
    """Store the network's shipments with the regions of both ends."""
    ingest.store_routed_shipments(storage, args.strict)


def repair(storage: Storage, args: Namespace) -> DataFrame:
    """Store the network's shipments with mistyped location codes corrected."""
    return repairs.repair_shipments(storage)


def merge(storage: Storage, args: Namespace) -> DataFrame:
    """Merge the uploads of one account or of each; --merged then points other commands at the merged datasets."""
    return (
        merges.merge_uploads(storage, args.account_id)
        .merged.read()
        .groupBy("account_id", "merged_serial")
        .count()
    )


def export_network(storage: Storage, args: Namespace) -> None:
    """Write the network as the text files of a new dataset folder."""
    folder = storage.dataset_folder(args.serial)
    if storage.is_deleted(args.serial):
        raise StorageError(f"{args.serial!r} is the serial of a deleted dataset")
    dimensions = export.export_dimensions(
        storage.read("regions"), storage.read("locations"), folder
    )
    shipments = export.export_shipments(storage.read("shipments"), folder, args.shards)
    print(
        f"set aside {dimensions.count()} regions or locations and {shipments.count()} shipments"
    )


def example(storage: Storage, args: Namespace) -> None:
    """Create and catalogue an example dataset for a user, and print its serial."""
    print(examples.create_example(storage, args.username, args.seed, args.run_date))


def analyze(storage: Storage, args: Namespace) -> DataFrame:
    """Run a registered analysis, or any module:function, on a catalogued dataset or on 'network'."""
    result = analyses.run_analysis(
        storage, args.analysis, args.dataset, args.run_date, args.trial
    )
    print(result.serial or "trial run, nothing was stored")
    return result.rows


def show(storage: Storage, args: Namespace) -> DataFrame:
    """Show one stored result, or the lines of all text results."""
    if args.serial and storage.results.has_table(args.serial):
        return storage.results.read_table(args.serial)
    return summaries.load_reports(storage, args.serial).orderBy(
        "result_serial", "line_no"
    )


def audit(storage: Storage, args: Namespace) -> DataFrame:
    """Check stored datasets and results against the catalog."""
    return housekeeping.audit(storage)


def purge(storage: Storage, args: Namespace) -> DataFrame:
    """Delete all expired entries, or only inputs/<serial> or results/<serial>."""
    if args.path is None:
        return housekeeping.purge_expired(storage, args.run_date).where(
            "outcome <> 'kept'"
        )
    return housekeeping.delete_entry(storage, args.path).where("outcome <> 'kept'")


def delete(storage: Storage, args: Namespace) -> DataFrame:
    """Delete the folders inputs/<serial> and results/<serial>, catalogued or not."""
    return housekeeping.delete_folders(storage, args.paths).where("outcome <> 'kept'")


def status(storage: Storage, args: Namespace) -> DataFrame:
    """Show the accounts, the uploads or the results of the storage root."""
    return CATALOG_VIEWS[args.view](storage)


def move_locations(storage: Storage, args: Namespace) -> DataFrame:
    """Apply a Parquet batch of location updates to the lookup and its history, and restate the flows."""
    updates = storage.spark.read.schema(SCHEMAS["location_updates"]).parquet(args.path)
    moves.record_history(storage, updates)
    return moves.apply_location_updates(storage, updates)


def refresh_lanes(storage: Storage, args: Namespace) -> DataFrame:
    """Merge a numbered Parquet batch of shipments into the stored daily lanes."""
    shipments = storage.spark.read.schema(SCHEMAS["shipments"]).parquet(args.path)
    return daily_lanes.refresh_daily_lanes(storage, [(args.number, shipments)])


def follow(storage: Storage, args: Namespace) -> DataFrame:
    """Start or resume a streaming job on its landing folder."""
    job = STREAM_JOBS[args.job](storage)
    job.start(args.until_caught_up, args.files_per_batch).awaitTermination()
    return job.result()


def compact(storage: Storage, args: Namespace) -> None:
    """Merge the many small folders in the logs of a stopped streaming job."""
    STREAM_JOBS[args.job](storage).compact()


def train(storage: Storage, args: Namespace) -> None:
    """Fit and store a model on the bookings before the run date."""
    MODELS[args.model].train(storage, args.run_date)


def score(storage: Storage, args: Namespace) -> DataFrame:
    """Apply a stored model to the bookings from the run date on."""
    return MODELS[args.model].score(storage, args.run_date)


def query(storage: Storage, args: Namespace) -> DataFrame:
    """Run any query over the folder of tables, for example plans.lanes.top_unbalanced_lanes."""
    try:
        function = resolve_name(f"freightflow.{args.name}")
    except (ImportError, AttributeError, ValueError) as error:
        raise NotFoundError(f"no query {args.name!r}") from error
    return function(storage.spark, storage.data_dir)


def build_parser() -> ArgumentParser:
    """The command line. Each command is described by the docstring of its function."""
    parser = ArgumentParser(prog="freightflow", description=__doc__)
    parser.add_argument("--root", required=True, help="the storage root, a path or URI")
    parser.add_argument(
        "--data-dir", help="the folder of input tables; the root by default"
    )
    parser.add_argument(
        "--merged",
        action="store_true",
        help="work on the merged datasets instead of the uploads",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="today by default",
    )
    parser.add_argument(
        "--output",
        help="write the returned rows to this new Parquet folder instead of showing them",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="N",
        help="how many returned rows to show",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, **arguments: dict) -> None:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, options in arguments.items():
            is_option = "action" in options or "default" in options
            subparser.add_argument(
                f"--{name.replace('_', '-')}" if is_option else name, **options
            )

    required = {}
    optional = {"nargs": "?"}
    flag = {"action": "store_true"}
    add(summarize, serial=optional)
    add(summarize_pending)
    add(lanes, serial=optional, strict=flag)
    add(load, serial=optional, strict=flag)
    add(route, strict=flag)
    add(repair)
    add(merge, account_id={"type": int, **optional})
    add(export_network, serial=required, shards={"type": int, "default": N_SHARDS})
    add(example, username=required, seed={"type": int, "default": DEFAULT_SEED})
    add(analyze, analysis=required, dataset=required, trial=flag)
    add(show, serial=optional)
    add(audit)
    add(purge, path=optional)
    add(delete, paths={"nargs": "+"})
    add(status, view={"choices": sorted(CATALOG_VIEWS)})
    add(move_locations, path=required)
    add(refresh_lanes, number={"type": int}, path=required)
    add(
        follow,
        job={"choices": sorted(STREAM_JOBS)},
        until_caught_up=flag,
        files_per_batch={"type": int, "default": None},
    )
    add(compact, job={"choices": sorted(STREAM_JOBS)})
    add(train, model={"choices": sorted(MODELS)})
    add(score, model={"choices": sorted(MODELS)})
    add(query, name=required)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        storage = Storage(build_session(), args.root, args.data_dir)
        rows = args.command(
            merges.MergedDatasets(storage) if args.merged else storage, args
        )
    except FreightflowError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if rows is not None and args.output:
        rows.write.parquet(args.output)
    elif rows is not None:
        rows.show(args.show, truncate=False)
    return 0
