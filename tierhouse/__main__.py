"""Command-line interface: `python -m tierhouse --warehouse FOLDER COMMAND ...`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from tierhouse.jobs.batch import BatchState
from tierhouse.jobs.settings import run_batch
from tierhouse.session import build_session
from tierhouse.sources.warehouse import ParquetTables, Warehouse


def _cmd_run(warehouse: Warehouse, options: argparse.Namespace) -> int:
    variables = dict(setting.split("=", 1) for setting in options.set)
    return run_batch(
        warehouse, options.settings, options.batch_id, variables, options.period
    ).value


def _cmd_status(warehouse: Warehouse, options: argparse.Namespace) -> int:
    state = BatchState(warehouse, options.batch_id)
    if state.period is None:
        print(f"{options.batch_id} has not run yet")
        return 1
    print(f"{options.batch_id} stands at {state.period}")
    state.statuses().orderBy(["run_period", "job_name"], ascending=[False, True]).show(
        options.rows, False
    )
    return 0


def _cmd_import(warehouse: Warehouse, options: argparse.Namespace) -> int:
    df = warehouse.spark.read.parquet(options.parquet)
    if options.partition_by:
        warehouse.partitioned(options.table).load(df, options.partition_by)
    else:
        warehouse.versioned(options.table).replace(df)
    return 0


def _cmd_versions(warehouse: Warehouse, options: argparse.Namespace) -> int:
    table = warehouse.versioned(options.table)
    if options.restore:
        table.restore(options.restore)
    for version in table.versions():
        print(version.number, version.label or "")
    return 0


def _cmd_undo(warehouse: Warehouse, options: argparse.Namespace) -> int:
    warehouse.partitioned(options.table).clear([options.period])
    return 0


def _cmd_compact(warehouse: Warehouse, options: argparse.Namespace) -> int:
    report = warehouse.partitioned(options.table).compact(
        options.first_open_month, options.file_megabytes << 20
    )
    print(
        f"compacted {len(report.months)} months: {report.files_before} data files before, {report.files_after} after"
    )
    return 0


def _cmd_unused(warehouse: Warehouse, options: argparse.Namespace) -> int:
    for path in warehouse.table(options.table).unused_folders():
        print(path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierhouse", description="Load and maintain a layered warehouse."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds the tables and the batches' state",
    )
    parser.add_argument(
        "--inputs", help="a folder of <name>.parquet tables, read as input.<name>"
    )
    parser.add_argument(
        "--schema-prefix",
        help="keep written tables in the catalog as <prefix><layer>.<table>",
    )
    subparsers = parser.add_subparsers(required=True)

    exit_codes = "exit code 1: error, 2: file missing, 3: waiting for another batch, 4: out of time"
    run_parser = subparsers.add_parser(
        "run", help=f"run a batch as far as it can go; {exit_codes}"
    )
    run_parser.add_argument("batch_id")
    run_parser.add_argument(
        "--settings", required=True, help="the TOML file that describes the batch"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a variable of the settings",
    )
    run_parser.add_argument(
        "--period", help="move the batch to this period and run just that one"
    )
    run_parser.set_defaults(command=_cmd_run)

    status_parser = subparsers.add_parser(
        "status", help="show where a batch stands, and its latest job statuses"
    )
    status_parser.add_argument("batch_id")
    status_parser.add_argument("--rows", type=int, default=50)
    status_parser.set_defaults(command=_cmd_status)

    import_parser = subparsers.add_parser(
        "import", help="store existing Parquet data as a table"
    )
    import_parser.add_argument("table")
    import_parser.add_argument("parquet")
    import_parser.add_argument(
        "--partition-by", help="the period column of a raw table, keyless log or mart"
    )
    import_parser.set_defaults(command=_cmd_import)

    versions_parser = subparsers.add_parser(
        "versions", help="list a table's versions, newest first"
    )
    versions_parser.add_argument("table")
    versions_parser.add_argument(
        "--restore",
        type=int,
        metavar="NUMBER",
        help="first make this version current again",
    )
    versions_parser.set_defaults(command=_cmd_versions)

    undo_parser = subparsers.add_parser(
        "undo", help="remove one period's rows from a partitioned table"
    )
    undo_parser.add_argument("table")
    undo_parser.add_argument("period")
    undo_parser.set_defaults(command=_cmd_undo)

    compact_parser = subparsers.add_parser(
        "compact", help="let the periods of each closed month share a few large files"
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument("first_open_month")
    compact_parser.add_argument("--file-megabytes", type=int, default=256)
    compact_parser.set_defaults(command=_cmd_compact)

    unused_parser = subparsers.add_parser(
        "unused", help="list the backups and old versions of a table that is at rest"
    )
    unused_parser.add_argument("table")
    unused_parser.set_defaults(command=_cmd_unused)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    # Period partition values in imported and input tables look numeric but must be read as strings.
    spark = build_session(
        overrides={"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    )
    inputs = ParquetTables(spark, options.inputs) if options.inputs else None
    return options.command(
        Warehouse(spark, options.warehouse, inputs, options.schema_prefix), options
    )


if __name__ == "__main__":
    sys.exit(main())
