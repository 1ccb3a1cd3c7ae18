"""Run the jobs from a shell or a scheduler. Each command prints what it did as lines of JSON.

Databases are described by Spark settings, so that no password has to stand on a command line:
spark.tallyvolt.source.url, .user, .password and so on for the source, and the same under
spark.tallyvolt.warehouse for the target.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tallyvolt import runs
from tallyvolt.functions.control import allows_start
from tallyvolt.layout import CONTROL_SCHEMA, MODE, SOURCE_SCHEMA
from tallyvolt.operators.control import (
    get_eligible_runs,
    get_latest_runs,
    resolve_scope,
)
from tallyvolt.operators.frames import cast_to_schema, lowercase_columns, union_by_name
from tallyvolt.operators.scopes import KeyRange, Scope
from tallyvolt.plans import (
    export,
    extract,
    load,
    maintenance,
    migrate,
    resend,
    retire,
    stage,
)
from tallyvolt.plans.cycle import Cycle
from tallyvolt.plans.gates import check_load_readiness
from tallyvolt.plans.inputs import FolderInputs
from tallyvolt.plans.migrate_invoices import (
    RANGE_DOCUMENTS,
    InvoiceTables,
    migrate_invoices,
)
from tallyvolt.plans.reporting import CORRUPT_ARCHIVES, RunFolder
from tallyvolt.queries import checks, figures, intake, loads, run_control, steps, upkeep
from tallyvolt.session import build_session
from tallyvolt.sources.database import (
    SOURCE_SETTINGS,
    WAREHOUSE_SETTINGS,
    Database,
    extract_source,
)
from tallyvolt.sources.landing import ARCHIVE_PATTERN, list_archives
from tallyvolt.sources.mode_folders import ModeFolders
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.control_log import ControlLog, ControlTable, RunControl
from tallyvolt.storage.member_index import MemberIndex
from tallyvolt.storage.target import Target
from tallyvolt.storage.warehouse import ListedKeys, WarehouseTable
from tallyvolt.storage.workspace import materialize_to_parquet

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], Iterable[dict]]

QUERIES = {
    name: function
    for module in (loads, intake, steps, upkeep, run_control, checks, figures)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and not name.startswith("_")
}


def _build_database(spark: SparkSession, prefix: str) -> Database:
    database = Database.from_settings(spark, prefix)
    if database is None:
        raise SystemExit(f"the setting {prefix}.url is missing")
    return database


def _source(
    spark: SparkSession, args: Arguments, keys: KeyRange | None = None
) -> DataFrame:
    if args.source_table:
        database = _build_database(spark, SOURCE_SETTINGS)
        part = f"{keys.lo}-{keys.hi}" if keys else "all"
        folder = args.copy_folder and f"{args.copy_folder}/{part}"
        return extract_source(spark, database, args.source_table, keys, folder)
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(args.source)
    return keys.matches(rows) if keys else rows


def _build_target(spark: SparkSession, args: Arguments) -> Target:
    if args.target_table:
        return WarehouseTable(
            spark, _build_database(spark, WAREHOUSE_SETTINGS), args.target_table
        )
    return BucketedTable(spark, args.target)


def _build_staging_area(spark: SparkSession, args: Arguments) -> StagingArea:
    return StagingArea(spark, args.staging, ModeFolders(dict(args.mode_folder)))


def _build_run_control(spark: SparkSession, args: Arguments) -> RunControl:
    if args.control_table:
        return ControlTable(
            spark, _build_database(spark, WAREHOUSE_SETTINGS), args.control_table
        )
    earlier = None
    if args.earlier_control:
        earlier = cast_to_schema(
            lowercase_columns(spark.read.parquet(args.earlier_control)), CONTROL_SCHEMA
        )
    return ControlLog(spark, args.control, earlier)


def _read_removal_list(
    spark: SparkSession, args: Arguments
) -> DataFrame | Scope | None:
    if args.removal_table:
        return ListedKeys(
            _build_database(spark, WAREHOUSE_SETTINGS), args.removal_table
        )
    return (
        lowercase_columns(spark.read.parquet(args.removal_list))
        if args.removal_list
        else None
    )


def _extract(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Pack source documents into tar files and write their receipts."""
    source = _source(spark, args, KeyRange(*args.keys, "nsu") if args.keys else None)
    yield asdict(
        extract.extract_to_archives(source, _build_staging_area(spark, args), args.mode)
    )


def _stage(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Parse the tar files of a mode that are not loaded yet into staged documents."""
    staged = stage.stage_pending_archives(
        _build_staging_area(spark, args), args.reports, args.mode
    )
    yield {"documents": staged.count(), "malformed": staged.filter("malformed").count()}


def _request(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Record that a mode's input is ready, with the keys that its load is to replace."""
    _build_run_control(spark, args).record_success(args.routine, args.mode, args.keys)
    yield {"mode": args.mode, "status": runs.SUCCEEDED}


def _restart(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Mark a failed run for restart."""
    _build_run_control(spark, args).mark_restart(args.routine, args.mode)
    yield {"mode": args.mode, "status": runs.RESTART}


def _status(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Show the last control event of each mode, and whether it allows a start."""
    events = (
        _build_run_control(spark, args).read().filter(col("cod_rotina") == args.routine)
    )
    latest = resolve_scope(get_latest_runs(events)).withColumn(
        "allows_start", allows_start()
    )
    return (
        row.asDict() for row in latest.orderBy("cod_tipo_execucao").toLocalIterator()
    )


def _due(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Show the modes whose last run allows a start and that have archives which are not loaded."""
    lists = _build_staging_area(spark, args).archive_lists
    waiting = union_by_name(lists.pending(mode) for mode in runs.MODES)
    events = (
        _build_run_control(spark, args).read().filter(col("cod_rotina") == args.routine)
    )
    due = get_eligible_runs(get_latest_runs(events), waiting).select(
        col("cod_tipo_execucao").alias(MODE)
    )
    return (
        row.asDict()
        for row in list_archives(waiting).join(due, MODE).orderBy(MODE).collect()
    )


def _gates(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Show why each mode's load can or cannot start, and what waits for it. Nothing is written."""
    inputs = FolderInputs(
        _build_staging_area(spark, args), waiting_pattern=args.waiting
    )
    places = inputs, _build_target(spark, args), _build_run_control(spark, args)
    gates = check_load_readiness(*places, args.routine, args.from_archives)
    return (row.asDict() for row in gates.orderBy(MODE).collect())


def _resend(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Pack again the requested documents that have not landed, or not unharmed."""
    verdicts = resend.resend_requested_ranges(
        partial(_source, spark, args),
        _build_staging_area(spark, args),
        _build_run_control(spark, args),
        args.reports,
        args.routine,
    )
    counts = verdicts.groupBy(MODE, "verdict").agg(count("*").alias("documents"))
    return (row.asDict() for row in counts.orderBy(MODE, "verdict").collect())


def _cycle(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Extract, stage, request and load one key range. Run it again to finish it after a stop."""
    places = (
        _build_staging_area(spark, args),
        _build_target(spark, args),
        _build_run_control(spark, args),
        args.reports,
    )
    source = _source(spark, args, KeyRange(*args.keys, "nsu"))
    yield asdict(
        Cycle(*places, args.mode, args.routine).run(source, *args.keys, args.load_time)
    )


def _load(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Replace a slice of the totals by what is staged, for one mode or several."""
    job = load.LoadJob(
        spark,
        FolderInputs(
            _build_staging_area(spark, args),
            _read_removal_list(spark, args),
            args.waiting,
        ),
        _build_target(spark, args),
        _build_run_control(spark, args),
        args.reports,
        strict=args.strict,
        from_archives=args.from_archives,
        routine=args.routine,
    )
    run = job.run_together if args.together else job.run_cycle
    return map(asdict, run(dict.fromkeys(args.modes, args.load_time), args.run_id))


def _retire(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Retire the tar files of a mode whose invoices are all in the totals. None is deleted."""
    lists = _build_staging_area(spark, args).archive_lists
    totals = _build_target(spark, args).read()
    judged = retire.retire_loaded_archives(
        lists.unretired(args.mode), totals, lists, args.reports
    )
    counts = count_if("retired").alias("retired"), count_if(~col("retired")).alias(
        "held"
    )
    yield judged.agg(*counts).first().asDict()


def _index(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Note where each XML member of the newly landed tar files lies."""
    index = MemberIndex(_build_staging_area(spark, args).landing, args.index)
    archives = index.update()
    folder = RunFolder(spark, args.reports, "index_archives")
    yield {
        "archives": archives,
        "damaged": folder.warn_of(CORRUPT_ARCHIVES, index.damaged()),
    }


def _fetch(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Get the original XML of listed keys through the index, without unpacking any archive."""
    index = MemberIndex(_build_staging_area(spark, args).landing, args.index)
    originals = index.originals(lowercase_columns(spark.read.parquet(args.ids)))
    counts = count("file_path").alias("found"), count_if(isnull("file_path")).alias(
        "missing"
    )
    yield materialize_to_parquet(originals, args.out).agg(*counts).first().asDict()


def _migrate_invoices(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Migrate headers and line items between the databases, on from the last finished range."""
    tables = InvoiceTables(
        spark, _build_database(spark, WAREHOUSE_SETTINGS), args.prefix
    )
    source = _build_database(spark, SOURCE_SETTINGS), args.source_table
    return map(
        asdict, migrate_invoices(*source, tables, args.reports, args.range_documents)
    )


def _migrate(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Fill the totals table from the whole source."""
    source = _source(spark, args)
    target = _build_target(spark, args)
    yield asdict(migrate.migrate(source, target, args.reports, args.load_time))


def _catch_up(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Work off the source above a key in slices, going on from the last recorded one."""
    slices = migrate.catch_up(
        partial(_source, spark, args),
        _build_target(spark, args),
        _build_run_control(spark, args),
        args.reports,
        args.above,
        args.slices,
        args.load_time,
        args.routine,
    )
    return map(asdict, slices)


def _repair(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Reload the documents that are missing, repeated or outdated."""
    target = _build_target(spark, args)
    source = _source(spark, args)
    counts = maintenance.repair(target, source, args.reports, args.load_time)
    yield {"deleted": counts.deleted, "inserted": counts.inserted}


def _deduplicate(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Keep only the newest row of each key."""
    yield {
        "buckets_rewritten": maintenance.deduplicate(BucketedTable(spark, args.table))
    }


def _backfill(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Fill the IBS and CBS columns of older rows from the source."""
    table = BucketedTable(spark, args.table)
    source = _source(spark, args)
    yield {
        "buckets_rewritten": maintenance.backfill_reform_columns(
            table, source, args.load_time
        )
    }


def _export(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Publish the totals as a ledger with one folder per month."""
    export.export_monthly_ledger(_build_target(spark, args).read(), args.out)
    return (
        {"folder": folder} for folder in export.list_month_partitions(spark, args.out)
    )


def _folders(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """List the folders that hold a table's rows, for tools that read plain Parquet."""
    versions = BucketedTable(spark, args.table).versions
    return ({"folder": folder} for folder in versions.folders(versions.version()))


def _unused(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """List the folders of a table that only older versions need. Nothing is deleted."""
    folders = BucketedTable(spark, args.table).versions.unused_folders(
        args.keep_versions
    )
    return ({"folder": folder} for folder in folders)


def _query(spark: SparkSession, args: Arguments) -> Iterable[dict]:
    """Run an audit, a report or the rehearsal of a job on a snapshot."""
    result = QUERIES[args.name](spark, args.snapshot)
    if args.out is None:
        return (row.asDict() for row in result.take(args.show))
    result.write.parquet(args.out)
    return [{"folder": args.out}]


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, form: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, action="append", default=[], type=pair, metavar=form, help=meaning
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--source", help="Parquet copy of the source documents")
    group.add_argument("--source-table", help="table in the source database")
    parser.add_argument(
        "--copy-folder", help="keeps what is read of that table, for a restart"
    )


def _target_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--target", help="folder of the totals table")
    group.add_argument("--target-table", help="totals table in the warehouse")


def _table_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="folder of a stored table")


def _index_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--index", required=True, help="folder of the index of members")


def _staging_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--staging", required=True, help="root of the staging area")
    _add_key_value_option(
        parser, "--mode-folder", "MODE=FOLDER", "a mode's folder, if named otherwise"
    )


def _reports_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--reports", required=True, help="folder for logs and set-aside rows"
    )


def _control_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--control", help="folder of the control log")
    group.add_argument("--control-table", help="control table in the warehouse")
    parser.add_argument(
        "--earlier-control", help="Parquet events that the log follows on from"
    )
    parser.add_argument("--routine", type=int, default=runs.TOTALS_ROUTINE)


def _gate_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--waiting", default=ARCHIVE_PATTERN, help="files that open the gate"
    )
    parser.add_argument(
        "--from-archives", action="store_true", help="skip the parsing stage"
    )


def _mode_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("mode", nargs="?", choices=runs.MODES, default=runs.INCREMENTAL)


def _time_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--load-time", type=datetime.fromisoformat, help="by default, now"
    )


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="tallyvolt", description=__doc__)
    _add_key_value_option(parser, "--conf", "NAME=VALUE", "a Spark setting")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Command, *option_sets: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for add_options in option_sets:
            add_options(added)
        return added

    into_target = (_target_options, _reports_option, _time_option)
    options = command(_extract, _mode_argument, _source_options, _staging_option)
    options.add_argument("--keys", nargs=2, type=int, metavar=("ABOVE", "UP_TO"))
    command(_stage, _mode_argument, _staging_option, _reports_option)
    options = command(_request, _mode_argument, _control_options)
    options.add_argument(
        "--keys", nargs=2, metavar=("FIRST", "LAST"), help="numbers or dates"
    )
    command(_restart, _mode_argument, _control_options)
    command(_status, _control_options)
    command(_due, _staging_option, _control_options)
    command(_gates, _staging_option, _control_options, _target_options, _gate_options)
    from_source = (_source_options, _staging_option, _control_options)
    command(_resend, *from_source, _reports_option)
    options = command(_cycle, _mode_argument, *from_source, *into_target)
    options.add_argument(
        "--keys", nargs=2, type=int, metavar=("ABOVE", "UP_TO"), required=True
    )

    options = command(
        _load, _staging_option, _control_options, _gate_options, *into_target
    )
    options.add_argument(
        "modes", nargs="*", type=runs.require_known, default=[runs.INCREMENTAL]
    )
    options.add_argument(
        "--removal-list", help="Parquet list of the keys that mode list deletes"
    )
    options.add_argument(
        "--removal-table", help="the same list as a table in the warehouse"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on any invalid amount"
    )
    options.add_argument(
        "--together", action="store_true", help="load the modes at the same time"
    )
    options.add_argument(
        "--run-id", help="a retry with the same id is not applied twice"
    )

    command(_retire, _mode_argument, _staging_option, _target_options, _reports_option)
    command(_index, _staging_option, _index_option, _reports_option)
    options = command(_fetch, _staging_option, _index_option)
    options.add_argument(
        "--ids", required=True, help="Parquet list of the keys, in id_nf3e"
    )
    options.add_argument("--out", required=True, help="new folder for the originals")
    options = command(_migrate_invoices, _reports_option)
    options.add_argument(
        "--source-table", required=True, help="table in the source database"
    )
    options.add_argument(
        "--prefix", default="invoice", help="of the three warehouse tables"
    )
    options.add_argument("--range-documents", type=int, default=RANGE_DOCUMENTS)
    command(_migrate, _source_options, *into_target)
    options = command(_catch_up, _source_options, _control_options, *into_target)
    options.add_argument(
        "--above", type=int, required=True, help="the last key already loaded"
    )
    options.add_argument("--slices", type=int, default=10)
    command(_repair, _source_options, *into_target)
    command(_deduplicate, _table_option)
    command(_backfill, _source_options, _table_option, _time_option)
    command(_export, _target_options).add_argument("--out", required=True)
    command(_folders, _table_option)
    command(_unused, _table_option).add_argument("--keep-versions", type=int, default=1)

    options = command(_query)
    options.add_argument("name", choices=sorted(QUERIES), metavar="name")
    options.add_argument("snapshot", help="folder with one Parquet table per station")
    options.add_argument("--out", help="new folder for the whole result")
    options.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --out"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load refused its control keys."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tallyvolt {args.command}", dict(args.conf))
    status = 0
    for line in args.run(spark, args):
        print(json.dumps(line, default=str, ensure_ascii=False), flush=True)
        if line.get("outcome") == load.KEYS_REJECTED:
            status = 1
    return status
