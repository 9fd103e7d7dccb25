"""Command-line interface. Each invocation runs one job and exits with status 0 only on success."""

from __future__ import annotations

import argparse
import logging
import sys
import time
from collections.abc import Callable, Sequence

from cellferry.errors import LoadError, MissingInputError
from cellferry.functions.codepages import SIMPLIFIED_CHINESE
from cellferry.plans import export_and_load, export_stage_and_load, load_staged
from cellferry.plans.client_loads import load_dump_files
from cellferry.plans.source_loads import land_extract
from cellferry.runtime import build_session, materialize
from cellferry.settings import Batch
from cellferry.settings.file import SettingsFile
from cellferry.sinks.dumps import dump_folder, export_encoded
from cellferry.sinks.reports import report
from cellferry.sources import Slices, jdbc_extract, read_cell_files
from cellferry.store import LedgerEntry, Target, maintenance
from cellferry.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cellferry").setLevel(logging.INFO)
    try:
        settings = SettingsFile.read(args.pop("settings"))
        target = Target(Workspace(build_session(), settings.workspace))
        print(args.pop("command")(settings, target, **args))
    except LoadError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellferry", description="Bulk load tables into wide-column form."
    )
    parser.add_argument(
        "--settings",
        default="cellferry.toml",
        help="the settings file (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., str], *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    add_command("init", _init)
    add_command("load", _load, "table", "data_date")
    export_load_parser = add_command(
        "export-load", _export_load, "database", "table", "data_date"
    )
    export_load_parser.add_argument(
        "--via-text", action="store_true", help="stage delimited text on the way"
    )
    add_command("dump", _dump, "database", "table").add_argument(
        "--encoding", default=SIMPLIFIED_CHINESE
    )
    load_dump_parser = add_command("load-dump", _load_dump, "table", "data_date")
    load_dump_parser.add_argument(
        "--path", help="a dump's file or folder; by default the table's last dump"
    )
    load_dump_parser.add_argument(
        "--columns",
        nargs="+",
        help="the dump's columns; by default the configured ones",
    )
    load_dump_parser.add_argument("--encoding", default=SIMPLIFIED_CHINESE)
    add_command("roll-back", _roll_back, "data_date")
    add_command("compact", _compact).add_argument(
        "table", nargs="?", help="by default all tables"
    )
    add_command("ledger", _show_ledger)
    return parser


def _init(settings: SettingsFile, target: Target) -> str:
    """Create the target, or update its tables to match the settings."""
    try:
        existing_tables = target.snapshot().tables
    except MissingInputError:
        Target.create(target.workspace, settings.catalog)
        return f"created the target in {target.workspace.root}"
    changed_tables = [
        table for table in settings.catalog if table not in existing_tables
    ]
    for table in changed_tables:
        target.alter(table)
    return f"added or changed {len(changed_tables)} table(s)"


def _load(settings: SettingsFile, target: Target, table: str, data_date: str) -> str:
    """Load a batch of delimited text that is already staged."""
    return _format_summary(
        load_staged(settings.layouts[table], data_date, target), target
    )


def _export_load(
    settings: SettingsFile,
    target: Target,
    database: str,
    table: str,
    data_date: str,
    via_text: bool,
) -> str:
    """Export the time window ending on a data date from a database and load it."""
    spec = settings.layouts[Batch(table, data_date).table]
    target.snapshot().catalog.require(spec)
    options = settings.connection(database)
    source_df = land_extract(
        spec,
        data_date,
        target.workspace,
        slices=_get_slices(settings, table),
        **options,
    )
    load_fn = export_stage_and_load if via_text else export_and_load
    return _format_summary(load_fn(source_df, spec, data_date, target), target)


def _dump(
    settings: SettingsFile, target: Target, database: str, table: str, encoding: str
) -> str:
    """Dump a full database table as quoted text in the given encoding."""
    options = settings.connection(database)
    df = materialize(
        jdbc_extract(
            target.spark,
            table_or_query=table,
            slices=_get_slices(settings, table),
            **options,
        )
    )
    return f"dumped {table} to {export_encoded(df, target.workspace, table, encoding)}"


def _load_dump(
    settings: SettingsFile,
    target: Target,
    table: str,
    data_date: str,
    path: str | None,
    columns: list[str] | None,
    encoding: str,
) -> str:
    """Load a dump's quoted text files as one batch, using the given encoding."""
    spec = settings.layouts[table]
    path = path or target.workspace.current(dump_folder(table))
    return _format_summary(
        load_dump_files(path, spec, data_date, target, encoding, columns), target
    )


def _roll_back(settings: SettingsFile, target: Target, data_date: str) -> str:
    """Roll back a data date in all tables."""
    effects_df = maintenance.roll_back(target, data_date)
    return f"withdrew {data_date}; see {report(effects_df, target.workspace, f'roll_back_{data_date}')}"


def _compact(settings: SettingsFile, target: Target, table: str | None) -> str:
    """Compact the target's files, dropping excess and expired versions."""
    old_parts = target.snapshot().narrowed_to(table).parts
    path = maintenance.compact(target, now=time.time_ns() // 1_000_000, table=table)
    return "\n".join(
        [
            f"compacted to {path}",
            *(f"only earlier snapshots need {part.path}" for part in old_parts),
        ]
    )


def _show_ledger(settings: SettingsFile, target: Target) -> str:
    """List the published batches."""
    return "\n".join(
        f"{entry.snapshot}\t{entry.batch}\t{entry.path}"
        for entry in target.snapshot().ledger
    )


def _get_slices(settings: SettingsFile, table: str) -> Slices | None:
    return Slices(**settings.slices[table]) if table in settings.slices else None


def _format_summary(entry: LedgerEntry, target: Target) -> str:
    cell_count = read_cell_files(target.spark, entry.path).count()
    return f"loaded {entry.batch}: {cell_count} cells, published as snapshot {entry.snapshot}"
