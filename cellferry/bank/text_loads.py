"""Jobs that load staged text, database client output and dumps into the target store."""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.bank import sql
from cellferry.bank.tables import (
    DATA_DATE,
    UNVERSIONED_CELL_COLUMNS,
    VERSIONED_CELL_COLUMNS,
    create_empty_target,
    read,
    read_catalog,
    read_layouts,
    create_seeded_target,
)
from cellferry.errors import InvalidLinesError, BatchFailedWarning
from cellferry.functions.dates import version_to_data_date
from cellferry.operators.merge import VERSIONED_CELL
from cellferry.plans import client_loads, staged_loads
from cellferry.plans.batch_files import publish_converted_batch
from cellferry.plans.requests import process_load_requests
from cellferry.settings import Batch, Catalog, Layouts
from cellferry.settings.batches import in_batches
from cellferry.sinks.staging import stage_lines
from cellferry.sources.cell_files import build_manifest, read_ranged_cells
from cellferry.store import Target
from cellferry.store.ledger import ledger_with_growth
from cellferry.workspace import Workspace


def load_staged(
    spark: SparkSession,
    data_dir: str,
    table: str = "risk_results",
    data_date: str = DATA_DATE,
) -> DataFrame:
    """Load one uploaded batch from its staging directory in strict mode and return the resulting table.

    If an invalid line fails the batch, the table is unchanged and a ``BatchFailedWarning`` reports the cause.
    """
    batch = Batch(table, data_date)
    layouts = read_layouts(spark, data_dir)
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    _stage_upload(spark, data_dir, batch, layouts, target.workspace)
    try:
        staged_loads.load_staged(layouts[table], data_date, target)
    except InvalidLinesError as error:
        warnings.warn(str(error), BatchFailedWarning, stacklevel=2)
    return target.current(table).select(*VERSIONED_CELL_COLUMNS)


_MONTHLY_LATEST_LINES = sql.latest_lines(
    condition="NOT is_header AND table_name = 'risk_results' AND data_date = '20191101'"
)
_STRICT_LATEST_LINES = (
    f"SELECT * FROM ({_MONTHLY_LATEST_LINES}) QUALIFY bool_and(is_sound) OVER ()"
)

TABLE_AFTER_STAGED_LOAD_SQL = f"""
    SELECT row_key, family, qualifier, version, value
    FROM ({sql.upsert(sql.stored_cells("table_name = 'risk_results'"), sql.line_cells(_STRICT_LATEST_LINES))})"""


def bulk_load_batch(
    spark: SparkSession,
    data_dir: str,
    table: str = "risk_results",
    data_date: str = DATA_DATE,
) -> DataFrame:
    """Convert one batch to cell files, publish them to the target, and return a manifest by key range.

    Conversion runs first and quarantines invalid lines. At publish time the files are validated
    against the store's current key ranges and repartitioned if a range has split since conversion.
    """
    batch = Batch(table, data_date)
    layouts = read_layouts(spark, data_dir)
    spec = layouts[table]
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    lines_df = read(spark, data_dir, "staged_lines").filter(in_batches([batch]))
    (converted_entry,) = staged_loads.convert_lines(
        lines_df, layouts, target, expected=[batch]
    ).entries
    entry = publish_converted_batch(converted_entry, spec, target)
    manifest_df = build_manifest(
        read_ranged_cells(spark, entry.path), ["table_name", "family", "range_id"]
    )
    ranges_df = target.snapshot(entry.snapshot).catalog.ranges(spark)
    return F.broadcast(ranges_df).join(manifest_df, ["table_name", "range_id"])


BULK_LOAD_MANIFEST_SQL = f"""
    SELECT table_name, range_id, split_keys[nullif(range_id, 0)] AS start_key, split_keys[range_id + 1] AS end_key,
           family, min(row_key) AS first_key, max(row_key) AS last_key, count(DISTINCT row_key) AS key_count,
           count(*) AS cell_count, sum(strlen(value))::BIGINT AS value_bytes
    FROM (SELECT *, {sql.RANGE_ID} AS range_id
          FROM ({sql.line_cells(_MONTHLY_LATEST_LINES)}) JOIN target_tables USING (table_name))
    GROUP BY ALL"""


def backfill_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the staged history of every table the store accepts and return all current cells."""
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    staged_loads.backfill(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir), target
    )
    return target.current().select(*VERSIONED_CELL)


_ACCEPTED_LATEST_LINES = sql.latest_lines(
    condition=f"NOT is_header AND {sql.HAS_FAMILY}"
)

TARGET_AFTER_BACKFILL_SQL = f"""
    SELECT * EXCLUDE (layer) FROM ({sql.upsert(sql.stored_cells(), sql.line_cells(_ACCEPTED_LATEST_LINES))})"""


def rerun_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch that was uploaded twice, then rerun it from the second upload.

    Returns all current cells, each with its ``origin``: ``target``, ``first`` or ``rerun``.
    """
    layouts = read_layouts(spark, data_dir)
    target = create_seeded_target(spark, data_dir, Catalog.for_specs(layouts))
    corrections_df = read(spark, data_dir, "restaged_lines")
    batches = Batch.found_in(corrections_df.filter(layouts.configured))
    staged_loads.stage_and_load(
        read(spark, data_dir, "staged_lines"), layouts, target, batches
    )
    rerun_load_no = target.snapshot().next_load_no
    staged_loads.stage_and_load(corrections_df, layouts, target, batches)
    load_no = F.col("load_no")
    origin = (
        F.when(load_no.isNull(), "target")
        .when(load_no < rerun_load_no, "first")
        .otherwise("rerun")
    )
    return target.current().select(*VERSIONED_CELL, origin.alias("origin"))


_FIRST_RUN = sql.line_cells(
    sql.latest_lines(
        "(SELECT * FROM staged_lines SEMI JOIN restaged_lines USING (table_name, data_date))"
    )
)

TARGET_AFTER_RERUNS_SQL = f"""
    SELECT * EXCLUDE (layer), ['target', 'first', 'rerun'][layer + 1] AS origin
    FROM ({sql.upsert(sql.stored_cells(), _FIRST_RUN, sql.line_cells(sql.latest_lines("restaged_lines")))})"""


def load_replaced_uploads(
    uploaded_batches: Iterable[Batch],
    corrections_df: DataFrame,
    layouts: Layouts,
    target: Target,
) -> DataFrame:
    """Overwrite staged uploads with corrections, load all batches in strict mode, and return the current cells.

    Overwritten uploads are never loaded. A ``BatchFailedWarning`` lists the batches rejected for invalid lines.
    """
    restaged_batches = staged_loads.stage_uploads(
        corrections_df, layouts, target.workspace
    )
    if rejected := staged_loads.load_batches_strictly(
        {*uploaded_batches, *restaged_batches}, layouts, target
    ).rejected:
        warnings.warn(
            f"not loaded: {', '.join(map(str, sorted(rejected)))}",
            BatchFailedWarning,
            stacklevel=2,
        )
    return target.current().select(*VERSIONED_CELL)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, table: str = "bank_customers"
) -> DataFrame:
    """Simulate crash recovery: load a table's batches in order, stop halfway, resume, and return the ledger.

    The first run stops with the later batches' files written but unpublished. The second run
    recovers using only the state on disk.
    """
    spec = read_layouts(spark, data_dir)[table]
    lines_df = read(spark, data_dir, "staged_lines")
    interrupted_target = create_seeded_target(
        spark, data_dir, Catalog.for_specs([spec])
    )
    converted_entries = staged_loads.convert_pending(lines_df, spec, interrupted_target)
    for entry in converted_entries[: len(converted_entries) // 2]:
        interrupted_target.publish([entry])

    resumed_target = Target(Workspace(spark, interrupted_target.workspace.root))
    staged_loads.resume(lines_df, spec, resumed_target)
    return ledger_with_growth(resumed_target, table)


CUSTOMER_LEDGER_SQL = f"""
    WITH winners AS ({sql.latest_lines(condition="NOT is_header AND table_name = 'bank_customers'")}),
    arrived AS (
        SELECT row_key, family, qualifier, '' AS since FROM target_cells WHERE table_name = 'bank_customers'
        UNION ALL
        SELECT row_key, family, unnest(qualifiers[2:]), data_date FROM winners WHERE is_sound)
    SELECT data_date,
           (SELECT count(*) FROM winners w WHERE is_sound AND w.data_date = b.data_date) AS loaded_keys,
           (SELECT count(*) FROM arrived WHERE since = data_date) AS loaded_cells,
           (SELECT count(DISTINCT row_key) FROM arrived WHERE since <= data_date) AS target_keys,
           (SELECT count(DISTINCT (row_key, family, qualifier)) FROM arrived WHERE since <= data_date)
               AS target_cell_count
    FROM (SELECT DISTINCT data_date FROM staged_lines WHERE table_name = 'bank_customers') b"""


def run_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued load requests from staged text and return the outcome of each."""
    target = create_empty_target(spark, read_catalog(spark, data_dir))
    requests_df = read(spark, data_dir, "load_requests")
    lines_df = read(spark, data_dir, "staged_lines")
    outcomes_df = process_load_requests(
        requests_df, lines_df, read_layouts(spark, data_dir), target
    )
    return outcomes_df.select("request_id", "status", "key_count", "cell_count")


REQUEST_OUTCOMES_SQL = f"""
    WITH tallies AS (
        SELECT table_name, data_date, count(*) AS keys, bool_and(is_sound) AS is_sound
        FROM ({sql.latest_lines()}) GROUP BY ALL),
    staged AS (SELECT DISTINCT table_name, data_date, true AS is_staged FROM staged_lines)
    SELECT request_id,
           CASE WHEN table_name IS NULL OR ({sql.REQUESTED_DAY}) IS NULL THEN 'bad_arguments'
                WHEN family IS NULL OR families IS NULL THEN 'unknown_table'
                WHEN NOT list_contains(families, family) THEN 'unknown_family'
                WHEN is_staged IS NULL THEN 'missing_input'
                WHEN NOT is_sound THEN 'bad_line'
                ELSE 'loaded' END AS status,
           if(status = 'loaded', coalesce(keys, 0), 0) AS key_count,
           if(status = 'loaded', key_count * (len(qualifiers) - 1), 0) AS cell_count
    FROM load_requests LEFT JOIN load_configs USING (table_name) LEFT JOIN target_tables USING (table_name)
    LEFT JOIN staged USING (table_name, data_date) LEFT JOIN tallies USING (table_name, data_date)"""


def load_client_spool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load client spools whose headers match the configured columns, and return the new target's cells."""
    layouts = read_layouts(spark, data_dir)
    target = create_empty_target(spark, Catalog.for_specs(layouts))
    client_loads.load_spools(read(spark, data_dir, "spool_lines"), layouts, target)
    return target.current().select(*VERSIONED_CELL)


_SPOOL_BODIES = f"""
    SELECT *, string_split(translate(first_value(line) OVER spool, {sql.ASCII_LOWER}), chr(9)) AS names,
           list_transform(qualifiers, lambda name: translate(name, {sql.ASCII_LOWER})) AS wanted
    FROM spool_lines JOIN load_configs USING (table_name)
    WINDOW spool AS (PARTITION BY spool_id, table_name, data_date ORDER BY line_id)
    QUALIFY row_number() OVER spool > 1"""
_REWRITTEN_SPOOLS = f"""(
    SELECT line_id, table_name, data_date, replace(line, chr(9), field_delimiter) AS line
    FROM ({_SPOOL_BODIES}) WHERE names = wanted)"""

TARGET_FROM_SPOOLS_SQL = f"""
    SELECT * EXCLUDE (layer) FROM ({sql.upsert(sql.line_cells(sql.latest_lines(_REWRITTEN_SPOOLS, "true")))})"""


def load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all client spools, mapping columns by header name, and return the cells written by each batch."""
    layouts = read_layouts(spark, data_dir)
    target = create_empty_target(spark, Catalog.for_specs(layouts))
    client_loads.load_spools_by_header(
        read(spark, data_dir, "spool_lines"), layouts, target
    )
    data_date = version_to_data_date(F.col("version")).alias("data_date")
    return target.stored().select(
        "table_name", data_date, "row_key", "qualifier", "value"
    )


# Lines never contain a carriage return, so it is a safe placeholder for an escaped backslash.
CELLS_BOUND_BY_HEADER_SQL = rf"""
    WITH bound AS (
        SELECT *, string_split(line, chr(9)) AS raw,
               list_transform(wanted, lambda name: replace(replace(replace(replace(
                   nullif(raw[list_position(names, name)], 'NULL'),
                   '\\', chr(13)), '\t', chr(9)), '\n', chr(10)), chr(13), '\')) AS fields
        FROM ({_SPOOL_BODIES})),
    winners AS (
        SELECT * FROM bound WHERE len(raw) = len(names) AND fields[1] <> ''
        QUALIFY row_number() OVER (PARTITION BY table_name, data_date, fields[1] ORDER BY line_id DESC) = 1)
    SELECT * FROM (
        SELECT table_name, data_date, fields[1] AS row_key, unnest(qualifiers[2:]) AS qualifier,
               unnest(fields[2:]) AS value
        FROM winners)
    WHERE value IS NOT NULL"""


def load_encoded_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy-encoded dump of risk results to cell files, quarantining malformed records."""
    spec = read_layouts(spark, data_dir)["risk_results"]
    cells_df = client_loads.load_dump(
        read(spark, data_dir, "dump_records"), spec, Workspace.scratch(spark)
    )
    return cells_df.select(*UNVERSIONED_CELL_COLUMNS)


def _stage_upload(
    spark: SparkSession,
    data_dir: str,
    batch: Batch,
    layouts: Layouts,
    workspace: Workspace,
) -> None:
    """Write an uploaded batch to its dated staging directory unchanged, including headers."""
    lines_df = read(spark, data_dir, "staged_lines").filter(
        layouts.configured & in_batches([batch])
    )
    stage_lines(lines_df, layouts, workspace)
