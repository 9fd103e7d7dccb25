"""Shared DuckDB SQL fragments for the reference queries defined alongside the jobs."""

from __future__ import annotations

from cellferry.bank.tables import column_types


def format_column(name: str, data_type: str) -> str:
    """Build an expression that formats a source column as a string cell value."""
    return (
        f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
        if data_type == "timestamp_ntz"
        else f"{name}::VARCHAR"
    )


def format_row(table: str) -> str:
    """Build an expression that formats a source row as a list of strings."""
    return f"[{', '.join(format_column(*column) for column in column_types(table).items())}]"


def qualifier_list(table: str) -> str:
    """Build a list literal of a source table's uppercase column names."""
    return str([name.upper() for name in column_types(table)])


def latest_evaluations(condition: str = "true", data_date_expr: str = "NULL") -> str:
    """Build a query for the latest evaluation per request and data date among rows matching ``condition``."""
    return f"""
        SELECT *, {data_date_expr} AS data_date, {format_row("risk_results")} AS fields
        FROM risk_results WHERE req_id <> '' AND {condition}
        QUALIFY row_number() OVER (PARTITION BY req_id, data_date ORDER BY seq_no DESC) = 1"""


def risk_cells(evaluations_sql: str, version: str = "NULL") -> str:
    """Build a query that unpivots each evaluation's ``fields`` column into non-null cells."""
    return f"""
        SELECT * FROM (
            SELECT 'risk_results' AS table_name, req_id AS row_key, 'cf' AS family,
                   unnest({qualifier_list("risk_results")}[2:]) AS qualifier, ({version})::BIGINT AS version,
                   unnest(fields[2:]) AS value
            FROM ({evaluations_sql}))
        WHERE value IS NOT NULL"""


def split_lines(lines_table: str = "staged_lines") -> str:
    """Build a query that joins lines to their load config and adds ``is_header``, ``fields`` and ``row_key``."""
    return f"""
        SELECT *, line = list_reduce(qualifiers, lambda a, b: a || field_delimiter || b) AS is_header,
               string_split(line, field_delimiter) AS fields, fields[1] AS row_key
        FROM {lines_table} JOIN load_configs USING (table_name)"""


def latest_lines(
    lines_table: str = "staged_lines", condition: str = "NOT is_header"
) -> str:
    """Build a query for the latest line per batch and row key, with an ``is_sound`` validity flag."""
    return f"""
        SELECT *, row_key <> '' AND len(fields) >= len(qualifiers) AS is_sound
        FROM ({split_lines(lines_table)}) WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY table_name, data_date, row_key ORDER BY line_id DESC) = 1"""


def line_cells(latest_lines_sql: str) -> str:
    """Build a query that unpivots the valid lines of ``latest_lines_sql`` into cells versioned by data date."""
    return f"""
        SELECT table_name, row_key, family, unnest(qualifiers[2:]) AS qualifier,
               epoch_ms(strptime(data_date, '%Y%m%d')) AS version, unnest(fields[2:len(qualifiers)]) AS value
        FROM ({latest_lines_sql}) WHERE is_sound"""


def stored_cells(condition: str = "true") -> str:
    """Build a query for the stored cell versions matching ``condition``."""
    return f"SELECT table_name, row_key, family, qualifier, version, value FROM target_cells WHERE {condition}"


def upsert(*queries: str) -> str:
    """Build a query for each cell's latest version across ``queries``; later queries take precedence on ties."""
    union_sql = " UNION ALL ".join(
        f"SELECT *, {index} AS layer FROM ({query})"
        for index, query in enumerate(queries)
    )
    return f"""
        SELECT * FROM ({union_sql})
        QUALIFY row_number() OVER (PARTITION BY {CELL_KEY} ORDER BY version DESC, layer DESC) = 1"""


def is_valid_timestamp(expr: str) -> str:
    """Build a predicate that checks ``expr`` is a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    round_trip = (
        f"strftime(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')"
    )
    return f"coalesce({round_trip} = {expr} AND length({expr}) = 19 AND {expr} >= '0001', false)"


def in_code_page(expr: str) -> str:
    """Build a predicate that checks ``expr`` contains only ASCII and GB2312 characters."""
    byte_pairs = (
        bytes([lead, trail])
        for lead in range(0xA1, 0xFF)
        for trail in range(0xA1, 0xFF)
    )
    characters = "".join(pair.decode("gb2312", "ignore") for pair in byte_pairs)
    return rf"NOT regexp_matches({expr}, '[^\x00-\x7F{characters}]')"


ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
CELL_KEY = "table_name, row_key, family, qualifier"
OCTOBER = "trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'"
SEPTEMBER_AND_OCTOBER = (
    "trn_time > TIMESTAMP '2019-09-01' AND trn_time < TIMESTAMP '2019-11-01'"
)
PREVIOUS_VERSION = "epoch_ms(TIMESTAMP '2019-10-01')"
VERSION = "epoch_ms(TIMESTAMP '2019-11-01')"
NEXT_VERSION = "epoch_ms(TIMESTAMP '2019-12-01')"
RANGE_ID = "len(list_filter(split_keys, lambda split_key: split_key <= row_key))::INT"
HAS_FAMILY = (
    "(table_name, family) IN (SELECT (table_name, unnest(families)) FROM target_tables)"
)
REQUESTED_DAY = """CASE WHEN regexp_full_match(data_date, '[0-9]{8}') AND data_date >= '0001'
    THEN try_strptime(data_date, '%Y%m%d')::DATE END"""
CURRENT_CELLS = upsert(stored_cells())
DATA_LINES = f"SELECT * FROM ({split_lines()}) WHERE NOT is_header"
KEYED_LINES = f"{DATA_LINES} AND row_key <> ''"
