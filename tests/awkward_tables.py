"""Generate small versions of the bank tables, filled with the edge cases their constraints allow.

All data, including the corrupt records, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cellferry.bank.steps import TERMINAL_COLUMNS
from cellferry.bank.tables import CUSTOMERS, RISK_RESULTS, column_types
from cellferry.functions.text import BYTE_ORDER_MARK, LINE_GUARD

DAY = 86_400_000
NOVEMBER_START_MS = 1_572_566_400_000

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

EDGE_CASE_KEYS = [
    *[
        "1",
        "01",
        " 1",
        "1 ",
        "0",
        "00",
        " ",
        "10",
        "2",
        "3",
        "6",
        "-7",
        "A",
        "a",
        "B",
        "É",
        "é",
        "NULL",
        "REQ_ID",
    ],
    *[
        "MB4",
        "MB3z",
        "PS",
        "PR",
        "～",
        "😀",
        "终",
        "a\\tb",
        "#",
        BYTE_ORDER_MARK + "1",
        LINE_GUARD + "1",
    ],
]
KEYS = EDGE_CASE_KEYS + [f"N{index}" for index in range(60)]
ONE_LINE_TEXTS = [
    *[
        "",
        " ",
        "NULL",
        "null",
        " x ",
        "a,b",
        "a|b",
        "a::b",
        "a:",
        ":a",
        "a.b",
        "\t",
        "\\",
        "\\t",
        "\\\\n",
        "\\x\\",
    ],
    *[
        '"',
        '""',
        'a"b',
        '"a"',
        '",',
        "中文",
        "，",
        "😀",
        "é",
        "?",
        "%41",
        "#",
        "\x00",
        "\x1a",
        "\x1f",
        "\x85",
    ],
    *[chr(0x2028), chr(0xFFFD), BYTE_ORDER_MARK, "x" * 5000],
    *[
        "1",
        "-0",
        "+1",
        "1.",
        ".5",
        "1.5",
        "1.555",
        "1e3",
        "１",
        "9" * 17,
        "0" * 17,
        "-" + "9" * 16 + ".99",
    ],
    *[
        "2019-03-10 02:30:00",
        "2019-02-29 00:00:00",
        "2019-10-01 24:00:00",
        "2019-10-01 23:59:60",
        "2019-1-01 0:00:00",
    ],
    *[
        "2019-10-01T00:00:00",
        "2019-10-01 00:00:00 ",
        "0000-00-00 00:00:00",
        "1582-10-10 00:00:00",
    ],
]
TEXTS = [*ONE_LINE_TEXTS, "\n", "\r", "a\r\nb", '"\n"', "1\n", "2019-10-01 00:00:00\n"]
TIMES = [
    *(datetime(2019, month, 1) for month in (9, 10, 11)),
    *(datetime(2019, 10, day, 12, 30) for day in (2, 15, 25, 31)),
    datetime(2019, 10, 25),
    datetime(2019, 10, 1, 0, 0, 0, 1),
    datetime(2019, 10, 31, 23, 59, 59, 999_999),
    datetime(2019, 9, 20, 8),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(1969, 12, 30, 23, 59, 59),
    datetime(1582, 10, 9, 1),
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "-0.01", "0.10", "12.50", "10000000.00", "9999999999999999.99")
]
VERSIONS = [
    -DAY,
    0,
    1,
    *(
        NOVEMBER_START_MS + days * DAY + ms
        for days in (-400, -45, -31, -4, 0, 30)
        for ms in (-1, 0, 0, 1)
    ),
]
DATES = ["20190901", "20191001", "20191101", "19691231"]

CONFIGS = [
    ("risk_results", "cf", RISK_RESULTS.columns, ",", 1, None),
    ("bank_customers", "cf", CUSTOMERS.columns, "|", None, 7),
    ("terminals", "d", TERMINAL_COLUMNS, "::", None, None),
    ("keys_only", "cf", ["K"], ",", 0, None),
    ("lost_family", "hit", ["K", "A"], ".", 1, 15),
    ("not_stored", "cf", ["K", "A"], "\t", None, -1),
    (
        "../a b/终%*",
        "f/1",
        ["K", "value", "VALUE", "a.b", "😀", "～", ""],
        "\\",
        13,
        None,
    ),
]
TARGETS = [
    ("risk_results", ["cf"], ["1", "MB4", "N3", "～"], 3, None),
    ("bank_customers", ["cf", "risk"], ["3", "6"], 2, 75),
    ("terminals", ["d"], [], 1, 34),
    ("keys_only", ["cf"], ["A"], 1, None),
    ("lost_family", [], ["N"], 1, 0),
    ("../a b/终%*", ["f/1", ""], ["😀"], 5000, None),
    ("no_settings", ["cf"], ["5"], 1, None),
]
UNCONFIGURED_TABLES = ["no_settings", "RISK_RESULTS", "", ".."]


def write(output_dir: Path, rows: int, seed: int = 7) -> None:
    """Write all tables as Parquet files. The sizes of the variable-size tables scale with ``rows``."""
    generator = _TableGenerator(seed)
    rows_by_table = {
        "risk_results": generator.risk_results(rows),
        "bank_customers": [
            (index, *generator.typed_row("bank_customers")[1:])
            for index in range(-7, rows // 8 - 7)
        ],
        "orders": generator.orders(rows),
        "staged_lines": generator.staged_lines(3 * rows),
        "restaged_lines": generator.restaged_lines(rows // 4),
        "spool_lines": generator.spool_lines(rows // 10),
        "dump_records": generator.dump_records(rows // 2),
        "target_cells": generator.target_cells(10 * rows),
        "pending_cells": generator.pending_cells(3 * rows),
        "load_configs": [
            (*row[:4], "in/{table}/{date}", "out/{date}/{table}", *row[4:])
            for row in CONFIGS
        ],
        "target_tables": TARGETS,
        "load_requests": generator.load_requests(),
    }
    for table, table_rows in rows_by_table.items():
        schema = pa.schema(
            (name, ARROW_TYPES[data_type])
            for name, data_type in column_types(table).items()
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        generator.random.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{table}.parquet",
            row_group_size=500,
        )


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, probability: float = 0.1) -> bool:
        return self.random.random() < probability

    def text(self, edge_cases: list[str], probability: float) -> str:
        return (
            self.pick(edge_cases)
            if self.rarely(probability)
            else self.pick(["0", "1", "ON"])
        )

    def typed_row(self, table: str) -> list:
        choices = {
            "int": [-1, 0, 1, 4],
            "bigint": range(-8, 12),
            "decimal(18,2)": AMOUNTS,
            "timestamp_ntz": TIMES,
        }
        dtypes = column_types(table).values()
        row = [
            (
                self.pick(choices[dtype])
                if dtype in choices
                else self.text(TEXTS, 4 / len(dtypes))
            )
            for dtype in dtypes
        ]
        return [None if self.rarely() else value for value in row]

    def risk_results(self, count: int) -> list[tuple]:
        parent_index = RISK_RESULTS.columns.index("RELEASE_KEY_ID")
        rows_by_key = {}
        for _ in range(count):
            row = self.typed_row("risk_results")
            row[:2] = self.pick([*KEYS, "", "", "a,b", "a\nb"]), self.pick(
                [-1, 2, 9, 10, 2**40]
            )
            in_chain = row[0].startswith("N") and row[0][1:].isdigit()
            row[parent_index] = (
                f"N{int(row[0][1:]) - 1}"
                if in_chain
                else self.pick([None, "", row[0], *KEYS[::3]])
            )
            rows_by_key[tuple(row[:2])] = tuple(row)
        return self.with_repeats(list(rows_by_key.values()))

    def orders(self, count: int) -> list[tuple]:
        prices = [
            None,
            0.0,
            -0.001,
            1.005,
            -2.675,
            0.125,
            1e7,
            9e15,
            1e16,
            float("nan"),
            float("-inf"),
        ]
        dates = [
            None,
            datetime(1996, 11, 1),
            datetime(1997, 11, 1),
            datetime(1997, 4, 6, 2, 30),
            datetime(1997, 1, 2),
        ]
        customer_ids = [None, *range(-1, 99)]
        return [
            (
                order_id,
                self.pick(customer_ids),
                self.pick([None, "", "F"]),
                self.pick(prices),
                self.pick(dates),
                "5-LOW",
            )
            for order_id in range(count)
        ]

    def line(self, columns, delimiter: str, sound: bool = False) -> str:
        if self.rarely(0.03):
            return delimiter.join(columns)
        fields = [
            self.pick(KEYS),
            *(self.text(ONE_LINE_TEXTS, 2 / len(columns)) for _ in columns[1:]),
        ]
        if self.rarely() and not sound:
            fields = self.pick(
                [[""], ["", *fields[1:]], fields[:-1], fields[:1], [*fields, ""]]
            )
        return delimiter.join(fields)

    def staged_lines(self, count: int) -> list[tuple]:
        lines = []
        for index in range(count):
            table, _, columns, delimiter, *_ = self.pick([*CONFIGS, CONFIGS[0]])
            data_date = self.pick(DATES)
            line = self.line(
                columns,
                delimiter,
                sound=data_date == "20191101" and index > count // 50,
            )
            lines.append(
                (
                    3 * index - 100,
                    self.pick(UNCONFIGURED_TABLES) if self.rarely(0.02) else table,
                    data_date,
                    line,
                )
            )
        header_only = (2**50, "bank_customers", "20191015", "|".join(CUSTOMERS.columns))
        return [*lines, header_only] if count else []

    def restaged_lines(self, count: int) -> list[tuple]:
        lines = [line for line in self.staged_lines(count) if line[2] != "20190901"]
        header_only = (2**51, "terminals", "20190901", "::".join(TERMINAL_COLUMNS))
        never_staged = (
            2**52,
            "terminals",
            "20191102",
            BYTE_ORDER_MARK + "1::a::b::c::d::e",
        )
        return [*lines, header_only, never_staged] if count else []

    def spool_lines(self, n_spools: int) -> list[tuple]:
        lines = []
        for index in range(n_spools):
            table, _, columns, *_ = self.pick(
                [*CONFIGS, ("no_settings", "cf", ["K", "A"])]
            )
            header = list(columns)
            header = self.pick(
                [
                    header,
                    header,
                    [name.lower() for name in header],
                    header[::-1],
                    header[1:],
                    [*header, "x"],
                ]
            )
            header += header[-1:] if self.rarely() else []
            spool_key = (index // 2, table, self.pick(DATES[:2]))
            body = [
                self.line(header or [""], "\t")
                for _ in range(self.pick([0, 5, 20, 40]))
            ]
            lines += [(*spool_key, line) for line in ["\t".join(header), *body]]
        return [(2 * index, *line) for index, line in enumerate(lines)]

    def dump_records(self, count: int) -> list[tuple]:
        records = []
        for record_id in range(count):
            texts = [
                self.pick([*KEYS, ""]),
                *(self.text(TEXTS, 0.1) for _ in RISK_RESULTS.qualifiers),
            ]
            fields = [
                b'"%s"' % text.replace('"', '""').encode("gb2312", "ignore")
                for text in texts
            ]
            fields = [
                self.pick([b"", b"12", b" a\\ "]) if self.rarely() else field
                for field in fields
            ]
            if self.rarely(0.3):
                corrupt_fields = [
                    b"\xff",
                    b'"\xd6"',
                    b"\x81\x40",
                    b'a"b',
                    b'"a"b',
                    b' "a"',
                    b'"a',
                    b"1,2",
                ]
                fields[self.random.randrange(len(fields))] = self.pick(corrupt_fields)
            record = b",".join(fields)
            records.append(
                (
                    record_id,
                    (
                        record[: self.random.randrange(len(record))]
                        if self.rarely()
                        else record
                    ),
                )
            )
        return records

    def cell(self) -> tuple:
        table, family, columns, *_ = self.pick(
            [*CONFIGS[:5], *CONFIGS[:2], CONFIGS[6], ("unlisted", "cf", ["A"])]
        )
        qualifier = self.pick([*columns[:13], "IS_HIT", "TRN_TIME", "STATUS", "status"])
        family = self.pick(["risk", "CF", ""]) if self.rarely() else family
        key = "N1" if self.rarely(0.3) else self.pick([*KEYS, "a|b", "a:", "a\nb"])
        return table, key, family, qualifier, self.pick(VERSIONS)

    def target_cells(self, count: int) -> list[tuple]:
        cell_values = {self.cell(): self.text(TEXTS, 0.4) for _ in range(count)}
        return self.with_repeats(
            [
                (key, table, *rest, value)
                for (table, key, *rest), value in cell_values.items()
            ]
        )

    def pending_cells(self, count: int) -> list[tuple]:
        cells = [(self.pick([-1, 2, 2**40]), *self.cell()) for _ in range(count)]
        cells = sorted(cells[::2] + cells[::8]) + cells[1::2]
        ids = sorted(
            self.random.sample(
                range(-(2**22) - count, -(2**22) + count), len(cells) // 2
            )
        )
        ids += sorted(self.random.sample(range(2**62), len(cells) - len(ids)))
        valid_cells = [
            (2**62 + index, 9, "terminals", key, "d", "IP", 1, "x")
            for index, key in enumerate(["～", "😀"])
        ]
        return [
            (cell_id, *cell, self.text(TEXTS, 0.4)) for cell_id, cell in zip(ids, cells)
        ] + valid_cells[:count]

    def load_requests(self) -> list[tuple]:
        malformed_dates = [
            None,
            "",
            "2019111",
            "20191131",
            "2019-11-01",
            "２0191101",
            "20191101\n",
        ]
        dates = [*DATES, "20191015", "20190331", *malformed_dates]
        requests = [
            (table, date)
            for table in [
                None,
                *UNCONFIGURED_TABLES,
                *(config[0] for config in CONFIGS),
            ]
            for date in dates
        ]
        return [
            (index, TIMES[0], "mysql", *request)
            for index, request in enumerate(self.with_repeats(requests))
        ]

    def with_repeats(self, records: list[tuple]) -> list[tuple]:
        return (
            records + self.random.choices(records, k=len(records) // 10)
            if records
            else []
        )
