"""Generate small service desk tables with edge-case data. All values, including the corrupt lines, are synthetic.

Values are sampled from small pools, so ties, nulls, overlapping and reversed intervals, cycles and hot
keys occur frequently.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from everwas import columns as c
from everwas.servicedesk.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_ONE_MICROSECOND = timedelta(microseconds=1)
# Timestamps queried by the jobs, plus one that falls in New York's daylight saving time gap.
_BOUNDARY_TIMES = [
    datetime(2024, *parts)
    for parts in [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 15, 12),
        (3, 1),
        (3, 10, 2, 30),
        (3, 15, 12),
        (3, 17),
        (3, 24),
        (3, 25),
    ]
] + [datetime(2024, 3, 31), datetime(2024, 4, 1)]
_TIMES = [
    time + offset
    for time in _BOUNDARY_TIMES
    for offset in (
        -c.CLOSE_GAP,
        -_ONE_MICROSECOND,
        timedelta(0),
        _ONE_MICROSECOND,
        c.CLOSE_GAP,
    )
]
_TEXTS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "x|'\"\n",
]
_ENVIRONMENTS = ["east", "east", "east", "west", "East", "east ", " east"]
_RUNS = ["run-1", "run-2", "run-\N{SNOWMAN}/3"]

_PATHS = [
    "ticket/east/20240406T041500_0001.txt",
    "ticket/west/20240310T023000_7.txt",
    "ticket/s\N{LATIN SMALL LETTER U WITH DIAERESIS}d +%41=_./20240406T041500_1.txt",
    "ticket/east/20240406T041500_0001.txt.tmp",
    "ticket/east/20240230T041500_1.txt",
    "ticket/east/20240406T240000_1.txt",
    "ticket//20240406T041500_1.txt",
    "ticket/a/b/20240406T041500_1.txt",
    "../Ticket/east/20240406T041500_1.txt",
    "ticket/east/20240406T041500_1.txt\n",
    "",
]
_BAD_FIELDS = [
    *[
        "",
        " 7",
        "+7",
        "7.0",
        "-",
        "-0",
        "007",
        "2147483648",
        "9223372036854775808",
        "-9223372036854775808",
    ],
    *[
        "\N{ARABIC-INDIC DIGIT ONE}",
        "2024-02-30 00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01 24:00:00",
    ],
    *[
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "0000-01-01 00:00:00",
        "a|b",
    ],
    *["1582-10-10 00:00:00", "7\N{LINE SEPARATOR}", "7\r", "7\n", "a\r\nb", "\x1e"],
]


def write_edge_case_tables(output_dir: Path, seed: int, loadable: bool = True) -> str:
    """Write all tables. If `loadable`, ticket and charge version tokens increase with file time so loads can succeed."""
    generator = _RandomDataGenerator(seed)
    table_names = ["ticket", "account"] * 2 + ["Ticket", "ACCOUNT ", "", "a/b", None]
    tables = {
        **{
            f"{table}_hist": generator.history(table, loadable)
            for table in ("ticket", "account", "asset")
        },
        **{
            f"{table}_incr": generator.landing(table, loadable)
            for table in ("ticket", "account", "charge")
        },
        "id_log": [
            (
                generator.deleted_key(),
                generator.choice([1, 2, 3, 9, None]),
                *generator.entry(),
            )
            for _ in range(25)
        ],
        "table_ids": [
            (
                generator.randint(1, 3),
                generator.choice(table_names),
                generator.choice(_ENVIRONMENTS),
            )
            for _ in range(14)
        ],
        "sync_log": [
            (
                generator.deleted_key(),
                generator.choice(table_names),
                generator.choice([0, 0, 1, None]),
                *generator.entry(),
            )
            for _ in range(60)
        ],
        "ticket_files": generator.lines(),
        c.LOAD_LOG_TABLE: generator.log(),
        "charge_full": generator.full_extract(),
    }
    for table, rows in tables.items():
        _write_table(output_dir, table, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write all tables without any rows."""
    write_edge_case_tables(output_dir, seed=0)
    for path in output_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), path)
    return str(output_dir)


class _RandomDataGenerator(random.Random):
    def key(self) -> int:
        return 1 if self.random() < 0.35 else self.randint(2, 14)

    def deleted_key(self) -> int | None:
        return self.sometimes_null(self.randint(2, 30))

    def sometimes_null(self, value):
        return None if self.random() < 0.1 else value

    def entry(self) -> tuple:
        return self.sometimes_null(self.choice(_ENVIRONMENTS)), self.sometimes_null(
            self.choice(_TIMES)
        )

    def payload(self, table: str, version_token: int) -> list:
        text = self.choice(_TEXTS)
        amount = self.choice([None, 0, -5, 1250])
        key = self.key()
        account_key = self.sometimes_null(self.choice([self.key(), self.key(), 99]))
        if table == "ticket":
            random_values = [
                account_key,
                self.choice([None, "assigned", "resolved", "closed", "Closed"]),
                1,
                text,
                amount,
            ]
            return [
                key,
                version_token,
                *(random_values if self.random() < 0.6 else [1, None, 1, None, 7]),
                None,
                "",
            ]
        if table == "account":
            parent_key = self.choice([None, key - 1, key - 1, key - 1, account_key])
            return [
                key,
                version_token,
                parent_key,
                text,
                self.choice([None, "big"]),
                self.choice(["T1", "T1", "t1"]),
                amount,
                text,
            ]
        if table == "charge":
            return [
                key,
                self.randint(1, 4),
                version_token,
                account_key,
                text,
                amount,
                self.sometimes_null(self.choice(_TIMES)),
            ]
        return [
            self.choice(["EQ-{}", "EQ-{}", "eq-{} "]).format(key),
            version_token,
            account_key,
            text,
            self.choice(_TEXTS),
        ]

    def lineage(self, table: str, file_time: datetime) -> list:
        return [
            f"file-{self.randint(1, 4)}",
            file_time,
            self.choice(_ENVIRONMENTS),
            self.choice(["s", "t"]),
            table,
            "job",
        ]

    def history(self, table: str, loadable: bool) -> list:
        rows = {}
        for row_index in range(160):
            start = self.choice(_TIMES)
            end = self.choice([*_TIMES, *[c.OPEN_END] * 15])
            if end < start and self.random() < 0.9:
                start, end = end, start
            flags = [self.choice([0, 0, 0, 1, 1, 2]), self.choice([0, 0, 0, 1, 2])]
            control_values = [
                start,
                end,
                *flags,
                start,
                "run-0",
                self.choice(_TIMES),
                c.UPDATE_OPERATION,
            ]
            payload = self.payload(table, self.randint(1, 6))
            lineage = self.lineage(table, self.choice(_TIMES))
            key = (payload[0], lineage[2])
            if table != "ticket":
                payload[1], lineage[1] = self.sometimes_null(
                    payload[1]
                ), self.sometimes_null(lineage[1])
            if table == "asset":
                control_values = [
                    self.sometimes_null(value) for value in control_values
                ]
            if (
                table == "ticket"
                and loadable
                and any(version_key[0] == key for version_key in rows)
            ):
                control_values[2] = 0
            rows[key, row_index if table == "asset" else start] = (
                payload + lineage + control_values
            )
        versions = list(rows.values())
        return versions + (
            versions[:10] + versions[:1] * 20 if table == "asset" else []
        )

    def landing(self, table: str, loadable: bool) -> list:
        rows = {}
        for row_index in range(120):
            if table != "account" and loadable:
                time_step = self.randint(1, 5)
                version_token = 100 + 2 * time_step + self.randint(0, 1)
                file_time = datetime(2024, 4, 2, time_step * 4)
            else:
                version_token = self.randint(1, 9)
                file_time = self.choice(_TIMES[-20:])
            payload = self.payload(table, version_token)
            lineage = self.lineage(table, file_time)
            run_id = self.choice(_RUNS)
            if table == "account":
                rows[row_index] = [*map(self.sometimes_null, payload + lineage), run_id]
            else:
                version_key = payload[:3] if table == "charge" else payload[:2]
                rows[*version_key, lineage[0], lineage[2], run_id] = [
                    *payload,
                    *lineage,
                    run_id,
                ]
        landing_rows = list(rows.values())
        return landing_rows + landing_rows[:10] + landing_rows[:1] * 30

    def full_extract(self) -> list:
        """Generate a snapshot of charges as of the fourth of the five file timestamps used by `landing`."""
        file_time = datetime(2024, 4, 2, 16)
        rows = [
            [*self.payload("charge", 120), *self.lineage("charge", file_time), "full"]
            for _ in range(40)
        ]
        return [row for row in rows + rows[:5] if "west" not in row]

    def lines(self) -> list:
        texts = [
            "ticket_key|ts|the rest",
            "ticket_key",
            "",
            "|" * 8,
            "\N{BYTE ORDER MARK}1|2|||||||",
        ]
        rows = [(_PATHS[0], text) for text in texts]
        for _ in range(300):
            fields = f'{self.key()}|{self.randint(200, 203)}|3|new|2| t|-5|2024-03-10 02:30:00|"'.split(
                "|"
            )
            if self.random() < 0.7:
                fields[self.randrange(9)] = self.choice(_BAD_FIELDS)
            rows.append((self.choice(_PATHS[:1] * 9 + _PATHS), "|".join(fields)))
        return [
            (path, line_number, text)
            for line_number, (path, text) in enumerate(rows + rows[-20:], 1)
        ]

    def log(self) -> list:
        rows = {}
        for batch in range(90):
            table = self.choice(["ticket", "ticket", "Ticket", None])
            time = self.choice(_TIMES)
            for _ in range(self.randint(1, 4)):
                file_name = self.sometimes_null(f"file-{self.randint(1, 5)}")
                environment = self.entry()[0]
                label = self.choice(
                    [
                        c.NEW_ROW,
                        c.NEW_ROW,
                        c.NO_CHANGE,
                        c.DUPLICATE,
                        c.DELETED_ROW,
                        "other",
                    ]
                )
                log_key = (f"b{batch % 80}", file_name, environment, table, "s", label)
                rows[log_key] = (
                    *log_key,
                    self.choice([0, 1, 2, 50]),
                    time,
                    "run",
                    None,
                )
        return list(rows.values())


def _write_table(output_dir: Path, table: str, rows: list) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        output_dir / f"{table}.parquet",
        row_group_size=50,
    )
