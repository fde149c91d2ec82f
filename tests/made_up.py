"""Small test tables covering many edge cases. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coppice.datasets import CONNECTIONS, VIEWING

NUMBERS = ["0", "1", "1.0", "2", "2.5", "7", "-3", "1000000"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    " 2 ",
    "\t4\n",
    "NaN",
    "nan",
    "n/a",
    "1,5",
    "1_000",
    "1.5d",
    "2F",
    "1e2",
    ".5",
    "3.",
]
EDGE_CASE_NUMBERS += ["+7", "-0.0", "１２", "12 min", "NULL", "--1", "1e", "x" * 300]
INFINITIES = ["inf", "-Infinity", "+INF", "1e999"]
FLAGS = [None, "", "True", "false", " t ", "Y", "no", "1", "0", "1.0", "on", "2"]
# The last two values sort in opposite order by code point and by UTF-16 code unit.
CATEGORIES = [
    None,
    "",
    "unknown",
    "a",
    "A",
    "a ",
    "4",
    "4.0",
    "x,y",
    "it's",
    "é",
    "é",
    "～",
    "\U0001f600",
]
LABELS = [None, "", "benign", "Benign", "flood", "unknown", "～", "\U0001f600"]
SECONDS = [
    None,
    0.0,
    -4.0,
    math.nan,
    math.inf,
    0.5,
    1.0,
    1.0,
    2.0,
    3.25,
    8.0,
    21.0,
    400.0,
]
START = datetime(2025, 3, 29, 22)

_TYPES = {
    "multiplier": pa.int32(),
    "detected_cores": pa.int32(),
    "fallback_cores": pa.int32(),
    "tasks_per_core": pa.int32(),
    "min_partitions": pa.int32(),
    "n_rows": pa.int64(),
    "line_no": pa.int64(),
    "fit_seconds": pa.float64(),
}


def to_arrow_table(rows: list[dict]) -> pa.Table:
    """Build an Arrow table with int64 IDs and timezone-naive timestamps, matching the real tables."""
    types_by_suffix = {"_id": pa.int64(), "_at": pa.timestamp("us")}
    schema = [
        (name, _TYPES.get(name, types_by_suffix.get(name[-3:], pa.string())))
        for name in rows[0]
    ]
    return pa.Table.from_pylist(rows, pa.schema(schema))


def make_sparse_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows, filling unspecified columns with nulls."""
    return pa.Table.from_pylist(
        rows, make_edge_case_tables(trainable=True)[table_name].schema
    )


def write_sparse_tables(folder: Path, **tables: list[dict]) -> str:
    return write_tables(
        folder, {name: make_sparse_table(name, rows) for name, rows in tables.items()}
    )


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a directory of two Parquet files."""
    for name, table in tables.items():
        midpoint = len(table) // 2
        land_file(folder, name, table.slice(0, midpoint))
        land_file(folder, name, table.slice(midpoint))
    return str(folder)


def land_file(folder: Path, table_name: str, rows: pa.Table) -> Path:
    """Append a Parquet file to a table, using an atomic rename so a running stream never reads a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, table_dir / ".landing")
    return (table_dir / ".landing").rename(target_path)


def write_csv_files(folder: Path, files: list[list[str]], first_id: int = 1) -> str:
    """Write each list of lines as ``file-<id>.csv``."""
    folder.mkdir(parents=True, exist_ok=True)
    for file_id, lines in enumerate(files, first_id):
        (folder / f"file-{file_id}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def make_edge_case_tables(trainable: bool, seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables with skewed keys: one session, viewer and sweep each cover a third of their table."""
    rng = random.Random(seed)

    def random_timestamp(nullable=True):
        return (
            None
            if nullable and rng.random() < 0.1
            else START + timedelta(minutes=30 * rng.randrange(12))
        )

    def skewed_key(size):
        return rng.choice(
            [1, rng.randrange(-2, size), rng.choice([None, *range(size)])]
        )

    def make_features(spec, is_feed):
        edge_cases = EDGE_CASE_NUMBERS + (
            INFINITIES if is_feed or not trainable else []
        )
        unseen_values = ["new", "newer"] if is_feed else []
        row = {
            name: rng.choice(
                edge_cases if rng.random() < 1.5 / len(spec.numbers) else NUMBERS
            )
            for name in spec.columns
        }
        row |= {
            name: rng.choice(CATEGORIES[i:] + [None] + unseen_values)
            for i, name in enumerate(spec.categories)
        }
        row |= {name: rng.choice(FLAGS) for name in spec.flags}
        attack_label = "flood" if row[spec.categories[0]] else None
        derived_label = (
            "benign" if row[spec.numbers[0]] in ("2", "2.5", "7") else attack_label
        )
        return row | {
            spec.label: (
                derived_label
                if rng.random() < 0.7
                else rng.choice(LABELS + unseen_values)
            )
        }

    def make_session(is_feed):
        metadata = {
            "session_id": skewed_key(300),
            "viewer_id": skewed_key(40),
            "watched_at": random_timestamp(),
            "title": rng.choice(CATEGORIES),
        }
        return (
            metadata
            | make_features(VIEWING, is_feed)
            | {"review_text": rng.choice([None, "", 'two\n"lines"'])}
        )

    def make_connection(is_feed):
        return make_features(CONNECTIONS, is_feed) | {"num_outbound_cmds": "0"}

    def make_message(message_id):
        observed_at = random_timestamp()
        delay = timedelta(hours=1, microseconds=rng.choice([-(10**9), 0, 1, 10**11]))
        timestamps = {
            "received_at": (observed_at or START) + delay,
            "observed_at": observed_at,
        }
        return (
            {"message_id": message_id}
            | timestamps
            | {"sensor": rng.choice([None, "s1", "S1"])}
            | make_connection(True)
        )

    def make_run(run_id):
        return {
            "run_id": run_id,
            "sweep_id": skewed_key(60) or 0,
            "launch_id": skewed_key(14),
            "started_at": random_timestamp(nullable=False),
            "logged_at": random_timestamp(nullable=False),
            "multiplier": rng.choice([-1, 0, 1, 1, 2, 3, 4, 8, 16, 32, 64, 128, 256]),
            "n_rows": rng.choice([None, 0, 500, 10**12]),
            "fit_seconds": rng.choice(SECONDS),
        }

    def make_launch(launch_id):
        names = ("detected_cores", "fallback_cores", "tasks_per_core", "min_partitions")
        settings = {
            name: rng.choice([None, None, -1, 0, 3, 8, 2**31 - 1]) for name in names
        }
        return {"launch_id": launch_id} | settings | {"executor_memory": None}

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    connections = with_duplicates([make_connection(False) for _ in range(350)])
    connections += [connection | {"label": "flood"} for connection in connections[:20]]
    deliveries = [
        {"delivery_id": delivery_id, "received_at": random_timestamp(nullable=False)}
        | dict(sorted(make_session(True).items()))
        for delivery_id in range(200)
    ]
    rows_by_table = {
        "viewing_history": with_duplicates([make_session(False) for _ in range(400)]),
        "viewing_feed": deliveries,
        "viewing_lines": _make_line_rows(VIEWING_FILES, rng),
        "connection_records": [
            {"record_id": 3 * i - 50} | row for i, row in enumerate(connections)
        ],
        "connection_feed": with_duplicates(
            [make_message(message_id) for message_id in range(200)]
        ),
        "connection_lines": _make_line_rows(CONNECTION_FILES, rng),
        "fit_runs": with_duplicates([make_run(run_id) for run_id in range(400)]),
        "launch_settings": [make_launch(launch_id) for launch_id in range(1, 25, 2)]
        + [make_launch(2), make_launch(4)],
    }
    return {name: to_arrow_table(rows) for name, rows in rows_by_table.items()}


def _make_line_rows(files: list[list[str]], rng: random.Random) -> list[dict]:
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


HEADER = ",".join(VIEWING.columns)
_SESSION = "Core,1,2,3,4,tv,left,720p,5,drama,True"
_QUOTED_SESSION = r'"a,\"b\"",no,"x, \"y\"","", ,NULL,1,2,3,4,5,Max'

VIEWING_FILES = [
    [
        HEADER,
        _SESSION,
        _SESSION,
        "",
        "  ",
        HEADER,
        "Lite,9",
        f"{_SESSION},surplus,",
        ",,,,,,,,,,",
        "\t",
        "#Max,1",
    ],
    [
        "",
        "   ",
        f"extra,{','.join(reversed(VIEWING.columns)).upper()}",
        _QUOTED_SESSION,
    ],
    [
        HEADER.replace(",age,", ',"Age",') + ',"note, long"',
        f'{_SESSION},"{"word, " * 9000}"',
    ],
    [HEADER],
    [HEADER.replace(",quality", ""), _SESSION],
    [f"{HEADER},AGE", f"{_SESSION},3"],
    [HEADER.replace(",age", ", age"), _SESSION],
    [_SESSION, HEADER, _SESSION],
    ["\t", HEADER, _SESSION],
    ["", " "],
]

CAPTURE_LINE = ",".join(["0", "tcp", "web", "closed", "300", *["0"] * 36, "benign"])

CONNECTION_FILES = [
    [
        CAPTURE_LINE,
        CAPTURE_LINE,
        "",
        " ",
        "5,udp",
        f"{CAPTURE_LINE},surplus",
        "," * 41,
        " \t",
    ],
    [
        "",
        CAPTURE_LINE.replace("web", r'"a,\"b\""'),
        CAPTURE_LINE.replace("300", "2k").replace("web", "unknown"),
    ],
    [
        CAPTURE_LINE.removesuffix("benign"),
        CAPTURE_LINE.replace("300", "-7").replace("benign", "flood"),
    ],
    [CAPTURE_LINE.removesuffix(",benign"), CAPTURE_LINE],
    [f"{CAPTURE_LINE},", CAPTURE_LINE],
    [" "],
]
