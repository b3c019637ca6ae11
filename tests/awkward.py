"""Generators for small tables of edge cases that still conform to their schemas.

All values, including the malformed CSV text, are synthetic test data.
"""

import math
import random
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flightlab.schema import (
    CLOCK_COLUMNS,
    FLIGHT_COLUMNS,
    HISTORY_SCHEMA,
    MEASURE_COLUMNS,
    REPORT_SCHEMA,
)
from tests.support import (
    VALID_FLIGHT,
    to_arrow_table,
    make_date_columns,
    make_report_row,
)

EDGE_CASE_CODES = (
    "atl",
    "ATL ",
    " ",
    "",
    "NA",
    "A-B",
    "B-ATL",
    "é",
    "ｚ",
    "\U0001f6eb",
    'a"b',
    "a,b",
)
EDGE_CASE_TIMES = (
    "905",
    " 905 ",
    "",
    "NA",
    "2400",
    "2401",
    "1275",
    "9:05",
    "٩٠٥",
    "00905",
    "9\n",
    "+5",
)
EDGE_CASE_NUMBERS = (0, -1, 38, 39, 216, 1900, -(2**31), 2**31 - 1)
EDGE_CASE_MEASURES = (
    2.75,
    -2.75,
    -0.5,
    math.nan,
    math.inf,
    2.0**31,
    2.0**31 - 0.5,
    -(2.0**31) - 0.5,
)
EDGE_CASE_FIELDS = (
    *(
        "",
        "NA",
        '"NA"',
        '""',
        " 7",
        "+7",
        "7.",
        ".5",
        "1e3",
        "-0.9",
        "12.00",
        '"0905"',
        "x",
        "٣",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "9" * 30,
        '"a,b"',
        '"say ""hi"""',
        'a"b',
        '"open',
        '"a"b',
    ),
    *("2000-02-30", "2000-1-1", "0000-01-01", "1500-01-01", "2000-01-01 "),
)


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build the four tables of a data directory, keyed by name."""
    rng = random.Random(7)
    csv_files = _make_csv_files(rng)
    return {
        "flights": to_arrow_table(_flights(rng), HISTORY_SCHEMA),
        "flight_reports": to_arrow_table(_make_reports(rng), REPORT_SCHEMA),
        "extract_lines": _make_extract_lines(csv_files),
        "bucket_objects": _make_bucket_objects(csv_files, rng),
    }


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write the tables as Parquet files in ``data_dir`` and return its path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=100)
    return str(data_dir)


def _make_flight(rng: random.Random) -> dict:
    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    airports = ("ATL", "ATL", "LAX", "SEA", "A", "B", "XNA")
    flight = make_date_columns(
        rng.choice((2000, 2007)), rng.randint(1, 3), rng.randint(1, 7)
    )
    flight["unique_carrier"] = maybe_edge_case(
        rng.choice(("A0", "B1", "B1 (1)")), None, *EDGE_CASE_CODES
    )
    flight["origin_state_abr"] = maybe_edge_case(
        rng.choice(("GA", "CA", None)), *EDGE_CASE_CODES
    )
    for name in ("origin", "dest"):
        flight[name] = maybe_edge_case(rng.choice(airports), *EDGE_CASE_CODES)
    for name in CLOCK_COLUMNS:
        time = f"{rng.randrange(24):02}{rng.choice((0, 30, 58, 59)):02}"
        flight[name] = maybe_edge_case(time, None, *EDGE_CASE_TIMES)
    for name in MEASURE_COLUMNS:
        flight[name] = maybe_edge_case(
            rng.randint(-12, 70), None, None, None, *EDGE_CASE_NUMBERS
        )
    categorical_fields = {
        "distance_group": maybe_edge_case(rng.randint(9, 11), None),
        "diverted": maybe_edge_case(0, 1),
    }
    return flight | categorical_fields


def _flights(rng: random.Random) -> list[dict]:
    """Generate flights, about a third of which are identical except for ``flight_id``."""
    flight_ids = rng.sample(range(-50, 2_000), 900)
    return [
        {**(_make_flight(rng) if n % 3 else VALID_FLIGHT), "flight_id": n}
        for n in flight_ids
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    """Generate reports with timestamp ties and duplicates. About a third share one hot key."""
    reports = []
    for report_id in range(300):
        flight_id = rng.choice(
            (2**62 + 1, rng.randrange(-50, 150), rng.randrange(2_500))
        )
        overrides = {
            name: rng.choice(EDGE_CASE_MEASURES)
            for name in rng.sample(MEASURE_COLUMNS, 2)
        }
        reports.append(
            make_report_row(
                report_id, flight_id, rng.randrange(4), **_make_flight(rng) | overrides
            )
        )
    return rng.sample(reports + rng.choices(reports, k=100), 400)


def _make_csv_files(rng: random.Random) -> dict[str, list[str]]:
    columns = [name.upper() for name in FLIGHT_COLUMNS]
    headers = {
        "plain.csv": columns,
        "a b+c%20.csv": [*rng.sample(columns, len(columns)), "REMARK", ""],
        "2000/repeats.csv": [*columns[:-1], "ORIGIN", "origin", "ODD.NAME"],
        "undated.csv": [name for name in columns if name != "FL_DATE"],
    }
    csv_files = {name: _make_csv_lines(header, rng) for name, header in headers.items()}
    data_lines = csv_files["plain.csv"][1:]
    return csv_files | {
        "marked.csv": [
            "\ufeff" + ",".join(f'"{name}"' for name in columns),
            *data_lines,
        ],
        "broken_header.csv": ['"' + ",".join(columns), *data_lines[:20]],
        "blank_header.csv": ["", ",".join(columns), *data_lines[:20]],
        "header_only.csv": [",".join([*columns, "UNUSED"])],
    }


def _make_csv_lines(header: list[str], rng: random.Random) -> list[str]:
    def format_field(value) -> str:
        if rng.random() < 0.04:
            return rng.choice(EDGE_CASE_FIELDS)
        if isinstance(value, str):
            return '"' + value.strip("\n").replace('"', '""') + '"'
        return "" if value is None else str(value)

    lines = [",".join(header)]
    for _ in range(150):
        flight = _make_flight(rng) | (
            make_date_columns(2000, 1, 1) if rng.random() < 0.4 else {}
        )
        line = ",".join(format_field(flight.get(name.lower())) for name in header)
        corrupt_lines = (
            "",
            "  ",
            "\t",
            lines[0],
            lines[-1],
            line[:40],
            line + ",",
            line * 2,
            "retrying",
        )
        lines.append(rng.choice(corrupt_lines) if rng.random() < 0.2 else line)
    return lines


def _make_extract_lines(csv_files: Mapping[str, list[str]]) -> pa.Table:
    """Build a table of lines in reverse order, with gaps and arbitrary offsets in the line numbers."""
    rows = [
        {
            "file_name": name,
            "line_no": 701 * line_index + 5 * file_index - 9,
            "line_text": line,
        }
        for file_index, (name, lines) in enumerate(csv_files.items())
        for line_index, line in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows[::-1])


def _make_bucket_objects(
    csv_files: Mapping[str, list[str]], rng: random.Random
) -> pa.Table:
    bodies = {}
    for name, lines in csv_files.items():
        line_ending = rng.choice(("\n", "\r\n"))
        bodies[name] = (
            line_ending.join(lines) + rng.choice((line_ending, ""))
        ).encode()
    bodies |= {
        "empty.csv": b"",
        "left.csv.tmp": bodies["plain.csv"],
        "notes.txt": b"FL_DATE\n",
    }
    return pa.Table.from_pylist(
        [
            {
                "object_id": n,
                "object_key": key,
                "modified_at": datetime(2009, 1, 1),
                "body": body,
            }
            for n, (key, body) in enumerate(bodies.items())
        ]
    )
