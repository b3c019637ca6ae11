"""Tests for strict CSV parsing from folders and archives, and for CSV export.

All malformed input in this module is synthetic.
"""

import csv
import itertools
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flightlab.functions.csv_text import parse_field, split_fields, unescape_quotes
from flightlab.operators import placement
from flightlab.plans.audit import audit_extracts
from flightlab.queries import loading
from flightlab.sources import csv_lines
from flightlab.sources.csv_export import read_extracts, write_extracts
from flightlab.sources.csv_inference import read_with_inferred_schema
from flightlab.sources.csv_lines import (
    attach_headers,
    read_file_lines,
    object_lines,
    read_lines,
)
from flightlab.sources.csv_records import flight_records
from flightlab.sources.outputs import store
from tests.support import (
    create_flights_df,
    sort_rows,
    make_date_columns,
    collect_sorted_rows,
    write_csv_extract,
)

CSV_CONTENTS = {
    "unix.csv": b"FL_DATE,ORIGIN\n"
    + b"".join(b"2000-01-01,A%d\n" % n for n in range(200)),
    "in folder/dos+50%[1].csv": b'\xef\xbb\xbf"ORIGIN",FL_DATE\r\n\r\nB\xff,2000-01-02\r\na\rb,x',
    "header.csv": b"FL_DATE",
    "empty.csv": b"",
    "left.csv.tmp": b"FL_DATE\n2000-01-03\n",
}


def get_expected_lines() -> list[tuple]:
    rows = []
    for name, body in CSV_CONTENTS.items():
        if name.endswith(".csv") and body:
            lines = re.split(
                r"\r?\n", body.decode("utf-8-sig", "replace").removesuffix("\n")
            )
            rows += [
                (name, n, line, n == 1, lines[0]) for n, line in enumerate(lines, 1)
            ]
    return sort_rows(rows)


def collect_lines(lines_df) -> list[tuple]:
    return collect_sorted_rows(
        lines_df, "file_name", "line_no", "line_text", "is_header", "header_text"
    )


@pytest.fixture
def csv_folder(tmp_path) -> str:
    for name, body in CSV_CONTENTS.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body)
    return str(tmp_path)


def test_split_fields_matches_csv_reader_and_rejects_malformed_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 9)
        for chars in itertools.product('a,"', repeat=n)
    ]
    fields = F.transform(split_fields(F.col("value")), unescape_quotes)
    actual = dict(
        spark.createDataFrame(lines, "string").select("value", fields).collect()
    )
    field_pattern = '("([^"]|"")*"|[^",]*)'
    for line in lines:
        valid = re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
        assert actual[line] == (next(csv.reader([line])) if valid else None), line


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""b,' * 50_000 + '",x', '"a",' * 50_000, '"' + "a," * 50_000]
    lines_df = spark.createDataFrame(lines, "string")
    sizes_df = lines_df.select(F.array_size(split_fields(F.col("value"))))
    assert [size for (size,) in sizes_df.collect()] == [2, 50_001, None]


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("int", {"12.00": 12, "-3.9": -3, "-0.5": 0, "007": 7, "2." + "9" * 30: 2}),
        (
            "int",
            {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None},
        ),
        (
            "int",
            dict.fromkeys(
                ["", "NA", " 7", "7 ", "+7", "7.", ".5", "1e3", "٣", "7\n", "-"]
            ),
        ),
        (
            "date",
            {"2000-02-29": date(2000, 2, 29), "1900-02-29": None, "2000-1-1": None},
        ),
        ("string", {"0905": "0905", " NA": " NA", "NA": None, "": None, 'a""b': 'a"b'}),
    ],
)
def test_parse_field_returns_typed_value_or_null(spark, data_type, values):
    fields_df = spark.createDataFrame(list(values), "string")
    assert (
        dict(
            fields_df.select("value", parse_field(F.col("value"), data_type)).collect()
        )
        == values
    )


def test_read_lines_accepts_folder_uri(spark, csv_folder):
    assert (
        collect_lines(read_lines(spark, f"file://{csv_folder}")) == get_expected_lines()
    )


def test_read_lines_uses_base_name_for_single_file(spark, csv_folder):
    lines_df = read_lines(spark, f"{csv_folder}/header.csv")
    assert collect_sorted_rows(lines_df, "file_name", "line_text") == [
        ("header.csv", "FL_DATE")
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, csv_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    assert (
        collect_lines(read_file_lines(session, csv_folder, whole_file_bytes=20))
        == get_expected_lines()
    )


def test_files_in_hidden_folders_are_read_and_fingerprinted(spark, tmp_path):
    names = [".old/_older/d.csv", "_k=1.csv", "_late/c.csv", "a.csv"]
    for name in [*names, "_notes.txt", "_folder.csv/notes.txt"]:
        write_csv_extract(tmp_path / name)
    assert collect_sorted_rows(read_lines(spark, str(tmp_path)), "file_name") == [
        (name,) for name in names
    ]
    assert csv_lines.source_fingerprint(spark, str(tmp_path))["files"] == len(names)


def test_read_lines_raises_on_files_spark_cannot_open(spark, tmp_path):
    for name in ("a.csv", "_b.csv", "deep/.d.csv", "_temporary/0/e.csv"):
        write_csv_extract(tmp_path / name)
    with pytest.raises(ValueError, match=": _b.csv, _temporary/0/e.csv, deep/.d.csv$"):
        read_lines(spark, str(tmp_path))


@pytest.mark.parametrize("block_lines", [7, 10_000])
def test_object_lines_are_independent_of_block_size(spark, monkeypatch, block_lines):
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", block_lines)
    rows = [(object_id, *item) for object_id, item in enumerate(CSV_CONTENTS.items())]
    objects_df = spark.createDataFrame(
        rows, "object_id bigint, object_key string, body binary"
    )
    assert collect_lines(object_lines(objects_df)) == get_expected_lines()


def test_headers_over_broadcast_limit_are_joined_by_block(spark, monkeypatch):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", 7)
    rows = [line[:3] for line in get_expected_lines()]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string"
    )
    assert collect_lines(attach_headers(lines_df)) == get_expected_lines()


def test_fields_are_mapped_by_first_occurrence_of_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "EXTRA,CRS_DEP_TIME,DEP_DELAY,ARR_DELAY,FL_DATE,DEP_DELAY,\n\n"
        '"x,y","0905",12.00,NA,2000-01-01,9,\n'
    )
    records_df = flight_records(read_lines(spark, str(tmp_path)))
    columns = (
        "line_no",
        "crs_dep_time",
        "dep_delay",
        "arr_delay",
        "late_aircraft_delay",
    )
    assert collect_sorted_rows(records_df, *columns) == [(3, "0905", 12, None, None)]


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("FL_DATE,I,L,D.1,S,NONE\n2000-01-01,007,1,1,1,NA\n")
    (tmp_path / "b.csv").write_text(
        "S,D.1,L,FL_DATE\n2000-01-01,2.50,3000000000,2000-01-02\n"
    )
    df = read_with_inferred_schema(spark, str(tmp_path)).drop("file_name", "line_no")
    assert dict(df.dtypes) == {
        "D.1": "double",
        "FL_DATE": "date",
        "I": "int",
        "L": "bigint",
        "NONE": "string",
        "S": "string",
    }
    assert collect_sorted_rows(df) == [
        (1.0, date(2000, 1, 1), 7, 1, None, "1"),
        (2.5, date(2000, 1, 2), None, 3_000_000_000, None, "2000-01-01"),
    ]


def test_colliding_header_names_are_suffixed_and_writable(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "FL_DATE,Remark,REMARK,remark_2,LINE_NO\n2000-01-01,a,b,c,d\n"
    )
    df = store(read_with_inferred_schema(spark, str(tmp_path)), str(tmp_path / "out"))
    columns = ("Remark_3", "REMARK", "remark_2", "LINE_NO_2", "line_no")
    assert collect_sorted_rows(df, *columns) == [("a", "b", "c", "d", 2)]
    with pytest.raises(ValueError, match="more than 4 distinct names"):
        read_with_inferred_schema(spark, str(tmp_path), max_columns=4)


def test_audit_detects_repeated_header_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffFL_DATE,A\n" * 2)
    counts_df = audit_extracts(
        spark, str(tmp_path / "a.csv"), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(counts_df, "n_repeated_header", "n_bad_date") == [(1, 0)]


def test_inferred_and_explicit_schemas_load_same_records(spark, awkward_dir):
    columns = ("object_id", "fl_date", "dest")
    inferred_rows = collect_sorted_rows(loading.csv_scan(spark, awkward_dir), *columns)
    assert (
        inferred_rows
        == collect_sorted_rows(loading.bucket_flight_load(spark, awkward_dir), *columns)
        != []
    )


def test_audit_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        "FL_DATE,A",
        "2000-01-01,1",
        " ",
        "FL_DATE,A",
        "2000-01-01",
        "2000-13-01,1",
        '"x,1',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    counts_df = audit_extracts(
        spark, str(tmp_path / "a.csv"), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(counts_df) == [
        ("a.csv", 7, 1, 1, 2, 1, 1, date(2000, 1, 1), date(2000, 1, 1))
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("a.csv", 5, "malformed", lines[4]),
        ("a.csv", 6, "bad_date", lines[5]),
        ("a.csv", 7, "malformed", lines[6]),
    ]


def test_export_round_trips_special_characters(spark, tmp_path):
    special_chars = (
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "'",
        "é",
        "\ufeff",
        "\0",
        "0",
    )
    texts = [
        *special_chars,
        *map("".join, itertools.product(special_chars, repeat=2)),
        '"NA"',
        " NA",
        "null",
    ]
    overrides = [
        {"origin": text, "arr_time": f"a{text}b", "dep_delay": None} for text in texts
    ]
    flights_df = create_flights_df(
        spark, [*overrides, make_date_columns(1, 1), make_date_columns(1582, 10, 10)]
    )
    write_extracts(flights_df, str(tmp_path / "out"), rows_per_file=50)
    assert collect_sorted_rows(
        read_extracts(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(flights_df)


def test_exported_month_partitions_load_as_extracts(spark, tmp_path):
    flights_df = create_flights_df(
        spark,
        [make_date_columns(2000, 1), make_date_columns(2000, 2) | {"dest": "a,b"}],
    )
    write_extracts(flights_df, str(tmp_path / "out"))
    records_df = flight_records(read_lines(spark, str(tmp_path / "out")))
    partition_dirs = [
        Path(name).parent.as_posix()
        for (name,) in collect_sorted_rows(records_df, "file_name")
    ]
    assert partition_dirs == ["fl_year=2000/fl_month=1", "fl_year=2000/fl_month=2"]
    assert collect_sorted_rows(
        records_df.drop("file_name", "line_no")
    ) == collect_sorted_rows(flights_df.drop("flight_id"))
