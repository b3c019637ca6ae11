"""Tests for running jobs from the CLI with input and output paths."""

import pytest

from flightlab.cli import main
from flightlab.queries.catalog import QUERIES
from flightlab.sources.csv_export import read_extracts
from tests.support import (
    create_flights_df,
    make_report_row,
    create_reports_df,
    collect_sorted_rows,
    write_csv_extract,
)


def test_queries_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())


def test_query_writes_result_and_rejects_unknown_name(spark, small_dir, tmp_path):
    main(["query", "busiest_origins", small_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "unknown", small_dir])


def test_load_extracts_and_day_profile_print_results(spark, tmp_path, capsys):
    write_csv_extract(
        tmp_path / "inbox/a.csv", "2000,1,2000-01-05,3", "2000,1,2000-01-06,417"
    )
    main(["load-extracts", str(tmp_path / "inbox"), str(tmp_path / "table")])
    assert "2000-01-05" in capsys.readouterr().out
    main(["day-profile", str(tmp_path / "inbox"), "2000-01-06"])
    assert "417.0" in capsys.readouterr().out


def test_clean_accepts_cutoff_option(spark, tmp_path):
    write_csv_extract(
        tmp_path / "inbox/a.csv", "2000,1,2000-01-05,38", "2000,1,2000-01-06,39"
    )
    for name, options, expected_count in (
        ("usual", [], 1),
        ("lenient", ["--cutoff", "100"], 2),
    ):
        main(["clean", str(tmp_path / "inbox"), str(tmp_path / name), *options])
        assert (
            spark.read.parquet(str(tmp_path / name / "sets")).count() == expected_count
        )


def test_export_reads_current_rows_of_merged_table(spark, tmp_path):
    history_path, reports_path, table_path, output_path = (
        str(tmp_path / name) for name in "abcd"
    )
    create_flights_df(spark, [{}, {}]).write.parquet(history_path)
    create_reports_df(
        spark, [make_report_row(1, 2, hour=1, dep_delay=60.0)]
    ).write.parquet(reports_path)
    main(["merge", history_path, reports_path, table_path])
    main(["export", table_path, output_path])
    assert collect_sorted_rows(
        read_extracts(spark, output_path), "flight_id", "dep_delay"
    ) == [(1, 3), (2, 60)]


def test_subset_partitions_are_independently_readable(spark, tmp_path):
    flights_df = create_flights_df(
        spark, [{"dep_delay": -1}, {"dep_delay": 0}, {"dep_delay": None}]
    )
    flights_df.write.parquet(str(tmp_path / "flights"))
    main(["subsets", str(tmp_path / "flights"), str(tmp_path / "out")])
    early_df = spark.read.parquet(str(tmp_path / "out/subset=left_early"))
    assert collect_sorted_rows(early_df) == collect_sorted_rows(flights_df)[:1]
    assert spark.read.parquet(str(tmp_path / "out/subset=left_late")).isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "load-bucket extracts",
        "load-history extracts",
        "audit-extracts extracts",
        "explore extracts",
        "clean extracts",
        "audit-flights flights",
        "store flights",
        "refresh-summary flights reports",
        "stream-extracts extracts",
        "stream-carriers reports",
        "stream-hours flights",
    ],
)
def test_command_writes_parquet_to_output_path(spark, tmp_path, command):
    write_csv_extract(tmp_path / "extracts/a.csv", "2000,1,2000-01-05,3", "cut")
    create_flights_df(spark, [{}]).write.parquet(str(tmp_path / "flights"))
    create_reports_df(spark, [make_report_row(1, 2, hour=1)]).write.parquet(
        str(tmp_path / "reports")
    )
    name, *inputs = command.split()
    main([name, *(str(tmp_path / folder) for folder in (*inputs, "out"))])
    assert list((tmp_path / "out").rglob("part-*.parquet"))
