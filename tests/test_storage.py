"""Check that stored tables stay consistent across overwrites, upserts and interrupted jobs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightlab.operators import placement
from flightlab.operators.reports import get_new_flight_reports
from flightlab.plans import running_totals
from flightlab.plans.clean import RECORD_KEY, clean_and_split
from flightlab.plans.explore import DETAIL_REPORTS, REPORTS, run_exploration
from flightlab.plans.load import load_bucket, load_extracts, load_history
from flightlab.plans.merge import (
    upsert_current_flights,
    merge_reports,
    start_from_history,
)
from flightlab.plans.monthly_summary import MonthlyDelaySummary
from flightlab.queries.loading import CLEANING_ACCOUNT_SQL
from flightlab.queries.storage import (
    MERGE_FLIGHT_REPORTS_SQL,
    REFRESH_MONTHLY_DELAYS_SQL,
)
from flightlab.sources import monthly_table
from flightlab.sources.csv_lines import read_new_lines
from flightlab.sources.folders import Location
from flightlab.sources.monthly_table import MonthlyTable
from flightlab.sources.outputs import JobOutput, SnapshotStore, table_fingerprint
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import read_flights, read_reports, table_path
from tests.support import (
    assert_matches_sql,
    list_files_recursively,
    create_flights_df,
    make_date_columns,
    make_report_row,
    create_reports_df,
    collect_sorted_rows,
    stopping_after_renames,
    stopping_before,
    write_csv_extract,
)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")


def test_completed_stage_is_reused_and_incomplete_stage_is_recomputed(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path), seed=1)
    output.table("first", lambda: spark.range(1))
    with stopping_before("second/_FINISHED"):
        output.table("second", lambda: spark.range(9))
    resumed_output = JobOutput(spark, str(tmp_path), seed=1)
    assert resumed_output.table("first", pytest.fail).count() == 1
    assert resumed_output.table("second", lambda: spark.range(2)).count() == 2


def test_output_path_is_not_treated_as_glob(spark, tmp_path):
    JobOutput(spark, str(tmp_path / "run1")).table("rows", lambda: spark.range(1))
    stored_df = JobOutput(spark, str(tmp_path / "run[1]")).table(
        "rows", lambda: spark.range(2)
    )
    assert stored_df.count() == 2


def test_job_rejects_output_dir_with_other_settings_or_unrelated_files(spark, tmp_path):
    JobOutput(spark, str(tmp_path / "job"), seed=1)
    with pytest.raises(ValueError, match="other inputs or settings"):
        JobOutput(spark, str(tmp_path / "job"), seed=2)
    with pytest.raises(FileExistsError):
        JobOutput(spark, str(tmp_path))


def test_job_does_not_resume_after_same_size_input_change(spark, tmp_path):
    bucket_dir = tmp_path / "bucket"
    output_dir = str(tmp_path / "out")
    write_csv_extract(bucket_dir / "2000/a.csv", "2000,1,2000-01-05,3")
    for _ in range(2):
        assert collect_sorted_rows(
            load_bucket(spark, str(bucket_dir), output_dir).flights, "arr_delay"
        ) == [(3,)]
    write_csv_extract(bucket_dir / "2000/a.csv", "2000,1,2000-01-05,8")
    with pytest.raises(ValueError, match="other inputs or settings"):
        load_bucket(spark, str(bucket_dir), output_dir)


def test_fingerprint_changes_when_table_is_overwritten(spark, tmp_path):
    path = str(tmp_path / "late 5%.parquet")
    pq.write_table(pa.table({"arr_delay": [3]}), path)
    original_fingerprint = table_fingerprint(spark.read.parquet(path))
    assert original_fingerprint == table_fingerprint(spark.read.parquet(path))
    pq.write_table(pa.table({"arr_delay": [8]}), path)
    assert original_fingerprint != table_fingerprint(spark.read.parquet(path))
    assert table_fingerprint(spark.range(1))["files"] == 0


def test_snapshot_store_expires_only_its_own_versions(spark, tmp_path):
    SnapshotStore(Location(spark, str(tmp_path))).publish(0, spark.range(1))
    second_store = SnapshotStore(Location(spark, str(tmp_path)), keep=1)
    for version in (1, 2):
        second_store.publish(version, spark.range(version))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch=0", "batch=2"]
    assert second_store.read().count() == 2


def list_parquet_files(table_dir: Path) -> set[Path]:
    return set(table_dir.glob("year=*/month=*/*.parquet"))


def test_partition_overwrite_is_visible_to_plain_parquet_readers(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.write_months(
        create_flights_df(
            spark,
            [
                make_date_columns(2007, 1),
                make_date_columns(2007, 11),
                make_date_columns(2008, 1),
            ],
        )
    )
    files_before = list_parquet_files(tmp_path)
    table.write_months(
        create_flights_df(spark, [{"flight_id": 9, **make_date_columns(2007, 1)}])
    )
    for stored_df in (table.read(), spark.read.parquet(str(tmp_path))):
        assert collect_sorted_rows(stored_df, "flight_id") == [(2,), (3,), (9,)]
    assert all("/year=2007/" in path for path in table.read_year(2007).inputFiles())
    assert table.read_year(200).count() == 0
    (replaced_file,) = files_before - list_parquet_files(tmp_path)
    assert replaced_file.parent == tmp_path / "year=2007/month=1"
    assert list(tmp_path.glob(f"_replaced/*/*{replaced_file.name}"))


@pytest.mark.parametrize("n_renames", range(4))
def test_corrected_flight_moves_partition_after_interrupted_merge(
    spark, tmp_path, n_renames
):
    history_df = create_flights_df(
        spark,
        [
            make_date_columns(2007, 1),
            make_date_columns(2007, 1),
            make_date_columns(2007, 2),
        ],
    )
    table = start_from_history(history_df, str(tmp_path))
    unaffected_files = list_files_recursively(tmp_path / "year=2007/month=2")
    correction_df = create_reports_df(
        spark, [make_report_row(5, 1, hour=9, **make_date_columns(2007, 3))]
    )
    with stopping_after_renames(n_renames):
        merge_reports(table, correction_df)

    upsert_current_flights(history_df, correction_df, str(tmp_path))
    actual = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "flight_id", "month", "report_id"
    )
    assert actual == [(1, 3, 5), (2, 1, None), (3, 2, None)]
    assert list_files_recursively(tmp_path / "year=2007/month=2") == unaffected_files


def test_partially_committed_table_is_unreadable_until_recovered(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    with stopping_after_renames(2):
        table.write_months(
            create_flights_df(
                spark, [make_date_columns(2007, 1), make_date_columns(2008, 1)]
            )
        )
    with pytest.raises(RuntimeError, match="being changed"):
        table.read()
    table.settle()
    assert table.read().count() == 2


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), rows_per_file=10)
    table.write_months(create_flights_df(spark, [{}] * 50))
    files_before = list_parquet_files(tmp_path)
    table.upsert(
        create_flights_df(spark, [{"flight_id": n, "dep_delay": 99} for n in (21, 30)])
    )
    assert (
        len(files_before) == 5 and len(files_before & list_parquet_files(tmp_path)) == 4
    )
    expected = [(n, 99 if n in (21, 30) else 3) for n in range(1, 51)]
    assert collect_sorted_rows(table.read(), "flight_id", "dep_delay") == expected


def test_upsert_does_not_shuffle_unchanged_rows_of_large_files(
    spark, tmp_path, monkeypatch
):
    table = MonthlyTable(spark, str(tmp_path))
    template_df = create_flights_df(spark, [{}]).drop("flight_id", "month", "distance")
    column_exprs = (
        "id AS flight_id",
        "int(id % 3 + 1) AS month",
        "hash(id) AS distance",
    )
    table.write_months(
        spark.range(150_000).selectExpr(*column_exprs).crossJoin(template_df)
    )
    shuffled_row_counts = []

    def record_row_count(df):
        shuffled_row_counts.append(df.count())
        return df

    monkeypatch.setattr(monthly_table, "by_month", record_row_count)
    monkeypatch.setattr(monthly_table, "KEYS_PER_REWRITE", 2)
    upserted_ids = (0, 1, 2, 5, 150_000)
    table.upsert(
        create_flights_df(
            spark, [{"flight_id": n, "dep_delay": 99} for n in upserted_ids]
        )
    )
    stored_df = table.read()
    assert shuffled_row_counts == [len(upserted_ids)]
    assert (
        stored_df.count() == stored_df.select("flight_id").distinct().count() == 150_001
    )
    upserted_rows = collect_sorted_rows(
        stored_df.filter("dep_delay = 99"), "flight_id", "month"
    )
    assert upserted_rows == [(n, 3) for n in upserted_ids]
    is_unchanged = (
        "month = flight_id % 3 + 1 AND distance = hash(flight_id) AND dep_delay = 3"
    )
    assert stored_df.filter(is_unchanged).count() == 149_996


def test_subsequent_merges_update_existing_table(spark, tmp_path):
    history_df = create_flights_df(
        spark, [make_date_columns(2007, 1), make_date_columns(2007, 2)]
    )
    first_batch_df = create_reports_df(
        spark,
        [
            make_report_row(5, 1, hour=9, **make_date_columns(2007, 3)),
            make_report_row(6, 3, hour=9),
        ]
        * 2,
    )
    with stopping_before("_OUTDATED"):
        upsert_current_flights(history_df, first_batch_df, str(tmp_path))
    table = upsert_current_flights(history_df, first_batch_df, str(tmp_path))
    columns = ("flight_id", "month", "report_id")
    assert collect_sorted_rows(table.read(), *columns) == [
        (1, 3, 5),
        (2, 2, None),
        (3, 3, 6),
    ]

    second_batch_df = create_reports_df(
        spark,
        [
            make_report_row(7, 1, hour=8),
            make_report_row(8, 2, hour=1, **make_date_columns(2007, 4)),
        ],
    )
    upsert_current_flights(history_df, second_batch_df, str(tmp_path))
    assert collect_sorted_rows(table.read(), *columns) == [
        (1, 3, 5),
        (2, 4, 8),
        (3, 3, 6),
    ]


@pytest.mark.parametrize("start", [start_from_history, MonthlyDelaySummary])
def test_rejects_history_with_same_files_but_different_filter(flights, tmp_path, start):
    start(flights.filter("year = 2007"), str(tmp_path))
    with pytest.raises(ValueError, match="other inputs or settings"):
        start(flights, str(tmp_path))


def test_inserting_new_flights_does_not_rewrite_existing_files(spark, tmp_path):
    table = start_from_history(create_flights_df(spark, [{}]), str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    new_reports = [
        make_report_row(5, 2, hour=9, **make_date_columns(2009, 1)),
        make_report_row(6, 3, hour=9),
    ]
    merge_reports(table, create_reports_df(spark, new_reports))
    assert collect_sorted_rows(table.read(), "flight_id", "year") == [
        (1, 2007),
        (2, 2009),
        (3, 2007),
    ]
    assert files_before < list_parquet_files(tmp_path)


def test_merging_duplicate_and_stale_reports_is_a_noop(spark, tmp_path):
    table = start_from_history(create_flights_df(spark, [{}]), str(tmp_path))
    merge_reports(
        table, create_reports_df(spark, [make_report_row(5, 1, hour=9, dep_delay=None)])
    )
    files_before = list_files_recursively(tmp_path)
    stale_reports = [
        make_report_row(5, 1, hour=9, dep_delay=None),
        make_report_row(4, 1, hour=9),
        make_report_row(6, 1, hour=8),
    ]
    merge_reports(table, create_reports_df(spark, stale_reports))
    assert list_files_recursively(tmp_path) == files_before
    assert collect_sorted_rows(table.read(), "report_id", "dep_delay") == [(5, None)]


def test_merge_without_broadcast_avoids_small_files(spread_out, tmp_path, monkeypatch):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 0)
    table = start_from_history(create_flights_df(spread_out, [{}] * 50), str(tmp_path))
    merge_reports(table, create_reports_df(spread_out, [make_report_row(5, 1, hour=9)]))
    assert table.read().count() == 50 and len(table.read().inputFiles()) == 1


@pytest.mark.parametrize(
    "limit",
    [(placement, "MAX_BROADCAST_BYTES", 0), (running_totals, "GATHER_EVERY", 1)],
)
def test_results_are_independent_of_report_batching(
    spark, awkward_dir, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(*limit)
    history_df = read_flights(spark, awkward_dir)
    reports_df = read_reports(spark, awkward_dir)
    table = start_from_history(history_df, str(tmp_path / "table"))
    for batch_filter in (
        "report_id >= 200",
        "report_id < 120",
        "report_id BETWEEN 100 AND 220",
    ):
        merge_reports(table, reports_df.filter(batch_filter))
        summary = MonthlyDelaySummary(history_df, str(tmp_path / "summary"))
        summary.apply(reports_df.filter(batch_filter))
    assert_matches_sql(
        table.read().drop("reported_at"), MERGE_FLIGHT_REPORTS_SQL, awkward_dir
    )
    assert_matches_sql(summary.read(), REFRESH_MONTHLY_DELAYS_SQL, awkward_dir)


@pytest.mark.parametrize(
    "step", ["accepted/batch=1/_FINISHED", "totals/batch=1/_FINISHED"]
)
def test_summary_applies_report_exactly_once_after_restart(spark, tmp_path, step):
    history_df = create_flights_df(
        spark, [make_date_columns(2007, 1), make_date_columns(2007, 2)]
    )
    correction_df = create_reports_df(
        spark,
        [make_report_row(5, 1, hour=9, dep_delay=8.9, **make_date_columns(2007, 2))],
    )
    with stopping_before(step):
        MonthlyDelaySummary(history_df, str(tmp_path)).apply(correction_df)
    summary = MonthlyDelaySummary(history_df, str(tmp_path))
    summary.apply(correction_df)
    assert collect_sorted_rows(summary.read()) == [(2007, 2, 2, 1, 5.5, 5.0)]


def test_new_flight_reports_exclude_flights_in_history(spark):
    reports_df = create_reports_df(
        spark,
        [
            make_report_row(1, 1, hour=1),
            make_report_row(2, 7, hour=2),
            make_report_row(3, 7, hour=1),
        ],
    )
    actual_df = get_new_flight_reports(reports_df, create_flights_df(spark, [{}, {}]))
    assert collect_sorted_rows(actual_df, "flight_id", "report_id") == [(7, 2)]


def test_extract_load_is_idempotent_and_partitions_late_records_by_month(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"
    write_csv_extract(
        input_dir / "january.csv", "2000,1,2000-01-05,3", "2000,1,2000-01-05,3", "cut"
    )
    load_extracts(spark, str(input_dir), str(table_dir))
    write_csv_extract(
        input_dir / "february.csv", "2000,2,2000-02-01,4", "2000,1,2000-01-31,5"
    )
    with stopping_before("_FINISHED"):
        load_extracts(spark, str(input_dir), str(table_dir))
    for _ in range(2):
        result = load_extracts(spark, str(input_dir), str(table_dir))
        assert collect_sorted_rows(result.flights, "month", "arr_delay") == [
            (1, 3),
            (1, 3),
            (1, 5),
            (2, 4),
        ]
        assert collect_sorted_rows(result.rejected) == [
            ("january.csv", 4, "malformed", "cut")
        ]
        assert collect_sorted_rows(result.headers, "file_name") == [
            ("february.csv",),
            ("january.csv",),
        ]
    assert len(list(table_dir.glob("batch=*/status=accepted/year=2000/month=1"))) == 2


def test_incremental_read_skips_already_loaded_files(spark, tmp_path):
    for name in ("old.csv", "new [2].csv"):
        write_csv_extract(tmp_path / name, "2000,1,2000-01-05,3")
    lines_df = read_new_lines(
        spark, str(tmp_path), spark.sql("SELECT 'old.csv' AS file_name")
    )
    assert len(lines_df.inputFiles()) == 1
    assert collect_sorted_rows(lines_df, "file_name") == [("new [2].csv",)] * 2


def test_archived_extract_load_is_idempotent(spark, awkward_dir, tmp_path):
    input_path = table_path(awkward_dir, "extract_lines")
    first_run, second_run = (
        collect_sorted_rows(load_extracts(spark, input_path, str(tmp_path)).flights)
        for _ in "12"
    )
    assert first_run == second_run != []


def test_bucket_load_registers_view_and_keeps_rejected_lines(spark, tmp_path):
    write_csv_extract(tmp_path / "bucket/a.csv", ",,2000-01-05,3", "2000,1,never,3")
    result = load_bucket(spark, str(tmp_path / "bucket"), str(tmp_path / "out"))
    assert collect_sorted_rows(spark.sql("SELECT year, arr_delay FROM AIR")) == [
        (None, 3)
    ]
    assert collect_sorted_rows(result.rejected, "file_name", "line_no", "reason") == [
        ("a.csv", 3, "bad_date")
    ]


def test_flight_ids_are_cumulative_line_numbers_across_files(spark, tmp_path):
    write_csv_extract(
        tmp_path / "in/a.csv", "2000,1,2000-01-05,1", "cut", "2000,1,2000-01-05,2"
    )
    write_csv_extract(tmp_path / "in/b.csv", "2000,1,2000-01-05,3")
    history_df = load_history(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(history_df, "flight_id", "arr_delay") == [
        (2, 1),
        (4, 2),
        (6, 3),
    ]


def test_bom_only_file_yields_no_flights_or_rejected_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeff")
    result = load_bucket(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
    assert result.flights.isEmpty() and result.rejected.isEmpty()


def test_exploration_writes_all_reports_and_adds_detail_reports_incrementally(
    spark, data_dir, tmp_path
):
    input_path = table_path(data_dir, "bucket_objects")
    run_exploration(spark, input_path, str(tmp_path))
    assert all(spark.read.parquet(str(tmp_path / name)).count() for name in REPORTS)

    files_before = list_files_recursively(tmp_path)
    run_exploration(spark, input_path, str(tmp_path), DETAIL_REPORTS)
    assert all(
        spark.read.parquet(str(tmp_path / name)).count() for name in DETAIL_REPORTS
    )
    added_reports = {
        path.relative_to(tmp_path).parts[0]
        for path in list_files_recursively(tmp_path) - files_before
    }
    assert added_reports == DETAIL_REPORTS.keys()


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_cleaning_row_counts_reconcile(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    counts_df = clean_and_split(
        spark, table_path(data_dir, "bucket_objects"), str(tmp_path)
    )
    assert_matches_sql(
        counts_df.drop("n_training", "n_validation"), CLEANING_ACCOUNT_SQL, data_dir
    )
    assert counts_df.filter("n_training + n_validation <> n_kept").isEmpty()
    n_training, n_kept = counts_df.groupBy().sum("n_training", "n_kept").first()
    assert abs(n_training - 0.75 * n_kept) <= 5 * (0.75 * 0.25 * n_kept) ** 0.5


def test_cleaning_produces_same_splits_after_restart(spark, small_dir, tmp_path):
    def run_and_collect_splits(run_name: str) -> list[tuple]:
        clean_and_split(
            spark, table_path(small_dir, "bucket_objects"), str(tmp_path / run_name)
        )
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / run_name / "sets")), *RECORD_KEY, "split"
        )

    with stopping_before("sets/_FINISHED"):
        run_and_collect_splits("stopped")
    resumed_rows = run_and_collect_splits("stopped")
    assert resumed_rows == run_and_collect_splits("straight")
    assert len({row[:-1] for row in resumed_rows}) == len(resumed_rows)
