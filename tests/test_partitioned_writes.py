"""Test that writes partitioned by subset or month limit shuffle and memory use and lose no rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from flightlab.functions.flights import DELAY_STATUSES
from flightlab.plans.explore import write_status_subsets
from flightlab.schema import HISTORY_SCHEMA
from flightlab.sources import monthly_table, outputs
from flightlab.sources.monthly_table import MonthlyTable
from tests.support import (
    VALID_FLIGHT,
    create_flights_df,
    make_date_columns,
    recorded_work,
    collect_sorted_rows,
    stopping_after_renames,
    inject_task_failures,
)


def generate_flights(
    spark: SparkSession, n_rows: int, n_partitions: int, **columns: str
) -> DataFrame:
    """Generate valid flights with IDs from 0, overriding ``columns`` with SQL expressions on ``id``."""
    defaults = {
        name: "NULL" if value is None else f"'{value}'"
        for name, value in VALID_FLIGHT.items()
    }
    exprs = {"flight_id": "id", **defaults, **columns}
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        *(
            f"cast({exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in HISTORY_SCHEMA
        )
    )


def generate_three_months_of_flights(spark: SparkSession, **columns: str) -> DataFrame:
    """Generate a 40,000-row partition per month, February to April, with 1% from the prior month."""
    defaults = {
        "month": "id div 40000 + if(id % 100 = 0, 1, 2)",
        "distance": "hash(id)",
    }
    return generate_flights(
        spark, 120_000, 3, air_time="hash(-id)", **defaults | columns
    )


def assert_table_matches(table: MonthlyTable, flights: DataFrame) -> None:
    stored_df = table.read()
    assert stored_df.dtypes == flights.dtypes
    assert (
        stored_df.count() == flights.count() and stored_df.exceptAll(flights).isEmpty()
    )


def test_subsets_are_written_in_one_pass_without_a_sort(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    flights = generate_flights(
        spark, 6_000, cores, dep_delay="id % 3 - 1", arr_delay="id % 2"
    )
    with recorded_work(spark, tmp_path / "log") as metrics:
        stored_df = write_status_subsets(flights, str(tmp_path / "out"))
    assert (metrics.rows_read, metrics.peak_memory) == (6_000, 0)
    assert stored_df.select("subset").distinct().count() == len(DELAY_STATUSES)


def test_concurrent_subset_writers_share_row_group_memory_budget(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "ROW_GROUP_BYTES", 500_000)
    cores = spark.sparkContext.defaultParallelism
    flights = generate_flights(spark, 3_000 * cores, cores, dep_delay="id % 3 - 1")
    original_conf = spark.conf.getAll
    write_status_subsets(flights, str(tmp_path / "out"))
    files = list(tmp_path.glob("out/subset=arrived_late/*.parquet"))
    assert files and all(pq.read_metadata(file).num_row_groups > 1 for file in files)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("kept", ["true", "dep_delay IS NULL", "false"])
def test_subsets_preserve_duplicates_and_edge_case_values(spark, tmp_path, kept):
    delays = (None, -1, 0, 1)
    edge_case = {
        "flight_id": None,
        "unique_carrier": None,
        "origin": "",
        "crs_dep_time": " 0905",
    }
    delay_cases = [
        {"dep_delay": dep, "arr_delay": arr} for dep in delays for arr in delays
    ]
    base_df = create_flights_df(spark, [*delay_cases, edge_case])
    flights = base_df.union(base_df).filter(kept)
    write_status_subsets(flights, str(tmp_path / "out"))
    for status, condition in DELAY_STATUSES.items():
        subset = spark.read.parquet(str(tmp_path / f"out/subset={status}"))
        assert subset.dtypes == flights.dtypes
        assert collect_sorted_rows(subset) == collect_sorted_rows(
            flights.filter(condition)
        )


def test_input_clustered_by_month_shuffles_only_misplaced_rows(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    flights = generate_three_months_of_flights(spark)
    original_conf = spark.conf.getAll
    with recorded_work(spark, tmp_path / "log") as metrics:
        table.write_months(flights)
    assert 1_200 <= metrics.shuffled < 1_250
    assert_table_matches(table, flights)
    assert spark.conf.getAll == original_conf


def test_misplaced_rows_are_written_to_one_file_per_month(spark, tmp_path):
    flights = generate_three_months_of_flights(
        spark, month="if(id % 100 = 0, 1, id div 40000 + 2)"
    )
    MonthlyTable(spark, str(tmp_path)).write_months(flights)
    partition_dirs = sorted(file.parent.name for file in tmp_path.rglob("*.parquet"))
    assert partition_dirs == ["month=1", "month=2", "month=3", "month=4"]


def test_input_files_of_different_months_are_read_by_separate_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monthly_table, "MAX_OPEN_MONTHS", 1)
    generate_three_months_of_flights(spark, month="id div 40000 + 1").write.parquet(
        str(tmp_path / "flights")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    flights = session.read.parquet(str(tmp_path / "flights"))
    assert flights.rdd.getNumPartitions() == 1
    table = MonthlyTable(session, str(tmp_path / "table"))
    with recorded_work(spark, tmp_path / "log") as metrics:
        table.write_months(flights)
    assert metrics.shuffled < 50
    assert_table_matches(table, flights)


@pytest.mark.parametrize(
    ("month", "open_months"), [("id % 12 + 1", 32), ("id % 2 + 1", 1)]
)
def test_small_or_too_many_months_per_task_trigger_repartition(
    spark, tmp_path, monkeypatch, month, open_months
):
    monkeypatch.setattr(monthly_table, "MAX_OPEN_MONTHS", open_months)
    table = MonthlyTable(spark, str(tmp_path / "table"))
    flights = generate_three_months_of_flights(spark, month=month)
    with recorded_work(spark, tmp_path / "log") as metrics:
        table.write_months(flights)
    assert metrics.shuffled >= 120_000 and metrics.rows_read <= 2 * 120_000
    assert len(table.read().inputFiles()) == flights.select("month").distinct().count()


def test_write_months_preserves_duplicates_and_edge_case_values(spark, tmp_path):
    flights = generate_three_months_of_flights(
        spark,
        flight_id="nullif(id div 2, 50)",
        year="if(id < 40000, NULL, 2007)",
        month="if(id % 100 = 0, NULL, id div 40000 + 1)",
        fl_date="element_at(array('0001-01-01', '1582-10-10', NULL), int(id % 3) + 1)",
        arr_time="element_at(array('', ' ', 'NA', '0905', ' 905', 'é', NULL), int(id % 7) + 1)",
    )
    table = MonthlyTable(spark, str(tmp_path))
    table.write_months(flights.filter("false"))
    assert table.is_empty()
    table.write_months(flights)
    table.write_months(flights.filter("false"))
    assert_table_matches(table, flights)


@pytest.mark.parametrize("n_renames", [1, 5])
def test_interrupted_overwrite_of_large_partitions_is_atomic(
    spark, tmp_path, n_renames
):
    table = MonthlyTable(spark, str(tmp_path))
    flights = generate_three_months_of_flights(spark)
    initial_df = create_flights_df(
        spark,
        [
            make_date_columns(2007, 1),
            make_date_columns(2007, 3),
            make_date_columns(2007, 11),
        ],
    )
    table.write_months(initial_df)
    overwritten_df = flights.union(initial_df.filter("month = 11"))
    with stopping_after_renames(n_renames):
        table.write_months(flights)
    table.settle()
    assert_table_matches(table, initial_df if n_renames == 1 else overwritten_df)
    table.write_months(flights)
    assert_table_matches(table, overwritten_df)


def test_task_retries_do_not_duplicate_rows_in_large_partitions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    flights = generate_three_months_of_flights(spark)
    table.write_months(inject_task_failures(flights, tmp_path))
    assert_table_matches(table, flights)
