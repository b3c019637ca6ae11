"""Check that query plans minimize scans and shuffles so they scale to large inputs."""

import re

import pytest

from flightlab.operators import placement
from flightlab.operators.reports import get_superseding_reports
from flightlab.plans.merge import start_from_history
from flightlab.queries import delays, distributions, traffic, trends
from flightlab.queries.catalog import QUERIES
from flightlab.sources.csv_inference import infer_types
from flightlab.sources.csv_lines import read_lines
from flightlab.sources.csv_records import flight_records, lines_by_status
from flightlab.sources.tables import read_reports, table_path

REPORT_MODULES = {
    module.__name__ for module in (delays, distributions, traffic, trends)
}
REPORT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ in REPORT_MODULES
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def whole_plan_of(spark, small_dir, plan_of, monkeypatch):
    """Return a function that explains a query and every DataFrame it checkpoints.

    The file open cost is set to zero so that the small input is split across all cores.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    dataframe_cls = type(session.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    plans = []

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    def explain(name: str) -> str:
        plans.append(plan_of(QUERIES[name](session, small_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return explain


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_aggregate_flights_before_any_shuffle(whole_plan_of, name):
    plan = whole_plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    plan_nodes = re.findall("Exchange|Aggregate|FileScan|Scan ExistingRDD|Range", plan)
    assert ("Exchange", "FileScan") not in zip(plan_nodes, plan_nodes[1:])


@pytest.mark.parametrize(
    "name",
    [
        "calendar_flight_counts",
        "airport_scorecard",
        "densities_in_range",
        "late_delay_density_by_calendar",
        "joint_histograms",
        "category_levels",
        "flight_rule_violations",
    ],
)
def test_multi_part_reports_scan_input_once(whole_plan_of, name):
    assert whole_plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "train_validation_split",
        "kfold_predictions",
        "iqr_outlier_filter",
        "impute_predictors",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, small_dir, plan_of, name):
    assert "Exchange" not in plan_of(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize("step", [flight_records, lines_by_status, infer_types])
def test_bucket_objects_are_scanned_and_split_once(spark, small_dir, plan_of, step):
    plan = plan_of(step(read_lines(spark, table_path(small_dir, "bucket_objects"))))
    assert not re.search(r"Filter .*split\(.*body", plan)
    assert plan.count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(whole_plan_of):
    plan = whole_plan_of("hub_delay_stats")
    assert "PushedFilters: [In(origin" in plan
    assert "ReadSchema: struct<origin:string,dep_delay_new:int>" in plan


def test_small_report_batch_uses_broadcast_semi_join(
    spark, small_dir, flights, plan_of, tmp_path
):
    stored_df = start_from_history(flights.filter("year = 2007"), str(tmp_path)).read()
    plan = plan_of(
        get_superseding_reports(read_reports(spark, small_dir), stored_df, ["year"])
    )
    assert re.search("BroadcastHashJoin .*LeftSemi", plan)


def test_broadcast_hint_applies_only_below_size_threshold(spark, plan_of, monkeypatch):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 1_000)
    assert "broadcast" in plan_of(
        placement.broadcast_if_small(spark.range(10)), "extended"
    )
    assert "broadcast" not in plan_of(
        placement.broadcast_if_small(spark.range(1_000)), "extended"
    )
