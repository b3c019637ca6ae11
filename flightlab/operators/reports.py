"""Deduplication of reports to one current record per flight.

The latest report is chosen by ``reported_at``, with ties broken by the highest ``report_id``.
Reports may be duplicated, late or out of order; results do not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.operators.cleaning import cast_fractional_to_int
from flightlab.operators.placement import filter_by_keys
from flightlab.sources.scratch import materialize

REPORT_ORDER = ("reported_at", "report_id")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each flight, with fractional columns cast to integers.

    Partial aggregation in each task keeps a flight with many reports from becoming a hot key.
    """
    latest = F.max_by(F.struct(*reports.columns), F.struct(*REPORT_ORDER)).alias(
        "latest"
    )
    return (
        cast_fractional_to_int(reports)
        .groupBy("flight_id")
        .agg(latest)
        .select("latest.*")
    )


def history_to_reports(flights: DataFrame) -> DataFrame:
    """Convert history rows to the report schema. Their null versions sort before any report's."""
    return flights.withColumns(
        {
            "reported_at": F.lit(None).cast("timestamp_ntz"),
            "report_id": F.lit(None).cast("bigint"),
        }
    )


def get_superseding_reports(
    reports: DataFrame, existing_df: DataFrame, recall: Sequence[str]
) -> DataFrame:
    """Return each flight's latest report if it is newer than all its records in ``existing_df``.

    Adds a ``previous`` struct with the ``recall`` columns of the superseded record, or null for a
    new flight. Unless the batch is large, ``existing_df`` is scanned but not shuffled.
    """
    latest_df = materialize(get_latest_reports(reports))
    previous_df = (
        filter_by_keys(existing_df, latest_df, "flight_id")
        .groupBy("flight_id")
        .agg(F.max(F.struct(*REPORT_ORDER, *recall)).alias("previous"))
    )
    previous_version = F.struct(
        *(F.col("previous")[name].alias(name) for name in REPORT_ORDER)
    )
    is_newer = F.struct(*REPORT_ORDER) > previous_version
    return latest_df.join(previous_df, "flight_id", "left").filter(is_newer)


def get_new_flight_reports(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest report for each flight that is not in ``history``."""
    latest_df = materialize(get_latest_reports(reports))
    existing_ids_df = filter_by_keys(
        history.select("flight_id"), latest_df, "flight_id"
    )
    return latest_df.join(existing_ids_df, "flight_id", "left_anti")
