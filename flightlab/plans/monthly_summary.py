"""A monthly delay summary, updated incrementally from new and corrected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.plans.running_totals import IncrementalAggregate, AggregationSpec
from flightlab.sources.monthly_table import MONTH_COLUMNS

_MONTHLY_AGGREGATION = AggregationSpec(
    keys=MONTH_COLUMNS,
    measures=("dep_delay", "arr_delay"),
    amounts={
        "n_reported": "report_id IS NOT NULL",
        "n_dep_delays": "dep_delay IS NOT NULL",
        "sum_dep_delay": "coalesce(dep_delay, 0)",
        "n_arr_delays": "arr_delay IS NOT NULL",
        "sum_arr_delay": "coalesce(arr_delay, 0)",
    },
)


class MonthlyDelaySummary(IncrementalAggregate):
    """Monthly delay aggregates over an immutable ``history`` and the reports applied to it."""

    def __init__(self, history: DataFrame, output_dir: str):
        super().__init__(history, output_dir, _MONTHLY_AGGREGATION)

    def read(self) -> DataFrame:
        """Return the flight count, reported flight count and mean delays per year and month."""
        return self.totals().select(
            *MONTH_COLUMNS,
            "n_flights",
            "n_reported",
            F.try_divide("sum_dep_delay", "n_dep_delays").alias("mean_dep_delay"),
            F.try_divide("sum_arr_delay", "n_arr_delays").alias("mean_arr_delay"),
        )
