"""Run the flight-delay jobs. Paths can be on any file system that Spark can access."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flightlab.analysis.trends import hourly_profile
from flightlab.commands import build_command_parser, run_command, summary
from flightlab.ml.arrival import validation_errors
from flightlab.operators.cleaning import ARRIVAL_CUTOFF
from flightlab.operators.sampling import DEFAULT_SEED
from flightlab.plans import audit, clean, explore, load, merge, modelling
from flightlab.plans.monthly_summary import MonthlyDelaySummary
from flightlab.queries.catalog import QUERIES
from flightlab.schema import HISTORY_SCHEMA, require_columns
from flightlab.session import session_builder
from flightlab.sources.csv_export import write_extracts
from flightlab.sources.csv_lines import read_lines
from flightlab.sources.csv_records import parse_flights_for_day
from flightlab.sources.monthly_table import MonthlyTable
from flightlab.sources.outputs import store
from flightlab.streaming import carrier_delay, extracts, hourly_arrivals, scoring
from flightlab.streaming.common import TriggerConfig


class Commands:
    """CLI subcommands, one per public method.

    Required parameters become positional arguments, and parameters with defaults become options.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def load_bucket(self, location: str, output_dir: str) -> DataFrame:
        """Load CSV objects into a typed table, quarantining malformed lines."""
        return load.load_bucket(self._spark, location, output_dir).flights

    def load_history(self, location: str, data_dir: str) -> DataFrame:
        """Load CSV files into a new data directory for queries and models, assigning flight ids."""
        return load.load_history(self._spark, location, data_dir)

    def load_extracts(self, location: str, table_dir: str) -> DataFrame:
        """Load new monthly extracts into a table partitioned by year and month."""
        return load.load_extracts(self._spark, location, table_dir).flights

    def audit_extracts(self, location: str, quarantine_dir: str) -> DataFrame:
        """Classify and count every line of each extract, and quarantine the rejected lines."""
        return audit.audit_extracts(self._spark, location, quarantine_dir)

    def audit_flights(self, flights: str, violations_dir: str) -> DataFrame:
        """Validate loaded flights against the data quality rules, and write the violations."""
        return audit.audit_flights(self._flights(flights), violations_dir)

    def explore(
        self, location: str, report_dir: str, details: bool = False
    ) -> DataFrame:
        """Build a directory of report tables from CSV objects, and show the key findings."""
        extra_reports = explore.DETAIL_REPORTS if details else None
        return explore.run_exploration(self._spark, location, report_dir, extra_reports)

    def subsets(self, flights: str, output_dir: str) -> DataFrame:
        """Write the late, on-time and early flights as five subsets for further analysis."""
        status_subsets = explore.write_status_subsets(
            self._flights(flights), output_dir
        )
        return status_subsets.groupBy("subset").count()

    def day_profile(self, location: str, day: str) -> DataFrame:
        """Show the hourly mean arrival delay for one day (yyyy-MM-dd) of CSV extracts."""
        lines = read_lines(self._spark, location)
        return hourly_profile(parse_flights_for_day(lines, date.fromisoformat(day)))

    def clean(
        self,
        location: str,
        output_dir: str,
        cutoff: int = ARRIVAL_CUTOFF,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Clean and split CSV objects into training and validation sets, reconciling row counts."""
        return clean.clean_and_split(self._spark, location, output_dir, cutoff, seed)

    def build_model(
        self, flights: str, output_dir: str, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Tune, fit, explain and validate the random forest, from flights or a model table."""
        input_df = self._spark.read.parquet(flights)
        return modelling.build_arrival_model(input_df, output_dir, seed=seed)

    def train(
        self, sets_dir: str, output_dir: str, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Fit the random forest on the splits written by 'clean', and show validation errors."""
        predictions = modelling.train_on_splits(
            self._spark, sets_dir, output_dir, seed=seed
        )
        return validation_errors(predictions)

    def score(
        self, model: str, flights: str, reports: str, predictions_dir: str
    ) -> DataFrame:
        """Score reported flights that are not in the history, using a saved model."""
        history = self._flights(flights)
        reports_df = self._spark.read.parquet(reports)
        pipeline_model = PipelineModel.load(model)
        return modelling.score_new_flights(
            pipeline_model, history, reports_df, predictions_dir
        )

    def store(self, flights: str, table_dir: str) -> None:
        """Write flights partitioned by year and month, overwriting the affected partitions."""
        MonthlyTable(self._spark, table_dir).write_months(self._flights(flights))

    def export(self, flights: str, output_dir: str) -> None:
        """Write flights as monthly CSV extracts."""
        write_extracts(self._flights(flights).select(*HISTORY_SCHEMA.names), output_dir)

    def merge(self, flights: str, reports: str, table_dir: str) -> None:
        """Upsert reports into the current flights table, initializing it from the history."""
        merge.upsert_current_flights(
            self._flights(flights), self._spark.read.parquet(reports), table_dir
        )

    def refresh_summary(
        self, flights: str, reports: str, summary_dir: str
    ) -> DataFrame:
        """Update the monthly delay summary of the history with new reports."""
        summary = MonthlyDelaySummary(self._flights(flights), summary_dir)
        summary.apply(self._spark.read.parquet(reports))
        return summary.read().orderBy("year", "month", ascending=False)

    def stream_extracts(
        self, inbox: str, folder: str, interval: str | None = None
    ) -> None:
        """Ingest CSV extracts as they arrive; without an interval, load existing files and stop."""
        trigger = TriggerConfig(interval=interval)
        extracts.start_extract_ingest(
            self._spark, inbox, folder, trigger
        ).awaitTermination()

    def stream_carriers(
        self, inbox: str, folder: str, interval: str | None = None
    ) -> None:
        """Update each carrier's departure delay as report files arrive."""
        trigger = TriggerConfig(interval=interval)
        carrier_delay.start_carrier_delay_stream(
            self._spark, inbox, folder, trigger
        ).awaitTermination()

    def stream_hours(
        self, inbox: str, folder: str, interval: str | None = None
    ) -> None:
        """Update the hourly arrival-delay series as flight files arrive."""
        trigger = TriggerConfig(interval=interval)
        hourly_arrivals.start_hourly_arrivals_stream(
            self._spark, inbox, folder, trigger
        ).awaitTermination()

    def stream_scores(
        self, flights: str, inbox: str, folder: str, interval: str | None = None
    ) -> None:
        """Predict arrival delay for incoming reports, using a model trained on the history."""
        history = self._flights(flights)
        trigger = TriggerConfig(interval=interval)
        scoring.start_arrival_scoring(
            history, inbox, folder, trigger
        ).awaitTermination()

    def query(self, name: str, data_dir: str, output: str | None = None) -> DataFrame:
        """Run a predefined query on a data directory, optionally writing the result as Parquet."""
        if name not in QUERIES:
            raise SystemExit(
                f"there is no query {name!r}; the command 'queries' lists them"
            )
        result = QUERIES[name](self._spark, data_dir)
        return store(result, output) if output else result

    @staticmethod
    def queries() -> None:
        """List the predefined queries."""
        print(
            *(f"{name}: {summary(query)}" for name, query in QUERIES.items()), sep="\n"
        )

    def _flights(self, path: str) -> DataFrame:
        flights = self._spark.read.parquet(path)
        require_columns(flights, HISTORY_SCHEMA.names)
        return flights


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    run_command(
        Commands,
        **vars(build_command_parser("flightlab", __doc__, Commands).parse_args(argv)),
    )
