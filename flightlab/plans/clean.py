"""Cleaning job that builds training and validation sets from raw CSV objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators.cleaning import ARRIVAL_CUTOFF
from flightlab.operators.features import build_model_table
from flightlab.operators.quantiles import percentile_table
from flightlab.operators.sampling import DEFAULT_SEED, assign_split
from flightlab.plans.load import load_stage
from flightlab.sources.csv_lines import source_fingerprint
from flightlab.sources.csv_records import source_columns
from flightlab.sources.outputs import JobOutput

# Records are keyed by source position, so duplicate lines are assigned to splits independently.
RECORD_KEY = ("file_name", "line_no")


def clean_and_split(
    spark: SparkSession,
    location: str,
    output_dir: str,
    cutoff: int = ARRIVAL_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the job and return a per-year row count reconciliation. Writes to ``output_dir``:

    ``loaded``
        The typed records and the rejected lines.
    ``arrival_quartiles``
        The min, max and quartiles of arrival delay before outlier removal, to check ``cutoff``.
    ``sets/split=training``, ``sets/split=validation``
        The model table, split 75/25.
    ``account``
        The returned reconciliation table.
    """
    fingerprint = source_fingerprint(spark, location)
    output = JobOutput(spark, output_dir, source=fingerprint, cutoff=cutoff, seed=seed)
    flights = load_stage(output, location).flights
    output.table("arrival_quartiles", lambda: percentile_table(flights, "arr_delay"))
    model_df = build_model_table(flights, cutoff, source_columns(flights))
    splits = output.table(
        "sets", lambda: assign_split(model_df, seed=seed, key=RECORD_KEY), ["split"]
    )
    return output.table("account", lambda: _reconcile_counts(flights, splits, cutoff))


def _reconcile_counts(flights: DataFrame, splits: DataFrame, cutoff: int) -> DataFrame:
    """Join input and output counts per year, computed independently to expose any data loss."""
    year = F.year("fl_date").alias("year")
    input_counts = flights.groupBy(year).agg(
        F.count("*").alias("n_read"),
        F.count_if(F.col("arr_delay").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("arr_delay") >= cutoff).alias("n_outliers"),
        F.count_if(F.col("arr_delay") < cutoff).alias("n_kept"),
    )
    output_stats = splits.groupBy(year).agg(
        F.count_if(F.col("split") == "training").alias("n_training"),
        F.count_if(F.col("split") == "validation").alias("n_validation"),
        F.sum("dep_late_flag").alias("n_left_late"),
        F.avg("dep_delay_new_log").alias("mean_delay_log"),
        F.avg("dep_delay_distance").alias("mean_delay_distance"),
    )
    reconciliation = input_counts.join(output_stats, "year", "left")
    return reconciliation.fillna(0, ["n_training", "n_validation", "n_left_late"])
