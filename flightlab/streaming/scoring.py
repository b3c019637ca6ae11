"""Predict the arrival delay for each flight report in a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightlab.ml.arrival import predict
from flightlab.ml.forest import ForestLearner
from flightlab.operators.cleaning import cast_fractional_to_int
from flightlab.plans.modelling import load_or_train_model
from flightlab.schema import REPORT_SCHEMA
from flightlab.streaming.common import (
    TriggerConfig,
    use_rocksdb_state_store,
    start,
    file_stream_reader,
    deduplicate_stream,
)

_PREDICTION_SCHEMA = (
    "report_id bigint, flight_id bigint, scored boolean, prediction double"
)


def start_arrival_scoring(
    history_df: DataFrame,
    input_dir: str,
    output_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    learner: ForestLearner = ForestLearner(),
) -> StreamingQuery:
    """Score Parquet reports from ``input_dir`` and write one prediction per ``report_id``.

    The first run trains a random forest on ``history_df`` and saves it under ``output_dir``; later
    runs load that model. The state holds only the report IDs seen so far, for deduplication.
    """
    spark = history_df.sparkSession
    model = load_or_train_model(history_df, f"{output_dir}/fitted", learner)
    reports_df = cast_fractional_to_int(
        file_stream_reader(spark, REPORT_SCHEMA, trigger).parquet(input_dir)
    )
    # Deduplicate after scoring so that only four columns are shuffled instead of whole reports.
    predictions_df = predict(
        model, reports_df, ("report_id", "flight_id", "scored", "prediction")
    )
    deduplicated_df = deduplicate_stream(predictions_df, "report_id")
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/predictions"
    )
    with use_rocksdb_state_store(spark):
        return start(writer, output_dir, trigger)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions from all committed micro-batches."""
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(f"{output_dir}/predictions")
