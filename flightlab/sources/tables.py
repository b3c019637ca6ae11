"""Helpers for the Parquet tables in a data directory, SQL views and small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default temp view name for the flights table in SQL queries.
FLIGHTS_VIEW = "air"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight history."""
    return spark.read.parquet(table_path(data_dir, "flights"))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports of new and corrected flight records."""
    return spark.read.parquet(table_path(data_dir, "flight_reports"))


def register_flights_view(
    flights_df: DataFrame, view_name: str = FLIGHTS_VIEW
) -> DataFrame:
    """Register the flights as a temp view with a case-insensitive name and return the view."""
    flights_df.createOrReplaceTempView(view_name)
    return flights_df.sparkSession.table(view_name)


def run_sql(
    flights_df: DataFrame, query: str, view_name: str = FLIGHTS_VIEW
) -> DataFrame:
    """Run a SQL query with the flights registered as ``view_name``."""
    return register_flights_view(flights_df, view_name).sparkSession.sql(query)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few rows, such as coefficients. Reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
