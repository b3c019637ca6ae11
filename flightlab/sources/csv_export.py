"""Monthly CSV extracts that round-trip nulls, leading zeros and special characters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightlab.functions.csv_text import NULL_MARKER, has_value
from flightlab.schema import HISTORY_SCHEMA
from flightlab.sources.monthly_table import by_month

# Multiline quoted fields make files unsplittable, so keep each file small enough for one task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extracts(
    flights: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write all columns with upper-case headers to a new ``output_dir``, partitioned by month.

    Partitioning by ``fl_year`` and ``fl_month`` keeps ``YEAR`` and ``MONTH`` in the data files.
    """
    extracts = by_month(flights).select(
        *(F.col(name).alias(name.upper()) for name in flights.columns),
        F.col("year").alias("fl_year"),
        F.col("month").alias("fl_month"),
    )
    writer = extracts.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.partitionBy("fl_year", "fl_month").csv(output_dir)


def read_extracts(
    spark: SparkSession, input_dir: str, schema: StructType = HISTORY_SCHEMA
) -> DataFrame:
    """Read the output of ``write_extracts``, failing on a header mismatch or a malformed line.

    As in all flight extracts, empty strings and ``NA`` are read as null.
    """
    csv_schema = StructType(
        [StructField(field.name.upper(), field.dataType) for field in schema]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(input_dir, csv_schema).select(*csv_schema.names).toDF(*schema.names)
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    return df.withColumns(
        {name: F.when(has_value(F.col(name)), F.col(name)) for name in string_cols}
    )
