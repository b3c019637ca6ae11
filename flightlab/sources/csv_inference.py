"""Schema inference from a full scan of the CSV files, for data without a declared schema."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from flightlab.functions.csv_text import parse_field, has_value, is_plain_decimal
from flightlab.sources.csv_lines import read_lines
from flightlab.sources.csv_records import classify_lines, flight_records, source_columns

# Candidate types from narrowest to widest. A type's index is its bit position in a type bitmask.
CANDIDATE_TYPES = ("int", "bigint", "double", "date", "string")

MAX_INFERRED_COLUMNS = 2_000


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, across all files.

    Also counts the files whose header contains the column and its non-null values in their records.
    A column with no values defaults to ``string``.
    """
    is_value = ~F.col("is_header") & has_value(F.col("field"))
    # posexplode_outer keeps Spark from inferring a filter that would split each file a second time.
    exploded_names = F.posexplode_outer("header_names").alias("index", "column_name")
    cells = (
        classify_lines(lines)
        .filter(F.col("kind").isin("header", "record"))
        .select("fields", "is_header", exploded_names)
        .filter(F.col("column_name").isNotNull())
        .withColumn("field", F.get("fields", "index"))
        .withColumn("types", F.when(is_value, _compatible_types_mask(F.col("field"))))
    )
    column_stats = cells.groupBy("column_name").agg(
        F.bit_and("types").alias("types"),
        F.count_if("is_header").alias("n_objects"),
        F.count("types").alias("n_values"),
    )
    compatible_types = [
        F.when(F.col("types").bitwiseAND(_type_bitmask(name)) != 0, name)
        for name in CANDIDATE_TYPES
    ]
    inferred_type = F.coalesce(*compatible_types, F.lit("string")).alias(
        "inferred_type"
    )
    return column_stats.select("column_name", inferred_type, "n_objects", "n_values")


def read_with_inferred_schema(
    spark: SparkSession, location: str, max_columns: int = MAX_INFERRED_COLUMNS
) -> DataFrame:
    """Read all records with the union of named columns, typed by ``infer_types``, in name order.

    Spark column names are case-insensitive. A name that collides with an earlier one or with a
    source metadata column gets the first unused suffix (``_2``, ``_3``, ...). Raises ``ValueError``
    if there are more than ``max_columns`` distinct names, as can happen with headerless files.
    """
    lines = read_lines(spark, location)
    columns = infer_types(lines).orderBy("column_name").take(max_columns + 1)
    if len(columns) > max_columns:
        raise ValueError(f"the headers have more than {max_columns} distinct names")
    headers = [column.column_name for column in columns]
    names = _resolve_name_collisions(headers, source_columns(lines))
    types = [DataType.fromDDL(column.inferred_type) for column in columns]
    schema = StructType(list(map(StructField, names, types)))
    return flight_records(read_lines(spark, location, headers), schema)


def _resolve_name_collisions(names: list[str], reserved: list[str]) -> list[str]:
    used = set(reserved)
    original_names = {name.lower() for name in names}
    unique_names = []
    for name in names:
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used | original_names
            )
        used.add(name.lower())
        unique_names.append(name)
    return unique_names


def _type_bitmask(*types: str) -> int:
    return sum(1 << CANDIDATE_TYPES.index(name) for name in types)


def _compatible_types_mask(field: Column) -> Column:
    """Return the bitmask of candidate types that can represent this value."""
    numeric_mask = (
        F.when(field.contains("."), _type_bitmask("double", "string"))
        .when(
            field.try_cast("int").isNotNull(),
            _type_bitmask("int", "bigint", "double", "string"),
        )
        .when(
            field.try_cast("bigint").isNotNull(),
            _type_bitmask("bigint", "double", "string"),
        )
        .otherwise(_type_bitmask("double", "string"))
    )
    return (
        F.when(is_plain_decimal(field), numeric_mask)
        .when(parse_field(field, "date").isNotNull(), _type_bitmask("date", "string"))
        .otherwise(_type_bitmask("string"))
    )
