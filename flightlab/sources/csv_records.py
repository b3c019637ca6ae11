"""Parse CSV lines into typed flight records and classify the lines that are not valid records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flightlab.functions.csv_text import (
    parse_field,
    split_fields,
    strip_byte_order_mark,
)
from flightlab.schema import FLIGHT_SCHEMA

# Possible classifications of a non-header line, in order of precedence.
LINE_KINDS = ("blank", "repeated_header", "malformed", "bad_date", "record")

# Lines of these kinds may contain flight data, so they are quarantined rather than dropped.
REJECTED_KINDS = ("malformed", "bad_date")

LINES_BY_STATUS_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        *(
            StructField(name, StringType())
            for name in ("status", "reason", "line_text")
        ),
        *FLIGHT_SCHEMA,
    ]
)


def source_columns(lines: DataFrame) -> list[str]:
    """Return the names of the source metadata columns present in ``lines``."""
    return [
        name for name in ("object_id", "file_name", "line_no") if name in lines.columns
    ]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields``, its ``kind`` and, if it is a record, its ``fl_date``.

    The kind is ``header`` or one of ``LINE_KINDS``. A record is a single line of valid CSV with the
    same field count as its header and a valid ``FL_DATE``.
    """
    line = F.col("line_text")
    field_count_matches = (
        F.array_size("fields") == F.array_size("header_names")
    ).eqNullSafe(True)
    fl_date = parse_field(F.get("fields", "date_position"), "date")
    kind = (
        F.when(F.col("fl_date").isNotNull(), "record")
        .when(F.col("is_header"), "header")
        .when(F.trim(line) == "", "blank")
        .when(strip_byte_order_mark(line) == F.col("header_text"), "repeated_header")
        .when(field_count_matches, "bad_date")
        .otherwise("malformed")
    )
    return (
        lines.withColumn("fields", _pushdown_barrier(split_fields(line)))
        .withColumn("fl_date", _pushdown_barrier(F.when(field_count_matches, fl_date)))
        .withColumn("kind", kind)
    )


def flight_records(lines: DataFrame, schema: StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Return the valid records with their source metadata and the requested columns, typed."""
    records = classify_lines(lines).filter(F.col("kind") == "record")
    return _select_typed(records, source_columns(lines), schema)


def parse_flights_for_day(lines: DataFrame, day: date) -> DataFrame:
    """Parse the records for one day, prefiltering on the date string to skip other lines."""
    candidate_lines = lines.filter(F.col("line_text").contains(day.isoformat()))
    return flight_records(candidate_lines).filter(F.col("fl_date") == day)


def lines_by_status(lines: DataFrame) -> DataFrame:
    """Return records, rejected lines and headers together, so they can be written in one pass.

    ``status`` is ``accepted``, ``rejected`` or ``header``. Only accepted lines have flight values;
    the others keep their ``line_text`` and have their kind as the ``reason``.
    """
    kind = F.col("kind")
    is_accepted = kind == "record"
    status_columns = {
        "status": F.when(is_accepted, "accepted")
        .when(kind == "header", kind)
        .otherwise("rejected"),
        "reason": F.when(~is_accepted, kind),
        "line_text": F.when(~is_accepted, F.col("line_text")),
    }
    with_status = (
        classify_lines(lines)
        .filter(kind.isin("record", "header", *REJECTED_KINDS))
        .withColumns({**status_columns, "fields": F.when(is_accepted, F.col("fields"))})
    )
    return _select_typed(
        with_status, [*source_columns(lines), *status_columns], FLIGHT_SCHEMA
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator so that predicate pushdown does not re-evaluate it."""
    return F.explode(F.array(value))


def _select_typed(
    classified: DataFrame, passthrough_columns: list[str], schema: StructType
) -> DataFrame:
    """Select ``passthrough_columns`` and the fields at ``positions``, parsed to match ``schema``."""
    # Whole-stage codegen would fuse these conversions into one method too large for the JIT. Spark
    # does not fuse a projection that has a higher-order function: it evaluates that once per row
    # and compiles the rest as small methods, which run nearly twice as fast.
    selected_fields = F.transform(
        "positions", lambda position: F.get("fields", position)
    )
    typed_columns = [
        parse_field(F.get(selected_fields, index), field.dataType.simpleString()).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return classified.select(*passthrough_columns, *typed_columns)
