"""Queries that ingest raw CSV into typed tables, cleaned datasets and reports."""

from pyspark.sql import DataFrame, SparkSession

from flightlab.plans import clean
from flightlab.plans.audit import audit_extracts
from flightlab.plans.explore import run_exploration
from flightlab.plans.load import load_bucket, load_extracts, load_history
from flightlab.queries.sql_parts import (
    BUCKET_LINES_CTE,
    EXTRACT_LINES_CTE,
    FLIGHT_COLUMNS_SQL,
    RECORDS_CTE,
    parse_date_sql,
)
from flightlab.schema import FLIGHT_COLUMNS
from flightlab.sources.csv_inference import infer_types, read_with_inferred_schema
from flightlab.sources.csv_lines import read_lines
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import table_path


def bucket_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bucket's CSV objects into the typed table ``air`` and return its flights."""
    load_result = load_bucket(
        spark, table_path(data_dir, "bucket_objects"), new_scratch_path(spark, "air")
    )
    return load_result.flights.select("object_id", *FLIGHT_COLUMNS)


BUCKET_FLIGHT_LOAD_SQL = f"""
WITH {BUCKET_LINES_CTE}, {RECORDS_CTE} SELECT source AS object_id, {FLIGHT_COLUMNS_SQL} FROM records
"""


def bucket_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bucket's CSV objects into a history table with flight IDs for reports and models."""
    source_path = table_path(data_dir, "bucket_objects")
    return load_history(spark, source_path, new_scratch_path(spark, "history"))


BUCKET_FLIGHT_HISTORY_SQL = f"""
WITH {BUCKET_LINES_CTE}, {RECORDS_CTE}, files AS (
    SELECT source, sum(max(line_no)) OVER (ORDER BY object_key) - max(line_no) AS lines_before
    FROM records JOIN bucket_objects ON source = object_id GROUP BY source, object_key
)
SELECT (lines_before + line_no)::BIGINT AS flight_id, {FLIGHT_COLUMNS_SQL}
FROM records JOIN files USING (source)
"""


def monthly_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly extracts into a table partitioned by year and month, and return its flights."""
    source_path = table_path(data_dir, "extract_lines")
    load_result = load_extracts(spark, source_path, new_scratch_path(spark, "extracts"))
    return load_result.flights.select("file_name", *FLIGHT_COLUMNS)


MONTHLY_EXTRACT_LOAD_SQL = f"""
WITH {EXTRACT_LINES_CTE}, {RECORDS_CTE} SELECT source AS file_name, {FLIGHT_COLUMNS_SQL} FROM records
"""


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly extract's lines by type and quarantine those that cannot be loaded."""
    source_path = table_path(data_dir, "extract_lines")
    return audit_extracts(spark, source_path, new_scratch_path(spark, "quarantine"))


EXTRACT_FILE_AUDIT_SQL = f"""
WITH {EXTRACT_LINES_CTE}, {RECORDS_CTE}, kinds AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN regexp_full_match(text, ' *') THEN 'blank'
                   WHEN text IN (header_text, chr(65279) || header_text) THEN 'repeated'
                   WHEN NOT fits THEN 'malformed'
                   WHEN fl_date IS NULL THEN 'bad_date' ELSE 'record' END AS kind
    FROM judged
)
SELECT source AS file_name, count(*) AS n_lines, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'repeated') AS n_repeated_header,
       count(*) FILTER (kind = 'malformed') AS n_malformed,
       count(*) FILTER (kind = 'bad_date') AS n_bad_date,
       count(*) FILTER (kind = 'record') AS n_records,
       min(fl_date) AS first_date, max(fl_date) AS last_date
FROM kinds GROUP BY source
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the bucket's CSV objects from all of its values."""
    return infer_types(read_lines(spark, table_path(data_dir, "bucket_objects")))


CSV_SCHEMA_INFERENCE_SQL = rf"""
WITH {BUCKET_LINES_CTE}, {RECORDS_CTE}, cells AS (
    SELECT column_name, is_header,
           if(is_header, NULL, nullif(nullif(fields[list_position(names, column_name)], ''), 'NA'))
               AS v,
           regexp_full_match(v, '-?[0-9]+') AS whole
    FROM (
        SELECT *, unnest(list_distinct(names)) AS column_name
        FROM judged WHERE is_header OR fl_date IS NOT NULL
    )
    WHERE column_name <> ''
)
SELECT column_name,
       CASE count(v)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(v AS INT)) FILTER (whole) THEN 'int'
           WHEN count(try_cast(v AS BIGINT)) FILTER (whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
           WHEN count({parse_date_sql("v")}) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_header) AS n_objects, count(v) AS n_values
FROM cells GROUP BY column_name
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bucket's records using an inferred schema merged across all CSV objects."""
    return read_with_inferred_schema(spark, table_path(data_dir, "bucket_objects"))


def clean_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the bucket and return its per-year summary."""
    source_path = table_path(data_dir, "bucket_objects")
    return clean.clean_and_split(spark, source_path, new_scratch_path(spark, "cleaned"))


# Covers only the cleaning summary columns that do not depend on the random split.
CLEANING_ACCOUNT_SQL = f"""
WITH {BUCKET_LINES_CTE}, {RECORDS_CTE}
SELECT year(fl_date)::INT AS year, count(*) AS n_read, count(*) - count(arr_delay) AS n_unlabelled,
       count(*) FILTER (arr_delay >= 39) AS n_outliers, count(*) FILTER (arr_delay < 39) AS n_kept,
       count(*) FILTER (arr_delay < 39 AND dep_delay > 0) AS n_left_late,
       avg(if(arr_delay < 39 AND dep_delay_new >= 0, ln(dep_delay_new::DOUBLE + 1), NULL))
           AS mean_delay_log,
       avg(dep_delay::DOUBLE * distance) FILTER (arr_delay < 39) AS mean_delay_distance
FROM records GROUP BY 1
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the bucket and return its summary metrics."""
    source_path = table_path(data_dir, "bucket_objects")
    return run_exploration(spark, source_path, new_scratch_path(spark, "exploration"))


EXPLORATION_REPORT_SQL = f"""
WITH {BUCKET_LINES_CTE}, {RECORDS_CTE}, top_five AS (
    SELECT count(*) AS n FROM records WHERE unique_carrier IS NOT NULL
    GROUP BY unique_carrier ORDER BY n DESC LIMIT 5
), headlines AS (
    SELECT count(*) AS flights, count(DISTINCT unique_carrier) AS carriers,
           count(DISTINCT origin) AS origins, count(DISTINCT dest) AS destinations,
           (SELECT coalesce(sum(n), 0) FROM top_five)
               / nullif(count(*), 0) AS top_five_carrier_share,
           count(*) FILTER (dep_delay >= 1) / nullif(count(*), 0) AS share_left_late,
           count(*) FILTER (dep_delay = 0) / nullif(count(*), 0) AS share_left_on_time,
           count(*) FILTER (dep_delay < 0) / nullif(count(*), 0) AS share_left_early,
           count(*) FILTER (dep_delay > 0 AND arr_delay > 0)
               / nullif(count(*), 0) AS share_late_both,
           count(*) FILTER (dep_delay > 0 AND arr_delay > 0)
               / nullif(count(*) FILTER (arr_delay > 0), 0) AS left_late_given_arrived_late,
           avg(dep_delay) AS mean_dep_delay, median(dep_delay) AS median_dep_delay,
           avg(arr_delay) AS mean_arr_delay
    FROM records
)
FROM (SELECT COLUMNS(*)::DOUBLE FROM headlines)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
"""
