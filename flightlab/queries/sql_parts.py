"""DuckDB SQL fragments shared by the reference SQL statements in the query modules."""

from flightlab.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, MEASURE_COLUMNS

HUB_LIST_SQL = "('ATL', 'LAX', 'ORD', 'DFW', 'JFK', 'DEN', 'SFO', 'LAS', 'CLT', 'SEA')"
FLIGHT_COLUMNS_SQL = ", ".join(FLIGHT_COLUMNS)


def clock_to_number_sql(time_expr: str) -> str:
    """Return SQL that casts an HHMM string to an integer, or NULL if it is not 1 to 4 digits."""
    is_digits = f"regexp_full_match({time_expr}, ' *[0-9]{{1,4}} *')"
    return f"(CASE WHEN {is_digits} THEN try_cast({time_expr} AS INT) END)"


def valid_time_sql(time_expr: str) -> str:
    """Return SQL that casts an HHMM string to an integer, or NULL if it is not a valid time."""
    hhmm = clock_to_number_sql(time_expr)
    return f"(CASE WHEN {hhmm} <= 2400 AND {hhmm} % 100 < 60 THEN {hhmm} END)"


DEPARTURE_TIME_SQL = clock_to_number_sql("crs_dep_time")
ARRIVAL_HOUR_SQL = f"({valid_time_sql('crs_arr_time')} // 100)"
TIME_OF_DAY_SQL = f"""(CASE WHEN {DEPARTURE_TIME_SQL} < 1200 THEN 'morning'
                        WHEN {DEPARTURE_TIME_SQL} < 1700 THEN 'afternoon'
                        WHEN {DEPARTURE_TIME_SQL} >= 1700 THEN 'night' END)"""
HOUR_BUCKET_SQL = f"(CASE WHEN {DEPARTURE_TIME_SQL} <= 2400 THEN ({DEPARTURE_TIME_SQL} + 41) // 100 END)"


def unpivot_measures_sql(*measures: str) -> str:
    """Return a query that unpivots to one (``measure``, ``v``) row per flight and measure."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS measure, {DEPARTURE_TIME_SQL if name == 'crs_dep_time' else name} AS v"
        " FROM flights"
        for name in measures
    )


# CTEs that define `lines`, one for each CSV archive format.
EXTRACT_LINES_CTE = (
    "lines AS (SELECT file_name AS source, line_no, line_text FROM extract_lines)"
)
BUCKET_LINES_CTE = r"""
texts AS (
    SELECT object_id, regexp_split_to_array(decode(body), '\r?\n') AS pieces
    FROM bucket_objects WHERE ends_with(object_key, '.csv')
), lines AS (
    SELECT object_id AS source, generate_subscripts(pieces, 1) AS line_no,
           unnest(pieces) AS line_text
    FROM texts
)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def parse_date_sql(text_expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, or NULL if it is invalid."""
    matches_format = f"regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text_expr} >= '0001'"
    return f"(CASE WHEN {matches_format} THEN try_cast({text_expr} AS DATE) END)"


def _cast_field_sql(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name.upper()}')]"
    if FLIGHT_SCHEMA[name].dataType.simpleString() == "string":
        return f"nullif(nullif({field_expr}, ''), 'NA') AS {name}"
    integer_part = rf"regexp_extract({field_expr}, '^(-?[0-9]+)(\.[0-9]+)?$', 1)"
    return name if name == "fl_date" else f"try_cast({integer_part} AS INT) AS {name}"


# CTEs that follow `lines`: join each line to its file's header, then parse the typed `records`.
RECORDS_CTE = f"""
marked AS (
    SELECT source, line_no, line_no = min(line_no) OVER (PARTITION BY source) AS is_header,
           if(is_header, regexp_replace(lines.line_text, '^' || chr(65279), ''), lines.line_text)
               AS text
    FROM lines
), cut AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
                  regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN},', 1),
                  lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM marked
), judged AS (
    SELECT line.*, header.text AS header_text, header.fields AS names,
           coalesce(len(line.fields) = len(header.fields), false) AS fits,
           CASE WHEN fits AND NOT line.is_header
                THEN {parse_date_sql("line.fields[list_position(header.fields, 'FL_DATE')]")} END
               AS fl_date
    FROM cut line JOIN cut header ON line.source = header.source AND header.is_header
), records AS (
    SELECT source, line_no, {", ".join(map(_cast_field_sql, FLIGHT_COLUMNS))}
    FROM judged WHERE fl_date IS NOT NULL
)"""

_INT_MEASURES_SQL = ", ".join(
    f"try_cast(trunc({name}) AS INT) AS {name}" for name in MEASURE_COLUMNS
)
INT_REPORTS_SQL = f"SELECT * REPLACE ({_INT_MEASURES_SQL}) FROM flight_reports"

# CTEs for each flight's `latest` report and its `current_records` row after the upsert.
LATEST_REPORTS_CTE = f"""
latest AS (
    SELECT * FROM ({INT_REPORTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC, report_id DESC) = 1
)"""
CURRENT_RECORDS_CTE = f"""{LATEST_REPORTS_CTE}, current_records AS (
    SELECT flight_id, report_id, {FLIGHT_COLUMNS_SQL} FROM latest
    UNION ALL
    SELECT flight_id, NULL, {FLIGHT_COLUMNS_SQL} FROM flights ANTI JOIN latest USING (flight_id)
)"""
