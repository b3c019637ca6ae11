"""Strict parsing of CSV lines and field values.

Spark's CSV reader repairs malformed quoting and parses numbers and dates leniently. Ingestion needs
to detect malformed lines and values, so these expressions return null for them instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a missing value. Empty fields are also treated as missing.
NULL_MARKER = "NA"

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = rf'\G"?+((?<="){_QUOTED_CONTENT}|[^,]*+)"?,'

# Valid lines only quote whole fields. Simple lines also have no comma or quote in a quoted field.
_LINE_PATTERN_TEMPLATE = r'^[^"]*+(?:(?<![^,])"{}"(?![^,])[^"]*+)*+\z'
_VALID_LINE = _LINE_PATTERN_TEMPLATE.format(_QUOTED_CONTENT)
_SIMPLE_LINE = _LINE_PATTERN_TEMPLATE.format('[^",]*+')

_PLAIN_DECIMAL = r"^-?[0-9]++(?:\.[0-9]++)?\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes, or return null if quoting is malformed.

    Doubled quotes stay escaped until ``parse_field`` is applied. Most lines take the fast path of
    splitting on commas, which takes a third of the time of extracting each field with a regex.
    """
    comma_split = F.split(F.replace(line, F.lit('"')), ",")
    regex_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.rlike(_SIMPLE_LINE), comma_split).when(
        line.rlike(_VALID_LINE), regex_split
    )


def unescape_quotes(field: Column) -> Column:
    """Replace each doubled quote with one quote character."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def has_value(field: Column) -> Column:
    """Check that the field is neither empty nor the null marker."""
    return ~field.isin("", NULL_MARKER)


def is_plain_decimal(field: Column) -> Column:
    """Check for ASCII digits with an optional minus sign and fraction, such as ``-3.00``."""
    return field.rlike(_PLAIN_DECIMAL)


def parse_field(field: Column, data_type: str) -> Column:
    """Parse the field as ``string``, ``date``, ``double``, ``int`` or ``bigint``; null if invalid.

    Strings are not trimmed. Integer types truncate, so ``12.00`` and ``12.75`` both parse to 12.
    """
    if data_type == "string":
        return F.when(has_value(field), unescape_quotes(field))
    if data_type == "date":
        return F.when(field.rlike(_ISO_DATE), field.try_cast("date"))
    if data_type == "double":
        return F.when(is_plain_decimal(field), field.try_cast("double"))
    if data_type in ("int", "bigint"):
        return F.when(
            is_plain_decimal(field),
            F.substring_index(field, ".", 1).try_cast(data_type),
        )
    raise ValueError(f"CSV fields cannot be read as {data_type}")
