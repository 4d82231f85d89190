"""Strict parsers for raw text. Malformed values become null instead of failing the job."""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from wardlake.functions import ColumnOrName, as_column

# Patterns to match before casting. A cast alone also accepts ' 7', '1d', 'NaN' or '2025'.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_suspect",
}
# Randomized so that senders cannot forge the marker.
_END_MARKER = f"_end_{uuid.uuid4().hex[:16]}"
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Matches one CSV field, unquoted or quoted with inner quotes doubled, and its trailing comma.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_as(text: ColumnOrName, type_name: str) -> Column:
    """Cast text to the named Spark type, returning null unless it matches the type's format."""
    text = as_column(text)
    if type_name not in TYPE_PATTERNS:
        return text.try_cast(type_name)
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def parse_json_envelope(text: ColumnOrName, schema: StructType) -> Column:
    """Wrap JSON text in an array with an end marker and parse it for `unwrap_json_envelope`.

    `from_json` alone ignores trailing text and treats malformed JSON like an empty object. The
    marker detects both: it is the second array element only after exactly one complete value.
    """
    entry_schema = StructType([*schema]).add(_END_MARKER, "boolean")
    envelope_schema = (
        StructType().add("_entries", ArrayType(entry_schema)).add("_suspect", "string")
    )
    prefix = '{"_entries":['
    suffix = ',{"' + _END_MARKER + '":true}]}'
    wrapped = concat(lit(prefix), _quote_numbers(as_column(text), schema), lit(suffix))
    return from_json(wrapped, envelope_schema, _JSON_OPTIONS)


def _quote_numbers(text: Column, schema: StructType) -> Column:
    """Quote numbers in string fields so the parser doesn't turn a code like 250.00 into 250.0."""
    key_pattern = "|".join(
        re.escape(field.name) for field in schema if field.dataType == StringType()
    )
    pattern = f'("(?:{key_pattern})"{_JSON_WHITESPACE}:{_JSON_WHITESPACE})({_JSON_NUMBER})(?={_JSON_WHITESPACE}[,}}])'
    return regexp_replace(text, pattern, '$1"$2"')


def unwrap_json_envelope(envelope: Column) -> Column:
    """Return the parsed struct if the text was exactly one JSON object, otherwise null.

    A missing or wrongly typed field becomes null without affecting other fields. The parser treats
    some syntax errors as type mismatches, so the few records flagged as corrupt are reparsed with
    a schema that cannot cause a type mismatch.
    """
    entries = envelope["_entries"]
    corrupt_record = envelope["_suspect"]
    is_valid_json = from_json(corrupt_record, "_suspect string", _JSON_OPTIONS)[
        "_suspect"
    ].isNull()
    return when(
        get(entries, 1)[_END_MARKER] & is_valid_json, entries[0].dropFields(_END_MARKER)
    )


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = substring(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
