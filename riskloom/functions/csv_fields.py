"""Strict parsing of single CSV lines. Spark's CSV reader repairs broken quoting, which would hide malformed lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import parse_number, parse_plain_integer

# Strings that represent a missing value in input files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

# Candidate types for schema inference on string columns, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Possessive quantifiers keep matching linear in the line length and avoid recursion.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def is_complete_record(line: Column) -> Column:
    """Check whether every quoted field is closed on the same line."""
    return ~line.contains('"') | line.rlike(_WELL_QUOTED)


def split_line(line: Column, max_fields: int) -> Column:
    """Split a line into unquoted fields; null if its quoting is malformed or it has more than ``max_fields`` fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED), F.transform(raw_fields, _unquote)
    )
    return F.get(
        F.filter(F.array(fields), lambda record: F.size(record) <= max_fields), 0
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace values listed in ``MISSING_TOKENS`` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def infer_type_index(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the value; null for null input."""
    return (
        F.when(parse_plain_integer(text).isNotNull(), 0)
        .when(parse_number(text).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )
