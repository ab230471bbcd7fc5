"""Strict parsing of the top-level fields of JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Capture everything up to the next field value that is a JSON number with a fraction or exponent, then the number.
_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[ \t\r\n]*+[,}])"
_NEXT_FLOAT_PATTERN = rf'(?s)\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?![ \t\r\n]*+{_FLOAT_PATTERN}))*+:[ \t\r\n]*+)({_FLOAT_PATTERN})'


def parse_object(payload: Column) -> Column:
    """Parse a payload into field ``names`` and ``texts``, in reverse order; null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    and followed by a sentinel, which is the second element only if nothing follows the object. If the payload could
    close the array itself, its own hash is used as the sentinel so that it cannot be forged.

    The parser would also round numbers to doubles, so they are quoted first to preserve every digit.
    """
    sentinel = F.when(payload.contains("]"), F.md5(payload)).otherwise("")
    with_quoted_floats = F.regexp_replace(payload, _NEXT_FLOAT_PATTERN, '$1"$2"')
    wrapped = F.concat(
        F.lit("["), with_quoted_floats, F.lit(',{"end":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_fields(objects: Column) -> Column:
        names = F.reverse(F.map_keys(objects[0]))
        texts = F.reverse(F.map_values(objects[0]))
        is_single_object = (F.get(objects, 1)["end"] == sentinel) & F.get(
            objects, 0
        ).isNotNull()
        return F.when(
            is_single_object, F.struct(names.alias("names"), texts.alias("texts"))
        )

    return F.transform(F.array(parsed), extract_fields)[0]


def has_field(fields: Column, name: str) -> Column:
    return F.array_contains(fields["names"], name)


def get_field_text(fields: Column, name: Column | str) -> Column:
    """Return the string value of the last field with this exact name; null if it is absent or JSON null."""
    return F.get(
        fields["texts"], (F.array_position(fields["names"], name) - 1).cast("int")
    )
