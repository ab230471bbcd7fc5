"""Column expressions for missing values, numeric parsing and ratios."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_ZERO_PATTERN = r"^[^1-9eE]*+(?:[eE]|\z)"
_INSIGNIFICANT_CHARS_PATTERN = r"^[^1-9]++|[0. ]*+(?:[eE].*)?\z|\."
_MAX_LONG_DIGITS = 19


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return f"`{name.replace('`', '``')}`"


def number(column: Column | str) -> Column:
    """Cast a numeric column to double, replacing NaN with null so that aggregates skip it."""
    if isinstance(column, str):
        return F.expr(f"nanvl(double({quote_identifier(column)}), NULL)")
    return F.nanvl(column.cast("double"), F.lit(None))


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal of doubles in a single JVM call; ``lit`` would make several per element."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def pearson(
    covariance: Column, first_variance: Column, second_variance: Column
) -> Column:
    """Compute the Pearson correlation of two non-constant columns, clamped to [-1, 1] to absorb rounding error."""
    coefficient = F.try_divide(covariance, F.sqrt(first_variance * second_variance))
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``1d``, hex and ``Infinity``."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent, or return null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_integral(text: Column, value: Column) -> Column:
    """Parse a string as an exact 64-bit integer, or return null: ``2.0`` and ``1e3`` are valid, ``1.5`` is not.

    ``value`` is ``parse_number(text)``. It is only used for range checks, since a double cannot distinguish 2^53 from
    2^53 + 1. A 64-bit integer has at most 19 significant digits, and any such number fits the decimal type below.
    """
    decimal_value = text.try_cast(f"decimal({2 * _MAX_LONG_DIGITS},{_MAX_LONG_DIGITS})")
    num_digits = F.length(F.regexp_replace(text, _INSIGNIFICANT_CHARS_PATTERN, ""))
    return (
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        .when((value == 0) & text.rlike(_ZERO_PATTERN), 0)
        .when(
            F.abs(value).between(1, 1e19)
            & (num_digits <= _MAX_LONG_DIGITS)
            & (decimal_value % 1 == 0),
            decimal_value.try_cast("bigint"),
        )
    )


def is_integral(text: Column) -> Column:
    """Check whether a numeric string of any magnitude represents an integer.

    The last nonzero digit must be left of the decimal point once the exponent is applied.
    """
    exponent = F.zeroifnull(F.regexp_extract(text, "[eE](.+)", 1).try_cast("double"))
    decimal_places = F.length(F.regexp_extract(text, r"\.([0-9]*[1-9])", 1))
    trailing_zeros = F.length(F.regexp_extract(text, "^[^.eE]*[1-9](0*)", 1))
    return text.rlike(_ZERO_PATTERN) | (
        exponent
        >= F.when(decimal_places > 0, decimal_places).otherwise(-trailing_zeros)
    )


def parse_number_array(texts: Column, integral_mask: Sequence[bool]) -> Column:
    """Parse an array of strings into structs of ``number`` and, where ``integral_mask`` is true, the integer ``whole``.

    Iterating over an array keeps the generated code small. One expression per field would be too large for the JVM to
    compile, and would run several times slower.
    """
    parsed = F.transform(
        texts,
        lambda text: F.struct(text.alias("text"), parse_number(text).alias("number")),
    )

    def convert_element(element: Column, require_integral: Column) -> Column:
        integer_value = F.when(
            require_integral, parse_integral(element["text"], element["number"])
        )
        return F.struct(element["number"].alias("number"), integer_value.alias("whole"))

    return F.zip_with(parsed, F.lit(list(integral_mask)), convert_element)


def parse_as_type(text: Column, data_type: NumericType) -> Column:
    """Parse a string as ``data_type``; null if it is not numeric or does not fit the type."""
    value = parse_number(text)
    return (
        parse_integral(text, value) if isinstance(data_type, IntegralType) else value
    ).try_cast(data_type)
