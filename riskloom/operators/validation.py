"""Validation of scoring requests and application forms. Invalid rows are reported with reasons and never fail a job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import AMOUNT_STATISTICS, CALENDAR, MODEL_INPUTS, MONEY
from riskloom.functions.json_fields import get_field_text, has_field, parse_object
from riskloom.functions.numbers import is_integral, number, parse_number_array
from riskloom.operators.columns import require_columns

# The fields sent by scoring service clients, and the fields that must be integers.
SERVICE_FIELDS = (*MONEY, *AMOUNT_STATISTICS, *CALENDAR)
INTEGER_FIELDS = frozenset({"pricing_strategy", "transaction_count", *CALENDAR})

# Allowed values for application form inputs. Other inputs have no range constraint.
FORM_CHOICES: Mapping[str, Sequence[int]] = {
    "pricing_strategy": (0, 1, 2, 4),
    "transaction_hour": range(24),
    "transaction_day": range(1, 32),
    "transaction_month": range(1, 13),
}


def with_request_fields(
    requests_df: DataFrame,
    fields: Sequence[str] = SERVICE_FIELDS,
    as_doubles: bool = False,
) -> DataFrame:
    """Parse the JSON ``payload`` and add ``is_valid``, ``errors`` and one column per required field (null if invalid).

    A field is valid if it is a finite number or numeric string. ``INTEGER_FIELDS`` must also be integral and fit in
    a 64-bit integer. With ``as_doubles``, intended for model inputs, they become doubles and that limit does not apply.
    """
    payload = F.col("_given")
    integer_flags = [name in INTEGER_FIELDS for name in fields]
    raw_values = F.transform(
        F.lit(list(fields)), lambda name: get_field_text(payload, name)
    )
    parsed_df = requests_df.withColumn(
        "_given", parse_object(F.col("payload"))
    ).withColumn("_read", parse_number_array(raw_values, integer_flags))

    def is_oversized_integer(parsed: Column, name: Column) -> Column:
        return (F.abs(parsed["number"]) >= 2.0**63) & is_integral(
            get_field_text(payload, name)
        )

    def get_field_value(index: int) -> Column:
        as_number = F.col("_read")[index]["number"]
        as_integer = F.col("_read")[index]["whole"]
        if not integer_flags[index]:
            return as_number
        return (
            F.when(as_integer.isNotNull() | F.col("_is_huge_whole")[index], as_number)
            if as_doubles
            else as_integer
        )

    def get_field_error(index: int, name: str) -> Column:
        return (
            F.when(F.col(name).isNotNull(), None)
            .when(F.col("_read")[index]["number"].isNotNull(), f"{name}:not_whole")
            .when(has_field(payload, name), f"{name}:not_number")
            .otherwise(f"{name}:missing")
        )

    field_errors = F.concat_ws(
        ",", *(get_field_error(index, name) for index, name in enumerate(fields))
    )
    flagged_df = parsed_df.withColumn(
        "_is_huge_whole", F.zip_with("_read", F.lit(list(fields)), is_oversized_integer)
    )
    typed_df = flagged_df.withColumns(
        {name: get_field_value(index) for index, name in enumerate(fields)}
    )
    validated_df = typed_df.withColumn(
        "errors", F.when(payload.isNull(), "payload:malformed").otherwise(field_errors)
    )
    is_valid = F.col("errors") == ""
    return validated_df.select(
        *requests_df.columns,
        is_valid.alias("is_valid"),
        F.when(~is_valid, F.col("errors")).alias("errors"),
        *fields,
    )


def _is_out_of_range(name: str) -> Column:
    return (
        ~number(name).isin(list(FORM_CHOICES[name]))
        if name in FORM_CHOICES
        else F.lit(False)
    )


def find_form_errors(
    forms_df: DataFrame, keep_cols: Sequence[str], inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return one row per form and input that is ``missing`` or ``out_of_range``, with the invalid ``given_value``."""

    def validate_input(name: str) -> Column:
        reason = F.when(number(name).isNull(), "missing").when(
            _is_out_of_range(name), "out_of_range"
        )
        invalid_value = F.when(_is_out_of_range(name), F.col(name).try_cast("int"))
        return F.struct(
            F.lit(name).alias("feature"),
            reason.alias("reason"),
            invalid_value.alias("given_value"),
        )

    validated_df = require_columns(forms_df, inputs, "the form table").select(
        *keep_cols, F.inline(F.array(*map(validate_input, inputs)))
    )
    return validated_df.filter(F.col("reason").isNotNull())


def broken_rules() -> Column:
    """Return a form's range violations as an array of ``<input>:out_of_range``. Missing inputs are not violations."""
    return F.array_compact(
        F.array(
            *(
                F.when(_is_out_of_range(name), f"{name}:out_of_range")
                for name in FORM_CHOICES
            )
        )
    )
