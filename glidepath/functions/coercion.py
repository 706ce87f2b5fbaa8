"""Strict JSON parsing and lenient type coercion of the parsed values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

from glidepath.functions.numbers import non_finite_to_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "fault",
}

# Decimal notation only: a cast alone would also accept NaN, Infinity, 0x1p3 and 12d.
_NUMBER_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,4})?\s*+\z"

# Fast path for common formats, which are cheap to match and too short to overflow.
_PLAIN_DECIMAL_PATTERN = r"\A-?\d{1,18}+\.?\d*+\z"
_PLAIN_INTEGER_PATTERN = r"\A-?\d{1,18}+\z"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_json_strict(text: Column, field_types: Mapping[str, DataType]) -> Column:
    """Parse exactly one JSON object into a struct, or return null if it is malformed or violates `field_types`.

    String fields accept any value as its JSON text. `from_json` ignores trailing content after the first value,
    so the input is wrapped in an array with its checksum as a sentinel, which must parse as the second element.
    """
    fields_ddl = "".join(
        f"{name} {data_type.simpleString()}, "
        for name, data_type in field_types.items()
    )
    checksum = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"frame":['), text, F.lit(',{"_checksum":"'), checksum, F.lit('"}]}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_complete = F.get(parsed["frame"], 1)["_checksum"] == checksum
        return F.when(parsed["fault"].isNull() & is_complete, F.get(parsed["frame"], 0))

    schema = f"frame array<struct<{fields_ddl}_checksum string>>, fault string"
    return let(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def parse_json_lenient(text: Column, field_types: Mapping[str, DataType]) -> Column:
    """Parse like `parse_json_strict`, but null only the fields that cannot be coerced. NaN and infinities may remain.

    Most documents match the schema and are parsed once. The rest are reparsed as strings and passed to `coerce`.
    """

    def coerce_fields(string_fields: Column) -> Column:
        values = (
            coerce(string_fields[name], data_type).alias(name)
            for name, data_type in field_types.items()
        )
        return F.when(
            string_fields.isNotNull(),
            F.struct(*values, string_fields["_checksum"].alias("_checksum")),
        )

    string_fields = parse_json_strict(text, dict.fromkeys(field_types, StringType()))
    return F.coalesce(
        parse_json_strict(text, field_types), let(string_fields, coerce_fields)
    )


def to_double(text: Column) -> Column:
    """Parse a string as a finite double, or return null if it is invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), number).when(
        text.rlike(_NUMBER_PATTERN), non_finite_to_null(number)
    )


def to_bigint(text: Column) -> Column:
    """Parse an integer-valued string such as 17, 17.0 or 1.7e1 as a bigint, or return null if it is invalid."""
    decimal_value = text.try_cast("decimal(38, 19)")
    is_integer = (
        text.rlike(_NUMBER_PATTERN)
        & (decimal_value % 1 == 0)
        & (text.try_cast("double") % 1 == 0)
    )
    return F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_integer, decimal_value.try_cast("bigint")
    )


def to_boolean(text: Column) -> Column:
    """Parse 'true' or 'false' as a boolean, or return null for any other string."""
    return F.when(text == "true", True).when(text == "false", False)


def coerce(text: Column, data_type: DataType) -> Column:
    """Convert the text of a JSON value to `data_type`, or return null if the conversion fails."""
    if data_type == StringType():
        return text
    return {DoubleType(): to_double, LongType(): to_bigint, BooleanType(): to_boolean}[
        data_type
    ](text)
