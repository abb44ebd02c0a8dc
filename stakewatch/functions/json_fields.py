"""Strict type checking and casting of JSON fields.

Spark's JSON reader coerces values in ways that would corrupt reports: it accepts any value as a
string, ``"NaN"`` as a double and ``"2025"`` as a timestamp. Lines are therefore read with a *raw schema*
that preserves enough of each JSON value to validate it, and ``cast_field`` returns null on a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# String fields that producers usually send as JSON integers.
_NUMERIC_TEXT_FIELDS = ("player_id",)

_PLAIN_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_SECONDS_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_MINUTES_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(Z|[+-]\d\d(:?\d\d)?)\z"


def to_raw_schema(schema: StructType) -> StructType:
    """Return the raw schema for the JSON reader, from which ``cast_field`` can produce ``schema``."""
    return StructType(
        [StructField(field.name, _to_raw_type(field.dataType)) for field in schema]
    )


def _to_raw_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return to_raw_schema(data_type)
    return {StringType(): VariantType(), TimestampType(): StringType()}.get(
        data_type, data_type
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, or ISO 8601 with an offset. Return null for any other format."""
    with_zone = F.when(text.rlike(_PLAIN_TIME_PATTERN), F.concat(text, F.lit("Z")))
    with_seconds = F.concat(
        F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 6)
    )
    return (
        with_zone.when(text.rlike(_ISO_SECONDS_PATTERN), text)
        .when(text.rlike(_ISO_MINUTES_PATTERN), with_seconds)
        .try_cast("timestamp")
    )


def cast_field(raw_col: Column, field: StructField) -> Column:
    """Cast a field read with the raw schema to its target type. Return null if it is missing or has the wrong type."""
    match field.dataType:
        case StructType() as nested_schema:
            nested_cols = [
                cast_field(raw_col[subfield.name], subfield).alias(subfield.name)
                for subfield in nested_schema
            ]
            return F.when(raw_col.isNotNull(), F.struct(*nested_cols))
        case StringType():
            variant_type = F.schema_of_variant(raw_col)
            if field.name in _NUMERIC_TEXT_FIELDS:
                # An integer is parsed as a decimal only if it overflows bigint, but 12.0 is parsed as one too.
                is_oversized_integer = variant_type.like("DECIMAL(__,0)") & F.isnull(
                    raw_col.cast("string").try_cast("long")
                )
                is_valid_type = (
                    variant_type.isin("STRING", "BIGINT") | is_oversized_integer
                )
            else:
                is_valid_type = variant_type == "STRING"
            return F.when(is_valid_type, raw_col.cast("string"))
        case TimestampType():
            return parse_timestamp(raw_col)
        case DoubleType():
            return F.when(F.abs(raw_col) < float("inf"), raw_col)
        case _:
            return raw_col


def is_field_present(raw_col: Column, field: StructField) -> Column:
    """Check whether a field read with the raw schema is present and not JSON null."""
    is_variant = isinstance(field.dataType, StringType)
    return (
        raw_col.isNotNull() & ~F.is_variant_null(raw_col)
        if is_variant
        else raw_col.isNotNull()
    )


def json_type(value: Column) -> Column:
    """Return the original JSON type name of a variant. A quoted number is a string."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 2)
    type_names = {
        "ST": "string",
        "BO": "boolean",
        "VO": "null",
        "OB": "object",
        "AR": "array",
    }
    type_name_map = F.create_map(
        *[F.lit(text) for pair in type_names.items() for text in pair]
    )
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(F.try_element_at(type_name_map, type_prefix), F.lit("number"))
    )


def is_json_object(line: Column) -> Column:
    """Check whether ``line`` is a complete JSON object."""
    return json_type(F.try_parse_json(line)) == "object"
