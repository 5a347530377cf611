"""Helpers for reading loosely typed JSON from variant columns. Type mismatches return null."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    get,
    lit,
    octet_length,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from mastgrid.functions.binding import let


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to parse objects with duplicate keys, which are valid JSON. The last value is used.

    The setting is not restored afterwards, because Spark only reads it when the query executes.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: Column) -> Column:
    """Parse text containing exactly one JSON value, or return null.

    Spark's parser ignores trailing content, so the text is wrapped in an array with its length as a sentinel.
    The sentinel is only parsed as the second element if nothing else follows the value.
    """
    length = octet_length(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), length.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped.cast("array<variant>")),
        lambda elements: (size(elements) == 2)
        & (get(elements, 1).try_cast("int") == length),
    )
    return get(get(validated, 0), 0)


def get_json_field(
    value: Column | str, path: str, data_type: str = "variant"
) -> Column:
    """The member at a path such as ``geometry.coordinates[0]``; null if it is absent."""
    return try_variant_get(value, f"$.{path}", data_type)


def json_to_double(value: Column) -> Column:
    """Cast a JSON number to double. Numeric strings and booleans return null."""
    return when(to_json(value).rlike(r"^-?\d"), value.try_cast("double"))


def json_to_long(value: Column) -> Column:
    """Cast an integral JSON number, such as ``7`` or ``7.0``, to bigint."""
    return when(json_to_double(value) % 1 == 0, value.try_cast("bigint"))


def get_display_text(value: str, path: str) -> Column:
    """Format a field for display: strings unchanged, numbers in their shortest form without scientific notation."""
    # Spark formats doubles as 1500.0 or 1.5E-7, so shift the decimal point by the exponent.
    decimal_pos = "instr(text, '.') - 1 + coalesce(try_cast(regexp_extract(text, 'E(.+)') AS INT), 0)"
    digits = r"repeat('0', 1 - point) || regexp_replace(text, r'E.*|\.', '') || repeat('0', point)"
    unsigned = let(
        "point",
        decimal_pos,
        rf"regexp_replace(overlay({digits}, '.', greatest(point, 1) + 1, 0), r'\.?0*$', '')",
    )
    signed = f"IF(double(item) < 0, '-', '') || {let('text', 'string(abs(double(item)))', unsigned)}"
    formatted = f"IF(schema_of_variant(item) = 'DOUBLE', {signed}, string(item))"
    return expr(let("item", f"try_variant_get({value}, '$.{path}')", formatted))
