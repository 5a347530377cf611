"""Parsing of lines, CSV fields and numbers in string columns. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def split_nonblank_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR, dropping empty and whitespace-only lines."""
    return F.filter(split(text, r"[\r\n]"), lambda line: line.rlike(r"(?U)\S"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Quotes that do not enclose a field are kept as literals."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)")
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a double. Stricter than a cast, which also accepts ``1f`` and ``NaN``."""
    return when(text.rlike(rf"^{NUMBER}\z"), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a signed integer, returning null if it overflows ``data_type``."""
    return when(text.rlike(r"^[-+]?\d+\z"), text.try_cast(data_type))


def parse_numeric_code(text: Column, max_digits: int) -> Column:
    """Parse an unsigned code of 1 to ``max_digits`` digits, as an int if ``max_digits <= 9``, otherwise a bigint."""
    return when(
        text.rlike(rf"^\d{{1,{max_digits}}}\z"),
        text.try_cast("int" if max_digits <= 9 else "bigint"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"^{_QUOTED_FIELD}\z"), unquoted).otherwise(field)
