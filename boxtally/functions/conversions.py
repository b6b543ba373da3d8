"""Strict type conversions for raw strings. Malformed input returns null instead of raising.

A plain cast is too permissive: it accepts ``NaN`` and ``1d`` as numbers and ``2026`` as a date.
"""

from collections.abc import Mapping

from pyspark.sql.types import DataType, StructType

from boxtally.functions.expression import SqlFunction
from boxtally.schema import DATE, DOUBLE, TEXT

INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
NUMBER_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


@SqlFunction
def has_form(text: str, form: str) -> str:
    """Return whether the entire string matches the regular expression ``form``."""
    return rf"{text} RLIKE r'\A{form}\z'"


@SqlFunction
def finite(number: str) -> str:
    """Return the number, or null if it is NaN or infinite."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


@SqlFunction
def to_integer(text: str, kind: str = "bigint") -> str:
    """Parse an integer with an optional sign and surrounding spaces; null if it overflows ``kind``."""
    return (
        f"IF({has_form.sql(text, INTEGER_PATTERN)}, try_cast({text} AS {kind}), NULL)"
    )


@SqlFunction
def to_number(text: str) -> str:
    """Parse a finite decimal number with an optional exponent."""
    number = finite.sql(f"try_cast({text} AS double)")
    return f"IF({has_form.sql(text, NUMBER_PATTERN)}, {number}, NULL)"


@SqlFunction
def to_day(text: str) -> str:
    """Parse a valid year-month-day date at the start of the string, ignoring any trailing time."""
    return rf"try_cast(regexp_substr({text}, r'\A{DATE_PATTERN}') AS date)"


@SqlFunction
def to_type(text: str, kind: DataType) -> str:
    """Parse a string as the data type ``kind``. String columns are left unchanged."""
    if kind == TEXT:
        return text
    if kind == DATE:
        return to_day.sql(text)
    if kind == DOUBLE:
        return to_number.sql(text)
    return to_integer.sql(text, kind.simpleString())


def cast_to_schema(schema: StructType, expressions: Mapping[str, str]) -> list[str]:
    """Build SQL casting each field's expression to its schema type, using null for missing fields."""
    return [
        f"CAST({expressions.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
