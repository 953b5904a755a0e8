"""Field types for raw JSON and CSV records.

A layout is a schema that maps field names to types. A nested layout describes an object, and a
single-element list describes an array of that type. Values that don't match their type are read as
null: numbers and strings are never coerced to each other, and dates like 30 February are rejected.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import attrgetter

from millrace.functions.sql_text import quote_name

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"[-+]?\d+"
_NUMBER_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?"


@dataclass(frozen=True)
class FieldType:
    """A Spark SQL type, its corresponding JSON type, and a regex for its string representation."""

    sql_type: str
    json_kind: str
    pattern: str | None = None

    def from_text(self, text_expr: str) -> str:
        """Build SQL that casts ``text_expr`` to this type, returning null for invalid values."""
        if self.pattern is None:
            return text_expr
        matches_pattern = rf"{text_expr} RLIKE r'\A(?:{self.pattern})\z'"
        return f"CASE WHEN {matches_pattern} THEN try_cast({text_expr} AS {self.sql_type}) END"


TEXT = FieldType("string", "string")
INT = FieldType("int", "integer", _INTEGER_PATTERN)
BIGINT = FieldType("bigint", "integer", _INTEGER_PATTERN)
FLOAT = FieldType("float", "number", _NUMBER_PATTERN)
DOUBLE = FieldType("double", "number", _NUMBER_PATTERN)
AMOUNT = FieldType("decimal(12,2)", "number", _NUMBER_PATTERN)
BOOLEAN = FieldType("boolean", "boolean", "true|false")
DATE = FieldType("date", "string", _DATE_PATTERN)
TIME = FieldType("timestamp_ntz", "string", f"{_DATE_PATTERN} {_TIME_PATTERN}")
ISO_TIME = FieldType("timestamp_ntz", "string", f"{_DATE_PATTERN}T{_TIME_PATTERN}Z?")

# JSON-only types: a timestamp in epoch milliseconds, and an arbitrary value read as a string.
EPOCH_MILLIS = FieldType("timestamp_ntz", "millis")
ANY = FieldType("string", "any")

type Field = FieldType | Layout | list[Field]
type Layout = Mapping[str, Field]

# Name of the flag column that indicates whether the record as a whole could be parsed.
WELL_FORMED = "well_formed"


def type_sql(
    field: Field, leaf_type: Callable[[FieldType], str] = attrgetter("sql_type")
) -> str:
    """Return the Spark DDL type string for a layout or one of its fields."""
    if isinstance(field, FieldType):
        return leaf_type(field)
    if isinstance(field, list):
        return f"array<{type_sql(field[0], leaf_type)}>"
    struct_fields = (
        f"{quote_name(name)}: {type_sql(child, leaf_type)}"
        for name, child in field.items()
    )
    return f"struct<{', '.join(struct_fields)}>"
