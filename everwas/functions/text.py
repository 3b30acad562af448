"""Regex patterns for strict type parsing, and case folding."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The required string format for each data type. A plain cast would also accept " 7", "+7" or "2024-1".
_TYPE_PATTERNS = (
    (IntegralType, r"-?[0-9]+"),
    (DecimalType, r"-?[0-9]+(\.[0-9]+)?"),
    (FractionalType, r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"),
    (BooleanType, r"true|false|0|1"),
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"),
)


def get_type_pattern(data_type: DataType) -> str:
    """Return the regex for values of `data_type`. A matching string may still be out of range."""
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return pattern
    raise ValueError(f"text cannot be parsed as {data_type.simpleString()}")


def fold_case(text: Column | str) -> Column:
    """Lowercase ASCII letters and trim trailing spaces to emulate a case-insensitive PAD SPACE collation."""
    return F.translate(F.rtrim(text), string.ascii_uppercase, string.ascii_lowercase)
