"""Strict CSV field parsing.

Spark's CSV reader silently repairs stray quotes and pads numbers. A delivery audit must report
those lines, so they are validated with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType, DoubleType, StringType

# Strings that represent null in exported files.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def split_record(line: Column, n_fields: int) -> Column:
    """Split a line into fields, preserving quotes. Return null unless it has ``n_fields`` well-formed fields."""
    well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    return when(
        well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def normalize_nulls(text: Column) -> Column:
    """Replace null markers with null. Other text is returned untrimmed."""
    return when(~text.isin(*NULL_MARKERS), text)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``. Numbers that are out of range or not in plain decimal notation become null."""
    if isinstance(data_type, StringType):
        return text
    pattern = (
        _DECIMAL_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))
