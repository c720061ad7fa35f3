"""Strict parsing of integers and CSV fields. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nine digits always fit in an int. Unlike $, \z does not match before a trailing newline.
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,9}\z"

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid a JVM stack overflow on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse 1-9 ASCII digits as an int. Return null for anything else, including signs or spaces."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast("int"))


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse a CSV line into exactly ``num_fields`` unquoted fields, or return null if malformed.

    Empty fields become null, whitespace is preserved and backslashes are treated literally. Spark's
    ``from_csv`` is not used because it accepts unescaped and unclosed quotes.
    """
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(is_well_formed, F.transform(fields, _unquote_field))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
