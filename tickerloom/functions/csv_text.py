"""Column expressions for parsing and quoting CSV fields in files validated line by line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

from tickerloom.functions.dates import parse_iso_date
from tickerloom.functions.numbers import parse_decimal, parse_integer

# Match one field and its trailing comma. A field is either fully quoted or has no leading quote.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes and stopping before any malformed quoted field."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def quote_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input."""
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    if isinstance(data_type, IntegralType):
        return parse_integer(text).try_cast(data_type)
    return text.try_cast(data_type)
