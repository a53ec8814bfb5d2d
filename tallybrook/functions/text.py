"""Expressions for string handling, CSV parsing and column name escaping."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

_ELLIPSIS = "..."

# A double-quoted CSV field, with embedded quotes escaped by doubling.
_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+"?'


def column(name: str) -> Column:
    """Reference a column by its exact ``name``, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def truncate_text(text: Column, width: int) -> Column:
    """Truncate ``text`` to ``width`` code points, marking truncation with "..." if it fits."""
    if width <= len(_ELLIPSIS):
        return substring(text, 1, width)
    truncated = concat(substring(text, 1, width - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)


def split_csv_line(line: Column, separator: str = ",") -> Column:
    """Split a CSV ``line`` into raw fields, ignoring separators inside quotes."""
    separator_pattern = re.escape(separator)
    field_pattern = lit(
        rf"(?s){separator_pattern}((?:{_QUOTED_CELL})?+.*?)(?={separator_pattern}|\z)"
    )
    quote_aware_fields = regexp_extract_all(concat(lit(separator), line), field_pattern)
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, separator_pattern)
    )


def csv_value(cell: Column) -> Column:
    """Unquote and unescape a field from :func:`split_csv_line`, returning null if it is empty."""
    unquoted = replace(regexp_replace(cell, r'\A"|"\z', ""), lit('""'), lit('"'))
    return (
        when(cell.isin("", '"', '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
