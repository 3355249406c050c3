"""Helpers for splitting delimited lines and matching text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
PADDING = " \t"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire ``text`` matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def last_number(name: Column) -> Column:
    """Extract the last number in a file or folder name (3 in ``partition3``), or null if there is none."""
    return F.regexp_substr(name, F.lit(r"(?<!\d)\d++(?=\D*+\z)")).try_cast("bigint")


def split_fields(line: Column, separator: str, padding: str = PADDING) -> Column:
    """Split on every separator outside double quotes, preserving each field's padding and quotes.

    An opening quote is recognized only at the start of a field, after any ``padding``. Elsewhere it is literal.
    """
    if len(separator) != 1 or separator in (QUOTE, " "):
        raise ValueError(
            f"a separator is one character other than a quote or space: {separator!r}"
        )
    separator_pattern = rf"\x{{{ord(separator):x}}}"
    padding = padding.replace(separator, "")
    padding_pattern = f"[{padding}]*+" if padding else ""
    field_pattern = rf'{separator_pattern}({padding_pattern}(?:"[^"]*+"?+)*+[^{separator_pattern}]*+)'
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    simple_split = F.split(
        line, separator if separator in ",;\t" else separator_pattern
    )
    return F.when(line.contains(QUOTE), quote_aware_split).otherwise(simple_split)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing double quotes and unescape its doubled inner quotes."""
    is_quoted = field.startswith(QUOTE) & field.endswith(QUOTE) & (F.length(field) > 1)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        is_quoted, F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    ).otherwise(field)


def clean_field(field: Column) -> Column:
    """Trim a field, then :func:`unquote` it."""
    return unquote(F.btrim(field, F.lit(PADDING)))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return F.btrim(line, F.lit(string.whitespace)) == ""
