"""Parsing of string columns that contain JSON arrays of objects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WHITESPACE = " \t\r\n"


def decode_objects(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON array into one entry per element, or return null if ``text`` is not a valid array.

    ``field_types`` maps field names to SQL types. Read the entries with :func:`get_object_field`.
    """
    # Parsing directly as a string would coerce the number 5 to "5"; a variant preserves the JSON type.
    field_ddls = (
        f"`{name}`: {'variant' if dtype == 'string' else dtype}"
        for name, dtype in field_types.items()
    )
    entry_schema = f"struct<{', '.join(field_ddls)}>"
    # One non-object element fails the typed parse of the whole array, so fall back to parsing each
    # element's raw text. Its variant distinguishes an object from a string that looks like one.
    parsed_per_element = F.zip_with(
        _decode_list(text, "string"),
        _decode_list(text, "variant"),
        lambda raw, value: F.when(
            F.schema_of_variant(value).startswith("OBJECT"),
            F.from_json(raw, entry_schema),
        ),
    )
    return F.when(
        _is_single_json_value(text),
        F.coalesce(_decode_list(text, entry_schema), parsed_per_element),
    )


def get_object_field(entry: Column, name: str, dtype: str) -> Column:
    """Return a field of a parsed entry, or null if it is missing or has the wrong JSON type."""
    value = entry[name]
    if dtype != "string":
        return value
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _decode_list(text: Column, element_type: str) -> Column:
    # Spark accepts a single top-level object as an array. Nesting the value in a field prevents that.
    wrapped = F.concat(F.lit('{"list":'), text, F.lit("}"))
    return F.from_json(wrapped, f"list array<{element_type}>", STANDARD_JSON)["list"]


def _is_single_json_value(text: Column) -> Column:
    """Reject a trailing brace or extra field, which would parse inside an object but not inside an array."""
    value_count = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    # If the only closing bracket ends the text, there is no trailing content, so most rows skip a second parse.
    has_single_closing_bracket = F.substring_index(text, "]", 2) == text
    return F.rtrim(text, F.lit(JSON_WHITESPACE)).endswith("]") & (
        has_single_closing_bracket | (value_count == 1)
    )
