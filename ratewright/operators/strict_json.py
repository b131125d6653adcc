"""Strict JSON parsing that rejects malformed input and preserves the type of every value.

By default, ``from_json`` ignores text after the first value, does not distinguish 7 from "7", and
treats an explicit null like a missing field. To avoid this, strings are prefixed and nulls are
encoded as strings before parsing. Every value can then be read as text, and its first character
identifies its type.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

_STRING_PREFIX = "s"
_STRING_OR_NULL = r"""r'"((?:[^"\\]++|\\.?)*+)(?:"|\z)|(null)(?!\s*+:)'"""
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed')"""


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields: Iterable[str]
) -> DataFrame:
    """Add a struct column with the given ``fields`` of a JSON object, or null if the input is not a valid object.

    The document is parsed as the first element of a two-element array. The second is a sentinel holding the
    document's hash, which the document cannot contain. It is reached only if the document is exactly one value.
    """
    checksum = f"xxhash64({json_col})"
    encoded_json = (
        f"""regexp_replace({json_col}, {_STRING_OR_NULL}, '"$2{_STRING_PREFIX}$1"')"""
    )
    envelope = (
        f"""concat('{{"items":[', {encoded_json}, ',{{"check":', {checksum}, '}}]}}')"""
    )
    schema = f"items array<struct<{_build_string_schema(fields)}, check string>>, unparsed string"
    parsed_df = df.selectExpr(
        "*", f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS}) AS envelope"
    )
    is_valid = f"envelope.unparsed IS NULL AND get(envelope.items, 1).check = string({checksum})"
    return parsed_df.selectExpr(
        "* EXCEPT (envelope)",
        f"IF({is_valid}, get(envelope.items, 0), NULL) AS {output_col}",
    )


def get_field(parsed_object: str, name: str) -> str:
    """Return SQL for a field's encoded value, for the ``as_*`` functions. It is null only if the field is missing."""
    return f"{parsed_object}.{_STRING_PREFIX}{name}"


def as_string(value: str) -> str:
    """Return SQL that decodes a JSON string, or yields null for any other type."""
    return f"IF(startswith({value}, '{_STRING_PREFIX}'), substr({value}, 2), NULL)"


def as_text(value: str) -> str:
    """Return SQL that reads a JSON string or number as text. Other types yield non-numeric text."""
    return f"coalesce({as_string(value)}, {value})"


def as_list(value: str) -> str:
    """Return SQL that parses a JSON array into its encoded elements, or yields null for any other type."""
    return f"IF(startswith({value}, '['), from_json({value}, 'array<string>'), NULL)"


def as_object(value: str, fields: Iterable[str]) -> str:
    """Return SQL that parses the given fields of a JSON object, or yields null for any other type."""
    return f"IF(startswith({value}, '{{'), from_json({value}, '{_build_string_schema(fields)}'), NULL)"


def _build_string_schema(fields: Iterable[str]) -> str:
    return ", ".join(f"{_STRING_PREFIX}{name} string" for name in fields)
