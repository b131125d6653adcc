"""Parsing of CSV lines into typed rows, allowing a different column order in each file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ratewright.functions.sql import alias_exprs
from ratewright.functions.text import (
    parse_csv_fields,
    parse_csv_header,
    strip_carriage_return,
)
from ratewright.operators.joins import lookup_join
from ratewright.operators.text_fields import with_typed_columns

IS_HEADER = "line_no = 1"
# Field values that are parsed as null.
MISSING_VALUES = ("", "NA")


def parse_lines(
    lines_df: DataFrame,
    schema: Mapping[str, str],
    headers_df: DataFrame | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-empty data line into file_name, line_no, the schema columns, problem and evidence.

    For invalid lines, ``problem`` holds the reason, such as a missing ``required`` value, and ``evidence``
    holds the raw line. Columns are resolved by name from line 1 of each file, taken from ``headers_df``
    if given. Lines are not grouped by file, so a large file is parsed with the same parallelism as it is read.
    """
    layouts_df = _resolve_file_layouts(
        (lines_df if headers_df is None else headers_df).filter(IS_HEADER), schema
    )
    data_df = lines_df.filter(rf"NOT {IS_HEADER} AND line_text NOT IN ('', '\r')")
    data_df = data_df.selectExpr(
        "file_name", "line_no", f"{strip_carriage_return('line_text')} AS line"
    )
    fields_df = lookup_join(data_df, layouts_df, "file_name", "line_no").selectExpr(
        "*", f"{parse_csv_fields('line')} AS fields"
    )

    field_exprs = {name: f"get(fields, at_{name})" for name in schema}
    text_exprs = {
        name: f"IF({field} IN {MISSING_VALUES}, NULL, {field})"
        for name, field in field_exprs.items()
    }
    typed_df = with_typed_columns(fields_df, schema, text_exprs)

    numeric_columns = (
        name for name, data_type in schema.items() if data_type != "string"
    )
    cast_checks = (
        f"WHEN text_{name} IS NOT NULL AND {name} IS NULL THEN 'unreadable {name}'"
        for name in numeric_columns
    )
    error_expr = f"""CASE
        WHEN n_fields IS NULL THEN 'no usable header'
        WHEN size(fields) != n_fields THEN 'wrong number of fields'
        {" ".join(cast_checks)}
        {" ".join(f"WHEN {name} IS NULL THEN 'no {name}'" for name in required)}
    END"""
    validated_df = typed_df.selectExpr(
        "file_name", "line_no", *schema, f"{error_expr} AS problem", "line"
    )
    return validated_df.selectExpr(
        "* EXCEPT (line)", "IF(problem IS NULL, NULL, line) AS evidence"
    )


def _resolve_file_layouts(
    headers_df: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    """Return each file's column indices and ``n_fields``, which is null if the header lacks a schema column."""
    stripped_df = headers_df.selectExpr(
        "file_name", f"{strip_carriage_return('line_text')} AS line"
    )
    has_all_columns = " AND ".join(
        f"array_contains(names, '{name}')" for name in schema
    )
    return stripped_df.selectExpr(
        "file_name", f"{parse_csv_header('line')} AS names"
    ).selectExpr(
        "file_name",
        f"IF({has_all_columns}, size(names), NULL) AS n_fields",
        *alias_exprs(
            {
                f"at_{name}": f"int(array_position(names, '{name}') - 1)"
                for name in schema
            }
        ),
    )
