"""Literals and column lists for SQL expressions."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ -]*")


def double(value: float) -> str:
    """Return a SQL double literal that round-trips exactly."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return a SQL string literal, hex-encoding values with special characters to prevent SQL injection."""
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def flag(condition: str) -> str:
    """Return an indicator expression: 1 if the condition is true, 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_lookup(key: str, mapping: Mapping[str, object], default: object) -> str:
    """Look up the SQL value for a string key, falling back to ``default``."""
    if not mapping:
        return str(default)
    pairs = ", ".join(f"{text(name)}, {value}" for name, value in mapping.items())
    return f"coalesce(try_element_at(map({pairs}), {key}), {default})"


def stack(column_names: str, rows: Iterable[Sequence[object]]) -> str:
    """Return a select expression that expands each input row into ``rows``, with the given column names."""
    row_exprs = [", ".join(map(str, row)) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({column_names})"


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key in the mapping."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]
