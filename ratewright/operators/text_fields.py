"""Parse text fields into typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ratewright.functions.numbers import parse_number
from ratewright.functions.sql import alias_exprs


def with_typed_columns(
    df: DataFrame, schema: Mapping[str, str], text_exprs: Mapping[str, str]
) -> DataFrame:
    """Add each column in ``schema``, along with its raw text as ``text_<name>``.

    An unparseable number becomes null, while its raw text stays non-null.
    """
    int_cols = [name for name, dtype in schema.items() if dtype in ("int", "bigint")]
    # Share one parsing expression: repeating it per integer column would make the generated code too large to compile.
    parsed_ints = f"transform(array({', '.join(f'text_{name}' for name in int_cols)}), x -> {parse_number('x', 'bigint')})"

    def build_typed_expr(name: str, dtype: str) -> str:
        if name in int_cols:
            return f"try_cast(wholes[{int_cols.index(name)}] AS {dtype})"
        return (
            f"text_{name}" if dtype == "string" else parse_number(f"text_{name}", dtype)
        )

    return (
        df.selectExpr(
            "*", *alias_exprs({f"text_{name}": text_exprs[name] for name in schema})
        )
        .selectExpr("*", f"{parsed_ints} AS wholes")
        .selectExpr(
            "* EXCEPT (wholes)",
            *alias_exprs(
                {name: build_typed_expr(name, dtype) for name, dtype in schema.items()}
            ),
        )
    )
