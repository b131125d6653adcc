"""SQL expressions for finiteness checks, rounding and strict numeric parsing."""

_INFINITY = "double('inf')"
_INTEGER_PATTERN = r"r'^ *+[+-]?[0-9]++ *+\z'"
# Capture groups: integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = (
    r"r'^ *+[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z'"
)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < {_INFINITY}, {value}, NULL)"


def is_positive(value: str) -> str:
    """Check that a value is finite and positive, in a form that supports Parquet predicate pushdown."""
    return f"({value} > 0 AND {value} < {_INFINITY})"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even, avoiding the decimal arithmetic that makes ``bround`` slow."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def to_cents(amount: str) -> str:
    """Convert to whole cents as a double, so that sums are exact up to 9e13 euros and cannot overflow."""
    return f"rint({amount} * 100)"


def mean_rounded_to_cents(amount: str) -> str:
    """Return an aggregate for the exact mean of cent-precision amounts, rounded half to even."""
    return f"(rint(avg({to_cents(amount)})) / 100)"


def parse_number(value: str, data_type: str) -> str:
    """Parse a finite decimal such as ``' 12.5 '`` or ``5e+07``, returning null for invalid input.

    Integer types accept only whole values within range. A plain cast is not enough: it accepts
    ``NaN``, ``1d`` and tabs, rejects ``7.0`` as an integer, and loses precision on long ids when
    casting via double.
    """
    if data_type == "double":
        return f"IF({value} RLIKE {_DECIMAL_PATTERN}, {finite_or_null(f'try_cast({value} AS double)')}, NULL)"
    n_significant = f"length(trim(TRAILING '0' FROM regexp_replace({value}, {_DECIMAL_PATTERN}, '$1$2')))"
    n_integer_digits = f"length(regexp_extract({value}, {_DECIMAL_PATTERN}, 1))"
    exponent = f"coalesce(try_cast(regexp_extract({value}, {_DECIMAL_PATTERN}, 3) AS double), 0)"
    return f"""CASE
        WHEN {value} RLIKE {_INTEGER_PATTERN} THEN try_cast({value} AS {data_type})
        WHEN NOT {value} RLIKE {_DECIMAL_PATTERN} THEN NULL
        WHEN {n_significant} = 0 THEN 0
        WHEN {n_significant} <= {n_integer_digits} + {exponent} AND {exponent} < 1e6
            THEN try_cast(try_cast({value} AS decimal(38, 0)) AS {data_type})
    END"""
