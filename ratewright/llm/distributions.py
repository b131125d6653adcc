"""Spark SQL expressions for deterministic sampling and exact quantiles of count distributions."""

# Tail probability beyond this many standard deviations is below double-precision machine epsilon.
_SEARCH_RADIUS = 10


def uniform(hash_expr: str) -> str:
    """Map the top 53 bits of a 64-bit hash to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"


def poisson_quantile(mean: str, q: str) -> str:
    """Return the smallest k with P(X <= k) > q, where X ~ Poisson(mean)."""
    return _quantile(mean, f"{mean} / (k + 1)", q)


def binomial_quantile(n: str, p: str, q: str) -> str:
    """Return the smallest k with P(X <= k) > q, where X ~ Binomial(n, p)."""
    return _quantile(
        f"({n} * {p})", f"greatest({n} - k, 0) / (k + 1) * {p} / (1 - {p})", q
    )


def _quantile(mean: str, pmf_ratio: str, q: str) -> str:
    """Invert the CDF using the recurrence ``pmf_ratio`` = P(k + 1) / P(k).

    Summation starts near the mean with weight 1 and is normalised by the total mass, which avoids
    underflow for large means. It takes O(sqrt(mean)) steps.
    """
    lower_bound = f"greatest(0L, floor({mean} - {_SEARCH_RADIUS} * sqrt({mean})))"
    support = (
        f"sequence({lower_bound}, ceil({mean} + {_SEARCH_RADIUS} * (sqrt({mean}) + 2)))"
    )
    total_mass = (
        f"aggregate({support}, named_struct('mass', 1D, 'total', 0D), "
        f"(s, k) -> named_struct('mass', s.mass * ({pmf_ratio}), 'total', s.total + s.mass)).total"
    )
    return (
        f"aggregate({support}, named_struct('mass', 1D, 'rest', {q} * {total_mass}, 'found', {lower_bound}), "
        f"(s, k) -> named_struct('mass', s.mass * ({pmf_ratio}), 'rest', s.rest - s.mass, "
        "'found', s.found + IF(s.rest >= s.mass, 1, 0))).found"
    )
