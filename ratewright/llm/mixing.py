"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its current size. The number of copies of each
document is Poisson-distributed with that mean, which handles both downsampling large sources and
upsampling small ones. The count is the Poisson quantile evaluated at a hash of the document, so it
needs no coordination, and reruns and task retries produce the same mix in the same order.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.sql import double, to_columns, case_lookup
from ratewright.llm.corpus import null_safe_group_key
from ratewright.llm.distributions import poisson_quantile, uniform
from ratewright.operators.joins import lookup_join
from ratewright.operators.small import collect_aggregates
from ratewright.sources.scratch import materialize

TEXT_LENGTH = "greatest(length(text), 1)"
_COPIES_PER_CHUNK = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size_expr: str = TEXT_LENGTH,
) -> DataFrame:
    """Return the ``size``, ``target_weight`` and sampling ``rate`` for each ``source``.

    ``size_expr`` is a SQL expression for document size: character count by default, or "1" to mix by
    document count. The expected output size is ``epochs`` times the input size. ``weights`` are normalised
    to sum to 1 over the sources present; unlisted sources get 0, and the key None denotes the null source.
    If omitted, weights are proportional to size ^ (1 / ``temperature``).
    """
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or not temperature > 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive."
        )
    if weights is None:
        weight_expr = f"pow(size, {double(1 / temperature)})"
    else:
        literals = {
            name: double(weight) for name, weight in weights.items() if name is not None
        }
        weight_expr = f"IF(source IS NULL, {double(weights.get(None, 0))}, {case_lookup('source', literals, '0D')})"
    doc_sizes = docs.selectExpr(
        "string(source) AS source", f"greatest({size_expr}, 0) AS size"
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        *to_columns("double(sum(size)) AS size")
    )
    sources = materialize(
        source_sizes.selectExpr("*", f"IF(size > 0, {weight_expr}, 0D) AS weight")
    )
    totals = collect_aggregates(
        sources,
        "coalesce(sum(size), 0D) AS size",
        "coalesce(sum(weight), 0D) AS weight",
    )
    return sources.selectExpr(
        "source",
        "size",
        f"coalesce(try_divide(weight, {double(totals['weight'])}), 0D) AS target_weight",
    ).selectExpr(
        "*",
        f"coalesce(try_divide(target_weight * {double(epochs * totals['size'])}, size), 0D) AS rate",
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at its source's ``rate`` and shuffle the copies into a global random order.

    The result has the columns of ``docs`` followed by ``rate``, a zero-based ``copy_no`` and the sort key
    ``shuffle_key``; existing columns with these names are replaced. Texts are unchanged, including null,
    empty and very long ones. Null is treated as a separate source, and sources without a rate are dropped.
    A row that occurs n times gets a single draw with n times the mean, equivalent to n independent draws,
    and its copies are numbered consecutively. Null ids are preserved, and empty input produces empty output.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_docs = docs.drop("rate", "copy_no", "shuffle_key").selectExpr(
        "struct(*) AS document",
        null_safe_group_key("string(source)"),
        "xxhash64(doc_id) AS id_hash",
        f"xxhash64({int(seed)}L, doc_id, text) AS draw",
    )
    # Only rows that share an id can be duplicates, so only their texts are shuffled for counting.
    duplicate_ids = materialize(
        keyed_docs.groupBy("id_hash").count().filter("count > 1")
    )
    with_rates = lookup_join(
        keyed_docs,
        rates.selectExpr(null_safe_group_key("source"), "rate"),
        "group_key",
        "draw",
    ).filter("rate > 0")
    with_counts = lookup_join(with_rates, duplicate_ids, "id_hash", "draw")
    unique_chunks = _build_copy_chunks(
        with_counts.filter("count IS NULL").selectExpr(
            "document", "rate", "draw", "1 AS count"
        )
    )
    group_cols = to_columns(
        "document", "rate", "xxhash64(draw, to_json(document)) AS draw"
    )
    duplicate_chunks = _build_copy_chunks(
        with_counts.filter("count IS NOT NULL").groupBy(*group_cols).count()
    )
    # Repartition before exploding to avoid skew from heavily duplicated rows or tiny sources with large weights.
    duplicate_chunks = duplicate_chunks.repartition(n_partitions, "draw", "first_copy")
    if not rates.filter(f"rate > {_COPIES_PER_CHUNK}").isEmpty():
        unique_chunks = unique_chunks.repartition(n_partitions, "draw", "first_copy")
    copy_numbers = (
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_CHUNK}, n_copies) - 1)"
    )
    # The keys are uniform, so balanced range partitions can be computed without the sampling scan of a global sort.
    partition_id_expr = f"int(shiftright((shiftright(shuffle_key, 32) + {2**31}L) * {n_partitions}, 32))"
    return (
        unique_chunks.unionByName(duplicate_chunks)
        .selectExpr("document", "rate", "draw", f"explode({copy_numbers}) AS copy_no")
        .selectExpr(
            "document", "rate", "copy_no", "xxhash64(draw, copy_no) AS shuffle_key"
        )
        .repartitionById(n_partitions, expr(partition_id_expr))
        .sortWithinPartitions("shuffle_key")
        .select("document.*", "rate", "copy_no", "shuffle_key")
    )


def _build_copy_chunks(docs: DataFrame) -> DataFrame:
    """Draw ``n_copies`` for each document occurring ``count`` times and split into chunks starting at ``first_copy``."""
    n_copies_expr = poisson_quantile("(rate * count)", uniform("draw"))
    return docs.selectExpr(
        "document", "rate", "draw", f"{n_copies_expr} AS n_copies"
    ).selectExpr(
        "*",
        f"explode(IF(n_copies > 0, sequence(0, n_copies - 1, {_COPIES_PER_CHUNK}), NULL)) AS first_copy",
    )
