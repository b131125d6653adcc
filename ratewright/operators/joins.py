"""Join strategies for skewed keys and low match rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

MAX_BROADCAST_BYTES = 8 << 20
_SALT_BUCKETS_PER_PARTITION = 8
_BLOOM_FILTER_BITS = 1 << 26


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join a typically small lookup table with one row per key, such as file headers or levels.

    The table is broadcast if its measured size is within ``MAX_BROADCAST_BYTES``, which avoids shuffling
    ``df``. Otherwise this falls back to ``salted_join``, which gives the same result.
    """
    n_bytes = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if n_bytes > MAX_BROADCAST_BYTES:
        return salted_join(df, lookup_df, key, salt_by)
    return df.join(broadcast(lookup_df), key, "left")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup_df``, salting hot keys. Lookup rows that share a key must be exact duplicates.

    A key with more than an eighth of a shuffle partition's rows is split into salt buckets of that size by a
    hash of ``salt_by``, and its lookup row is replicated for each bucket. There are at most eight such keys
    per partition, so the hot key list is broadcast. Null keys never match but are also salted.

    Detecting hot keys takes two extra scans of ``df``, or of ``census``, a cheaper table with the same keys.
    """
    census = df if census is None else census
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = 1 + census.count() // (_SALT_BUCKETS_PER_PARTITION * n_partitions)
    hot_key_counts_df = (
        census.groupBy(col(key).alias("hot_key"))
        .count()
        .filter(f"count > {rows_per_bucket}")
    )
    hot_keys_df = broadcast(
        hot_key_counts_df.selectExpr(
            "hot_key", f"int(ceil(count / {rows_per_bucket})) AS n_slices"
        )
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return input_df.join(
            hot_keys_df, expr(f"{key} <=> hot_key"), "left"
        ).selectExpr(*input_df.columns, f"{salt_expr} AS salt")

    # Hashing the partition ID spreads identical rows across buckets and is stable across task retries.
    salted_df = add_salt(
        df, f"pmod(hash({salt_by}, spark_partition_id()), coalesce(n_slices, 1))"
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(n_slices, 1) - 1))"
    ).dropDuplicates([key, "salt"])
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def split_by_bloom_filter(
    df: DataFrame, key: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``keys_df``.

    Only the possible matches need joining. The Bloom filter has one bit per hash value, so its broadcast size
    is bounded, but the false positive rate grows with the number of keys. Null is treated as a regular value.
    """
    bit_index = f"(xxhash64({', '.join(key)}) & {_BLOOM_FILTER_BITS - 1})"
    word_index = f"shiftright({bit_index}, 6)"
    bit_mask = f"shiftleft(1L, int({bit_index} & 63))"
    cast_keys_df = keys_df.toDF(*key).select(
        [col(name).try_cast(df.schema[name].dataType).alias(name) for name in key]
    )
    bloom_df = cast_keys_df.groupBy(expr(f"{word_index} AS sieve_word")).agg(
        expr(f"bit_or({bit_mask}) AS sieve_bits")
    )
    joined_df = df.join(broadcast(bloom_df), expr(f"{word_index} = sieve_word"), "left")
    might_match = f"(coalesce(sieve_bits, 0L) & {bit_mask}) != 0"
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        f"NOT ({might_match})"
    ).select(df.columns)
